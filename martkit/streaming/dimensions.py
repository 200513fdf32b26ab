"""Streaming dimension loads. Each micro-batch uses the same load logic as a batch run."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martkit.mart.dimensions import (
    CUSTOMER_AS_FIRST_SEEN,
    EFFICIENCY,
    SATISFACTION,
    build_time_dimension,
)
from martkit.mart.store import Mart
from martkit.sources.inputs import Source, read_table
from martkit.sources.schemas import SALE_KEY
from martkit.streaming.running import start_batches

HEADER_DIMENSIONS = (build_time_dimension(payments=False), EFFICIENCY, SATISFACTION)


def keep_header_dimensions(
    headers: DataFrame, mart: Mart, *, every: str | None = None
) -> StreamingQuery:
    """Update the time, efficiency and satisfaction dimensions from a stream of sale headers."""

    def load_batch(batch_df: DataFrame, tag: str) -> None:
        mart.load_all({"documento": batch_df}, HEADER_DIMENSIONS, tag=tag)

    projected_df = headers.select(
        *SALE_KEY, "fecha", "fechaprogramada", "fechaentrega", "satisfaccion"
    )
    return start_batches(
        projected_df, load_batch, mart.database, "header_dimensions", every
    )


def keep_customer_dimension(
    customers: DataFrame, lookups: Source, mart: Mart, *, every: str | None = None
) -> StreamingQuery:
    """Insert new customers from a stream, keeping the first valid version of each (SCD Type 0).

    ``lookups`` is the source of ``zona`` and ``multitabla``, which are reloaded for each micro-batch.
    """

    def load_batch(batch_df: DataFrame, tag: str) -> None:
        lookup_tables = {
            name: read_table(mart.spark, lookups, name)
            for name in ("zona", "multitabla")
        }
        mart.load_all(
            {"cliente": batch_df, **lookup_tables}, [CUSTOMER_AS_FIRST_SEEN], tag=tag
        )

    return start_batches(
        customers, load_batch, mart.database, "customer_dimension", every
    )
