"""Streaming jobs for sale lines: flag lines by amount and join them to separately arriving headers."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from martkit.functions.money import line_amount
from martkit.operators.sale_lookup import (
    WantedSales,
    cluster_by_sale,
    should_use_lookup,
    sort_partitions_by_sale,
)
from martkit.plans.common import deduplicate_headers
from martkit.plans.sales import filter_by_amount_band
from martkit.sizing import bounded_tasks
from martkit.sources.schemas import (
    AMOUNT,
    PRICE,
    QUANTITY,
    SALE_KEY,
    TEXT,
    TIMESTAMP,
    schema_of,
)
from martkit.sources.scratch import materialize
from martkit.sources.tables import Database, Table
from martkit.streaming.running import start_batches, triggered

FLAGGED_LINES_SCHEMA = schema_of(
    documento=TEXT,
    tipodoc=TEXT,
    producto=TEXT,
    cantidad=QUANTITY,
    precunit=PRICE,
    montos=AMOUNT,
)
MATCHED_LINES_SCHEMA = schema_of(
    documento=TEXT,
    tipodoc=TEXT,
    cliente=TEXT,
    fecha=TIMESTAMP,
    producto=TEXT,
    monto=AMOUNT,
)
_HEADERS_SCHEMA = schema_of(documento=TEXT, tipodoc=TEXT, cliente=TEXT, fecha=TIMESTAMP)
_LINES_SCHEMA = schema_of(documento=TEXT, tipodoc=TEXT, producto=TEXT, monto=AMOUNT)

# Without this, AQE would not split a skewed sale key in a join whose result is cached.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def flag_lines_in_amount_band(
    lines: DataFrame,
    folder: str,
    *,
    product: str = "PR01",
    low: Decimal | int = Decimal(20_000),
    high: Decimal | int = Decimal(100_000),
    every: str | None = None,
) -> StreamingQuery:
    """Append a product's lines with an amount strictly between ``low`` and ``high`` to a folder."""
    flagged_df = filter_by_amount_band(lines, product, low, high).select(
        *FLAGGED_LINES_SCHEMA.names
    )
    writer = flagged_df.writeStream.option(
        "checkpointLocation", f"{folder}/_checkpoint"
    )
    return triggered(writer, every).start(folder, format="parquet")


def get_matched_lines_table(database: Database) -> Table:
    """Return the table that ``match_headers_and_lines`` appends to."""
    return database.table("lineas_con_cabecera", MATCHED_LINES_SCHEMA)


def match_headers_and_lines(
    headers: DataFrame,
    lines: DataFrame,
    database: Database,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich each line with its header's customer and sale time, regardless of arrival order.

    A stream-stream join without a watermark would keep every line in state indefinitely. This job
    stores only the headers and the lines that arrived before their header, both sorted by sale key.
    Each micro-batch joins lines to headers once and only appends; a small batch looks up only its
    own sale keys. ``compact_matching_state`` removes pending lines that have since been matched.
    """
    matched_table = get_matched_lines_table(database)
    headers_table, pending_table = _get_matching_state_tables(database)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        stored_headers = headers_table.read()
        pending_lines = pending_table.read()
        if should_use_lookup(
            batch_df,
            stored_headers.select(*SALE_KEY).union(pending_lines.select(*SALE_KEY)),
        ):
            lookup = WantedSales.of(batch_df)
            stored_headers = materialize(lookup.near(stored_headers))
            pending_lines = lookup.near(pending_lines)
        with bounded_tasks(batch_df):
            batch_headers = deduplicate_headers(
                batch_df.where("is_header"), "cliente", "fecha"
            )
            new_headers = materialize(
                batch_headers.join(stored_headers.hint("merge"), SALE_KEY, "left_anti")
            )
            new_lines = batch_df.where(~col("is_header")).select(*_LINES_SCHEMA.names)
            # A header is new only once, so a pending line is emitted once even though it stays stored.
            joined_df = (
                _union_with_new_flag("new_line", new_lines, pending_lines)
                .join(
                    _union_with_new_flag(
                        "new_header", new_headers, stored_headers
                    ).hint("merge"),
                    SALE_KEY,
                    "left",
                )
                .where(col("new_line") | col("new_header"))
                .persist()
            )
            has_header = col("new_header").isNotNull()
            try:
                matched_table.append(
                    joined_df.where(has_header).select(*MATCHED_LINES_SCHEMA.names),
                    tag=tag,
                )
                unmatched_df = joined_df.where(~has_header).select(*_LINES_SCHEMA.names)
                pending_table.append(sort_partitions_by_sale(unmatched_df), tag=tag)
            finally:
                joined_df.unpersist()
            # Write the headers last so that a retry identifies the same headers as new.
            headers_table.append(cluster_by_sale(new_headers), tag=tag)

    combined_df = headers.select(
        *_HEADERS_SCHEMA.names, lit(True).alias("is_header")
    ).unionByName(
        lines.select(
            *SALE_KEY,
            "producto",
            line_amount().alias("monto"),
            lit(False).alias("is_header"),
        ),
        allowMissingColumns=True,
    )
    return start_batches(
        combined_df,
        process_batch,
        database,
        "matched_lines",
        every,
        _ADAPTIVE_CACHE_CONF,
    )


def compact_matching_state(database: Database) -> None:
    """Compact the state tables of ``match_headers_and_lines`` and drop already matched lines.

    Run this periodically, while the stream is stopped.
    """
    headers_table, pending_table = _get_matching_state_tables(database)
    pending_table.compact(
        cluster_by_sale(
            pending_table.read().join(headers_table.read(), SALE_KEY, "left_anti")
        )
    )
    headers_table.compact(cluster_by_sale(headers_table.read()))


def _union_with_new_flag(
    flag_column: str, new_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Union both DataFrames, adding a boolean column that is true for rows from ``new_df``."""
    return new_df.withColumn(flag_column, lit(True)).unionByName(
        existing_df.withColumn(flag_column, lit(False))
    )


def _get_matching_state_tables(database: Database) -> tuple[Table, Table]:
    return (
        database.table("cabeceras_recibidas", _HEADERS_SCHEMA),
        database.table("lineas_en_espera", _LINES_SCHEMA),
    )
