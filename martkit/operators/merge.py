"""Surrogate key generation and MERGE-style upserts for Parquet tables.

Each function commits at most one write, so a failure leaves the table unchanged.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from martkit.functions import ColumnOrName
from martkit.operators.grouping import union_all
from martkit.operators.ordered import number_rows
from martkit.sources.schemas import conform_to_schema
from martkit.sources.scratch import materialize, scratch_scope
from martkit.sources.tables import Table


class MergeCounts(NamedTuple):
    """The number of rows inserted and updated by a merge."""

    inserted: int
    updated: int


def next_surrogate_key(table: Table, key: str) -> int:
    """Return the maximum existing key plus 1, or 1 for an empty table."""
    max_key = table.read().agg(F.max(key)).first()[0] if table.is_loaded() else None
    return 1 if max_key is None else max_key + 1


def append_with_surrogate_keys(
    table: Table, rows: DataFrame, key: str, order_by: Sequence[ColumnOrName]
) -> int:
    """Append rows by column name, assigning consecutive surrogate keys after the table's maximum.

    ``rows`` must contain every column except ``key``. Return the number of rows appended.
    """
    # Fail fast on a schema mismatch, before numbering the rows.
    conform_to_schema(rows.select("*", lit(0).alias(key)), table.schema, table.name)
    with scratch_scope():
        numbered_df, row_count = number_rows(rows, key, order_by, start=0)
        if row_count:
            table.append(
                numbered_df.withColumn(key, col(key) + next_surrogate_key(table, key))
            )
    return row_count


def insert_new(
    table: Table, rows: DataFrame, key: str, natural_key: str
) -> MergeCounts:
    """Append the rows whose natural key is not yet in the table.

    ``rows`` must be unique by natural key. Existing rows never change, so the call is idempotent.
    """
    new_df = rows.join(table.read().select(natural_key), natural_key, "left_anti")
    return MergeCounts(
        inserted=append_with_surrogate_keys(table, new_df, key, [natural_key]),
        updated=0,
    )


def upsert(table: Table, rows: DataFrame, key: str, natural_key: str) -> MergeCounts:
    """Insert rows with new natural keys and update changed rows, preserving their surrogate keys.

    ``rows`` must be unique by natural key. The table is rewritten only if an existing row changes.
    """
    target_df = table.read()
    payload = struct(*rows.columns)
    existing_df = target_df.select(natural_key, key, payload.alias("_before"))
    with scratch_scope():
        changes_df = materialize(
            rows.join(existing_df, natural_key, "left")
            .where(~payload.eqNullSafe(col("_before")))
            .drop("_before")
        )
        updates_df = changes_df.where(col(key).isNotNull())
        inserts_df = changes_df.where(col(key).isNull()).drop(key)
        numbered_inserts = number_rows(
            inserts_df, key, [natural_key], start=next_surrogate_key(table, key)
        )
        counts = MergeCounts(numbered_inserts.size, updates_df.count())
        if counts.updated:
            unchanged_df = target_df.join(updates_df.select(key), key, "left_anti")
            table.replace(union_all([unchanged_df, updates_df, numbered_inserts.rows]))
        elif counts.inserted:
            table.append(numbered_inserts.rows)
    return counts


def add_to_totals(
    table: Table, increments_df: DataFrame, keys: Sequence[str], tag: str
) -> None:
    """Add increments to a table of totals per key. Reusing the previous call's tag is a no-op."""
    sums = [F.sum(name).alias(name) for name in table.schema.names if name not in keys]
    table.replace(
        table.read().unionByName(increments_df).groupBy(*keys).agg(*sums), tag=tag
    )
