"""Helpers for unions, deduplication and skewed joins."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, min_by, raise_error, struct, when

from martkit.functions import ColumnOrName, as_column
from martkit.functions.dates import start_of_day

_MAX_PARTITIONS = 2**31 - 1


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, preserving duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key in ascending ``order_by`` order.

    Partial aggregation reduces each key to one row per task before the shuffle, regardless of
    how many rows the key has.
    """
    value_cols = [name for name in df.columns if name != key]
    first_row = min_by(struct(*value_cols), struct(*order_by))
    return df.groupBy(key).agg(first_row.alias("first")).select(key, "first.*")


def deduplicate_strict(df: DataFrame, key: str) -> DataFrame:
    """Drop exact duplicates, and fail the job if a key has conflicting rows."""
    payload = struct(*(name for name in df.columns if name != key))
    conflict_error = raise_error(format_string(f"{key} %s has conflicting rows", key))
    return (
        df.groupBy(key)
        .agg(F.min(payload).alias("least"), F.max(payload).alias("greatest"))
        .where(when(col("least") == col("greatest"), True).otherwise(conflict_error))
        .select(key, "least.*")
    )


def descending_time_key(timestamp: ColumnOrName) -> Column:
    """Return a sort key that orders the latest ``timestamp`` first, for ``first_per_key``."""
    return start_of_day(date(1970, 1, 1)) - as_column(timestamp)


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Prepare a DataFrame just grouped or joined on a key for a skewed join on the same key.

    Spark would reuse the existing partitioning for the join, which prevents adaptive query
    execution from splitting skewed partitions. Coalescing to a higher partition count moves no
    data but hides the partitioning from the planner, so both sides get a splittable shuffle.
    """
    return df.coalesce(_MAX_PARTITIONS)
