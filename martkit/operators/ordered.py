"""Row numbers, ranks and running aggregates that never sort a whole table or group in one task.

Rows are range-partitioned into partitions of similar size, so a large group spans several. Each
partition is processed independently and then adjusted using summaries of the preceding ones.
The summaries hold at most two rows per partition, regardless of the input size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from martkit.functions import ColumnOrName
from martkit.sources.scratch import materialize

_PARTITION_ID = "_slice"
_OFFSET = "_offset"

# The low bits of monotonically_increasing_id hold the zero-based row index within a partition.
_OFFSET_MASK = 2**33 - 1


class NumberedRows(NamedTuple):
    """A numbered DataFrame and its row count."""

    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame, output_col: str, order_by: Sequence[ColumnOrName], start: int = 1
) -> NumberedRows:
    """Prepend a bigint column of consecutive row numbers from ``start``, ordered by ``order_by``.

    If ``order_by`` has no ties, the result is independent of the input's partitioning and order.
    """
    sorted_df = _sort_into_partitions(df, order_by)
    partition_sizes = dict(sorted_df.groupBy(_PARTITION_ID).count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    partition_starts_sql = ", ".join(
        f"{partition_start}L"
        for partition_start in accumulate(preceding_sizes, initial=start)
    )
    row_number = expr(f"array({partition_starts_sql})")[col(_PARTITION_ID)] + col(
        _OFFSET
    )
    return NumberedRows(
        sorted_df.select(row_number.alias(output_col), *df.columns),
        sum(partition_sizes.values()),
    )


def top_n_rows(
    df: DataFrame, output_col: str, order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows, numbered from 1. Unlike ``limit``, they stay distributed."""
    return number_rows(df, output_col, order_by).rows.where(col(output_col) <= n)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following each row in a group."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[ColumnOrName, ColumnOrName], Column]
    after: bool = False

    def over(
        self, value: ColumnOrName, partition_by: Sequence[str], order_col: str
    ) -> Column:
        """Aggregate ``value`` over the preceding rows, or the following ones if ``after``."""
        sort_order = desc(order_col) if self.after else asc(order_col)
        window = Window.partitionBy(*partition_by).orderBy(sort_order)
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def count_before() -> RunningAggregate:
    """Count the preceding rows in the group."""
    return sum_before(lit(1))


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Sum ``value`` over the group's preceding rows, giving 0 for the first row."""
    return RunningAggregate(
        value,
        F.sum,
        lambda local_sum, carried_sum: zeroifnull(local_sum) + zeroifnull(carried_sum),
    )


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Take the maximum non-null value over the group's preceding rows."""
    return RunningAggregate(value, F.max, greatest)


def min_before(value: ColumnOrName) -> RunningAggregate:
    """Take the minimum non-null value over the group's preceding rows."""
    return RunningAggregate(value, F.min, least)


def min_after(value: ColumnOrName) -> RunningAggregate:
    """Take the minimum non-null value over the group's following rows."""
    return RunningAggregate(value, F.min, least, after=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Sorted groups of rows, an alternative to a window whose partitions may be very large."""

    _sliced: DataFrame
    _keys: list[str]
    _keys_at_cuts: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> "OrderedGroups":
        """Group by non-null ``keys``. Rows tied on ``order_by`` cannot be split across tasks."""
        sorted_df = _sort_into_partitions(df, [*keys, *order_by])
        return cls(
            sorted_df, list(keys), sorted_df.where(col(_OFFSET) == 0).select(*keys)
        )

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop(_PARTITION_ID, _OFFSET)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows without re-sorting."""
        return replace(self, _sliced=self._sliced.where(condition))

    def with_running(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add a column for each running aggregate."""
        partition_keys = [*self._keys, _PARTITION_ID]
        # Only the first group in a partition can have started in an earlier partition.
        partial_aggs_df = (
            self._sliced.join(broadcast(self._keys_at_cuts), self._keys, "left_semi")
            .groupBy(*partition_keys)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        carry_cols = [
            agg.over(name, self._keys, _PARTITION_ID).alias(name)
            for name, agg in aggregates.items()
        ]
        carry_df = partial_aggs_df.select(
            *partition_keys, struct(*carry_cols).alias("_carried")
        )
        result_df = (
            self._sliced.withColumns(
                {
                    name: agg.over(agg.value, partition_keys, _OFFSET)
                    for name, agg in aggregates.items()
                }
            )
            .join(broadcast(carry_df), partition_keys, "left")
            .withColumns(
                {
                    name: agg.combine(name, f"_carried.{name}")
                    for name, agg in aggregates.items()
                }
            )
            .drop("_carried")
        )
        return replace(self, _sliced=result_df)


def rank_descending(
    df: DataFrame, output_col: str, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Add each row's SQL ``RANK`` in its group by descending ``value_col``, which must be non-null.

    ``id_col`` uniquely identifies rows in a group, so even a large tie is split across tasks.
    """
    rank_if_new_value = when(
        ~col(value_col).eqNullSafe(col("_previous")), col("_ahead") + 1
    )
    return (
        OrderedGroups.of(df, keys, [desc(value_col), id_col])
        .with_running(_ahead=count_before(), _previous=min_before(value_col))
        .with_running(_tied_place=max_before(rank_if_new_value))
        .rows.select(
            *df.columns, coalesce(rank_if_new_value, "_tied_place").alias(output_col)
        )
    )


def _sort_into_partitions(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort the rows, recording each row's partition ID and offset.

    Range boundaries are sampled, so the result is materialized: recomputing it could produce
    different boundaries.
    """
    return materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_PARTITION_ID, spark_partition_id())
        .withColumn(_OFFSET, monotonically_increasing_id().bitwiseAND(_OFFSET_MASK))
    )
