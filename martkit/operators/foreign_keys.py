"""Foreign key checks, run after a load because Parquet tables cannot enforce them on write."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_and,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    shiftright,
    when,
)

from martkit.functions import any_null
from martkit.functions.money import sum_or_zero
from martkit.operators.grouping import union_all


@dataclass(frozen=True)
class ForeignKey:
    """Child table columns that reference a parent table's columns, by default of the same names."""

    child: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...] | None = None

    @property
    def name(self) -> str:
        return f"{self.child}.{self.columns[0]}"


def check_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    """Return one row of referential integrity metrics per foreign key, named in ``relacion``.

    ``filas`` counts child rows, ``nulas`` those with a null in the key and ``huerfanas`` those
    with a non-null key but no parent. ``claves_huerfanas`` counts distinct orphaned keys, and
    ``primera`` is the minimum value of their first column, cast to a string.

    Child and parent rows are counted per key in one aggregation instead of being joined, so a hot
    key is reduced to one row per task, and foreign keys with the same data types share a shuffle.
    """
    keys_by_dtypes = defaultdict(list)
    for fk in foreign_keys:
        child_df = _select_key_values(
            tables[fk.child], fk.columns, fk.name, is_child=True
        )
        parent_df = _select_key_values(
            tables[fk.parent], fk.parent_columns or fk.columns, fk.name, is_child=False
        )
        keys_by_dtypes[tuple(child_df.dtypes)].append(
            (fk.name, child_df.unionByName(parent_df))
        )
    return union_all(_count_orphans(dict(group)) for group in keys_by_dtypes.values())


class IdStats(NamedTuple):
    """Statistics for an integer ID column. ``low`` is 1 and ``high`` is 0 if it has no values."""

    rows: int
    distinct: int
    low: int
    high: int

    @property
    def has_gaps(self) -> bool:
        return self.distinct != self.high - self.low + 1


def compute_id_stats(df: DataFrame, column: str) -> IdStats:
    """Compute exact ID statistics, packing adjacent IDs into 64-bit bitmaps for the shuffle."""
    word_index = shiftright(column, 6)
    bit_index = pmod(column, lit(64)).cast("int")
    bitmaps_df = df.groupBy(word_index).agg(
        count("*").alias("rows"),
        bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index)).alias(
            "bits"
        ),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
    )
    stats_df = bitmaps_df.agg(
        sum_or_zero("rows"),
        sum_or_zero(bit_count("bits")),
        coalesce(F.min("low"), lit(1)),
        coalesce(F.max("high"), lit(0)),
    )
    return IdStats(*stats_df.first())


def _select_key_values(
    df: DataFrame, columns: Iterable[str], fk_name: str, is_child: bool
) -> DataFrame:
    key_cols = [
        col(column).alias(f"part_{index}") for index, column in enumerate(columns)
    ]
    return df.select(
        lit(fk_name).alias("relacion"), lit(is_child).alias("is_child"), *key_cols
    )


def _count_orphans(key_values_by_fk: Mapping[str, DataFrame]) -> DataFrame:
    key_values_df = union_all(key_values_by_fk.values())
    key_cols = [name for name in key_values_df.columns if name.startswith("part_")]
    key_counts_df = key_values_df.groupBy("relacion", *key_cols).agg(
        count_if("is_child").alias("children"), bool_and("is_child").alias("parentless")
    )
    # Ensure every foreign key has an output row, even if both tables are empty.
    fk_names_df = key_values_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(key_values_by_fk))).alias("relacion")
    )
    has_null = any_null(*key_cols)
    is_orphan = col("parentless") & ~has_null
    return (
        key_counts_df.unionByName(fk_names_df, allowMissingColumns=True)
        .groupBy("relacion")
        .agg(
            sum_or_zero("children").alias("filas"),
            sum_or_zero(when(has_null, col("children"))).alias("nulas"),
            sum_or_zero(when(is_orphan, col("children"))).alias("huerfanas"),
            count_if(is_orphan).alias("claves_huerfanas"),
            F.min(when(is_orphan, col(key_cols[0]))).cast("string").alias("primera"),
        )
    )
