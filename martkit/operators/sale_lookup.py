"""Look up a small set of sales in a large history table, at a cost proportional to the set.

The history is clustered by sale key. A lookup filters on outlier keys and key ranges, which enables
data skipping in the scan, and then selects the exact sales with a broadcast semi join to avoid a
shuffle.
"""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    desc,
    lit,
    pmod,
    regexp_replace,
    spark_partition_id,
    xxhash64,
)

from martkit.functions import any_of
from martkit.functions.bits import bitmap_bit_mask, bitmap_word_index
from martkit.operators.grouping import prepare_for_skew_join
from martkit.sources.schemas import SALE_KEY
from martkit.sources.scratch import materialize
from martkit.sources.tables import Table

# Broadcast up to this many keys (a few dozen bytes each); larger key sets use a shuffle join.
BROADCAST_SALES = 500_000

_MAX_KEY_RANGES = 16
_MAX_OUTLIER_KEYS = 500

# The Bloom filter in ``near`` has a false positive rate of about 1/8, higher once its size is capped.
_BLOOM_BITS_PER_SALE = 8
_MAX_BLOOM_BITS = 2**26


def cluster_by_sale(df: DataFrame) -> DataFrame:
    """Range-partition and sort rows so each file and row group covers a narrow sale key range."""
    salt = xxhash64(*df.columns)
    return sort_partitions_by_sale(df.repartitionByRange("tipodoc", "documento", salt))


def sort_partitions_by_sale(df: DataFrame) -> DataFrame:
    """Sort each partition by sale key, like ``cluster_by_sale`` but without a shuffle."""
    return df.sortWithinPartitions("tipodoc", "documento")


def lookup_batch_sales(delivery: DataFrame, table: Table) -> DataFrame:
    """Return the rows of ``table`` whose sale key appears in the ``delivery`` batch."""
    return (
        WantedSales.of(delivery).among(table.read())
        if table.is_loaded()
        else table.read()
    )


def should_use_lookup(delivery: DataFrame, history: DataFrame) -> bool:
    """Return whether the history is large enough, relative to the batch, to justify a lookup."""
    return history.count() > 2 * delivery.count()


@dataclass(frozen=True)
class WantedSales:
    """A set of distinct sale keys, with a pushdown predicate for lookups in other tables."""

    _keys: DataFrame
    _in_ranges: Column
    _size: int

    @classmethod
    def of(cls, df: DataFrame) -> "WantedSales":
        """Build a lookup from the distinct sale keys in ``df``.

        A few late-arriving sales would widen the ranges to span the whole history, so the most
        isolated keys are matched individually. A fixed number of ranges covers the rest.
        """
        keys = materialize(df.select(*SALE_KEY).distinct())
        key_count = keys.count()
        can_broadcast = key_count <= BROADCAST_SALES
        is_outlier = _build_key_predicate(
            _rank_keys_by_isolation(keys).limit(_MAX_OUTLIER_KEYS).collect()
            if can_broadcast
            else []
        )
        range_predicates = (
            []
            if can_broadcast and key_count <= _MAX_OUTLIER_KEYS
            else _build_range_predicates(keys.where(~is_outlier))
        )
        return cls(
            broadcast(keys) if can_broadcast else keys,
            any_of([is_outlier, *range_predicates]),
            key_count,
        )

    def among(self, history: DataFrame) -> DataFrame:
        """Return the rows of ``history`` that match these sale keys."""
        return prepare_for_skew_join(
            history.where(self._in_ranges).join(self._keys, SALE_KEY, "left_semi")
        )

    def near(self, history: DataFrame) -> DataFrame:
        """Return a superset of the rows from ``among``, without shuffling ``history``.

        Use it as a prefilter before an exact join. A key set too large to broadcast is replaced by
        a single-hash Bloom filter of bounded size, so the result may include false positives.
        """
        if self._size <= BROADCAST_SALES:
            return self.among(history)
        num_bits = min(self._size * _BLOOM_BITS_PER_SALE, _MAX_BLOOM_BITS)
        bit_index = pmod(xxhash64(*SALE_KEY), lit(num_bits))
        keys_by_word = self._keys.groupBy(bitmap_word_index(bit_index).alias("_word"))
        bloom_filter = broadcast(
            keys_by_word.agg(bit_or(bitmap_bit_mask(bit_index)).alias("_bits"))
        )
        is_set = (col("_word") == bitmap_word_index(bit_index)) & (
            col("_bits").bitwiseAND(bitmap_bit_mask(bit_index)) != 0
        )
        return history.where(self._in_ranges).join(bloom_filter, is_set, "left_semi")


def _rank_keys_by_isolation(keys: DataFrame) -> DataFrame:
    """Sort sale keys by the span of their neighbouring document numbers, widest first."""
    doc_number = regexp_replace("documento", r"\D", "").try_cast("double")
    neighbour_window = (
        Window.partitionBy("tipodoc").orderBy("documento").rowsBetween(-4, 4)
    )
    width = F.max(doc_number).over(neighbour_window) - F.min(doc_number).over(
        neighbour_window
    )
    return (
        keys.dropna()
        .withColumn("width", width)
        .orderBy(desc("width"), *SALE_KEY)
        .select(*SALE_KEY)
    )


def _build_key_predicate(sales: list[Row]) -> Column:
    numbers_by_type = defaultdict(list)
    for doc_number, doc_type in sales:
        numbers_by_type[doc_type].append(doc_number)
    return any_of(
        (col("tipodoc") == doc_type) & col("documento").isin(doc_numbers)
        for doc_type, doc_numbers in numbers_by_type.items()
    )


def _build_range_predicates(keys: DataFrame) -> list[Column]:
    bounds = (
        keys.repartitionByRange(_MAX_KEY_RANGES, "tipodoc", "documento")
        .groupBy(spark_partition_id(), "tipodoc")
        .agg(F.min("documento"), F.max("documento"))
    )
    return [
        (col("tipodoc") == doc_type)
        & col("documento").between(lower_bound, upper_bound)
        for _, doc_type, lower_bound, upper_bound in bounds.collect()
    ]
