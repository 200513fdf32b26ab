"""``EXCEPT ALL`` and ``INTERSECT ALL`` for two large, nearly identical tables.

Spark's built-in operators shuffle both tables in full. Here, rows are first aggregated map-side
into a checksum per *bucket*, and only rows in buckets with mismatched checksums are shuffled and
compared. This works best when a bucket's rows are co-located, such as the line items of a sale.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    bit_or,
    broadcast,
    col,
    count_if,
    explode,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    xxhash64,
)

from martkit.functions import ColumnOrName, any_of
from martkit.functions.bits import bitmap_bit_mask
from martkit.sources.schemas import validate_schema
from martkit.sources.scratch import materialize

# Maximum size, in 64-bit words, of the broadcast Bloom filter of mismatched buckets. Beyond about
# ten million buckets it saturates, and false positives cause more equal buckets to be compared.
FILTER_WORDS = 1 << 21

# Row hashes are summed in three 21-bit chunks so that checksums do not overflow on large inputs.
_CHUNK_BITS = 21

# Rows are replicated in chunks of at most this many copies to bound the array size.
_REPEAT_CHUNK_SIZE = 10_000


@dataclass(frozen=True)
class BagComparison:
    """Null-safe comparison of two bags (multisets) on the left side's columns. Duplicates count.

    A mismatched bucket is missed only if its 63-bit checksums collide.
    """

    _left: DataFrame
    _right: DataFrame
    _bucket: Column
    _filter: DataFrame

    @classmethod
    def of(
        cls,
        left: DataFrame,
        right: DataFrame,
        by: Sequence[ColumnOrName],
        *,
        serial: str | None = None,
    ) -> "BagComparison":
        """Bucket both sides on ``by`` and compare the checksums of each bucket.

        ``serial`` optionally names an extra, non-null integer column of ``right`` that numbers the
        rows in a bucket. Buckets that may contain duplicate serial numbers are then flagged too,
        so the caller can resolve multiple versions of a row using only ``suspect_rows``.
        """
        bucket = xxhash64(*by)
        return cls(
            left,
            right,
            bucket,
            _build_diff_bloom_filter(left, right, bucket, serial=serial),
        )

    def suspect_rows(self) -> tuple[DataFrame, DataFrame]:
        """Return both sides with nearly all equal buckets pruned. Buckets are never split."""
        return self._rows(self._left, suspect=True), self._rows(
            self._right, suspect=True
        )

    def differences(self) -> DataFrame:
        """Return the ``diff_row_counts`` of the two bags."""
        return diff_row_counts(*self.suspect_rows())

    def except_all(self) -> DataFrame:
        """Return the left rows minus the right rows, preserving duplicates."""
        left, right = self.suspect_rows()
        return left.exceptAll(right.select(*left.columns))

    def intersect_all(self) -> DataFrame:
        """Return the rows common to both sides, preserving duplicates."""
        left, right = self.suspect_rows()
        common_df = left.intersectAll(right.select(*left.columns))
        return self._rows(self._left, suspect=False).unionByName(common_df)

    def _rows(self, df: DataFrame, suspect: bool) -> DataFrame:
        word_index, mask = _bloom_word_and_mask(self._bucket)
        in_filter = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        joined_df = df.join(broadcast(self._filter), word_index == col("_word"), "left")
        return joined_df.where(in_filter if suspect else ~in_filter).drop(
            "_word", "_bits"
        )


def diff_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows, on ``left``'s columns, whose ``in_left`` and ``in_right`` counts differ."""
    is_left = col("_is_left")
    return (
        left.withColumn("_is_left", lit(True))
        .unionByName(right.select(*left.columns, lit(False).alias("_is_left")))
        .groupBy(*left.columns)
        .agg(count_if(is_left).alias("in_left"), count_if(~is_left).alias("in_right"))
        .where(col("in_left") != col("in_right"))
    )


def compute_ledger_corrections(
    target_df: DataFrame, ledger_df: DataFrame, by: Sequence[ColumnOrName], times: str
) -> DataFrame:
    """Return the entries that reconcile a ledger with ``target_df``, one per mismatched row.

    An entry is a row with a signed count in the ``times`` column. Checksums are additive, so
    offsetting entries cancel out and an already reconciled bucket is not compared again.
    """
    bucket, count = xxhash64(*by), col(times)
    bloom_filter = _build_diff_bloom_filter(target_df, ledger_df, bucket, times=count)
    expected_df, recorded_df = BagComparison(
        target_df, ledger_df, bucket, bloom_filter
    ).suspect_rows()
    return (
        expected_df.withColumn(times, lit(1))
        .unionByName(recorded_df.select(*target_df.columns, (-count).alias(times)))
        .groupBy(*target_df.columns)
        .agg(F.sum(count).alias(times))
        .where(count != 0)
    )


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Repeat each row by its count in ``times`` and drop that column. Skip counts below 1."""
    chunks = explode(sequence(col(times), lit(1), lit(-_REPEAT_CHUNK_SIZE)))
    copies = explode(
        array_repeat(lit(True), least(times, lit(_REPEAT_CHUNK_SIZE)).cast("int"))
    )
    positive_df = df.where(col(times) > 0)
    return positive_df.withColumn(times, chunks).withColumn(times, copies).drop(times)


def _build_diff_bloom_filter(
    left: DataFrame,
    right: DataFrame,
    bucket: Column,
    *,
    serial: str | None = None,
    times: Column | int = 1,
) -> DataFrame:
    """Build a Bloom filter of mismatched buckets, weighting each ``right`` row by ``times``."""
    validate_schema(right.select(*left.columns).schema, left.schema, "the right side")
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*left.columns, *map(isnull, left.columns))
    hash_chunks = [
        shiftright(row_hash, i * _CHUNK_BITS) % 2**_CHUNK_BITS for i in range(3)
    ]
    sum_cols = [f"_sum_{i}" for i in range(4)]

    def select_checksum_terms(
        df: DataFrame, weight: Column | int, serial_number: Column
    ) -> DataFrame:
        weighted_terms = [
            (weight * term).alias(name)
            for term, name in zip([lit(1), *hash_chunks], sum_cols)
        ]
        return df.select(
            bucket.alias("_bucket"),
            bitmap_bit_mask(serial_number).alias("_number"),
            *weighted_terms,
        )

    null_serial = lit(None).cast("int")
    suspect_buckets_df = (
        select_checksum_terms(left, 1, null_serial)
        .unionByName(
            select_checksum_terms(right, -times, col(serial) if serial else null_serial)
        )
        .groupBy("_bucket")
        .agg(
            any_of(F.sum(name) != 0 for name in sum_cols).alias("differs"),
            (bit_count(bit_or("_number")) < F.count("_number")).alias("repeats"),
        )
        .where(col("differs") | col("repeats"))
    )
    word_index, mask = _bloom_word_and_mask(col("_bucket"))
    return materialize(
        suspect_buckets_df.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
    )


def _bloom_word_and_mask(bucket: Column) -> tuple[Column, Column]:
    first_bit, second_bit, third_bit = (
        bitmap_bit_mask(shiftright(bucket, shift)) for shift in (40, 46, 52)
    )
    return bucket.bitwiseAND(FILTER_WORDS - 1), first_bit.bitwiseOR(
        second_bit
    ).bitwiseOR(third_bit)
