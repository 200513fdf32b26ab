"""Sample parent rows for the rows of a child table, without collecting either to the driver."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit

from martkit.functions.draws import SeededRandom
from martkit.operators.ordered import number_rows

_POSITION = "_position"

# Smaller tasks are not worth the scheduling overhead, and larger ones write oversized files.
_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 5_000_000


def numbered_range(spark: SparkSession, id_col: str, n: int) -> DataFrame:
    """Return a DataFrame with a single bigint column ``id_col`` holding 1 to ``n``."""
    if n < 0:
        raise ValueError(f"cannot make {n} rows")
    parallelism = min(spark.sparkContext.defaultParallelism, n // _MIN_ROWS_PER_TASK)
    num_partitions = max(1, parallelism, n // _MAX_ROWS_PER_TASK)
    return spark.range(1, n + 1, numPartitions=num_partitions).toDF(id_col)


@dataclass(frozen=True)
class Pool:
    """Parent rows indexed by position from 1 to ``size``, so uniform sampling is an equi-join."""

    size: int
    _rows: DataFrame
    _key: str
    _first_id: int | None = None

    @classmethod
    def numbered(cls, parents: DataFrame, key: str) -> "Pool":
        """Build a pool by numbering the parents in order of their unique ``key``."""
        indexed_df, size = number_rows(parents, _POSITION, [key])
        return cls(size, indexed_df, key)

    @classmethod
    def of(cls, parents: DataFrame, key: str) -> "Pool":
        """Derive positions from the unique ids if contiguous; otherwise use ``numbered``."""
        size, min_id, max_id = parents.agg(count("*"), F.min(key), F.max(key)).first()
        if size == 0 or max_id - min_id + 1 != size:
            return cls.numbered(parents, key)
        return cls(
            size, parents.withColumn(_POSITION, col(key) - min_id + 1), key, min_id
        )

    @classmethod
    def counted(cls, parents: DataFrame, key: str) -> "Pool":
        """Build a pool from ids known to be contiguous from 1; stored parents need no scan."""
        if size := parents.count():
            return cls(size, parents.withColumn(_POSITION, col(key)), key, 1)
        return cls.numbered(parents, key)

    def position(self, rng: SeededRandom) -> Column:
        """Return a uniformly sampled position."""
        return rng.integer(self._key, 1, max(self.size, 1))

    def attach(self, df: DataFrame, position: Column) -> DataFrame:
        """Join each row to the parent at ``position``. An empty pool returns no rows."""
        if self._first_id is not None and self._rows.columns == [self._key, _POSITION]:
            return df.withColumn(self._key, position - 1 + self._first_id)
        joined_df = (
            df.withColumn(_POSITION, position)
            .join(self._rows, _POSITION)
            .drop(_POSITION)
        )
        return joined_df if self.size else joined_df.limit(0)

    def draw_for(self, df: DataFrame, rng: SeededRandom) -> DataFrame:
        """Join each row to a parent sampled uniformly with replacement."""
        return self.attach(df, self.position(rng))

    def draw_distinct(self, id_col: str, n: int, rng: SeededRandom) -> DataFrame:
        """Sample exactly ``n`` parents without replacement, numbered in ``id_col``.

        ``id_col`` must be the key of ``rng``. Every parent is equally likely at each row number,
        and increasing ``n`` extends the sample without changing the earlier rows.
        """
        position = rng.distinct_integer(self._key, self.size)
        return self.attach(
            _build_sample_range(self._rows.sparkSession, id_col, n, self.size), position
        )


def sample_distinct_pairs(
    left: Pool, right: Pool, id_col: str, n: int, rng: SeededRandom
) -> DataFrame:
    """Sample ``n`` pairs from the Cartesian product of two pools, like ``Pool.draw_distinct``."""
    n_pairs = left.size * right.size
    right_size = lit(max(right.size, 1))
    ids_df = _build_sample_range(left._rows.sparkSession, id_col, n, n_pairs)
    pairs_df = ids_df.withColumn("_pair", rng.distinct_integer("pair", n_pairs) - 1)
    with_left_df = left.attach(pairs_df, call_function("div", "_pair", right_size) + 1)
    return right.attach(with_left_df, col("_pair") % right_size + 1).drop("_pair")


def sample_and_deduplicate_pairs(
    attempts: DataFrame, rng: SeededRandom, left: Pool, right: Pool, id_col: str
) -> DataFrame:
    """Sample a parent from each pool per attempt, and number the distinct pairs in ``id_col``.

    Duplicate pairs are dropped, not resampled.
    """
    pairs_df = attempts.select(
        left.position(rng).alias("_first"), right.position(rng).alias("_second")
    ).distinct()
    numbered_df = number_rows(pairs_df, id_col, pairs_df.columns).rows
    with_parents_df = right.attach(
        left.attach(numbered_df, col("_first")), col("_second")
    )
    return with_parents_df.drop(*pairs_df.columns)


def _build_sample_range(
    spark: SparkSession, id_col: str, n: int, population_size: int
) -> DataFrame:
    if n > population_size:
        raise ValueError(f"cannot draw {n} different ones from {population_size}")
    return numbered_range(spark, id_col, n)
