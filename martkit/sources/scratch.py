"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martkit.sources.folders import TemporaryFolder

_scratch_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this library's place in the folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/martkit"


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}_{uuid4().hex}"


def materialize(rows: DataFrame, *more: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and return a DataFrame that reads it back.

    This truncates the lineage and fixes non-deterministic values that could change if a lost task
    were recomputed. Unlike a checkpoint, the files support column pruning and give the planner
    accurate size statistics. They are kept until the enclosing ``scratch_scope`` exits, or until
    Spark exits if there is none. DataFrames in ``more`` must have the same columns and are
    appended sequentially.
    """
    return _write_scratch([rows, *more])[0]


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like ``materialize``, but bucketed so that joining or grouping by ``key`` needs no shuffle."""
    spark = rows.sparkSession
    table_name = f"scratch_{uuid4().hex}"
    writer = rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(
        table_name, "parquet", path=(_create_scratch_folder(spark) / "buckets").uri
    )
    try:
        return spark.table(table_name)
    finally:
        # Safe to drop: the plan already has the bucket spec, and an external table keeps its files.
        spark.sql(f"DROP TABLE {table_name}")


class IterationCheckpoint:
    """Checkpoint for an iterative job. Storing an iteration deletes the previous one's files."""

    def __init__(self):
        self._folder: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration, which may be derived from the previous one."""
        materialized_df, folder = _write_scratch([rows])
        self.free()
        self._folder = folder
        return materialized_df

    def free(self) -> None:
        """Delete the stored iteration. Call this only when it is no longer needed."""
        if self._folder is not None:
            self._folder.remove()


def _write_scratch(dfs: Sequence[DataFrame]) -> tuple[DataFrame, TemporaryFolder]:
    spark = dfs[0].sparkSession
    folder = _create_scratch_folder(spark)
    for df in dfs:
        df.write.parquet(folder.uri, mode="append")
    return spark.read.schema(dfs[0].schema).parquet(folder.uri), folder


def _create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    if (scope := _scratch_scope.get()) is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all data materialized inside the block on exit.

    Wrap work that writes its results to persistent tables, so that a long-running application
    does not accumulate intermediate files.
    """
    created_folders: list[TemporaryFolder] = []
    token = _scratch_scope.set(created_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in created_folders:
            folder.remove()
