"""Checkpoint the steps of a long job so that a lost executor only reruns the current step's tasks."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from contextvars import copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from martkit.session import session_settings
from martkit.sources.scratch import materialize, scratch_scope

# These settings affect disk and memory usage, but not results.
_STEP_SETTINGS = {
    # Once a step is materialized, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def step_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which jobs use small Arrow batches and clean up their shuffle files."""
    return session_settings(spark, _STEP_SETTINGS)


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the shared folder and return a DataFrame that scans the files."""
    with step_settings(rows.sparkSession):
        return materialize(rows)


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``operator`` to materialize its result and then clean up its intermediate data."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(store, operator(*args, **kwargs))

    return wrapper


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
