"""Partition sizing and broadcast hints based on measured data size.

Spark sizes tasks by compressed bytes and starts from a fixed number of shuffle partitions. Narrow
rows take about 20 times their on-disk size in a sort or a hash table, so with the default settings
each task grows with the table until it spills.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from martkit.session import session_settings

ROWS_PER_TASK = 500_000

# Maximum row count for broadcasting a lookup table of a few short columns, if memory allows.
BROADCAST_ROWS = 4_000_000

# A narrow row takes about 70 bytes in a hash table, so this caps the table at 1/7 of the heap.
_HEAP_BYTES_PER_ROW = 512

_BYTES_PER_TASK = 8 << 20
_PARTITION_SIZE_CONF_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_PARTITIONS = "spark.sql.shuffle.partitions"
_FILE_ROWS = "spark.sql.files.maxRecordsPerFile"


@contextmanager
def bounded_tasks(*inputs: DataFrame) -> Iterator[int]:
    """Cap partition size within a block, scaling the partition count with the largest input.

    Yields the recommended number of tasks. Session settings that already produce smaller tasks
    are preserved. Only actions run inside the block are affected, so materialize results before
    exiting it.
    """
    spark = inputs[0].sparkSession
    num_tasks = ceil(max(df.count() for df in inputs) / ROWS_PER_TASK)
    limits = {
        key: min(_bytes(spark.conf.get(key)), _BYTES_PER_TASK)
        for key in _PARTITION_SIZE_CONF_KEYS
    }
    limits[_PARTITIONS] = max(int(spark.conf.get(_PARTITIONS)), num_tasks)
    if not 0 < int(spark.conf.get(_FILE_ROWS)) < 2 * ROWS_PER_TASK:
        limits[_FILE_ROWS] = 2 * ROWS_PER_TASK
    with session_settings(spark, {key: str(limit) for key, limit in limits.items()}):
        yield max(num_tasks, spark.sparkContext.defaultParallelism)


def broadcast_if_small(df: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if ``df`` fits in a small fraction of the driver and executor heaps.

    ``size`` is an upper bound on the row count, and rows are assumed to be narrow. Broadcasting
    avoids shuffling the much larger side of a join. If ``df`` is too large or the session has
    broadcast joins disabled, it is returned unchanged for a regular shuffle join.
    """
    conf = df.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return df
    driver_memory = conf.get("spark.driver.memory", None) or "1g"
    executor_memory = conf.get("spark.executor.memory", None) or driver_memory
    heap_bytes = min(_bytes(driver_memory, "m"), _bytes(executor_memory, "m"))
    return (
        broadcast(df)
        if size <= min(BROADCAST_ROWS, heap_bytes // _HEAP_BYTES_PER_ROW)
        else df
    )


def _bytes(size: str, default_unit: str = "b") -> int:
    number, unit = re.match(r"(\d+)([bkmgtp]?)", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or default_unit)
