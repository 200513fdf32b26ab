"""Helpers for measuring how many rows a job shuffles and writes."""

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter


def collect_shuffle_metrics(df):
    """Execute a DataFrame and return each shuffle's columns, row count and partition count by node ID."""

    def walk(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk(node.plan())
        elif name == "InMemoryTableScan":
            yield from walk(node.relation().cachedPlan())
        elif name == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            yield node.id(), (
                set(node.schema().fieldNames()),
                row_count,
                node.numPartitions(),
            )
        children = node.children()
        for i in range(children.size()):
            yield from walk(children.apply(i))

    df.collect()
    return dict(walk(df._jdf.queryExecution().executedPlan()))


@contextmanager
def written_shuffles():
    """Yield a dict that accumulates ``collect_shuffle_metrics`` for each Parquet write in the block."""
    shuffles = {}
    original_write = DataFrameWriter.parquet

    def collect_metrics_and_write(writer, *args, **kwargs):
        shuffles.update(collect_shuffle_metrics(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", collect_metrics_and_write)
        yield shuffles


@contextmanager
def written_rows():
    """Yield a list that records the row count of each Parquet folder written in the block."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count_rows(writer, path, *args, **kwargs):
        original_write(writer, path, *args, **kwargs)
        files = Path(path.removeprefix("file:")).rglob("part-*.parquet")
        row_counts.append(sum(pq.read_metadata(file).num_rows for file in files))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_count_rows)
        yield row_counts


def count_shuffled_rows(shuffles, *columns):
    """Return the total row count of the shuffles whose schema includes all the given columns."""
    return sum(
        row_count
        for shuffle_columns, row_count, _ in shuffles.values()
        if shuffle_columns >= set(columns)
    )
