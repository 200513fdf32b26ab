"""Helpers for running vectorized code on executors over size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martkit.sources.folders import TemporaryFolder
from martkit.sources.scratch import get_shared_folder

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

SLICE_BYTES = 4 << 20

_PACKAGE = Path(__file__).parent.parent

_shipped_app_ids: set[str] = set()


class _CodeStagingDir(TemporaryFolder):
    def write(self, name: str, content: bytes) -> str:
        stream = self._files.create(self._path.suffix(f"/{name}"))
        try:
            stream.write(content)
        finally:
            stream.close()
        return f"{self.uri}/{name}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it without having it installed."""
    sc = spark.sparkContext
    # If the package was imported from an archive, it was already submitted with the application.
    if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    staging_dir = _CodeStagingDir(spark, get_shared_folder(spark))
    sc.addPyFile(staging_dir.write(f"{staging_dir.name}.zip", buffer.getvalue()))
    _shipped_app_ids.add(sc.applicationId)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[list[bytes], pa.RecordBatch]]:
    """Yield ``(texts, batch)`` slices containing roughly ``slice_bytes`` of text each.

    ``texts`` is the ``text`` column as UTF-8 bytes, with nulls replaced by empty bytes.
    """
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary()).fill_null(b"")
        slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // slice_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield texts[start:end].to_pylist(), batch[start:end]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns matching ``schema``."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[list[bytes], pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` produced by ``iter_text_slices``."""
    return map_partitions(
        df,
        lambda batches: (
            func(*part) for part in iter_text_slices(batches, slice_bytes)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group ``df`` by ``keys`` and apply ``func`` to each group. Callers must bound group size."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(func(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)
