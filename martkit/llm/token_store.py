"""Write and read a tokenized corpus as plane-compressed shards.

A store is a folder of shards in the ``plane_files`` format, one per ``doc_id`` range, plus a
Parquet ``manifest`` table that lists them. Each shard is written to a temporary file and renamed
when complete, and the manifest is written last, so task retries and failed runs never expose
partial data. Executors access the folder through ``pyarrow.fs``, so it can be on a shared mount,
HDFS or an object store.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martkit.llm.arrays import run_start_mask
from martkit.llm.batches import Columns, map_partitions, iter_text_slices
from martkit.llm.corpus import select_ids_and_texts
from martkit.llm.plane_files import ShardLayout, ShardReader, ShardWriter
from martkit.llm.steps import get_shuffle_partitions, step_settings
from martkit.llm.tokens import encoder_for, resolve_tokenizer_path
from martkit.sources.folders import Folder

_MANIFEST = "manifest"
_IDS_PER_BATCH = 1 << 20


def write_token_store(
    documents: DataFrame,
    folder: str,
    *,
    tokenizer: str | None = None,
    end_id: int = 2,
    layout: ShardLayout = ShardLayout(),
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    ``folder`` must be new or empty. ``tokenizer`` is the path to a vocabulary file.

    A null or empty text is stored as just ``end_id``; a long text spans as many blocks as needed.
    Rows with a null ``doc_id`` are dropped, and duplicate ids are deduplicated by keeping the
    maximum text. Other columns are ignored, and an empty corpus produces a store with no shards.
    """
    spark = documents.sparkSession
    target = Folder(spark, str(folder))
    if target.last("*"):
        raise FileExistsError(f"{target.uri} is not empty")
    target.create()
    write_partition = partial(
        _write_shard,
        folder=target.uri,
        tokenizer=resolve_tokenizer_path(tokenizer),
        end_id=end_id,
        layout=layout,
    )
    shards = map_partitions(
        select_ids_and_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id"),
        write_partition,
        "file string, first_doc_id long, last_doc_id long, n_documents long, n_ids long",
    )
    # An unpartitioned window is safe here because there is only one row per partition.
    start_offset = F.sum("n_ids").over(Window.orderBy("first_doc_id")) - col("n_ids")
    with step_settings(spark):
        shards.withColumn("start", start_offset).write.parquet((target / _MANIFEST).uri)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shard's ``file``, ``doc_id`` range, counts and ``start`` offset in the corpus."""
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` contains little-endian
    unsigned 32-bit integers.
    """
    return map_partitions(
        read_manifest(spark, folder).repartition(get_shuffle_partitions(spark)),
        partial(_read_shards, folder=Folder(spark, str(folder)).uri),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: str,
    end_id: int,
    layout: ShardLayout,
) -> Iterator[Columns]:
    slices = iter_text_slices(batches)
    if (first_slice := next(slices, None)) is None:
        return
    fs, path = _open(folder)
    file_name = f"shard-{TaskContext.get().partitionId():08d}.bin"
    temp_path = f"{path}/_pending-{uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        writer = ShardWriter(stream, layout)
        for texts, batch in chain([first_slice], slices):
            writer.add(
                batch["doc_id"].to_pylist(),
                *encoder_for(tokenizer).encode(texts, end_id),
            )
        writer.finish()
    fs.move(temp_path, f"{path}/{file_name}")
    yield {
        "file": [file_name],
        "first_doc_id": writer.doc_ids[:1],
        "last_doc_id": writer.doc_ids[-1:],
        "n_documents": [len(writer.lengths)],
        "n_ids": [sum(writer.lengths)],
    }


def _read_shards(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    fs, path = _open(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path}/{entry['file']}") as stream:
            reader = ShardReader(stream)
            batch_starts = np.flatnonzero(
                run_start_mask(reader.starts // _IDS_PER_BATCH)
            )
            for doc_indices in np.split(
                np.arange(len(reader.starts)), batch_starts[1:]
            ):
                starts, lengths = (
                    reader.starts[doc_indices],
                    reader.lengths[doc_indices],
                )
                ids = reader.read(starts[0], starts[-1] + lengths[-1])
                yield {
                    "doc_id": reader.doc_ids[doc_indices],
                    "start": entry["start"] + starts,
                    "n_tokens": lengths,
                    "ids": [
                        token_ids.tobytes()
                        for token_ids in np.split(ids, starts[1:] - starts[0])
                    ],
                }


def _open(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder, safe=":/@"))
