"""Shuffle billions of small records by key, packing many records into each Spark row.

Storing a hash of every word as an ordinary row would take several times the size of the corpus.
Instead, the records that a batch sends to a bucket are serialized as one compressed block. The
bucket count scales with the data, so each bucket fits in task memory. When there are more buckets
than one batch can fill, records are routed through multiple shuffles to keep blocks large.
"""

from collections.abc import Callable
from math import ceil, log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from martkit.llm.arrays import mix64, run_start_mask
from martkit.llm.batches import SLICE_BYTES, Columns, map_groups, map_texts
from martkit.llm.steps import get_shuffle_partitions

BUCKET_RECORDS = 1_000_000
MAX_FAN_OUT = 8192

_BLOCK_SCHEMA = "bucket long, block binary"

ScatterFn = Callable[[list[bytes], pa.RecordBatch], np.ndarray]


def shuffle_records(
    df: DataFrame,
    scatter: ScatterFn,
    gather: Callable[[np.ndarray], Columns],
    *,
    record: np.dtype,
    expected: int,
    schema: str,
    reroute: Callable[[np.ndarray], np.ndarray] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Shuffle records so that all those with the same ``route`` reach the same ``gather`` call.

    ``df`` must have ``doc_id`` and ``text`` columns. ``scatter`` maps each batch to an array of
    dtype ``record``, and ``expected`` is the estimated total record count. To avoid skew,
    ``scatter`` must itself spread hot keys over several routes. Partitions are sorted so that
    routing is deterministic across task retries. If given, ``reroute`` transforms each bucket's
    records, which are then shuffled again before ``gather``.
    """
    min_buckets = max(
        get_shuffle_partitions(df.sparkSession), ceil(expected / BUCKET_RECORDS), 2
    )
    n_hops = ceil(log(min_buckets, MAX_FAN_OUT))
    fan_out = ceil(min_buckets ** (1 / n_hops))
    n_buckets = fan_out**n_hops

    def encode_blocks(records: np.ndarray, bucket: int) -> Columns:
        """Shift the next route digit into the bucket id and compress one block per bucket."""
        records["route"], digits = np.divmod(records["route"] % n_buckets, fan_out)
        order = np.argsort(digits.astype(np.uint16), kind="stable")
        starts = np.flatnonzero(run_start_mask(digits[order]))
        compressor = zstandard.ZstdCompressor(level=1)
        blocks = np.split(_as_byte_matrix(records).take(order, axis=0), starts)[1:]
        return {
            "bucket": (bucket * fan_out + digits[order[starts]].astype(np.int64))
            % n_buckets,
            "block": [compressor.compress(block.T.tobytes()) for block in blocks],
        }

    def decode_blocks(blocks: pa.Table) -> np.ndarray:
        decompressor = zstandard.ZstdDecompressor()
        byte_planes = [
            np.frombuffer(decompressor.decompress(block), np.uint8).reshape(
                record.itemsize, -1
            )
            for block in blocks["block"].to_pylist()
        ]
        return np.concatenate([planes.T.ravel() for planes in byte_planes]).view(record)

    def scatter_batch(texts: list[bytes], batch: pa.RecordBatch) -> Columns:
        return encode_blocks(
            scatter(texts, batch), int(mix64(batch["doc_id"].to_numpy())[0]) % n_buckets
        )

    def forward_blocks(blocks: pa.Table) -> Columns:
        return encode_blocks(decode_blocks(blocks), blocks["bucket"][0].as_py())

    def reroute_blocks(blocks: pa.Table) -> Columns:
        return encode_blocks(
            reroute(decode_blocks(blocks)), blocks["bucket"][0].as_py()
        )

    forward_steps = [forward_blocks] * (n_hops - 1)
    sorted_df = df.sortWithinPartitions("doc_id", *df.columns)
    blocks_df = map_texts(sorted_df, scatter_batch, _BLOCK_SCHEMA, slice_bytes)
    for step in (
        [*forward_steps, reroute_blocks, *forward_steps] if reroute else forward_steps
    ):
        blocks_df = map_groups(blocks_df, ["bucket"], step, _BLOCK_SCHEMA)
    return map_groups(
        blocks_df, ["bucket"], lambda blocks: gather(decode_blocks(blocks)), schema
    )


def _as_byte_matrix(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(len(records), records.itemsize)
