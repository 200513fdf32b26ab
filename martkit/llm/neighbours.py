"""Sort-based detection of hashed keys that occur in more than one document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martkit.llm.arrays import mix64, run_start_mask, find_duplicate_indices
from martkit.llm.batches import SLICE_BYTES, Columns
from martkit.llm.buckets import ScatterFn, shuffle_records

_OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("doc_id", "<i8"),
        ("source_id", "<i8"),
        ("route", "<u4"),
        ("position", "<i4"),
        ("source_position", "<i4"),
        ("has_source", "?"),
        ("shared", "?"),
    ]
)


def build_occurrences(
    keys: np.ndarray, routes: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Build the input records for ``find_shared_occurrences``.

    ``routes`` are the partitioning hashes. They must be well distributed, and equal for equal keys.
    """
    records = np.zeros(len(keys), _OCCURRENCE_DTYPE)
    records["key"], records["route"] = keys, routes
    records["doc_id"], records["position"] = doc_ids, positions
    return records


def find_shared_occurrences(
    df: DataFrame,
    scatter_fn: ScatterFn,
    expected_records: int,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the occurrences from ``scatter_fn`` whose key appears in more than one document.

    Each row has ``key``, ``doc_id`` and ``position``. ``source_id`` and ``source_position``
    identify a neighbour in sort order with the same key and a smaller ``doc_id``; both are null
    for the first document with that key.

    To limit skew, each batch is sorted locally before the shuffle. Occurrences that find a
    neighbour there need no further matching and are salted across buckets, so even a key in a
    third of all documents sends only one document per batch to its own bucket.
    """

    def sort_batch(texts: list[bytes], batch: pa.RecordBatch) -> np.ndarray:
        records = scatter_fn(texts, batch)
        _link_neighbours(records)
        linked = np.flatnonzero(records["has_source"])
        records["route"][linked] ^= mix64(records["doc_id"][linked]).astype(np.uint32)
        return records

    def sort_bucket(records: np.ndarray) -> Columns:
        _link_neighbours(records)
        records = records[records["shared"]]
        in_first_doc = ~records["has_source"]
        return {
            "key": records["key"].astype(np.int64),
            "doc_id": records["doc_id"].copy(),
            "position": records["position"].copy(),
            "source_id": pa.array(records["source_id"].copy(), mask=in_first_doc),
            "source_position": pa.array(
                records["source_position"].copy(), mask=in_first_doc
            ),
        }

    return shuffle_records(
        df,
        sort_batch,
        sort_bucket,
        record=_OCCURRENCE_DTYPE,
        expected=expected_records,
        schema="key long, doc_id long, position int, source_id long, source_position int",
        slice_bytes=slice_bytes,
    )


def _link_neighbours(records: np.ndarray) -> None:
    """Link each record without a source to the previous document with the same key, in place."""
    keys = records["key"]
    doc_ids = records["doc_id"]
    positions = records["position"]
    order = np.flatnonzero(~records["has_source"])
    order = order[find_duplicate_indices(keys[order])]
    order = order[np.lexsort((positions[order], doc_ids[order], keys[order]))]

    is_key_start = run_start_mask(keys[order])
    is_doc_start = is_key_start | run_start_mask(doc_ids[order])
    doc_starts = np.flatnonzero(is_doc_start)
    doc_runs = np.cumsum(is_doc_start) - 1
    has_previous = ~is_key_start[doc_starts[doc_runs]]
    key_runs = np.cumsum(is_key_start)
    records["shared"][order] |= np.bincount(key_runs, has_previous)[key_runs] > 0

    # Pair a key's n-th occurrence in a document with its n-th occurrence in the previous document,
    # or with the last one if that document has fewer.
    ranks = np.arange(len(order)) - doc_starts[doc_runs]
    sources = order[
        np.minimum(doc_starts[doc_runs - 1] + ranks, doc_starts[doc_runs] - 1)[
            has_previous
        ]
    ]
    records["has_source"][order[has_previous]] = True
    records["source_id"][order[has_previous]] = doc_ids[sources]
    records["source_position"][order[has_previous]] = positions[sources]
