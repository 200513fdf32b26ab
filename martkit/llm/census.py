"""Find the hashed keys that each document shares with other documents.

A hot key, such as one in a third of all documents, must not send them all to one task. To avoid
this skew, each batch is pre-aggregated: one representative record per key is shuffled to the key's
bucket with the partial aggregates, while the rest go directly to the batch's home bucket. The
representative is then routed to the home bucket with the corpus-wide aggregates.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martkit.llm.arrays import mix64, run_start_mask, find_duplicate_indices
from martkit.llm.batches import Columns
from martkit.llm.buckets import shuffle_records

# One occurrence of ``key`` in a document whose key set has ``size`` elements. Across all documents
# containing the key, ``holders`` is the document frequency, ``hub`` the minimum ``doc_id``, and
# ``smallest`` the minimum set size.
KEY_OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("doc_id", "<i8"),
        ("hub", "<i8"),
        ("size", "<u4"),
        ("smallest", "<u4"),
        ("holders", "<u4"),
        ("home", "<u4"),
        ("route", "<u4"),
    ]
)

# Several batches may hash to the same home bucket, so keep each much smaller than a bucket.
_BATCH_BYTES = 1 << 19


def map_shared_keys(
    df: DataFrame,
    extract_keys: Callable[[list[bytes]], list[np.ndarray] | np.ndarray],
    finalize: Callable[[np.ndarray], Columns],
    *,
    expected: int,
    schema: str,
) -> DataFrame:
    """Apply ``finalize`` to the ``KEY_OCCURRENCE_DTYPE`` records of keys in multiple documents.

    ``extract_keys`` returns the distinct keys of each ``text`` in ``df``, and ``expected`` is the
    estimated total key count. All records for a ``doc_id`` are passed to the same ``finalize``
    call, so they never need to be materialized as individual rows.
    """

    def scatter(texts: list[bytes], batch: pa.RecordBatch) -> np.ndarray:
        key_sets = extract_keys(texts)
        doc_ids = batch["doc_id"].to_numpy()
        keys = np.concatenate(key_sets)
        sizes = [len(key_set) for key_set in key_sets]
        records = np.empty(len(keys), KEY_OCCURRENCE_DTYPE)
        records["key"], records["route"], records["holders"] = keys, mix64(keys), 1
        records["doc_id"] = records["hub"] = np.repeat(doc_ids, sizes)
        records["size"] = records["smallest"] = np.repeat(sizes, sizes)
        records["home"] = home_route = mix64(doc_ids[:1]).astype(np.uint32)
        duplicate_indices = _merge_key_totals(records)
        records["holders"][duplicate_indices], records["route"][duplicate_indices] = (
            0,
            home_route,
        )
        return records

    def aggregate_and_reroute(records: np.ndarray) -> np.ndarray:
        _merge_key_totals(records, np.flatnonzero(records["holders"]))
        records = records[records["holders"] != 1]
        records["route"] = records["home"]
        return records

    def gather(records: np.ndarray) -> Columns:
        _merge_key_totals(records, count=np.maximum)
        return finalize(records)

    return shuffle_records(
        df.select("doc_id", "text"),
        scatter,
        gather,
        reroute=aggregate_and_reroute,
        record=KEY_OCCURRENCE_DTYPE,
        expected=expected,
        schema=schema,
        slice_bytes=_BATCH_BYTES,
    )


def _merge_key_totals(
    records: np.ndarray, subset: np.ndarray | None = None, count: np.ufunc = np.add
) -> np.ndarray:
    """Merge per-key aggregates in place and return the indices of all but one record per key."""
    indices = np.arange(len(records)) if subset is None else subset
    indices = indices[find_duplicate_indices(records["key"][indices])]
    is_run_start = run_start_mask(records["key"][indices])
    starts = np.flatnonzero(is_run_start)
    group_ids = np.cumsum(is_run_start) - 1
    for field in "hub", "smallest":
        records[field][indices] = np.minimum.reduceat(records[field][indices], starts)[
            group_ids
        ]
    doc_counts = count.reduceat(records["holders"][indices].astype(np.int64), starts)
    records["holders"][indices] = np.minimum(doc_counts, 2**32 - 1)[group_ids]
    return indices[~is_run_start]
