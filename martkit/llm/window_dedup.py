"""Substring deduplication using Rabin-Karp hashes of every fixed-length word window.

Each window gets two independent rolling hashes: one selects its bucket, and the other is its
64-bit key within that bucket. Buckets hold about a million windows regardless of corpus size, so
the collision probability for a given window stays near 10^-13.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martkit.llm.arrays import mix64, run_start_mask, find_duplicate_indices
from martkit.llm.batches import Columns
from martkit.llm.buckets import shuffle_records
from martkit.llm.corpus import estimate_word_count, select_ids_and_texts
from martkit.llm.spans import remove_spans, merge_windows
from martkit.llm.steps import store
from martkit.llm.words import SECOND_HASH_BASE, HashedWords

_WINDOW_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("doc_id", "<i8"),
        ("route", "<u4"),
        ("position", "<i4"),
        ("repeated", "?"),
    ]
)


def remove_repeated_windows(documents: DataFrame, *, width: int = 50) -> DataFrame:
    """Remove every window of ``width`` words that also occurs under a smaller ``doc_id``.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (maximal
    removed intervals as zero-based word offsets, end exclusive) and the remaining ``text``.
    Duplicates are detected on the original input, and repeats within one document are kept.

    Null, empty and shorter texts are returned unchanged; long texts are searched in full. Rows
    with a null ``doc_id`` are dropped, and duplicate ids are deduplicated by keeping the maximum
    text. Other columns are ignored, and an empty corpus returns no rows.
    """
    if width < 1:
        raise ValueError("a window holds at least one word")
    documents = select_ids_and_texts(documents)
    duplicate_windows = shuffle_records(
        documents,
        partial(_hash_windows, width=width),
        _group_starts_by_document,
        reroute=_filter_repeated_windows,
        record=_WINDOW_DTYPE,
        expected=estimate_word_count(documents),
        schema="doc_id long, starts array<int>",
    )
    return remove_spans(documents, store(merge_windows(duplicate_windows, width)))


def _hash_windows(texts: list[bytes], batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Hash a batch's windows and flag duplicates within the batch.

    Flagged windows need no further comparison and are partitioned by document instead of by hash.
    This limits skew: however common a passage is, only one document per batch sends each of its
    windows to that window's hash bucket.
    """
    words = HashedWords(texts)
    windows = words.windows(width)
    records = np.zeros(len(windows.text), _WINDOW_DTYPE)
    records["key"], records["route"] = words.hash(windows), words.hash(
        windows, SECOND_HASH_BASE
    )
    records["doc_id"] = batch["doc_id"].to_numpy()[windows.text]
    records["position"] = windows.position
    duplicate_indices = _find_later_occurrences(records)
    records["repeated"][duplicate_indices] = True
    records["route"][duplicate_indices] = mix64(records["doc_id"][duplicate_indices])
    return records


def _filter_repeated_windows(records: np.ndarray) -> np.ndarray:
    """Keep a bucket's windows that occur in an earlier document, and repartition by document."""
    records["repeated"][_find_later_occurrences(records)] = True
    duplicates = records[records["repeated"]]
    duplicates["key"], duplicates["route"] = 0, mix64(duplicates["doc_id"])
    return duplicates


def _group_starts_by_document(records: np.ndarray) -> Columns:
    order = np.lexsort((records["position"], records["doc_id"]))
    group_starts = np.flatnonzero(run_start_mask(records["doc_id"][order]))
    offsets = np.append(group_starts, len(order)).astype(np.int32)
    return {
        "doc_id": records["doc_id"][order[group_starts]],
        "starts": pa.ListArray.from_arrays(offsets, records["position"][order]),
    }


def _find_later_occurrences(records: np.ndarray) -> np.ndarray:
    """Return the indices of records whose hash also occurs with a smaller ``doc_id``."""
    indices = find_duplicate_indices(records["key"].copy())
    doc_ids = records["doc_id"][indices]
    group_starts = np.flatnonzero(run_start_mask(records["key"][indices]))
    group_sizes = np.diff(group_starts, append=len(indices))
    return indices[
        doc_ids > np.repeat(np.minimum.reduceat(doc_ids, group_starts), group_sizes)
    ]
