"""Passage deduplication with a sparse suffix array.

1. *Sample.* Hash the first ``head`` words of each suffix (its prefix, about half a passage). In
   each passage-length window, select the minimiser: the suffix with the lowest hash among those
   whose prefix fits in the window. Selection depends only on content, so identical passages
   select the same suffixes, about one in thirteen.
2. *Sort.* Sort the sampled suffixes by prefix and document. Neighbours with equal prefixes match.
3. *Extend.* Chain adjacent matches, then extend them in both directions by comparing words.
4. *Refine.* A match may end early even though a non-adjacent document in the array would match
   further. The few suffixes around a shared prefix that no long match covers are therefore sorted
   again at full depth, which makes the result exact.

Full texts are never joined pairwise: documents exchange only the context words around a match.
"""

from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count_if,
    flatten,
    inline,
    lag,
    least,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
)

from martkit.llm.arrays import run_start_mask, find_true_runs
from martkit.llm.batches import Columns, map_texts
from martkit.llm.corpus import estimate_word_count, select_ids_and_texts
from martkit.llm.neighbours import build_occurrences, find_shared_occurrences
from martkit.llm.spans import remove_spans, merge_windows
from martkit.llm.steps import store, stores_result
from martkit.llm.words import SECOND_HASH_BASE, WORD_PATTERN, Windows, HashedWords


def remove_repeated_passages(documents: DataFrame, *, min_words: int = 50) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (maximal
    removed intervals as zero-based word offsets, end exclusive) and the remaining ``text``. The
    first document containing a passage keeps all of its occurrences.

    Null, empty and shorter texts are returned unchanged; long texts are searched in full. Rows
    with a null ``doc_id`` are dropped, and duplicate ids are deduplicated by keeping the maximum
    text. Other columns are ignored, and an empty corpus returns no rows.
    """
    if min_words < 1:
        raise ValueError("a passage holds at least one word")
    documents = select_ids_and_texts(documents)
    return remove_spans(documents, _find_repeated_spans(documents, min_words))


@stores_result
def _find_repeated_spans(documents: DataFrame, min_words: int) -> DataFrame:
    head = min_words // 2 + 1
    context_words = min_words - head
    sample_fn = partial(_sample_suffixes, head=head, min_words=min_words)
    neighbours = find_shared_occurrences(
        documents, sample_fn, 2 * estimate_word_count(documents) // (context_words + 2)
    )
    matches = _with_source_context(
        store(_chain_matches(neighbours, head)), documents, context_words
    )
    extended = store(
        map_texts(
            _join_matches_to_text(matches, "doc_id", documents),
            partial(_extend_batch, head=head, min_words=min_words),
            "doc_id long, starts array<int>, unsettled array<struct<start: int, text: binary>>",
        )
    )
    excerpts = extended.select("doc_id", inline("unsettled"))
    refined = (
        find_shared_occurrences(
            excerpts,
            partial(_all_suffixes, depth=min_words),
            estimate_word_count(excerpts),
        )
        .where(col("source_id").isNotNull())
        .select("doc_id", array("position").alias("starts"))
    )
    starts = sort_array(flatten(collect_list("starts"))).alias("starts")
    windows = (
        extended.select("doc_id", "starts").union(refined).groupBy("doc_id").agg(starts)
    )
    return merge_windows(windows, min_words)


def find_minimisers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes."""
    indices = np.arange(len(hashes), dtype=np.int32)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        indices = np.where(
            hashes[step:] < hashes[:-step], indices[step:], indices[:-step]
        )
        hashes = np.minimum(hashes[step:], hashes[:-step])
        current_width += step
    return indices


def _sample_suffixes(
    texts: list[bytes], batch: pa.RecordBatch, head: int, min_words: int
) -> np.ndarray:
    words = HashedWords(texts)
    prefixes = words.windows(head)
    passage_starts = np.flatnonzero(
        prefixes.position + min_words <= words.counts[prefixes.text]
    )
    minimisers = find_minimisers(words.hash(prefixes), min_words - head + 1)[
        passage_starts
    ]
    return _build_suffix_records(
        words, prefixes.take(minimisers[run_start_mask(minimisers)]), batch
    )


def _all_suffixes(texts: list[bytes], batch: pa.RecordBatch, depth: int) -> np.ndarray:
    words = HashedWords(texts)
    prefixes = words.windows(depth)
    suffixes = _build_suffix_records(words, prefixes, batch)
    suffixes["position"] += batch["start"].to_numpy()[prefixes.text]
    return suffixes


def _build_suffix_records(
    words: HashedWords, prefixes: Windows, batch: pa.RecordBatch
) -> np.ndarray:
    doc_ids = batch["doc_id"].to_numpy()[prefixes.text]
    return build_occurrences(
        words.hash(prefixes),
        words.hash(prefixes, SECOND_HASH_BASE),
        doc_ids,
        prefixes.position,
    )


def _chain_matches(neighbours: DataFrame, head: int) -> DataFrame:
    """Merge prefixes that are contiguous in both documents into matches from ``start`` to ``end``.

    ``shift`` is the word offset from a match to its position in the source document. The first
    document containing a prefix has no source; its rows only mark where others may duplicate it.
    """
    diagonal_keys = ["doc_id", "source_id", "shift"]
    diagonal_window = Window.partitionBy(*diagonal_keys).orderBy("position")
    return (
        neighbours.withColumn("shift", col("source_position") - col("position"))
        .withColumn("gap", col("position") - lag("position").over(diagonal_window))
        .withColumn("chain", count_if(col("gap") > head).over(diagonal_window))
        .groupBy(*diagonal_keys, "chain")
        .agg(F.min("position").alias("start"), (F.max("position") + head).alias("end"))
        .drop("chain")
    )


def _join_matches_to_text(
    matches: DataFrame, id_col: str, documents: DataFrame
) -> DataFrame:
    """Return one row per document referenced by ``id_col``, with its text and its matches.

    Each suffix has few neighbours, so the collected list grows with document length rather than
    with the number of duplicates.
    """
    return (
        matches.select(col(id_col).alias("doc_id"), struct("*").alias("match"))
        .groupBy("doc_id")
        .agg(collect_list("match").alias("matches"))
        .join(documents, "doc_id")
    )


def _with_source_context(
    matches: DataFrame, documents: DataFrame, context_words: int
) -> DataFrame:
    """Add the ``context_words`` words ``before`` and ``after`` each match in its source document.

    A match extending past this context would contain another sampled suffix with its own match.
    """
    start = col("start") + col("shift")
    end = col("end") + col("shift")
    n_before = least(start, lit(context_words))
    has_source = col("source_id").isNotNull()
    return (
        _join_matches_to_text(matches.where(has_source), "source_id", documents)
        .select(
            "matches", regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words")
        )
        .select(inline("matches"), "words")
        .select(
            "doc_id",
            "start",
            "end",
            concat_ws(" ", F.slice("words", start - n_before + 1, n_before)).alias(
                "before"
            ),
            concat_ws(" ", F.slice("words", end + 1, context_words)).alias("after"),
        )
        .withColumns({name: col(name).cast("binary") for name in ("before", "after")})
        .unionByName(
            matches.where(~has_source).select("doc_id", "start", "end"),
            allowMissingColumns=True,
        )
    )


def _extend_batch(
    texts: list[bytes], batch: pa.RecordBatch, head: int, min_words: int
) -> Columns:
    starts, unresolved_excerpts = zip(
        *(
            _extend_matches(text.split(), matches, head, min_words)
            for text, matches in zip(texts, batch["matches"].to_pylist())
        )
    )
    return {
        "doc_id": batch["doc_id"],
        "starts": starts,
        "unsettled": unresolved_excerpts,
    }


def _extend_matches(
    words: list[bytes], matches: list[dict], head: int, min_words: int
) -> tuple[list[int], list[tuple[int, bytes]]]:
    """Extend one document's matches in both directions.

    Returns the start positions of windows covering matches of at least ``min_words`` words, and
    excerpts containing the remaining candidate windows around each shared prefix.
    """
    context_words = min_words - head
    is_candidate, is_matched = np.zeros((2, len(words) - min_words + 1), bool)
    for match in matches:
        start, end = match["start"], match["end"]
        context_start = max(start - context_words, 0)
        is_candidate[context_start : end - head + 1] = True
        if match["before"] is not None:
            start -= len(
                commonprefix(
                    [words[context_start:start][::-1], match["before"].split()[::-1]]
                )
            )
            end += len(
                commonprefix([words[end : end + context_words], match["after"].split()])
            )
            is_matched[start : max(end - min_words + 1, start)] = True
    starts = [
        start
        for run_start, run_end in find_true_runs(is_matched)
        for start in (*range(run_start, run_end, min_words), run_end - 1)
    ]
    excerpts = [
        (run_start, b" ".join(words[run_start : run_end + min_words - 1]))
        for run_start, run_end in find_true_runs(is_candidate & ~is_matched)
    ]
    return starts, excerpts
