"""Merge word windows into maximal spans and remove those spans from texts."""

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, struct, zip_with

from martkit.llm.batches import Columns, map_texts
from martkit.llm.corpus import join_decisions

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_WORD_AND_WHITESPACE_RE = re.compile(rb"\S+\s*")


def merge_windows(windows: DataFrame, width: int) -> DataFrame:
    """Convert each document's window ``starts``, sorted ascending, into ``spans``.

    Overlapping or adjacent windows are merged into one span.
    """
    starts = col("starts")

    def has_gap(prev_start, next_start):
        return coalesce(next_start - prev_start > width, lit(True))

    first_starts = F.filter(starts, lambda start, i: has_gap(get(starts, i - 1), start))
    last_starts = F.filter(starts, lambda start, i: has_gap(start, get(starts, i + 1)))
    spans = zip_with(
        first_starts, last_starts, lambda first, last: struct(first, last + width)
    )
    return windows.select("doc_id", spans.cast(_SPANS_TYPE).alias("spans"))


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``spans`` and the remaining ``text``.

    Each word in a span is removed with its trailing whitespace; all other characters are preserved.
    """
    joined_df = join_decisions(documents, spans, "left").select(
        "doc_id", "text", coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans")
    )
    schema = (
        f"doc_id long, n_words long, n_removed long, spans {_SPANS_TYPE}, text string"
    )
    return map_texts(joined_df, _remove_spans_batch, schema)


def _remove_spans_batch(texts: list[bytes], batch: pa.RecordBatch) -> Columns:
    spans_per_doc = batch["spans"].to_pylist()
    cleaned_texts = [
        _remove_text_spans(text, spans) if spans else text
        for text, spans in zip(texts, spans_per_doc)
    ]
    null_mask = batch["text"].is_null().to_numpy(zero_copy_only=False)
    return {
        "doc_id": batch["doc_id"],
        "n_words": [len(text.split()) for text in texts],
        "n_removed": [
            sum(span["end"] - span["start"] for span in spans)
            for spans in spans_per_doc
        ],
        "spans": batch["spans"],
        "text": pa.array(cleaned_texts, pa.binary(), mask=null_mask).view(pa.string()),
    }


def _remove_text_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    words = _WORD_AND_WHITESPACE_RE.findall(text)
    segments = [text[: len(text) - len(text.lstrip())]]
    prev_end = 0
    for span in spans:
        segments += words[prev_end : span["start"]]
        prev_end = span["end"]
    return b"".join(segments + words[prev_end:])
