"""Boilerplate removal and quality rules based on each line's document frequency within a host.

Menus, footers and license notices repeat across a site, while its content does not. Lines are
normalized before comparison: lowercased, with whitespace collapsed and every digit replaced by 0.
Documents with identical lines count once, so an article crawled a thousand times is not mistaken
for boilerplate. Near-duplicates that differ in a line count separately, which can cause all of them
to be dropped. To preserve the article, a document that would otherwise be dropped keeps the lines
that appear in no earlier document of its host, provided that is enough for it to pass.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from martkit.llm.batches import Columns, map_texts
from martkit.llm.corpus import (
    nest_documents,
    deduplicate_by_id,
    unnest_documents,
    join_decisions,
)
from martkit.llm.measures import TextMetrics
from martkit.llm.steps import store, stores_result
from martkit.operators.grouping import prepare_for_skew_join

_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")


@dataclass(frozen=True)
class LineFrequencyRules:
    """Thresholds for removing boilerplate lines and filtering documents.

    A line is removed from a host's documents if it appears in more than ``max_documents`` of them,
    regardless of host size. If ``max_host_percent`` is set, the line must also appear in more than
    that percentage of them, or in more than ``share_ceiling`` documents.

    A document is ``depleted`` if more than ``max_removed_percent`` of its words are removed.
    Independently of line removal, it fails if it has fewer than ``min_words`` words, or if more
    than ``max_repeat_percent`` of its words are in repeated trigrams.
    """

    max_documents: int = 5
    max_host_percent: float = 0
    max_removed_percent: float = 50
    min_words: int = 50
    max_repeat_percent: float = 50
    share_ceiling: int = 1000


def evaluate_line_frequency(
    documents: DataFrame,
    *,
    host: str = "source",
    rules: LineFrequencyRules = LineFrequencyRules(),
) -> DataFrame:
    """Find each document's boilerplate lines and decide whether to keep the document.

    Returns one row per document with ``doc_id``; ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` for the full text (see ``TextMetrics``); ``base_failed``
    (too short or too repetitive); ``kept`` (neither ``base_failed`` nor ``depleted``);
    ``depleted``; ``n_removed_words``; and ``removed_lines`` (zero-based line numbers).

    A text that is null or has no words gets zero counts and fails. Long texts are not truncated.
    Documents with a null ``host`` are grouped as one host, and a count equal to a threshold passes.
    Rows with a null ``doc_id`` are dropped, and duplicate IDs keep the maximum text. Other columns
    are ignored. An empty corpus produces no rows.
    """
    return _evaluate_documents(deduplicate_by_id(documents), host, rules)


def remove_frequent_lines(
    documents: DataFrame,
    *,
    host: str = "source",
    rules: LineFrequencyRules = LineFrequencyRules(),
) -> DataFrame:
    """Return the documents that pass ``evaluate_line_frequency``, with boilerplate lines removed.

    All columns are preserved. ``n_chars``, if present, is updated where the text changed.
    """
    documents = deduplicate_by_id(documents)
    decisions = (
        _evaluate_documents(documents, host, rules)
        .where("kept")
        .select("doc_id", "removed_lines")
    )
    nested_df = join_decisions(nest_documents(documents), decisions).withColumn(
        "lines", split("row.text", "\n")
    )
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), "removed_lines"
    )
    return unnest_documents(
        nested_df,
        array_join(transform(retained_indices, lambda i: get("lines", i)), "\n"),
    )


@stores_result
def _evaluate_documents(
    documents: DataFrame, host: str, rules: LineFrequencyRules
) -> DataFrame:
    profiles = store(
        map_texts(
            documents.select(
                col("doc_id").cast("long"), "text", xxhash64(host).alias("host")
            ),
            _profile_batch,
            "doc_id long, host long, lines array<struct<number: int, hash: long, words: int>>, "
            + ", ".join(f"{name} long" for name in _METRIC_COLUMNS),
        ).withColumn("content", xxhash64("lines.hash"))
    )
    lines = profiles.select("doc_id", "host", "content", inline("lines"))
    frequent_lines = prepare_for_skew_join(_find_frequent_lines(lines, profiles, rules))

    def aggregate_removals(condition: Column) -> Column:
        line_numbers = sort_array(collect_list(when(condition, col("number"))))
        return struct(
            line_numbers.alias("numbers"),
            F.sum(when(condition, col("words"))).alias("lost"),
        )

    is_seen_before = col("doc_id") != col("first")
    removals = (
        lines.join(frequent_lines, ["host", "hash"])
        .groupBy("doc_id")
        .agg(
            aggregate_removals(lit(True)).alias("all"),
            aggregate_removals(is_seen_before).alias("seen_before"),
        )
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive

    def exceeds_removal_limit(removal: Column) -> Column:
        return 100 * zeroifnull(removal["lost"]) > rules.max_removed_percent * n_words

    use_fallback = (
        ~base_failed
        & exceeds_removal_limit(col("all"))
        & ~exceeds_removal_limit(col("seen_before"))
    )
    applied_removal = when(use_fallback, col("seen_before")).otherwise(col("all"))
    n_removed_words = zeroifnull(applied_removal["lost"])
    is_depleted = exceeds_removal_limit(applied_removal)
    return profiles.join(removals, "doc_id", "left").select(
        "doc_id",
        *_METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_depleted).alias("kept"),
        is_depleted.alias("depleted"),
        n_removed_words.alias("n_removed_words"),
        coalesce(applied_removal["numbers"], array().cast("array<int>")).alias(
            "removed_lines"
        ),
    )


def _find_frequent_lines(
    lines: DataFrame, profiles: DataFrame, rules: LineFrequencyRules
) -> DataFrame:
    """Return ``host``, ``hash`` and the lowest ``doc_id`` (``first``) of each over-frequent line.

    Spark computes distinct counts in two stages, grouping by value first, so a large host or a
    common line is never concentrated in a single task.
    """
    host_counts = profiles.groupBy("host").agg(
        count_distinct("content").alias("in_host")
    )
    exceeds_host_percent = 100 * col("holders") > rules.max_host_percent * col(
        "in_host"
    )
    return (
        lines.groupBy("host", "hash")
        .agg(count_distinct("content").alias("holders"), F.min("doc_id").alias("first"))
        .where(col("holders") > rules.max_documents)
        .join(prepare_for_skew_join(host_counts), "host")
        .where(exceeds_host_percent | (col("holders") > rules.share_ceiling))
        .select("host", "hash", "first")
    )


def _profile_batch(texts: list[bytes], batch: pa.RecordBatch) -> Columns:
    metrics = TextMetrics(texts)
    return {
        "doc_id": batch["doc_id"],
        "host": batch["host"],
        "lines": [_hash_lines(text) for text in texts],
        **{name: getattr(metrics, name) for name in _METRIC_COLUMNS},
    }


def _hash_lines(text: bytes) -> list[tuple[int, int, int]]:
    """Return the line number, signed hash and word count of each non-blank normalized line."""
    normalized = (
        text.decode(errors="replace").lower().encode().translate(_DIGITS_TO_ZERO)
    )
    return [
        (line_number, xxh3_64_intdigest(b" ".join(words)) - 2**63, len(words))
        for line_number, line in enumerate(normalized.split(b"\n"))
        if (words := line.split())
    ]
