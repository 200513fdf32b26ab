"""Group rare spelling variants under a more frequent word at edit distance 1.

The corpus is aggregated to its vocabulary during the scan. Candidate pairs come from an equi-join
on ``PartEnum`` signatures of each word's letters, and are then verified.

Signatures ignore letter order, so anagrams and a language's common letter combinations cause skew.
Each signature is therefore salted with a value that similar words share: an edit falls within one
*slice* of the shorter word and leaves the other slices unchanged. If a key is still hot, as with
codes that share a stem, its slice is subdivided. This loses no pairs and avoids self-joining on
hot keys.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    create_map,
    explode,
    inline,
    left,
    length,
    levenshtein,
    lit,
    min_by,
    regexp_extract_all,
    right,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from martkit.llm.batches import Columns, map_partitions
from martkit.llm.corpus import select_ids_and_texts
from martkit.llm.partenum import LetterVectors, PartEnum
from martkit.llm.steps import store, stores_result
from martkit.operators.grouping import union_all

# The basic Latin letters and the upper block of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"

CROWD = 256

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_REFINEMENT_SLICES = 4

# A word's role under a join key: its length relative to the other word in the pair.
_EQUAL, _SHORTER, _LONGER = range(3)


def extract_letter_runs(
    documents: DataFrame, *, letters: str = LETTERS, min_length: int = 1
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of ``letters``, with A-Z lowercased.

    Runs shorter than ``min_length`` are skipped. Null and empty texts have no runs, and long texts
    are not truncated. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by
    ``doc_id``, keeping the maximum text. Other columns are ignored; empty input returns no rows.
    """
    runs = regexp_extract_all("text", lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0)
    word = translate("run", _UPPER, _UPPER.lower())
    return (
        select_ids_and_texts(documents)
        .select("doc_id", explode(runs).alias("run"))
        .select("doc_id", word.alias("word"))
    )


@stores_result
def group_spelling_variants(
    occurrences: DataFrame,
    *,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    parts: int = 4,
    slices: int = 2,
) -> DataFrame:
    """Map each ``word`` occurrence, e.g. from ``extract_letter_runs``, to its canonical spelling.

    Returns one row per distinct ``word`` of at least ``min_length`` code points whose count ``n``
    is at least ``min_count``. ``n_near`` counts its neighbours among these words, as found by
    ``find_similar_word_pairs``. ``form`` is the most frequent neighbour (the smallest by code point
    in a tie) if that neighbour's count ``form_n`` is at least ``dominance`` times ``n``; otherwise
    both are null. ``root`` is the last word in the chain of forms, or the word itself if it has no
    form. ``parts`` and ``slices`` do not affect the result.

    All rows are counted, including duplicates. Null and empty words and other columns are ignored,
    long words are not truncated, and empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could be each other's form"
        )
    # Use a single predicate so the length is checked once per word instead of once per occurrence.
    is_eligible = when(col("n") >= min_count, length("word") >= max(min_length, 1))
    counts = occurrences.groupBy(col("word").cast("string").alias("word")).count()
    vocabulary = store(counts.toDF("word", "n").where(is_eligible))
    pairs = find_similar_word_pairs(vocabulary, parts=parts, slices=slices)
    symmetric_pairs = array(
        struct("one.word", col("other").alias("near")),
        struct("other.word", col("one").alias("near")),
    )
    most_frequent = min_by("near", struct(-col("near.n"), "near.word"))
    neighbours = (
        pairs.select(inline(symmetric_pairs))
        .groupBy("word")
        .agg(count("*").alias("n_near"), most_frequent.alias("near"))
    )
    form = when(col("near.n") >= dominance * col("n"), col("near"))
    words = vocabulary.join(neighbours, "word", "left").select(
        "word",
        form["word"].alias("form"),
        coalesce(form["word"], "word").alias("root"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        form["n"].alias("form_n"),
    )
    return _resolve_roots(store(words))


def find_similar_word_pairs(
    vocabulary: DataFrame, *, parts: int = 4, slices: int = 2, crowd: int = CROWD
) -> DataFrame:
    """Pair the rows of ``word`` and ``n`` whose words are at Levenshtein distance 1 in code points.

    Each pair appears once, as the structs ``one`` and ``other``. Candidates are words that share a
    key from ``build_signature_keys``, whose options affect performance but never the result.
    """
    keys = build_signature_keys(vocabulary, parts=parts, slices=slices, crowd=crowd)

    def select_join_side(prefix: str, role: int) -> DataFrame:
        columns = (
            col(name).alias(f"{prefix}_{name}") for name in ("word", "n", "folded")
        )
        return keys.where(col("role").isin(_EQUAL, role)).select("key", *columns)

    left_word = col("one_word")
    right_word = col("other_word")
    hamming_distance = bit_count(col("one_folded").bitwiseXOR(col("other_folded")))
    is_ordered = (hamming_distance == 1) | (left_word < right_word)
    is_match = when(
        (hamming_distance <= 2) & is_ordered, levenshtein(left_word, right_word, 1) == 1
    )
    return (
        select_join_side("one", _SHORTER)
        .join(select_join_side("other", _LONGER), "key")
        .where(is_match)
        .select("one_word", "one_n", "other_word", "other_n")
        .distinct()
        .select(
            struct(left_word.alias("word"), col("one_n").alias("n")).alias("one"),
            struct(right_word.alias("word"), col("other_n").alias("n")).alias("other"),
        )
    )


def build_signature_keys(
    vocabulary: DataFrame, *, parts: int = 4, slices: int = 2, crowd: int = CROWD
) -> DataFrame:
    """Return one row per word and salted signature ``key``, with the word's ``role`` for that key.

    More ``parts`` or ``slices`` give more keys per word and fewer words per key; with one slice,
    signatures are salted with the length only. A hot key (more than ``crowd`` words) is split
    repeatedly until its slice is one code point wide, when the alphabet size bounds its word count.
    """
    if slices < 1 or crowd < 1:
        raise ValueError("a word has at least one slice, and a key at least one word")
    signatures = store(
        _compute_signatures(
            vocabulary, PartEnum(2, parts), PartEnum(1, (parts + 1) // 2)
        )
    )
    keys = _salt_keys(_build_unsalted_keys(signatures), slices)
    finalized_keys = []
    while True:
        key_counts = keys.where(col("end") - col("start") > 1).groupBy("key").count()
        hot_keys = store(key_counts.where(col("count") > crowd).select("key"))
        if hot_keys.isEmpty():
            return union_all([*finalized_keys, keys])
        finalized_keys.append(keys.join(hot_keys, "key", "left_anti"))
        keys = _salt_keys(
            store(keys.join(hot_keys, "key", "left_semi")), _REFINEMENT_SLICES
        )


def _compute_signatures(
    vocabulary: DataFrame, within_two: PartEnum, within_one: PartEnum
) -> DataFrame:
    def compute_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            vectors = LetterVectors(batch["word"].to_pylist())
            yield {
                "word": batch["word"],
                "n": batch["n"],
                "folded": vectors.folded(),
                "within_two": list(within_two.sign(vectors)),
                "within_one": list(within_one.sign(vectors)),
            }

    schema = "word string, n long, folded long, within_two array<long>, within_one array<long>"
    return map_partitions(
        vocabulary.select("word", col("n").cast("long")), compute_partition, schema
    )


def _build_unsalted_keys(signatures: DataFrame) -> DataFrame:
    """Build a key per role and signature, with ``start`` and ``end`` spanning the shorter word."""
    role_columns = {_EQUAL: "within_two", _SHORTER: "within_one", _LONGER: "within_one"}
    by_role = create_map(
        *(item for role, name in role_columns.items() for item in (lit(role), name))
    )
    shorter_length = length("word") - (col("role") == _LONGER).cast("int")
    word_columns = "word", "n", "folded"
    return (
        signatures.select(*word_columns, explode(by_role).alias("role", "signatures"))
        .select(
            *word_columns,
            "role",
            shorter_length.alias("shorter"),
            explode("signatures").alias("key"),
        )
        .withColumn("key", xxhash64("key", "shorter", col("role") == _EQUAL))
        .withColumns({"start": lit(0), "end": col("shorter")})
    )


def _salt_keys(keys: DataFrame, slices: int) -> DataFrame:
    """Subdivide each key's slice and salt the key with the prefix and suffix around each piece."""
    slice_idx = col("nth")
    width = (col("end") - col("start")).cast("long")
    start, end = (
        col("start") + (width * n / slices).cast("int")
        for n in (slice_idx, slice_idx + 1)
    )
    prefix_and_suffix = left("word", "start"), right(
        "word", col("shorter") - col("end")
    )
    return (
        keys.withColumn("nth", explode(lit(list(range(slices)))))
        .withColumns({"start": start, "end": end})
        .withColumn("key", xxhash64("key", slice_idx, *prefix_and_suffix))
        .drop("nth")
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Replace each ``root`` with that word's own root until convergence (pointer jumping).

    Counts grow geometrically along a chain of forms, so chains are short; each pass halves them.
    """
    while True:
        pointers = (
            words.where(col("form").isNotNull())
            .select("word", "root")
            .toDF("root", "next")
        )
        joined_df = store(words.join(pointers, "root", "left"))
        words = joined_df.withColumn("root", coalesce("next", "root")).select(
            *words.columns
        )
        if joined_df.where(col("next").isNotNull()).isEmpty():
            return words
