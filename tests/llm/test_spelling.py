"""Test spelling variant grouping. All words and misspellings are synthetic test data."""

import random
from collections import Counter
from itertools import permutations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from martkit.llm.partenum import LetterVectors, PartEnum
from martkit.llm.spelling import (
    group_spelling_variants,
    extract_letter_runs,
    find_similar_word_pairs,
    build_signature_keys,
)
from tests.llm.corpora import make_df
from tests.support import collect_rows


def is_one_edit_apart(a, b):
    a, b = sorted([a, b], key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def reference_variants(counts):
    counts = {
        word: count
        for word, count in counts.items()
        if word and len(word) >= 5 and count >= 3
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    corrections = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = best if best and counts[best] >= 2 * counts[word] else None

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return sorted(
        (
            word,
            correction,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(correction),
        )
        for word, correction in corrections.items()
    )


def make_occurrences_df(spark, counts):
    return make_df(
        spark, [(word,) for word in Counter(counts).elements()], "word string"
    )


@settings(deadline=None, max_examples=300)
@given(
    st.text("abcé😀\0", max_size=12),
    st.text("abcé😀\0", max_size=2),
    st.text("abcé😀\0", max_size=2),
    st.sampled_from([(1, 2), (2, 3), (2, 6), (2, 1, 3), (3, 3, 2), (4, 4, 2)]),
)
def test_vectors_within_max_distance_share_a_signature(
    shared, left_extra, right_extra, scheme_args
):
    left = shared + left_extra
    right = right_extra + shared[::-1]
    distance = (
        (Counter(left) - Counter(right)) + (Counter(right) - Counter(left))
    ).total()
    vectors = LetterVectors([left, "between", right])
    scheme = PartEnum(*scheme_args)
    signatures = scheme.sign(vectors)
    bitmasks = vectors.folded().tolist()
    assert distance > scheme.distance or (signatures[0] == signatures[2]).any()
    assert ((bitmasks[0] ^ bitmasks[2]) % 2**64).bit_count() <= distance


def test_words_with_different_letters_share_no_signature():
    signatures = PartEnum(2, 4).sign(
        LetterVectors(["abcdefghijklm", "nopqrstuvwxyz", "a" * 13])
    )
    assert len(set(signatures.ravel().tolist())) == 3 * 6


@pytest.mark.parametrize(
    "options", [{}, {"slices": 1, "parts": 6}, {"slices": 7, "parts": 3}]
)
def test_dense_vocabulary_matches_brute_force_reference(
    spark, many_partitions, options
):
    rng = random.Random(11)
    words = [
        "".join(rng.choices("abÿ😀", [5, 3, 2, 1], k=4 + n % 4)) for n in range(900)
    ]
    counts = {word: rng.choice([2, 3, 3, 5, 6, 12, 24, 50]) for word in words}
    variants_df = group_spelling_variants(make_occurrences_df(spark, counts), **options)
    assert collect_rows(variants_df) == reference_variants(counts)


def test_grouping_handles_chains_ties_transpositions_and_edge_cases(spark):
    chain = {"b" * n + "c" * (9 - n): 3 * 2**n for n in range(10)}
    ties = {"table": 3, "tablé": 6, "tablz": 6, "talbe": 90, "cable": 5}
    edge_cases = {
        None: 9,
        "": 9,
        "tabl": 99,
        "tables": 2,
        "x" * 20_000: 6,
        "x" * 19_999: 3,
    }
    conflicting_columns = dict.fromkeys(
        ["n", "form", "root", "key", "near", "one", "a.b"], lit("other")
    )
    words_df = make_occurrences_df(spark, chain | ties | edge_cases).withColumns(
        conflicting_columns
    )
    actual = collect_rows(group_spelling_variants(words_df))
    assert actual == reference_variants(chain | ties | edge_cases)
    assert ("ccccccccc", "bcccccccc", "bbbbbbbbb", 3, 1, 6) in actual
    assert ("table", "tablz", "tablz", 3, 3, 6) in actual


def test_thousands_of_anagrams_are_not_paired_with_each_other(spark):
    words = [*map("".join, permutations("abcdefgh")), "abcdefg"]
    vocabulary_df = make_df(spark, [(word, 3) for word in words], "word string, n long")
    assert collect_rows(
        find_similar_word_pairs(vocabulary_df).select("other.word")
    ) == sorted(("abcdefg"[:i] + "h" + "abcdefg"[i:],) for i in range(8))


@pytest.mark.parametrize("slices, crowd", [(1, 1), (2, 5)])
def test_splitting_skewed_keys_preserves_all_pairs(spark, slices, crowd):
    infixes = [
        "".join(letters) for n in range(5) for letters in product("ab😀", repeat=n)
    ]
    templates = "{}", "stemstemstemstem{}", "{}aaaaaaaaa", "abab{}baba"
    words = sorted(
        {template.format(infix) for template in templates for infix in infixes} - {""}
    )
    vocabulary_df = make_df(spark, [(word, 3) for word in words], "word string, n long")
    pairs_df = find_similar_word_pairs(
        vocabulary_df, slices=slices, crowd=crowd
    ).select("one.word", "other.word")
    assert sorted(tuple(sorted(pair)) for pair in pairs_df.collect()) == [
        (a, b)
        for i, a in enumerate(words)
        for b in words[i + 1 :]
        if is_one_edit_apart(a, b)
    ]


def test_anagrams_with_common_prefix_do_not_cause_key_skew(spark):
    words = ["stemstem" + "".join(letters) for letters in permutations("abcdefgh")]
    keys_df = build_signature_keys(
        make_df(spark, [(word, 3) for word in words], "word string, n long")
    )
    max_rows_per_key, n_rows = (
        keys_df.groupBy("key").count().agg(F.max("count"), F.sum("count")).first()
    )
    assert max_rows_per_key <= 256 and n_rows <= 60 * len(words)


def test_letter_runs_are_maximal_and_only_ascii_is_lowercased(spark):
    rows = [
        (1, "ÉCOLE, Años×2 it's Ā\nlast"),
        (1, "Lesser"),
        (2, None),
        (3, ""),
        (None, "lost"),
    ]
    documents_df = make_df(spark, rows * 2).withColumns({"word": lit(1), "run": lit(2)})
    assert collect_rows(extract_letter_runs(documents_df)) == [
        (1, word) for word in ("años×", "it", "last", "s", "École")
    ]
    assert collect_rows(extract_letter_runs(documents_df, min_length=5), "word") == [
        ("años×",),
        ("École",),
    ]


def test_empty_corpus_returns_no_words(spark):
    assert (
        group_spelling_variants(extract_letter_runs(make_df(spark, []))).collect() == []
    )
