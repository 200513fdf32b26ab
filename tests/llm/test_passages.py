"""Test both passage deduplication methods against a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martkit.llm import buckets
from martkit.llm.suffix_dedup import find_minimisers, remove_repeated_passages
from martkit.llm.window_dedup import remove_repeated_windows
from martkit.llm.words import HashedWords
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    random_words,
    random_text,
    split_words,
)

parametrize_removal_functions = pytest.mark.parametrize(
    "remove", [remove_repeated_windows, remove_repeated_passages]
)


def assert_matches_reference(result_df, texts, width):
    actual, seen = collect_by_id(result_df), set()
    assert actual.keys() == texts.keys()
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        duplicate_starts = [
            start for start, window in enumerate(windows) if window in seen
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        seen.update(windows)
        row = actual[doc_id]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert split_words(row["text"]) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert [span["start"] for span in row["spans"]] == sorted(
            removed - {pos + 1 for pos in removed}
        )
    return actual


@settings(deadline=None)
@given(st.lists(st.text("ab ", max_size=30), min_size=1, max_size=4), st.integers(1, 4))
def test_rolling_hashes_match_iff_windows_are_equal(texts, width):
    words = HashedWords([text.encode() for text in texts])
    windows = words.windows(width)
    contents = [
        tuple(texts[i].split()[start : start + width]) for i, start in zip(*windows[:2])
    ]
    hashes = words.hash(windows).tolist()
    assert len(set(contents)) == len(set(hashes)) == len(set(zip(contents, hashes)))


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 9))
def test_minimiser_is_leftmost_minimum_of_each_window(values, width):
    starts = range(len(values) - width + 1)
    expected = [
        values.index(min(values[start : start + width]), start) for start in starts
    ]
    assert find_minimisers(np.array(values, np.uint64), width).tolist() == expected


@parametrize_removal_functions
def test_handles_min_length_passages_exact_duplicates_and_edge_cases(spark, remove):
    min_length_passage = random_words(50, "fifty")
    frequent_passage = random_text(55, "hot")
    texts = [
        " ".join(min_length_passage),
        f"  {random_text(3, 1)}\n" + "\t".join(min_length_passage) + " \n tail\n",
        f"{random_text(30, 2)} {' '.join(min_length_passage[:49])} {random_text(30, 3)}",
        " ".join(min_length_passage).upper(),
        f"{random_text(60, 'own')} {random_text(60, 'own')}",
        *[random_text(5000, "long")] * 3,
        *(
            f"{random_text(n % 7, n)} {frequent_passage} {random_text(n % 5, -n)}"
            for n in range(10, 300)
        ),
        *EDGE_CASE_TEXTS,
    ]
    actual = assert_matches_reference(
        remove(make_corpus(spark, texts)), dict(enumerate(texts)), 50
    )
    assert [actual[doc_id]["n_removed"] for doc_id in range(8)] == [
        0,
        50,
        0,
        0,
        0,
        0,
        5000,
        5000,
    ]
    assert actual[1]["text"] == f"  {random_text(3, 1)}\ntail\n"
    assert all(
        row["text"] == texts[doc_id]
        for doc_id, row in actual.items()
        if not row["n_removed"]
    )


@parametrize_removal_functions
def test_finds_duplicate_passage_despite_intervening_partial_matches(spark, remove):
    passage = random_words(50, "passage")
    texts = [passage, passage[:49], passage[1:], passage]
    texts = {
        n: f"{random_text(40, n)} {' '.join(part)} {random_text(40, ~n)}"
        for n, part in enumerate(texts)
    }
    actual = assert_matches_reference(
        remove(make_corpus(spark, texts).coalesce(1)), texts, 50
    )
    assert actual[3]["spans"] == [{"start": 40, "end": 90}]


@parametrize_removal_functions
@pytest.mark.parametrize("width", [1, 12])
def test_removes_overlapping_duplicates_across_multiple_shuffles(
    spark, many_partitions, monkeypatch, remove, width
):
    monkeypatch.setattr(buckets, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(buckets, "BUCKET_RECORDS", 100)
    rng = random.Random(width)
    doc_ids = rng.sample(range(-(2**40), 2**40), 80)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randrange(120))) for doc_id in doc_ids
    }
    width_param = "width" if remove is remove_repeated_windows else "min_words"
    assert_matches_reference(
        remove(make_corpus(spark, texts), **{width_param: width}), texts, width
    )
