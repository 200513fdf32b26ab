import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from martkit.llm.corpus import read_corpus_table
from martkit.llm.pairwise_ranking import (
    fit_weights,
    rank_by_labels,
    rank_by_preferences,
    extract_text_features,
)
from martkit.llm.queries import pairwise_quality_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_df,
    random_words,
)

LABELS_SCHEMA = "doc_id long, label int"


def make_noisy_text(n_noisy):
    """Return a synthetic 100-word text with a symbol appended to the first ``n_noisy`` words."""
    words = random_words(100, "noisy")
    return " ".join([*(f"{word}#" for word in words[:n_noisy]), *words[n_noisy:]])


def test_fit_recovers_weights_from_random_pairwise_comparisons():
    rng = np.random.default_rng(1)
    true_weights = np.array([1.5, -1.0, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.random(len(differences)) < 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    fitted_weights = fit_weights(
        np.where(first_wins[:, None], differences, -differences)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_held_out_labels_are_predicted_without_leaking_into_training(spark, large):
    documents_df, labels_df = (
        read_corpus_table(spark, large, name) for name in ("documents", "labels")
    )
    actual = collect_by_id(pairwise_quality_scores(spark, large))
    assert len(actual) == documents_df.count()
    for doc_id, row in actual.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    for quality, min_recall in (1, 0.98), (0, 0.9):
        doc_ids = [
            doc_id
            for doc_id, row in collect_by_id(labels_df).items()
            if row["quality"] == quality
        ]
        is_correct = [
            actual[doc_id]["predicted"] == quality
            for doc_id in doc_ids
            if actual[doc_id]["held_out"]
        ]
        assert np.mean(is_correct) >= min_recall

    is_held_out = col("doc_id").isin(
        [doc_id for doc_id in collect_by_id(labels_df) if actual[doc_id]["held_out"]]
    )
    mislabelled_source = {
        "documents": documents_df.select("doc_id", "text").repartition(5),
        "labels": labels_df.withColumn(
            "quality", when(is_held_out, 0).otherwise(col("quality"))
        ),
    }
    assert collect_by_id(pairwise_quality_scores(spark, mislabelled_source)) == actual


def test_preferences_rank_all_documents_and_reject_bottom_quantile(spark):
    pairs = [(n, n + 30) for n in range(0, 70, 7)] + [(None, 1), (1, 999), (0, 30)]
    actual = collect_by_id(
        rank_by_preferences(
            make_corpus(spark, [make_noisy_text(n) for n in range(100)]),
            make_df(spark, pairs, "winner long, loser long"),
            reject_share=0.25,
            max_pairs=8,
        )
    )
    assert sorted(actual, key=lambda doc_id: -actual[doc_id]["score"]) == list(
        range(100)
    )
    assert [doc_id for doc_id in range(100) if actual[doc_id]["kept"]] == list(
        range(75)
    )


def test_scores_and_threshold_match_reference_gradient_descent(spark):
    texts = [make_noisy_text(n) for n in range(0, 100, 5)] + [
        text or "" for text in EDGE_CASE_TEXTS[1:]
    ]
    pairs = [(n, n + step) for n in range(17) for step in (1, 3)] + [
        (9, 2),
        (0, 25),
        (4, 26),
    ]
    features = extract_text_features([text.encode() for text in texts])
    differences = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    weights = np.zeros(features.shape[1])
    for _ in range(30_000):
        residuals = 1 / (1 + np.exp(differences @ weights))
        weights += residuals @ differences / len(pairs) - 0.001 * weights
    strengths = features @ weights
    threshold = np.sort(strengths)[8:10].mean()
    actual = collect_by_id(
        rank_by_preferences(
            make_corpus(spark, texts),
            make_df(spark, pairs, "winner long, loser long"),
            reject_share=1 / 3,
        )
    )
    expected = 1 / (1 + 3 / 7 * np.exp(threshold - strengths))
    assert [actual[doc_id]["score"] for doc_id in range(27)] == pytest.approx(
        expected, abs=1e-3
    )
    assert [actual[doc_id]["kept"] for doc_id in range(27)] == list(
        strengths > threshold
    )


def test_unmatched_labels_do_not_affect_scores(spark):
    source = {
        "documents": make_corpus(
            spark, [make_noisy_text(n % 2 * 80 + n) for n in range(20)]
        )
    }

    def compute_scores(n_labels):
        labels_df = spark.range(n_labels).selectExpr(
            "id AS doc_id", "int(1 - id % 2) AS quality"
        )
        return collect_by_id(
            pairwise_quality_scores(spark, source | {"labels": labels_df})
        )

    baseline = compute_scores(20)
    assert [baseline[doc_id]["predicted"] for doc_id in range(20)] == [1, 0] * 10
    assert compute_scores(1_000_000) == baseline


def test_documents_tied_at_quantile_threshold_are_kept(spark):
    documents_df = make_corpus(
        spark, [make_noisy_text(n) for n in (0, 50, 50, 50, 100)]
    )
    labels_df = make_df(spark, [(0, 1), (4, 0), (4, 1), (2, 7)], LABELS_SCHEMA)
    actual = collect_by_id(rank_by_labels(documents_df, labels_df, reject_share=0.4))
    assert [actual[doc_id]["kept"] for doc_id in range(5)] == [
        True,
        True,
        True,
        True,
        False,
    ]


@pytest.mark.parametrize("labels", [[], [(1, 0), (3, 0), (4, None)]])
def test_all_documents_tie_and_are_kept_when_a_label_class_is_missing(spark, labels):
    actual = collect_by_id(
        rank_by_labels(
            make_corpus(spark, EDGE_CASE_TEXTS), make_df(spark, labels, LABELS_SCHEMA)
        )
    )
    assert len(actual) == len(EDGE_CASE_TEXTS)
    assert {(round(row["score"], 2), row["kept"]) for row in actual.values()} == {
        (0.7, True)
    }
