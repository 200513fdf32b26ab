"""Quality ranking learned from pairwise preferences with a Bradley-Terry (1952) model.

A document's *strength* is a weighted sum of features computed only from its text. One document is
preferred to another with probability ``sigmoid(difference of strengths)``, so the weights minimise
a logistic loss on feature differences. Pairs give only a relative ordering, so the pass threshold
is set at a quantile of the strengths across the whole corpus.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, xxhash64

from martkit.llm.batches import Columns, map_texts
from martkit.llm.corpus import select_ids_and_texts
from martkit.llm.measures import TextMetrics
from martkit.llm.steps import store

PASS_SCORE = 0.7

# Strengths are quantized to integer counts of this step. Features lie between 0 and 1, so the
# number of distinct strengths is bounded by the weights rather than the corpus size.
_STEP = 0.001
_RIDGE_PENALTY = 1e-3
_PAIRS_PER_LABEL = 4
_NEWTON_STEPS = 50
_QUANTILES = np.linspace(0, 1, 1001)


def rank_by_preferences(
    documents: DataFrame,
    preferences: DataFrame,
    *,
    reject_share: float,
    max_pairs: int = 50_000,
) -> DataFrame:
    """Score every document with a model trained on (``winner``, ``loser``) pairs of doc ids.

    Returns ``doc_id``, ``score`` (between 0 and 1, increasing with strength) and ``kept``. Scores
    are shifted so that ``PASS_SCORE`` falls at the ``reject_share`` quantile of all documents;
    documents tied at that quantile are kept. The weights are fitted on a deterministic sample of
    at most ``max_pairs`` distinct pairs. Pairs with a null or unknown id are ignored, and if there
    are no pairs, all documents tie.

    A null text is scored as empty, and long texts are not truncated. Rows with a null ``doc_id``
    are dropped, and duplicate ids keep the greatest text. Other columns are ignored, and an empty
    corpus returns no rows.
    """
    if not 0 <= reject_share <= 1:
        raise ValueError("reject_share must lie between 0 and 1")
    features = _compute_features(documents)
    pairs = preferences.select("winner", "loser").distinct()
    for side in ("winner", "loser"):
        pairs = pairs.join(features.select("doc_id").toDF(side), side, "left_semi")
    pairs = _sample_by_hash(pairs.select("winner", "loser"), max_pairs)
    for side in ("winner", "loser"):
        pairs = pairs.join(features.toDF(side, f"of_{side}"), side)
    pairs = pairs.toArrow().sort_by([("winner", "ascending"), ("loser", "ascending")])
    weights = fit_weights(
        _to_feature_matrix(pairs["of_winner"]) - _to_feature_matrix(pairs["of_loser"])
    )
    ranking = _Ranking.of(features, weights)
    return ranking.scores(ranking.cuts(np.array([reject_share]))[0])


def rank_by_labels(
    documents: DataFrame,
    labels: DataFrame,
    *,
    reject_share: float | None = None,
    max_labels: int = 20_000,
) -> DataFrame:
    """Like ``rank_by_preferences``, but trained on ``doc_id`` and ``label`` (1 = good, 0 = bad).

    In a deterministic sample of at most ``max_labels`` labelled documents, each positive example
    is paired with a few negatives. If ``reject_share`` is omitted, the threshold is the corpus
    quantile that maximises accuracy on the sample. Null or other label values and labels of unknown
    documents are ignored; a document with conflicting labels counts as negative. Unless both
    classes are present, all documents tie and are kept. Document edge cases are handled as in
    ``rank_by_preferences``.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("reject_share must lie between 0 and 1")
    features = _compute_features(documents)
    label = col("label").cast("int")
    valid_labels = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"))
    )
    valid_labels = valid_labels.join(features, "doc_id", "left_semi")
    sample = (
        _sample_by_hash(valid_labels, max_labels)
        .join(features, "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = _to_feature_matrix(sample["features"])
    is_positive = sample["label"].to_numpy() == 1
    weights = fit_weights(
        _paired_differences(feature_matrix[is_positive], feature_matrix[~is_positive])
    )
    ranking = _Ranking.of(features, weights)
    if reject_share is not None or not weights.any():
        return ranking.scores(ranking.cuts(np.array([reject_share or 0]))[0])

    thresholds = ranking.cuts(_QUANTILES)
    strengths = feature_matrix @ weights / _STEP
    net_correct = np.searchsorted(np.sort(strengths[~is_positive]), thresholds)
    net_correct -= np.searchsorted(np.sort(strengths[is_positive]), thresholds)
    best = thresholds[net_correct == net_correct.max()]
    return ranking.scores(best[np.abs(best - (best[0] + best[-1]) / 2).argmin()])


def fit_weights(differences: np.ndarray) -> np.ndarray:
    """Minimise mean logistic loss on winner-minus-loser features, with a small ridge penalty."""
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    for _ in range(_NEWTON_STEPS if n_pairs else 0):
        error_prob = (1 - np.tanh(differences @ weights / 2)) / 2
        gradient = _RIDGE_PENALTY * weights - differences.T @ error_prob / n_pairs
        hessian = (
            (differences.T * (error_prob * (1 - error_prob))) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian + _RIDGE_PENALTY * np.eye(n_features), gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return one row of features per text, each between 0 and 1."""
    metrics = TextMetrics(texts)
    n_words, n_chars, n_lines = (
        np.maximum(count, 1)
        for count in (metrics.n_words, metrics.word_chars, metrics.n_lines)
    )
    features = [
        *(np.exp(-metrics.n_words / scale) for scale in (5, 20, 80)),
        n_chars / n_words / 20,
        n_lines / n_words,
        metrics.n_symbols / n_words,
        metrics.n_dup_lines / n_lines,
        metrics.n_repeat_words / n_words,
        np.sqrt(metrics.n_repeat_words / n_words) * (1 - np.exp(-metrics.n_words / 80)),
        metrics.doubled_words() / n_words * 3,
        metrics.count(range(ord("A"), ord("Z") + 1)) / n_chars,
        metrics.count(range(ord("a"), ord("z") + 1)) / n_chars,
        metrics.count(b"0123456789") / n_chars,
        metrics.count(range(0xC0, 0x100)) / n_chars,
        metrics.count(b"!?") / n_words,
        metrics.count(b".") / n_words,
        metrics.count(b",;:") / n_words,
        metrics.count(b"|") / n_words,
        metrics.count(b"{}[]=\\/_~^") / n_words,
    ]
    return np.minimum(np.column_stack(features), 1)


@dataclass(frozen=True)
class _Ranking:
    """Per-document strengths and their exact histogram."""

    _strengths: DataFrame
    _levels: np.ndarray
    _counts: np.ndarray

    @classmethod
    def of(cls, features: DataFrame, weights: np.ndarray) -> "_Ranking":
        weighted_sum = sum(
            col("features")[i] * weight for i, weight in enumerate(weights.tolist())
        )
        strengths = features.select(
            "doc_id", F.round(weighted_sum / _STEP).cast("long").alias("strength")
        )
        histogram = strengths.groupBy("strength").count().toArrow().sort_by("strength")
        return cls(
            strengths, histogram["strength"].to_numpy(), histogram["count"].to_numpy()
        )

    def cuts(self, quantiles: np.ndarray) -> np.ndarray:
        """Return thresholds midway between each quantile's strength and the next lower strength."""
        if not len(self._levels):
            return np.zeros(len(quantiles))
        n_rejected = np.round(quantiles * self._counts.sum())
        lowest_kept = np.searchsorted(np.cumsum(self._counts), n_rejected, side="right")
        levels = np.concatenate(
            [self._levels[:1] - 1, self._levels, self._levels[-1:] + 1]
        )
        return (levels[lowest_kept] + levels[lowest_kept + 1]) / 2

    def scores(self, threshold: float) -> DataFrame:
        margin = (col("strength") - float(threshold)) * _STEP
        score = _sigmoid(margin + log(PASS_SCORE / (1 - PASS_SCORE)))
        return self._strengths.select(
            "doc_id", score.alias("score"), (score >= PASS_SCORE).alias("kept")
        )


def _sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def _compute_features(documents: DataFrame) -> DataFrame:
    def featurize_batch(texts: list[bytes], batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "features": list(extract_text_features(texts)),
        }

    schema = "doc_id long, features array<double>"
    return store(map_texts(select_ids_and_texts(documents), featurize_batch, schema))


def _sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest hashes, dropping most others before the shuffle."""
    df = store(df)
    normalized_hash = xxhash64(*df.columns) / 2.0**64 + 0.5
    candidates = df.where(normalized_hash <= (2 * size + 100) / max(df.count(), 1))
    return candidates.orderBy(normalized_hash, *df.columns).limit(size)


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    n_features = extract_text_features([b""]).shape[1]
    return features.combine_chunks().flatten().to_numpy().reshape(-1, n_features)


def _paired_differences(winners: np.ndarray, losers: np.ndarray) -> np.ndarray:
    """Return winner-minus-loser differences for a seeded pairing that uses rows evenly per side."""
    if not len(winners) or not len(losers):
        return winners[:0]
    n_pairs = _PAIRS_PER_LABEL * max(len(winners), len(losers))
    loser_indices = np.random.default_rng(0).permutation(n_pairs) % len(losers)
    return winners[np.arange(n_pairs) % len(winners)] - losers[loser_indices]
