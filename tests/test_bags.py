"""Test that digest-based multiset comparison matches a full row-by-row count."""

import random
from collections import Counter

import pytest

from martkit.operators import bags
from martkit.operators.bags import BagComparison
from martkit.plans.integrity import reconcile_sale_lines
from martkit.sources.inputs import read_tables
from martkit.sources.schemas import SALE_KEY, SchemaMismatchError
from tests.support import collect_rows

SCHEMA = "bucket int, a string, b string"


@pytest.mark.parametrize("filter_words", [1, 1024])
def test_differences_except_all_and_intersect_all_match_python_counter(
    spark, many_partitions, monkeypatch, filter_words
):
    monkeypatch.setattr(bags, "FILTER_WORDS", filter_words)
    rng = random.Random(4)
    values = [None, "", "x", "X", "x "]
    common_rows = [(n % 90 or None, *rng.choices(values, k=2)) for n in range(600)]
    left = (
        common_rows
        + common_rows[:7] * 2
        + [(100, None, "x"), (101, "x", "x"), (101, "x", "x")]
    )
    right = (
        common_rows
        + common_rows[4:12]
        + [(100, "x", None), (101, "X", "X"), (101, "X", "X")]
    )
    dfs = (spark.createDataFrame(rows, SCHEMA) for rows in (left, right))
    comparison = BagComparison.of(*dfs, ["bucket"])
    left_counts = Counter(left)
    right_counts = Counter(right)
    assert Counter(collect_rows(comparison.except_all())) == left_counts - right_counts
    assert (
        Counter(collect_rows(comparison.intersect_all())) == left_counts & right_counts
    )
    assert Counter(collect_rows(comparison.differences())) == Counter(
        (*row, left_counts[row], right_counts[row])
        for row in left_counts | right_counts
        if left_counts[row] != right_counts[row]
    )


def test_rejects_mismatched_column_types(spark):
    with pytest.raises(SchemaMismatchError):
        BagComparison.of(spark.range(1), spark.range(1).selectExpr("int(id)"), ["id"])


def test_digest_comparison_prunes_most_rows(spark, medium):
    lines_df, arrivals_df = read_tables(spark, medium, "detadoc", "detadoc_llegadas")
    candidates_df, _ = BagComparison.of(
        lines_df, arrivals_df, SALE_KEY, serial="nrolinea"
    ).suspect_rows()
    assert 0 < candidates_df.count() < 0.25 * lines_df.count()
    assert (
        BagComparison.of(lines_df, lines_df.repartition(3), SALE_KEY)
        .suspect_rows()[0]
        .isEmpty()
    )


def test_superseded_version_does_not_mask_missing_line(spark, tables):
    folder = tables(
        detadoc=[
            ("1", "F", "P", 1, 5),
            ("1", "F", "P", 2, 5),
            *[("2", "F", None, 1, None)] * 2,
        ],
        detadoc_llegadas=[
            ("1", "F", 7, "P", 1, 5, "2006-01-01"),
            ("1", "F", 7, "P", 2, 5, "2006-01-02"),
            *[("2", "F", 1, None, 1, None, "2006-01-01")] * 2,
        ],
    )
    assert collect_rows(reconcile_sale_lines(spark, folder)) == [
        ("1", "F", "P", 1, 5, 1, 0, -1),
        ("2", "F", None, 1, None, 2, 1, -1),
    ]
