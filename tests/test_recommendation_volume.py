"""Tests that purchases stay bucketed, without extra shuffles, during recommendation clustering."""

import pytest

from martkit import sizing
from martkit.models import recommendations
from tests.small_shop import make_header
from tests.support import get_physical_plan, collect_rows
from tests.volumes import count_shuffled_rows, written_shuffles


@pytest.fixture
def purchases(tables):
    customer_ids = [f"C{n}" for n in range(30)]
    return tables(
        documento=[
            make_header(customer_id, "F", customer_id, "2009-01-01", None, None, None)
            for customer_id in customer_ids
        ],
        detadoc=[(customer_ids[n % 30], "F", f"P{n * n % 41}", 1) for n in range(240)],
        producto=[(f"P{n}",) for n in range(41)],
    )


def test_each_iteration_shuffles_purchases_once(
    spark, purchases, configured, monkeypatch
):
    with configured({"spark.sql.autoBroadcastJoinThreshold": "1"}):
        with written_shuffles() as shuffles:
            baseline_rows = collect_rows(
                recommendations.recommend_products(spark, purchases, passes=1)
            )
        assert count_shuffled_rows(shuffles, "times") == 0
        assert 0 < count_shuffled_rows(shuffles, "say") <= 240

        monkeypatch.setattr(sizing, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(recommendations, "_VOTERS_PER_PART", 2)
        monkeypatch.setattr(recommendations, "_PLACES_PER_ROW", 3)
        assert (
            collect_rows(recommendations.recommend_products(spark, purchases, passes=1))
            == baseline_rows
        )


@pytest.mark.parametrize("size, sent", [(10, True), (sizing.BROADCAST_ROWS + 1, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(spark, configured, size, sent):
    with configured({"spark.sql.autoBroadcastJoinThreshold": "1"}):
        joined_df = spark.range(20).join(
            sizing.broadcast_if_small(spark.range(10), size), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == sent
