"""Test that sketches meet their error bounds and samples are reproducible and keep sales intact."""

from decimal import Decimal

import pytest

from martkit.expected import get_expected_sql
from martkit.plans import estimates
from martkit.sources.inputs import read_table
from tests.support import (
    assert_count_near_expected,
    assert_same_table,
    collect_rows,
    run_sql,
    fetch_sql_rows,
)


def get_exact_sql(name):
    return get_expected_sql(estimates.approx_customers_per_brand, name)


def test_customers_per_brand_are_within_five_percent(spark, large):
    exact = fetch_sql_rows(get_exact_sql("exact_customers_per_brand"), large)
    estimated = collect_rows(estimates.approx_customers_per_brand(spark, large))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_customers_per_brand_ignore_duplicates_and_null_customers(spark, shop):
    assert collect_rows(estimates.approx_customers_per_brand(spark, shop)) == [
        ("M1", 1900, 1),
        ("M1", 2006, 3),
        ("M2", 2006, 1),
        ("M2", 2009, 1),
    ]


@pytest.mark.parametrize("data", ["large", "shop"])
def test_quantiles_are_input_values_within_rank_error_bound(spark, request, data):
    folder = request.getfixturevalue(data)
    amounts_by_brand = dict(
        fetch_sql_rows(get_exact_sql("sorted_amounts_per_brand"), folder)
    )
    result = collect_rows(estimates.approx_line_amount_quantiles(spark, folder))
    assert [row[0] for row in result] == sorted(amounts_by_brand)
    for brand, n, min_amount, *quantiles, max_amount in result:
        amounts = amounts_by_brand[brand]
        assert (n, min_amount, max_amount) == (len(amounts), amounts[0], amounts[-1])
        assert quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == estimate
            ]
            assert any(abs(rank - q * n) <= 0.005 * n + 1 for rank in ranks)


def test_quantiles_preserve_decimal_precision_beyond_double(spark, tables):
    price = Decimal("987654321012345.6789")
    folder = tables(
        detadoc=[("1", "F", "P", "1.01", price), ("1", "F", "Q", 1, 2)],
        producto=[("P", None, "M1"), ("Q", None, "M2")],
    )
    assert collect_rows(estimates.approx_line_amount_quantiles(spark, folder)) == [
        ("M1", 1, *[price * Decimal("1.01")] * 5),
        ("M2", 1, *[2] * 5),
    ]


def assert_heavy_hitters(result_df, folder):
    exact = dict(fetch_sql_rows(get_exact_sql("exact_lines_per_product"), folder))
    n = sum(exact.values())
    estimated = dict(collect_rows(result_df))
    assert {product for product, count in exact.items() if count >= 0.005 * n} <= set(
        estimated
    )
    for product, estimate in estimated.items():
        assert exact[product] >= 0.004 * n
        assert abs(estimate - exact[product]) <= 0.001 * n


@pytest.mark.parametrize("data", ["large", "shop"])
def test_most_sold_products(spark, request, data):
    folder = request.getfixturevalue(data)
    assert_heavy_hitters(estimates.approx_most_sold_products(spark, folder), folder)


def test_most_sold_products_when_sketch_capacity_is_exceeded(spark, tables):
    codes = ["just in"] * 1000 + ["just out"] * 799 + [""] * 5000
    codes += [f"rare {n}" for n in range(200_000 - len(codes))]
    folder = tables(detadoc=[("1", "F", code) for code in codes])
    source = {"detadoc": read_table(spark, folder, "detadoc").repartition(5)}
    assert_heavy_hitters(estimates.approx_most_sold_products(spark, source), folder)


def test_samples_about_ten_percent_of_each_doc_type_with_all_lines(spark, medium):
    sample_df = estimates.sample_whole_sales(spark, medium)
    expected_sql = f"FROM ({get_exact_sql('all_sales_with_lines')}) SEMI JOIN drawn USING (documento, tipodoc)"
    assert_same_table(
        sample_df.toArrow(), run_sql(expected_sql, medium, drawn=sample_df)
    )
    count_by_type_sql = "SELECT tipodoc, count(DISTINCT documento) FROM {} GROUP BY 1"
    sampled_counts = dict(
        fetch_sql_rows(count_by_type_sql.format("drawn"), medium, drawn=sample_df)
    )
    for doc_type, total in fetch_sql_rows(
        count_by_type_sql.format("documento"), medium
    ):
        assert_count_near_expected(sampled_counts[doc_type], total / 10)


def test_sample_depends_on_seed_but_not_on_partitioning(spark, tiny):
    repartitioned = {
        name: read_table(spark, tiny, name).repartition(7)
        for name in ("documento", "detadoc")
    }
    sample = collect_rows(estimates.sample_whole_sales(spark, tiny))
    assert sample == collect_rows(estimates.sample_whole_sales(spark, repartitioned))
    assert sample != collect_rows(estimates.sample_whole_sales(spark, tiny, seed=1))


def test_sampled_sale_without_lines_yields_one_row(spark, shop):
    sample_df = estimates.sample_whole_sales(spark, shop, chance=1.0)
    assert collect_rows(
        sample_df.where("documento IN ('009', '404')"), "documento", "producto"
    ) == [("009", None)]
