"""Test that models beat simple baselines on held-out data without target leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from martkit.expected import get_expected_sql
from martkit.models.baskets import products_bought_together
from martkit.models.demand import forecast_medicine_demand
from martkit.models.recommendations import recommend_products
from martkit.models.risk import predict_detractors, predict_late_instalments
from martkit.models.segments import customer_segments
from martkit.sources.inputs import read_table
from martkit.sources.schemas import INPUT_SCHEMAS
from martkit.sources.tables import Database
from tests.small_shop import make_customer, make_header
from tests.support import assert_same_table, collect_rows, run_sql, fetch_sql_rows


def load_with_modified_table(spark, folder, table, transform):
    source = {name: read_table(spark, folder, name) for name in INPUT_SCHEMAS}
    return source | {table: transform(source[table])}


def assert_same_predictions(left_df, right_df, *key_and_prediction):
    left = collect_rows(left_df, *key_and_prediction)
    right = collect_rows(right_df, *key_and_prediction)
    assert [row[:-1] for row in left] == [row[:-1] for row in right]
    assert [row[-1] for row in left] == pytest.approx(
        [row[-1] for row in right], abs=1e-9
    )


def check_and_get_relative_error(spark, folder, job, labels_query_name, label_col):
    """Validate a job's rows and labels; return its Brier score relative to a base-rate baseline."""
    result = job(spark, folder)
    labels_sql = get_expected_sql(job, labels_query_name)
    held_out = run_sql(
        f"SELECT * EXCLUDE (held_out) FROM ({labels_sql}) WHERE held_out", folder
    )
    assert_same_table(result.drop("probabilidad").toArrow(), held_out)
    assert all(0 <= prob <= 1 for (prob,) in collect_rows(result, "probabilidad"))
    [(base_rate,)] = fetch_sql_rows(
        f"SELECT avg({label_col}::INT) FROM ({labels_sql}) WHERE NOT held_out", folder
    )
    labels, probs = np.array(
        collect_rows(result.dropna(subset=label_col), label_col, "probabilidad")
    ).T
    return np.mean((labels - probs) ** 2) / np.mean((labels - base_rate) ** 2)


def test_itemsets_match_brute_force_with_very_large_baskets(spark, tables):
    rng = Random(1)
    codes = [f"P{n:03}" for n in range(700)]
    small_baskets = [{code} for code in codes for _ in range(10)]
    small_baskets += [set(rng.sample(codes[:9], rng.randint(2, 5))) for _ in range(150)]
    large_baskets = [set(codes), set(codes[3:])]
    lines = [
        (str(n), "F", code)
        for n, basket in enumerate(small_baskets + large_baskets)
        for code in basket
    ]
    folder = tables(detadoc=lines + lines[-50:] + [("nothing", "F", None)])

    counts = Counter(
        items
        for basket in small_baskets
        for k in (2, 3, 4, 5)
        for items in combinations(sorted(basket), k)
    )
    for items in counts:
        counts[items] += sum(basket.issuperset(items) for basket in large_baskets)
    expected = [
        ("|".join(items), len(items), n, n / len(small_baskets + large_baskets))
        for items, n in counts.items()
        if n >= 10
    ]
    assert {size for _, size, _, _ in expected} >= {2, 3}
    assert collect_rows(products_bought_together(spark, folder)) == sorted(expected)


def mine_itemsets_with_pair(spark, tables, baskets):
    """Add ten {A, B} baskets and return the frequent itemsets with their counts."""
    baskets = [*baskets, *[["A", "B"]] * 10]
    lines = [
        (str(n), "F", str(code)) for n, basket in enumerate(baskets) for code in basket
    ]
    return collect_rows(
        products_bought_together(spark, tables(detadoc=lines)), "productos", "canastas"
    )


def test_itemset_mining_handles_thousands_of_frequent_products(spark, tables):
    ring_pairs = [(n, (n + step) % 1900) for n in range(1900) for step in range(1, 6)]
    assert mine_itemsets_with_pair(spark, tables, ring_pairs + [range(1900)] * 6) == [
        ("A|B", 10)
    ]


def test_identical_baskets_below_min_support_are_not_expanded(spark, tables):
    singletons = [[code] for code in range(141)]
    baskets = [range(101), range(101, 141), *singletons] * 5
    assert mine_itemsets_with_pair(spark, tables, baskets) == [("A|B", 10)]


def run_monthly_forecasts(spark, tables, quantity_fn):
    """Forecast demand for medicines 1 and 2 from three years of monthly orders."""
    months = [
        date(year, month, 1) for year in (2021, 2022, 2023) for month in range(1, 13)
    ]
    lines = [
        (n, medicine, quantity_fn(medicine, month))
        for n, month in enumerate(months)
        for medicine in (1, 2)
    ]
    folder = tables(
        ordenes_compra=[(n, None, month) for n, month in enumerate(months)],
        detalle_ordenes_compra=[(line_id, *line) for line_id, line in enumerate(lines)],
    )
    forecasts = [
        row[-1] for row in collect_rows(forecast_medicine_demand(spark, folder))
    ]
    return forecasts[:12], forecasts[12:]


@pytest.mark.parametrize("peak", [100, 210, 900])
def test_forecast_attributes_seasonal_peak_to_correct_medicine(spark, tables, peak):
    steady, seasonal = run_monthly_forecasts(
        spark,
        tables,
        lambda medicine, month: 100 if medicine == 1 else peak * (month.month == 6),
    )
    assert steady == pytest.approx([100] * 12, rel=0.1)
    assert seasonal[5] == pytest.approx(peak, rel=0.15) and sum(seasonal) < 1.05 * peak


def test_forecast_extrapolates_steep_trend(spark, tables):
    first, second = run_monthly_forecasts(
        spark, tables, lambda n, month: 100 * n * (month.year - 2020)
    )
    assert first + second == pytest.approx([400] * 12 + [800] * 12)


def test_forecast_is_robust_to_single_bulk_order_for_one_medicine(spark, tables):
    outlier_key = 2, date(2022, 6, 1)
    first, second = run_monthly_forecasts(
        spark, tables, lambda *key: 100_000 if key == outlier_key else 100
    )
    assert first + second == pytest.approx([100] * 24, rel=0.01)


def test_forecast_beats_seasonal_naive_baseline(spark, medium, location):
    result = forecast_medicine_demand(spark, medium, location=location)
    actual = run_sql(
        get_expected_sql(forecast_medicine_demand, "demand_beside_last_year"), medium
    )
    assert_same_table(
        result.drop("pronostico").toArrow(), actual.drop_columns("last_year")
    )
    demand = actual["demanda"].to_numpy()
    last_year = actual["last_year"].to_numpy()
    forecast = np.array([row[-1] for row in collect_rows(result)], dtype=float)
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    assert ((demand - forecast) ** 2).sum() <= 0.8 * ((demand - last_year) ** 2).sum()
    stored = spark.table(f"{Database(spark, location).name}.pronosticos_demanda")
    assert stored.count() == actual.num_rows


def test_forecast_does_not_use_holdout_year(spark, tiny):
    history = load_with_modified_table(
        spark, tiny, "ordenes_compra", lambda df: df.where("year(fecha_emision) < 2024")
    )
    assert_same_predictions(
        forecast_medicine_demand(spark, tiny),
        forecast_medicine_demand(spark, history),
        *("medicamento_id", "mes", "pronostico"),
    )


def test_forecast_captures_seasonality_and_ignores_one_off_bulk_order(spark, tables):
    months = [date(year, month, 1) for year in (2022, 2023) for month in range(1, 13)]
    lines = [
        (order, medicine, 30 if (medicine == 1) == (month.month <= 6) else 10)
        for order, month in enumerate(months)
        for medicine in (1, 2)
        for _ in range(2000 if month == date(2023, 3, 1) else 50)
    ]
    folder = tables(
        ordenes_compra=[(order, None, month) for order, month in enumerate(months)],
        detalle_ordenes_compra=[(line_id, *line) for line_id, line in enumerate(lines)],
    )
    forecasts = [
        row[-1] for row in collect_rows(forecast_medicine_demand(spark, folder))
    ]
    assert forecasts == pytest.approx([1500] * 6 + [500] * 12 + [1500] * 6, rel=0.02)


def test_forecast_from_a_single_month_is_flat(spark, shop):
    assert collect_rows(forecast_medicine_demand(spark, shop)) == [
        (1, date(2024, month, 1), 0, 20.0) for month in range(1, 13)
    ]


def test_detractor_model_beats_base_rate(spark, medium):
    task = predict_detractors, "labelled_sales", "detractor"
    assert check_and_get_relative_error(spark, medium, *task) <= 0.85


def test_holdout_scores_do_not_leak_into_detractor_model(spark, tiny):
    score = when(F.year("fecha") < 2009, col("satisfaccion"))
    masked = load_with_modified_table(
        spark, tiny, "documento", lambda df: df.withColumn("satisfaccion", score)
    )
    assert_same_predictions(
        predict_detractors(spark, tiny),
        predict_detractors(spark, masked),
        *("documento", "tipodoc", "probabilidad"),
    )


def test_probability_is_constant_with_fewer_than_two_training_classes(spark, tables):
    promoter_sale = make_header("1", "F", "C", "2008-01-01", None, None, 10)
    holdout_sale = make_header("2", "F", "C", "2009-01-01", None, None, None)
    assert collect_rows(
        predict_detractors(spark, tables(documento=[holdout_sale])), "probabilidad"
    ) == [(0.5,)]
    result = predict_detractors(
        spark, tables(documento=[promoter_sale, promoter_sale, holdout_sale])
    )
    assert collect_rows(result, "probabilidad") == [(1 / 3,)]


def test_late_instalment_model_beats_base_rate(spark, medium):
    task = predict_late_instalments, "labelled_instalments", "atrasada"
    assert check_and_get_relative_error(spark, medium, *task) <= 0.95


def test_holdout_payments_and_ratings_do_not_leak_into_instalment_model(spark, tiny):
    paid_at = when(F.year("fevence") < 2009, col("fepago"))
    masked = load_with_modified_table(
        spark, tiny, "cronograma", lambda df: df.withColumn("fepago", paid_at)
    )
    masked["cliente"] = masked["cliente"].where("year(fechacarga) < 2009")
    assert_same_predictions(
        predict_late_instalments(spark, tiny),
        predict_late_instalments(spark, masked),
        *("documento", "tipodoc", "nrocuota", "probabilidad"),
    )


def test_segments_have_low_inertia_and_are_ordered_by_value(spark, medium):
    result = customer_segments(spark, medium)
    expected_rfm = run_sql(
        get_expected_sql(customer_segments, "customer_measures"), medium
    )
    assert_same_table(result.drop("segmento").toArrow(), expected_rfm)
    recency, frequency, monetary, segment = np.array(
        collect_rows(result.drop("cliente")), dtype=float
    ).T
    features = np.column_stack([recency, np.log(frequency), np.log1p(monetary.clip(0))])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == {0, 1, 2, 3, 4}
    centroids = np.array(
        [features[segment == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    assert ((features - centroids[segment.astype(int)]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2], reverse=True)


def test_identical_customers_form_one_segment(spark, tables):
    folder = tables(
        documento=[
            make_header(code, "N", code, "2010-06-30 23:59", None, None, None)
            for code in "AB"
        ],
        detadoc=[(code, "N", "P", -1, 5) for code in "AB"],
        cliente=[make_customer(code, code) for code in "AB"],
    )
    assert collect_rows(customer_segments(spark, folder)) == [
        ("A", 1, 1, -5, 0),
        ("B", 1, 1, -5, 0),
    ]


def test_recommendations_beat_best_seller_baseline(spark, medium):
    train_source = load_with_modified_table(
        spark, medium, "documento", lambda df: df.where("fecha < '2009-07-01'")
    )
    owned = defaultdict(set)
    held_out = defaultdict(set)
    recommendations_by_buyer = defaultdict(list)
    purchases = fetch_sql_rows(
        get_expected_sql(recommend_products, "first_purchases"), medium
    )
    for buyer, product, purchased_at in purchases:
        (owned if purchased_at < datetime(2009, 7, 1) else held_out)[buyer].add(product)
    for buyer, rank, product, score in collect_rows(
        recommend_products(spark, train_source)
    ):
        recommendations_by_buyer[buyer].append((rank, product, score))
    buyer_counts = Counter(
        product for products in owned.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert recommendations_by_buyer.keys() == owned.keys()
    hits = best_seller_hits = 0
    for buyer, recommendations in recommendations_by_buyer.items():
        ranks, products, scores = zip(*recommendations)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(products) - owned[buyer]) == 10
        hits += len(held_out[buyer].intersection(products))
        unowned = [product for product in best_sellers if product not in owned[buyer]]
        best_seller_hits += len(held_out[buyer].intersection(unowned[:10]))
    assert hits >= 1.3 * best_seller_hits


def test_recommends_remaining_products_when_customer_owns_nearly_all(spark, tables):
    codes = [f"P{n:04}" for n in range(2500)]
    buyers = ("big", "small")
    folder = tables(
        documento=[
            make_header(name, "F", name, "2009-01-01", None, None, None)
            for name in buyers
        ],
        detadoc=[("big", "F", code, 1) for code in codes[:-2]]
        + [("small", "F", code, 1) for code in (*codes[-2:], "unknown", None)],
        producto=[(code,) for code in codes],
    )
    result = recommend_products(spark, folder, count=3, passes=1)
    assert collect_rows(result, "cliente", "puesto", "producto") == [
        ("big", 1, "P2498"),
        ("big", 2, "P2499"),
        ("small", 1, "P0000"),
        ("small", 2, "P0001"),
        ("small", 3, "P0002"),
    ]
