"""Tests for reports on small fixture tables, checked against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

from martkit.plans import (
    customers,
    integrity,
    purchasing,
    receivables,
    sales,
    summaries,
)
from tests.small_shop import make_header
from tests.support import collect_rows


def test_amount_band_bounds_are_exclusive(spark, shop):
    assert collect_rows(sales.lines_in_amount_band(spark, shop), "montos") == [
        (30_000,),
        (30_000,),
        (50_000,),
    ]
    custom_band_df = sales.lines_in_amount_band(
        spark, shop, product="PR02", low=Decimal("37.4"), high=99
    )
    assert collect_rows(custom_band_df, "montos") == [(Decimal("37.5"),)] * 2


def test_join_ignores_document_type_unless_match_doc_type_is_set(spark, shop):
    january_filters = {"customer": "CL10", "months": [1]}
    assert (
        sales.customer_purchases_in_months(spark, shop, **january_filters).count() == 2
    )
    matched_df = sales.customer_purchases_in_months(
        spark, shop, **january_filters, match_doc_type=True
    )
    assert collect_rows(matched_df) == [("Ana", "10", datetime(2006, 1, 2, 10), "PR01")]


def test_yearly_detail_repeats_lines_for_duplicates_and_versions(spark, shop):
    subtotals = collect_rows(
        sales.yearly_sales_detail(spark, shop, year="2009"), "subtotal"
    )
    assert subtotals == [(Decimal("37.5"),)] * 4 + [(None,)] * 2
    detail_df = sales.yearly_sales_detail(spark, shop, year=2006, match_doc_type=True)
    assert collect_rows(detail_df.where("tipodoc = 'B'"), "cliente", "subtotal") == [
        ("Alberto", 50_000),
        ("Beto", 50_000),
        ("Beto", 50_000),
    ]


def test_weekdays_are_sorted_by_sales_descending_then_name(spark, shop):
    expected = [("Friday", 50_000), ("Tuesday", 30_000), ("Wednesday", 30_000)]
    assert sales.top_weekdays(spark, shop).collect() == expected
    assert (
        sales.weekday_sales_above_threshold(spark, shop, threshold=20_000).collect()
        == expected
    )
    assert sales.top_weekdays(spark, shop, quarter=2).collect() == [
        ("Saturday", 100_000)
    ]


def test_duplicate_headers_count_twice_and_null_sums_rank_last(spark, tables):
    monday_header = make_header("1", "N", "C", "2006-01-02", None, None, None)
    input_dir = tables(
        documento=[
            monday_header,
            monday_header,
            make_header("2", "F", "C", "2006-01-06", None, None, None),
        ],
        detadoc=[("1", "N", "P", "-0.01", "0.0001"), ("2", "F", "P", None, 1)],
        producto=[("P", None, "M1")],
    )
    assert sales.top_weekdays(spark, input_dir).collect() == [
        ("Monday", Decimal("-0.000002")),
        ("Friday", None),
    ]


def test_distinct_credit_customers_uses_only_latest_customer_version(spark, shop):
    sale_counts_df = (
        sales.credit_customers_per_sale(spark, shop).groupBy("nombre").count()
    )
    assert collect_rows(sale_counts_df) == [("CL10", 4), ("CL11", 2), ("CL13", 1)]
    distinct_df = customers.distinct_credit_customers(spark, shop)
    assert collect_rows(distinct_df, "cliente", "documentos") == [
        ("CL10", 3),
        ("CL13", 1),
    ]


def test_history_merges_unchanged_versions(spark, shop):
    assert collect_rows(
        customers.customer_history(spark, shop).where("idcliente = 'CL11'")
    ) == [
        ("CL11", 1, "MEDIA", "Z1", datetime(2005, 1, 1), datetime(2008, 1, 1)),
        ("CL11", 2, "ALTA", "Z1", datetime(2008, 1, 1), None),
    ]


def test_customer_version_is_effective_from_its_load_timestamp(spark, tables):
    timestamps = [
        "2005-12-31",
        "2006-01-01",
        "2006-06-01 11:59:59.999999",
        "2006-06-01 12:00",
    ]
    input_dir = tables(
        documento=[
            make_header(str(n), "F", "C", sold_at, None, None, 9)
            for n, sold_at in enumerate(timestamps)
        ],
        detadoc=[(str(n), "F", "P", 1, 10**n) for n in range(4)],
        cliente=[
            {
                "cliente": "C",
                "calificacion": "b",
                "zona": "Z",
                "fechacarga": "2006-01-01",
            },
            {
                "cliente": "C",
                "calificacion": "a",
                "zona": "Z",
                "fechacarga": "2006-06-01 12:00",
            },
        ],
        zona=[("Z", None, "7")],
    )
    assert collect_rows(customers.sales_by_category_at_sale_time(spark, input_dir)) == [
        (2006, "7", "ALTA", 1, 1000),
        (2006, "7", "MEDIA", 1, 110),
    ]


def test_customers_are_grouped_by_tax_id_or_name_without_cross_matching(spark, shop):
    groups_df = customers.duplicate_customer_groups(spark, shop)
    assert collect_rows(groups_df.where("miembros > 1")) == [
        ("CL10", "CL10", 2),
        ("CL11", "CL11", 2),
        ("CL12", "CL10", 2),
        ("CL13", "CL11", 2),
    ]


def test_sellers_with_equal_sales_have_same_rank(spark, shop):
    ranking_df = summaries.seller_ranking_by_store(spark, shop).where("anual = 2006")
    assert collect_rows(ranking_df, "idpersonal", "puesto") == [
        ("01", 1),
        ("03", 2),
        ("04", 2),
    ]


def test_overdue_instalments_at_aging_bucket_boundaries(spark, shop):
    aging_df = receivables.overdue_instalments_by_customer(spark, shop)
    assert collect_rows(aging_df) == [("CL10", 4, 10, 50, 40, 91)]
    earlier_aging_df = receivables.overdue_instalments_by_customer(
        spark, shop, as_of=date(2009, 10, 2)
    )
    assert collect_rows(earlier_aging_df) == [("CL10", 1, 40, 0, 0, 1)]


def test_reconciliation_tolerance_is_inclusive(spark, shop):
    schedules_df = receivables.schedules_not_matching_sales(spark, shop)
    assert collect_rows(schedules_df, "documento") == [("003",), ("007",)]
    orders_df = purchasing.reconcile_purchase_estimates(spark, shop).where(
        "orden_id <= 5"
    )
    assert collect_rows(orders_df, "orden_id", "repetidas", "incoherentes") == [
        (2, 0, 1),
        (5, 1, 0),
    ]


def test_key_check_distinguishes_exact_duplicates_from_conflicts(spark, tables):
    zones = [
        ("Z1", "a"),
        ("Z1", "a"),
        ("Z2", "a"),
        ("Z2", None),
        (None, "a"),
        (None, "b"),
    ]
    report_df = integrity.check_input_keys(spark, tables(zona=zones))
    assert collect_rows(report_df.where("filas > 0")) == [("zona", 6, 1, 2, 1)]
