"""Test that incremental loads handle out-of-order and repeated data without loss or duplicates."""

from datetime import date
from pathlib import Path

import pytest

from martkit.mart.increments import (
    CURRENT_COLLECTIONS_VIEW,
    DAILY_SALES_SCHEMA,
    compact_instalments,
    read_current_instalments,
    instalment_fact_table,
    load_fact_collections,
    load_fact_sales_incremental,
    merge_arrived_sales,
    merge_instalments,
    refresh_daily_sales,
)
from martkit.mart.store import Mart
from martkit.sources.tables import Database
from tests.small_shop import INSTALMENTS, LINE_ARRIVALS, TABLES, make_header
from tests.support import collect_rows

DAY = date(2009, 3, 1)


def make_sale(doc_number, arrived):
    return make_header(
        doc_number, "F", None, "2009-03-01", None, None, None, arrived=arrived
    )


def line(doc_number):
    return doc_number, "F", "P", 1, 10


def list_parquet_files(location, table):
    return set(Path(location, table).rglob("*.parquet"))


def test_daily_sales_refresh_is_idempotent(spark, shop, location):
    first_run = collect_rows(refresh_daily_sales(spark, shop, location=location))
    assert (date(2006, 1, 2), 2, 2, 20_099, "updated") in first_run
    files_before = list_parquet_files(location, "")
    merge_arrived_sales(
        Database(spark, location).table("ventas_diarias", DAILY_SALES_SCHEMA), shop
    )
    assert (
        collect_rows(refresh_daily_sales(spark, shop, location=location)) == first_run
    )
    assert list_parquet_files(location, "") == files_before


def test_tied_and_out_of_order_headers_and_late_lines_match_full_load(
    spark, tables, location
):
    headers = [
        make_sale("first", "2009-03-05"),
        make_sale("no lines yet", "2009-03-04"),
    ]
    partial_source = tables(documento=headers, detadoc=[line("first")])
    refresh_daily_sales(spark, partial_source, location=location)
    headers += [
        make_sale("tied", "2009-03-05"),
        make_sale("earlier", "2009-03-02"),
        headers[0],
    ]
    full_source = tables(
        documento=headers, detadoc=[line(row[0]) for row in headers[:4]]
    )
    assert collect_rows(refresh_daily_sales(spark, full_source, location=location)) == [
        (DAY, 4, 4, 40, "inserted")
    ]


@pytest.mark.parametrize("table", ["ventas_diarias_documentos", "ventas_diarias"])
def test_interrupted_refresh_completes_on_retry(spark, tables, location, crash, table):
    initial_rows = {
        "documento": [make_sale("1", "2008-12-31")],
        "detadoc": [line("1"), line("2")],
    }
    result_df = refresh_daily_sales(spark, tables(**initial_rows), location=location)
    assert collect_rows(result_df) == [(DAY, 1, 1, 10, "kept")]
    new_source = tables(**initial_rows | {"documento": [make_sale("2", "2009-03-01")]})
    with crash(table):
        refresh_daily_sales(spark, new_source, location=location)
    result_df = refresh_daily_sales(spark, new_source, location=location)
    assert collect_rows(result_df) == [(DAY, 2, 2, 20, "updated")]


def test_rejects_headers_with_null_arrival_time(spark, tables, location):
    folder = tables(
        documento=[make_sale("1", "2008-01-01"), ("2", "F")], detadoc=[line("1")]
    )
    with pytest.raises(ValueError, match="fechacarga"):
        refresh_daily_sales(spark, folder, location=location)
    assert not list_parquet_files(location, "")


def test_line_fact_table_is_append_only(spark, shop, tables, location, crash):
    first_run = collect_rows(
        load_fact_sales_incremental(spark, shop, location=location)
    )
    files_before = list_parquet_files(location, "factventas_lineas")
    late_line = ("001", "F", 2, None, 1, 1, "2005-01-01")
    new_source = tables(**TABLES | {"detadoc_llegadas": [*LINE_ARRIVALS, late_line]})
    with crash("factventas_lineas"):
        load_fact_sales_incremental(spark, new_source, location=location)
    second_run = collect_rows(
        load_fact_sales_incremental(spark, new_source, location=location)
    )
    assert [row for row in second_run if row[:3] != late_line[:3]] == first_run and len(
        second_run
    ) == 4
    assert files_before < list_parquet_files(location, "factventas_lineas")


def test_payment_upsert_is_idempotent_and_atomic(spark, shop, tables, location, crash):
    result_df = load_fact_collections(spark, shop, location=location)
    assert collect_rows(
        result_df, "documento", "nrocuota", "idfechapago", "atraso", "accion"
    )[:4] == [
        ("001", 1, date(2006, 1, 2), -30, "kept"),
        ("001", 2, date(2006, 7, 1), 1, "kept"),
        ("003", 1, None, None, "inserted"),
        ("003", 2, date(2010, 1, 1), 32, "inserted"),
    ]
    mart = Mart(spark, location)
    rows_before = collect_rows(instalment_fact_table(mart).read())
    payment = ("007", "F", 1, 5, "2009-01-01", "2010-01-01")
    new_source = tables(**TABLES | {"cronograma": [*INSTALMENTS[:10], payment]})
    with crash("factcobranzas"):
        merge_instalments(mart, new_source, run=2)
    assert collect_rows(instalment_fact_table(mart).read()) == rows_before

    rows_after = collect_rows(
        load_fact_collections(spark, new_source, location=location)
    )
    expected_dates = date(2010, 1, 1), date(2009, 1, 1)
    assert rows_after[-1] == (
        "007",
        "F",
        1,
        None,
        None,
        None,
        *expected_dates,
        5,
        365,
        "updated",
    )
    files_before = list_parquet_files(location, "factcobranzas")
    assert (
        collect_rows(load_fact_collections(spark, new_source, location=location))
        == rows_after
    )
    assert list_parquet_files(location, "factcobranzas") == files_before


def test_each_payment_appends_one_row_and_compaction_preserves_facts(
    spark, shop, tables, location
):
    load_fact_collections(spark, shop, location=location)
    mart = Mart(spark, location)
    files_before = list_parquet_files(location, "factcobranzas")
    n_facts = read_current_instalments(mart).count()
    for paid_on in "2010-01-01", "2009-12-31":
        payment = ("007", "F", 1, 5, "2009-01-01", paid_on)
        merge_instalments(mart, tables(cronograma=[payment]), run=3)
    assert files_before < list_parquet_files(location, "factcobranzas")
    assert instalment_fact_table(mart).read().where("ultima_carga = 3").count() == 2
    facts = collect_rows(
        spark.table(f"{mart.database.name}.{CURRENT_COLLECTIONS_VIEW}")
    )
    assert len(facts) == n_facts and facts[-1][-3:] == (364, 1, 3)

    merge_instalments(mart, tables(cronograma=[payment]), run=4)
    compact_instalments(mart)
    assert collect_rows(instalment_fact_table(mart).read().drop("revision")) == facts
