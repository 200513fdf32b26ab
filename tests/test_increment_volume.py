"""Test that redelivering the full history shuffles lines only for sales that have new lines."""

from pyspark.sql.functions import col, lit

from martkit.mart.increments import append_arrived_lines, line_fact_table
from martkit.mart.store import Mart
from martkit.operators import sale_lookup
from tests.small_shop import make_header
from tests.support import collect_rows
from tests.volumes import count_shuffled_rows, written_shuffles


def test_already_loaded_lines_are_not_reshuffled(
    spark, tables, location, configured, monkeypatch
):
    monkeypatch.setattr(sale_lookup, "BROADCAST_SALES", 0)
    headers = [
        make_header(str(n), "F", None, "2009-03-01", None, None, None)
        for n in range(100)
    ]
    lines = [
        (str(n), "F", k, "P", 1, 10, "2009-03-01") for n in range(100) for k in (1, 63)
    ]
    late_lines = [
        ("7", "F", k, "P", n, 10, f"2009-03-0{n}")
        for k in (-1, 1, 2, 65)
        for n in (3, 2)
    ]
    mart = Mart(spark, location)
    append_arrived_lines(mart, tables(documento=headers, detadoc_llegadas=lines))
    with configured(
        {"spark.sql.autoBroadcastJoinThreshold": "1"}
    ), written_shuffles() as shuffles:
        append_arrived_lines(
            mart, tables(documento=headers, detadoc_llegadas=lines + late_lines), run=2
        )
    assert 0 < count_shuffled_rows(shuffles, "cantidad") <= len(late_lines) + 2
    appended_df = line_fact_table(mart).read().where("carga = 2")
    assert collect_rows(appended_df, "nrolinea", "cantidad") == [
        (-1, 2),
        (2, 2),
        (65, 2),
    ]


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(sale_lookup, "BROADCAST_SALES", 0)
    key_cols = {"documento": col("id").cast("string"), "tipodoc": lit("F")}
    history_df = spark.range(10_000).withColumns(key_cols)
    candidates_df = sale_lookup.WantedSales.of(history_df.where("id % 10 = 0")).near(
        history_df
    )
    candidate_ids = {sale_id for (sale_id,) in collect_rows(candidates_df, "id")}
    assert candidate_ids >= set(range(0, 10_000, 10)) and len(candidate_ids) < 2_500
