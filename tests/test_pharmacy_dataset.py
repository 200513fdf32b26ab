"""Test populating, repopulating and resetting the pharmacy database."""

import math
from pathlib import Path

import pytest

from martkit.models.demand import forecast_medicine_demand
from martkit.operators.merge import next_surrogate_key
from martkit.pharmacy import populate
from martkit.pharmacy.completion import complete_pharmacy, fill_table
from martkit.pharmacy.dataset import (
    Sizes,
    check_pharmacy,
    open_pharmacy,
    reset_pharmacy,
    store,
)
from martkit.pharmacy.schemas import (
    TABLE_DELETE_ORDER,
    CORE_SCHEMAS,
    SCHEMAS,
    infer_foreign_keys,
)
from tests.support import assert_consecutive_keys, collect_rows


@pytest.fixture
def pharmacy(spark, location):
    return open_pharmacy(spark, location)


def collect_tables(database, names):
    return {
        name: collect_rows(database.table(name, SCHEMAS[name]).read()) for name in names
    }


def test_repopulating_after_crash_produces_same_tables(
    spark, pharmacy, location, crash
):
    def run_populate(**options):
        sizes = Sizes.for_staff(20)
        return populate.populate_pharmacy(
            spark, {}, location=location, sizes=sizes, **options
        )

    report = collect_rows(run_populate(with_trade=True), "filas", "huerfanas")
    assert len(report) == 15 and all(
        rows > 0 and orphans == 0 for rows, orphans in report
    )
    snapshot = collect_tables(pharmacy, CORE_SCHEMAS)
    with crash("recepciones"):
        run_populate(seed=1)
    assert set(collect_rows(check_pharmacy(pharmacy, list(SCHEMAS)), "huerfanas")) == {
        (0,)
    }
    run_populate()
    assert collect_tables(pharmacy, CORE_SCHEMAS) == snapshot


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        (populate.populate_organizations, "organizaciones", 100),
        (populate.populate_patients, "pacientes", 1000),
        (populate.populate_staff, "personal", 5),
        (populate.populate_medicines, "medicamentos", 10),
        (populate.populate_receipts, "recepciones", 3),
    ],
)
def test_single_table_row_count_is_derived_from_source(
    spark, shop, pharmacy, location, job, table, rows
):
    result = job(spark, shop, location=location)
    assert result.schema == SCHEMAS[table]
    assert spark.table(f"{pharmacy.name}.{table}").count() == rows
    assert_consecutive_keys(result, result.columns[0])


def test_delete_order_lists_child_tables_before_parents():
    assert sorted(TABLE_DELETE_ORDER) == sorted(SCHEMAS)
    for key in infer_foreign_keys(SCHEMAS):
        assert TABLE_DELETE_ORDER.index(key.child) < TABLE_DELETE_ORDER.index(
            key.parent
        )


def test_reset_also_clears_forecasts_and_skips_missing_tables(
    spark, shop, pharmacy, location, caplog
):
    forecast_medicine_demand(spark, shop, location=location)
    for size in 9, 4:
        fill_table(spark, location, "personal", size)
    report = collect_rows(reset_pharmacy(spark, location))
    assert [row for row in report if row[2]] == [
        (12, "pronosticos_demanda", True, 12, 0),
        (14, "personal", True, 4, 0),
    ]
    assert (
        report[0] == (1, "movimientos_inventario", False, None, None)
        and len(report) == 16
    )
    assert caplog.text.count("there is no table") == 14
    assert (
        next_surrogate_key(
            pharmacy.table("personal", SCHEMAS["personal"]), "personal_id"
        )
        == 1
    )
    remaining_paths = set(Path(location).rglob("*"))
    assert len(remaining_paths) == 4 and all(path.is_dir() for path in remaining_paths)
    reset_pharmacy(spark, location)
    assert set(Path(location).rglob("*")) == remaining_paths


def test_populating_table_by_table_matches_single_run(
    spark, pharmacy, location, tmp_path
):
    populate.populate_pharmacy(
        spark, {}, location=str(tmp_path), sizes=Sizes.for_staff(20)
    )
    fill_table(spark, location, "personal", 20)
    complete_pharmacy(spark, location)
    single_run_db = open_pharmacy(spark, str(tmp_path))
    assert collect_tables(pharmacy, CORE_SCHEMAS) == collect_tables(
        single_run_db, CORE_SCHEMAS
    )


def test_table_stays_empty_when_parent_tables_are_missing(spark, location):
    assert fill_table(spark, location, "stock", 100).isEmpty()
