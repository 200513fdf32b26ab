"""Test that mart loads preserve existing data, recover from crashes and are idempotent."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from martkit.mart import store
from martkit.mart.audit import reconcile_mart
from martkit.mart.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    ORGANIZATION,
    PRODUCT,
    SATISFACTION,
    TIME,
    time_dimension_from_view,
)
from martkit.mart.facts import fact_table, load_facts, load_star, sales_from_mart
from martkit.mart.loads import (
    SOURCE_DATES_VIEW,
    load_dim_product,
    load_dim_product_strict,
    load_dim_time,
    load_mart_from_source_database,
)
from martkit.mart.staging import export_sales_detail, stage_sales_database
from martkit.mart.store import LoadRejectedError, LoadReport, Mart
from martkit.plans.sales import top_weekdays
from martkit.sources.adapters import adapt_source, read_catalog_source
from martkit.sources.inputs import read_table
from martkit.sources.schemas import SALES_SCHEMAS
from martkit.sources.tables import Database
from tests.small_shop import (
    TEXT_50_CHARS,
    TEXT_51_CHARS,
    TABLES,
    make_customer,
    make_header,
)
from tests.support import assert_consecutive_keys, get_physical_plan, collect_rows


@pytest.fixture
def mart(spark, location):
    return Mart(spark, location)


@pytest.fixture
def customers(spark, tables):
    """Return a factory that builds customer dimension candidates from source rows."""
    return lambda *rows: CUSTOMER.candidates(
        spark, tables(**TABLES | {"cliente": rows})
    )


def names(mart):
    return collect_rows(
        mart.table(CUSTOMER).read(), "keycliente", "idcliente", "cliente"
    )


def test_load_inserts_latest_valid_customer_version(spark, shop, mart):
    first_report = mart.load(CUSTOMER, CUSTOMER.candidates(spark, shop))
    assert first_report == LoadReport(
        "dimcliente", inserted=4, updated=0, rejected=2, total=4
    )
    assert mart.load(CUSTOMER, CUSTOMER.candidates(spark, shop)) == replace(
        first_report, inserted=0
    )
    assert names(mart) == [
        (1, "CL09", ""),
        (2, "CL10", "Ana"),
        (3, "CL11", "Alberto"),
        (4, "CL12", TEXT_50_CHARS),
    ]
    assert collect_rows(mart.rejects(CUSTOMER).read(), "origen", "reglas") == [
        ("CL12", "cliente:max_length"),
        ("CL16", "cliente:not_null"),
    ]


def test_load_ignores_updates_and_continues_surrogate_key_sequence(mart, customers):
    mart.load(
        CUSTOMER, customers(make_customer("B", "Old"), make_customer("C", "Gone"))
    )
    mart.load(
        CUSTOMER,
        customers(
            make_customer("b ", "New"),
            make_customer("A", "Late"),
            make_customer(None, ""),
        ),
    )
    assert names(mart) == [(1, "B", "Old"), (2, "C", "Gone"), (3, "A", "Late")]


def test_incremental_load_stages_only_new_and_invalid_rows(
    mart, customers, monkeypatch
):
    existing = make_customer("A", "Ana"), make_customer("B", "Beto")
    mart.load(CUSTOMER, customers(*existing))
    staged, materialize = [], store.materialize

    def spy_materialize(df):
        staged.extend(collect_rows(df, "idcliente", "reglas"))
        return materialize(df)

    monkeypatch.setattr(store, "materialize", spy_materialize)
    report = mart.load(
        CUSTOMER,
        customers(*existing, make_customer("b", None), make_customer("C", "Cleo")),
    )
    assert report == LoadReport(
        "dimcliente", inserted=1, updated=0, rejected=1, total=3
    )
    assert staged == [("B", "cliente:not_null"), ("C", "")]


def test_upsert_is_atomic_and_preserves_surrogate_keys(mart, customers, crash):
    mart.upsert(
        CUSTOMER, customers(make_customer("B", "Old"), make_customer("C", "Gone"))
    )
    batch = customers(make_customer("B", "Old "), make_customer("A", "Late"))
    with crash("dimcliente"):
        mart.upsert(CUSTOMER, batch)
    assert names(mart) == [(1, "B", "Old"), (2, "C", "Gone")]
    assert mart.upsert(CUSTOMER, batch) == LoadReport("dimcliente", 1, 1, 0, 3)
    assert mart.upsert(CUSTOMER, batch) == LoadReport("dimcliente", 0, 0, 0, 3)
    assert names(mart) == [(1, "B", "Old "), (2, "C", "Gone"), (3, "A", "Late")]


def test_strict_load_fails_only_on_invalid_new_members(mart, customers):
    mart.load_strictly(CUSTOMER, customers(make_customer("A", "Ana")))
    invalid_existing = make_customer("A", None)
    valid_new = make_customer("B", "Beto")
    with pytest.raises(LoadRejectedError) as exc_info:
        mart.load_strictly(
            CUSTOMER,
            customers(invalid_existing, valid_new, make_customer("C", TEXT_51_CHARS)),
        )
    assert exc_info.value.violations == {"cliente:max_length": 1}
    assert names(mart) == [(1, "A", "Ana")]
    assert (
        mart.load_strictly(CUSTOMER, customers(invalid_existing, valid_new)).inserted
        == 1
    )


def test_load_fails_on_conflicting_names_for_one_product_code(spark, tables, mart):
    folder = tables(**TABLES | {"producto": [("P", "One", "M1"), ("P", "Other", "M1")]})
    with pytest.raises(Exception, match="conflicting rows"):
        mart.load_all(folder, [PRODUCT])
    assert mart.table(PRODUCT).read().isEmpty()


def test_rejected_scores_are_stored_with_their_values(spark, shop, mart):
    mart.load_all(shop, [SATISFACTION])
    assert collect_rows(mart.rejects(SATISFACTION).read()) == [
        ("008/N", "idvalor:range", '{"idvalor":999}', 1),
        ("009/F", "idvalor:range", '{"idvalor":-1}', 1),
        (None, "idvalor:not_null", '{"idvalor":null}', 1),
    ]


def test_restart_completes_load_after_crash_during_write(spark, shop, location, crash):
    with crash("dimcliente"):
        Mart(spark, location).create().load_all(shop)
    mart = Mart(spark, location)
    sellers = collect_rows(mart.table(ORGANIZATION).read())
    assert sellers and not names(mart)
    inserted_counts = {
        report.dimension: report.inserted for report in mart.load_all(shop)
    }
    assert inserted_counts == {dimension.name: 0 for dimension in DIMENSIONS} | {
        "dimcliente": 4
    }
    assert collect_rows(mart.table(ORGANIZATION).read()) == sellers
    assert_consecutive_keys(mart.table(CUSTOMER).read(), "keycliente")


def test_time_dimension_supports_spanish_and_exposes_source_view(spark, shop):
    stored = load_dim_time(spark, shop, language="es", runs=1).drop("keytiempo")
    assert collect_rows(stored) == collect_rows(spark.table(SOURCE_DATES_VIEW))
    assert (
        2006,
        "2006-S2",
        "2006-T3",
        "Julio",
        "Sábado",
        date(2006, 7, 1),
    ) in collect_rows(stored)


def test_persistent_dates_view_reflects_new_rows_in_other_sessions(
    spark, shop, tables, location, tmp_path
):
    load_mart_from_source_database(
        spark, shop, location=location, source_location=str(tmp_path), runs=1
    )
    source_db = Database(spark, tmp_path)
    dates = collect_rows(TIME.members(TIME.candidates(spark, shop)))
    assert (
        collect_rows(Mart(spark, location).table(TIME).read().drop("keytiempo"))
        == dates
    )
    assert collect_rows(Mart(spark, location).rejects(TIME).read(), "origen") == [
        ("007/F",)
    ]

    new_batch = tables(
        documento=[make_header("099", "F", None, "2011-09-07", None, None, None)]
    )
    headers = source_db.table("documento", SALES_SCHEMAS["documento"])
    headers.append(read_table(spark, new_batch, "documento"))
    view = spark.newSession().table(f"{source_db.name}.{SOURCE_DATES_VIEW}")
    new_row = 2011, "2011-S2", "2011-T3", "September", "Wednesday", date(2011, 9, 7)
    assert collect_rows(view) == [*dates, new_row]


def test_load_sees_other_session_writes_and_reopened_database_restores_view(
    spark, shop, tables, location, tmp_path
):
    load_mart_from_source_database(
        spark, shop, location=location, source_location=str(tmp_path), runs=1
    )
    mart = Mart(spark, location)
    source_db = Database(spark, tmp_path)
    time_dim = time_dimension_from_view(f"{source_db.name}.{SOURCE_DATES_VIEW}")
    other_session = spark.newSession()
    headers = Database(other_session, tmp_path).table(
        "documento", SALES_SCHEMAS["documento"]
    )
    for write, day in (headers.append, "2011-09-07"), (headers.replace, "2011-09-08"):
        new_batch = tables(
            documento=[make_header("099", "F", None, day, None, None, None)]
        )
        write(read_table(other_session, new_batch, "documento"))
        assert [report.inserted for report in mart.load_all(shop, [time_dim])] == [1]

    # Use a name unknown to the catalog so the view must be restored from the directories alone.
    reopened = Database(spark, tmp_path, f"{source_db.name}_reopened")
    view = spark.table(f"{reopened.name}.{SOURCE_DATES_VIEW}")
    assert collect_rows(view, "idfecha")[-1] == (date(2011, 9, 8),)


def test_loose_lookup_picks_smallest_code_and_exact_lookup_is_default(spark, tables):
    brands = [
        ("m1 ", "Later", "L1", "V1"),
        ("M1", "First", "l1 ", "v1"),
        (" m2", "", "L1", "V1"),
    ]
    products = [("A", "", "m1 "), ("B", "", "m1"), ("C", "", "M2"), ("D", "", None)]
    folder = tables(**TABLES | {"marca": brands, "producto": products})
    exact, loose = (
        load_dim_product(spark, folder, runs=1, loose_codes=flag)
        for flag in (False, True)
    )
    assert collect_rows(exact, "idproducto", "marca") == [("A", "Later")]
    assert collect_rows(loose, "idproducto", "marca") == [
        ("A", "First"),
        ("B", "First"),
    ]


def test_strict_load_preserves_rejects_from_earlier_loads(spark, shop, mart, location):
    mart.load_all(shop, [PRODUCT])
    load_dim_product_strict(spark, shop, location=location)
    assert collect_rows(mart.rejects(PRODUCT).read(), "origen") == [
        ("PR03",),
        ("PR04",),
    ]


def test_fact_load_is_idempotent_and_audit_detects_corruption_without_writing(
    spark, shop, location
):
    mart = load_star(spark, shop, location)
    load_facts(mart, shop)
    assert fact_table(mart).read().count() == 12
    by_brand = sales_from_mart(spark, {}, location=location, by=["marca"])
    assert collect_rows(by_brand, "marca", "lineas") == [("Sol", 5), (None, 7)]

    sellers = mart.table(ORGANIZATION)
    sellers.append(sellers.read().limit(1).withColumn("sucursal", lit(TEXT_51_CHARS)))
    mart.table(PRODUCT).truncate()
    violation_cols = [
        "claves_repetidas",
        "ids_repetidos",
        "invalidos",
        "hechos_huerfanos",
    ]
    files = set(Path(location).rglob("*"))
    audit = reconcile_mart(spark, shop, location=location)
    audit_rows = collect_rows(audit, "dimension", *violation_cols)
    assert set(Path(location).rglob("*")) == files
    scans = re.findall(r"FileScan parquet \[.*?\]", get_physical_plan(audit))
    assert sum("monto" in scan for scan in scans) == 1
    assert [row for row in audit_rows if any(row[1:])] == [
        ("dimorganizacion", 1, 1, 1, 0),
        ("dimproducto", 0, 0, 0, 5),
    ]


def test_reexport_overwrites_only_requested_year_partition(
    spark, shop, tables, location
):
    export_sales_detail(spark, shop, location=location)
    partitions = sorted(path.name for path in Path(location).glob("anual=*"))
    assert partitions == ["anual=2006", "anual=2009"]
    updated_source = tables(**TABLES | {"producto": [("PR02", "Jarra", "M2")]})
    export = export_sales_detail(spark, updated_source, location=location, year=2009)
    assert collect_rows(export.groupBy("anual", "descripcion").count()) == [
        (2006, "Olla", 5),
        (2006, "Taza", 1),
        (2009, "Jarra", 3),
    ]


@pytest.mark.parametrize("year, left", [(2009, [(2006,)]), (None, [])])
def test_reexport_drops_partitions_with_no_source_rows(
    spark, shop, empty, location, year, left
):
    export_sales_detail(spark, shop, location=location)
    export = export_sales_detail(spark, empty, location=location, year=year)
    assert collect_rows(export.select("anual").distinct()) == left
    assert len(list(Path(location).iterdir())) == len(left)


def test_externally_written_partition_is_hidden_but_not_deleted(spark, empty, location):
    spark.range(3).write.parquet(f"{location}/anual=2009")
    assert export_sales_detail(spark, empty, location=location, year=2009).isEmpty()
    (backup_dir,) = Path(location).glob("_replaced-2009-*")
    assert list(backup_dir.glob("*.parquet"))


def test_staged_tables_are_overwritten_on_rerun_and_usable_as_source(
    spark, shop, empty, location
):
    empty_report = stage_sales_database(spark, empty, location=location)
    assert collect_rows(empty_report) == [
        (name, 0, 0, 0) for name in sorted(SALES_SCHEMAS)
    ]
    first_report = collect_rows(stage_sales_database(spark, shop, location=location))
    assert (
        collect_rows(stage_sales_database(spark, shop, location=location))
        == first_report
    )
    staged = read_catalog_source(spark, Database(spark, location).name)
    assert top_weekdays(spark, staged).collect() == top_weekdays(spark, shop).collect()


def test_loads_source_with_separate_lookup_tables_and_no_ingestion_timestamps(
    spark, shop, mart
):
    source = {name.upper(): read_table(spark, shop, name) for name in SALES_SCHEMAS}
    source |= {
        "DOCUMENTO": source["DOCUMENTO"].drop("personal", "fechacarga"),
        "CLIENTE": source["CLIENTE"].where("cliente = 'CL10'").drop("fechacarga"),
        "CRONOGRAMA": source["CRONOGRAMA"].selectExpr("fepago AS FePago"),
        "MULTITABLA": source["MULTITABLA"].where("tipo IN ('01', '02')"),
        "ZONA": source["ZONA"].withColumn("idciudad", col("idciudad").cast("int")),
        "CIUDAD": spark.sql("SELECT 1 AS idCiudad, 'Piura' AS Nombre"),
        "Tienda": spark.sql("SELECT 1 AS idTienda, 'Plaza' AS Descripcion"),
        "LINEA": spark.sql("SELECT 'L1' AS Linea, 'Cocina' AS Descripcion"),
        "PROVEEDOR": spark.sql(
            "SELECT 'V1' AS Proveedor, 'Costa' AS RazonSocial, 0 AS Extra"
        ),
    }
    reports = mart.load_all(adapt_source(source))
    assert [report.total for report in reports] == [1, 1, 2, 11, 8, 7]
    assert collect_rows(mart.table(CUSTOMER).read(), "ciudad") == [("Piura",)]
    assert collect_rows(mart.table(PRODUCT).read()) == [
        (1, "Sol", "Cocina", "Costa", "Olla", "PR01")
    ]
