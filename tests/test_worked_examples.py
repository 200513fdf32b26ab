"""Check job output on the small shop dataset against results calculated by hand, without SQL."""

from datetime import date
from decimal import Decimal

import pytest

from martkit.jobs import JOBS
from tests.small_shop import TEXT_50_CHARS, TEXT_51_CHARS, HEADERS, TABLES, make_header
from tests.support import collect_rows

CENT = Decimal("0.01")

EXPECTED_ROWS = {
    "customer_classification": [
        ("", "Norte", "CL09", "NORMAL", "P"),
        ("Alberto", "Norte", "CL11", "OPTIMO", "E"),
        ("Ana", "Norte", "CL10", "OPTIMO", "E"),
        ("Beto", "Norte", "CL11", "BUENA", "E"),
        ("Beto", "Norte", "CL11", "BUENA", "E"),
        ("Otro", "Norte", "cl11 ", "NORMAL", "E"),
        (TEXT_50_CHARS, "Norte", "CL12", "NORMAL", "E"),
        (TEXT_50_CHARS, "Norte", "CL12", "NORMAL", "E"),
        (TEXT_51_CHARS, "Norte", "CL12", "NORMAL", "E"),
        (None, "Norte", "CL16", "NORMAL", "E"),
        (None, "Sur", "CL14", "NORMAL", "E"),
    ],
    "sales_by_calendar_level": [
        ("anual", "1900", 1, 1, 1, -10),
        ("anual", "2006", 6, 3, 6, 230_099),
        ("anual", "2009", 1, 1, 2, 75),
        ("mes", "1900-01", 1, 1, 1, -10),
        ("mes", "2006-01", 2, 2, 2, 20_099),
        ("mes", "2006-02", 2, 1, 2, 60_000),
        ("mes", "2006-03", 1, 1, 1, 50_000),
        ("mes", "2006-04", 1, 1, 1, 100_000),
        ("mes", "2009-06", 1, 1, 2, 75),
        ("semestre", "1900-S1", 1, 1, 1, -10),
        ("semestre", "2006-S1", 6, 3, 6, 230_099),
        ("semestre", "2009-S1", 1, 1, 2, 75),
        ("total", "TOTAL", 8, 4, 9, 230_164),
        ("trimestre", "1900-T1", 1, 1, 1, -10),
        ("trimestre", "2006-T1", 5, 3, 5, 130_099),
        ("trimestre", "2006-T2", 1, 1, 1, 100_000),
        ("trimestre", "2009-T2", 1, 1, 2, 75),
    ],
    "top_weekdays_per_brand_quarter": [
        ("M1", "1900-T1", 1, "Monday", -10),
        ("M1", "2006-T1", 1, "Friday", 50_000),
        ("M1", "2006-T1", 2, "Tuesday", 30_000),
        ("M1", "2006-T1", 3, "Wednesday", 30_000),
        ("M1", "2006-T2", 1, "Saturday", 100_000),
        ("M2", "2006-T1", 1, "Monday", 99),
        ("M2", "2009-T2", 1, "Monday", 75),
    ],
    "brand_sales_with_tidy_codes": [
        ("M1", 7, 1, Decimal("229990.000001")),
        ("M2", 4, 0, 174),
    ],
    "delivery_efficiency_by_store": [
        ("1", "2006-T1", 2, 0, 2, 0, 0, 1.5),
        ("1", "2006-T2", 0, 1, 0, 0, 0, 1),
        ("1", "2006-T4", 0, 0, 0, 0, 1, None),
        ("1", "2009-T2", 0, 1, 0, 0, 0, 2),
        ("1", "2009-T4", 0, 0, 0, 0, 1, None),
    ],
    "net_promoter_score_by_delivery": [
        ("2006-S1", "BUENO", 1, 1, 0, -50),
        ("2006-S1", "MALO", 1, 0, 1, 0),
        ("2006-S1", "MUY MALO", 0, 0, 1, 100),
        ("2006-S1", "REGULAR", 0, 1, 0, 0),
        ("2006-S1", "TODOS", 2, 2, 2, 0),
        ("2009-S1", "REGULAR", 0, 0, 1, 100),
        ("2009-S1", "TODOS", 0, 0, 1, 100),
    ],
    "daily_sales_and_collections": [
        (date(1900, 1, 1), "Enero", "Lunes", -10, 0, -10, 0),
        (date(2006, 1, 2), "Enero", "Lunes", 20_099, 10_000, 20_099, 10_000),
        (date(2006, 2, 7), "Febrero", "Martes", 30_000, 0, 50_099, 10_000),
        (date(2006, 2, 8), "Febrero", "Miércoles", 30_000, 0, 80_099, 10_000),
        (date(2006, 3, 31), "Marzo", "Viernes", 50_000, 0, 130_099, 10_000),
        (date(2006, 4, 1), "Abril", "Sábado", 100_000, 0, 230_099, 10_000),
        (date(2006, 7, 1), "Julio", "Sábado", 0, 10_000 + CENT, 230_099, 20_000 + CENT),
        (date(2006, 11, 5), "Noviembre", "Domingo", 0, 0, 230_099, 20_000 + CENT),
        (date(2009, 6, 15), "Junio", "Lunes", 75, 0, 75, 0),
        (date(2009, 12, 31), "Diciembre", "Jueves", 0, 60, 75, 60),
        (date(2010, 1, 1), "Enero", "Viernes", 0, 20, 0, 20),
    ],
    "medicine_last_purchase_cost": [(1, date(2023, 5, 1), 3, 20, 2.1)],
    "shared_number_overcount": [
        (1900, "N", 1, 0, -10, 0, 0),
        (2006, "B", 1, 1, 50_000, 20_000, 1),
        (2006, "F", 5, 1, 180_099, 50_000, 1),
        (2009, "F", 4, 0, 75, 0, 0),
    ],
    "members_lost_in_lookups": [
        ("dimcliente", "CL13", "zona", 1),
        ("dimcliente", "CL14", "ciudad", 1),
        ("dimcliente", "CL15", "tipocliente", 1),
        ("dimorganizacion", "02", "tienda", 1),
        ("dimproducto", "PR02", "proveedor", 1),
        ("dimproducto", "PR05", "marca", 1),
        ("dimproducto", "PR06", "marca", 1),
        ("dimproducto", "pr01", "proveedor", 1),
    ],
    "stock_value_by_expiry": [
        (7, "2025-01", 2, 21, 20, Decimal("2.50"), 20),
        (7, "VENCIDO", 1, 8, 8, 20, 0),
        (8, "SIN FECHA", 2, 532, 0, 5, 530),
    ],
    "load_fact_sales_incremental": [
        ("001", "F", 1, "CL10", "PR01", "01", date(2006, 1, 2), -1, 6, 10, 20_000, 1),
        ("001", "F", 3, "CL10", None, "01", date(2006, 1, 2), -1, 6, None, None, 3),
        ("006", "F", 1, "CL11", "PR01", None, date(2006, 1, 2), 6, 9, 1, 99, 2),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_job_output_matches_expected_rows(spark, shop, name):
    assert collect_rows(JOBS[name](spark, shop)) == EXPECTED_ROWS[name]


def test_computes_brand_share_and_previous_year_sales(spark, tables):
    years = ["2006", "2007", "2009"]
    amounts = [("2006", "PR01", 30), ("2006", "PR02", 10), ("2007", "PR01", 5)]
    amounts += [("2007", "PR02", -5), ("2009", "PR01", 8), ("2009", "PR05", 100)]
    overrides = {
        "documento": [
            make_header(year, "F", None, f"{year}-12-31", None, None, None)
            for year in years
        ],
        "detadoc": [
            (year, "F", product, amount, 1) for year, product, amount in amounts
        ],
        "marca": [("M1", "Sol", "L1", "V1"), ("M2", None, "L1", "V1")],
    }
    assert collect_rows(
        JOBS["sales_by_product_hierarchy"](spark, tables(**TABLES | overrides))
    ) == [
        (2006, "M1", "Sol", "Hogar", "Andes", 30, None, 0.75),
        (2006, "M2", None, "Hogar", "Andes", 10, None, 0.25),
        (2007, "M1", "Sol", "Hogar", "Andes", 5, 30, None),
        (2007, "M2", None, "Hogar", "Andes", -5, 10, None),
        (2009, "M1", "Sol", "Hogar", "Andes", 8, None, 1),
    ]


def test_reports_constraint_violations(spark, shop):
    results = collect_rows(JOBS["check_mart_constraints"](spark, shop))
    assert len(results) == 25
    assert [row for row in results if row[-1]] == [
        ("dimcliente", "cliente", "max_length", 1),
        ("dimcliente", "cliente", "not_null", 1),
        ("dimcliente", "idcliente", "unique", 5),
        ("dimeficiencia", "idplazo", "not_null", 3),
        ("dimorganizacion", "sectorista", "not_null", 1),
        ("dimproducto", "producto", "max_length", 1),
        ("dimproducto", "producto", "not_null", 1),
        ("dimsatisfaccion", "idvalor", "not_null", 1),
        ("dimsatisfaccion", "idvalor", "range", 2),
        ("dimtiempo", "idfecha", "not_null", 1),
    ]


def test_late_arriving_sale_adds_earlier_date_with_new_surrogate_key(spark, tables):
    late_header = make_header(
        "011", "F", None, "2005-08-10", None, None, None, arrived="2009-01-01"
    )
    folder = tables(
        documento=[*HEADERS[:1], HEADERS[7], late_header],
        cronograma=TABLES["cronograma"][:5],
    )
    assert collect_rows(JOBS["merge_new_dates"](spark, folder)) == [
        (1, 2006, "2006-S1", "2006-T1", "January", "Monday", date(2006, 1, 2), 1),
        (2, 2006, "2006-S2", "2006-T3", "July", "Saturday", date(2006, 7, 1), 1),
        (3, 2005, "2005-S2", "2005-T3", "August", "Wednesday", date(2005, 8, 10), 2),
        (4, 2010, "2010-S1", "2010-T1", "January", "Friday", date(2010, 1, 1), 2),
    ]


def test_counts_lines_with_null_sale_key(spark, tables):
    folder = tables(detadoc=[("1", "F"), ("1", "F"), ("1", None), (None, None)])
    assert ("detadoc", 4, 0, 2, 0) in collect_rows(
        JOBS["check_input_keys"](spark, folder)
    )
