"""Tests for diagnosing quarantined records and repairing them exactly once, on synthetic data."""

import csv
import json
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from martkit.mart.ingestion import ingest_delivery, read_quarantined_records
from martkit.mart.repairs import (
    diagnose_quarantine,
    get_repair_log_table,
    repair_quarantine,
)
from martkit.sources.files import CORRUPT_RECORD_COLUMN
from martkit.sources.schemas import SALES_SCHEMAS
from martkit.sources.tables import Database
from tests.support import collect_rows
from tests.test_ingestion import write_lines_file, stored
from tests.volumes import written_rows

RULES = {
    "null_texts": ["n/d", "-"],
    "time_patterns": ["dd/MM/yyyy", "dd.MM.yyyy HH:mm"],
}

# Raw strings per column. Valid ones and those repairable by RULES map to their parsed values.
VALID_VALUES = {
    "importe": {"1.50": Decimal("1.5"), None: None},
    "fevence": {"2006-02-01": date(2006, 2, 1), None: None},
    "fepago": {"2006-11-05T00:30:00": datetime(2006, 11, 5, 0, 30), None: None},
}
REPAIRABLE_VALUES = {
    "importe": {"n/d": None},
    "fevence": {"-": None, "03/02/2006": date(2006, 2, 3)},
    "fepago": {"05.11.2006 00:30": datetime(2006, 11, 5, 0, 30)},
}
UNREPAIRABLE_VALUES = {
    "importe": ["N/D"],
    "fevence": ["31/02/2006"],
    "fepago": ["soon"],
}


def generate_raw_instalments():
    rng = random.Random(3)
    doc_types = ["F", "n/d", ' "quoted", \\ é😀 ', "two\r\nlines", None]
    return [
        {"documento": str(n % 400), "tipodoc": rng.choice(doc_types), "nrocuota": 1}
        | {
            column: rng.choice(
                [
                    *VALID_VALUES[column],
                    *REPAIRABLE_VALUES[column],
                    *UNREPAIRABLE_VALUES[column],
                ]
            )
            for column in VALID_VALUES
        }
        for n in range(3000)
    ]


def write_instalments_file(folder, file_format, records):
    (folder / "cronograma").mkdir()
    with open(folder / "cronograma" / "all", "w", encoding="utf-8", newline="") as file:
        if file_format == "json":
            file.writelines(
                [*(json.dumps(record) + "\n" for record in records), '{"importe":"-"']
            )
        else:
            rows = [
                records[0].keys(),
                *(record.values() for record in records),
                ["cut", "n/d"],
            ]
            csv.writer(file, delimiter=";", lineterminator="\n").writerows(rows)


def get_line_counts(report_df):
    return collect_rows(
        report_df.where("tabla = 'detadoc'"), "aceptadas", "rechazadas", "reparadas"
    )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_diagnosis_and_repairs_match_python_reference(
    spark, tmp_path, location, file_format
):
    records = generate_raw_instalments()
    read_options = {"file_format": file_format, "separator": ";"}
    write_instalments_file(tmp_path, file_format, records)
    ingest_delivery(spark, str(tmp_path), location, **read_options)

    invalid_counts = {
        c: Counter(r[c] for r in records if r[c] not in VALID_VALUES[c])
        for c in VALID_VALUES
    }
    assert collect_rows(diagnose_quarantine(spark, location, **read_options)) == [
        ("cronograma", "estructura", None, 1, None),
        *(
            (
                "cronograma",
                "valor",
                column,
                counts.total(),
                min(counts, key=lambda v: (-counts[v], v)),
            )
            for column, counts in sorted(invalid_counts.items())
        ),
    ]

    report_df = repair_quarantine(spark, location, **read_options, **RULES)
    accepted_records = [
        r
        for r in records
        if not any(
            r[column] in UNREPAIRABLE_VALUES[column] for column in UNREPAIRABLE_VALUES
        )
    ]
    assert Counter(collect_rows(stored(spark, location, "cronograma"))) == Counter(
        (
            r["documento"],
            r["tipodoc"],
            1,
            *((VALID_VALUES[c] | REPAIRABLE_VALUES[c])[r[c]] for c in VALID_VALUES),
        )
        for r in accepted_records
    )
    repaired_count = sum(
        any(r[column] in REPAIRABLE_VALUES[column] for column in REPAIRABLE_VALUES)
        for r in accepted_records
    )
    assert (
        "cronograma",
        len(accepted_records),
        len(records) + 1 - len(accepted_records),
        repaired_count,
    ) in collect_rows(report_df, "tabla", "aceptadas", "rechazadas", "reparadas")


@pytest.mark.parametrize(
    "table", ["detadoc_reparaciones", "detadoc", "detadoc_cuarentena"]
)
def test_interrupted_repair_resumes_exactly_once(
    spark, tmp_path, location, crash, table
):
    write_lines_file(
        tmp_path, "first", "csv", [1, 1, 1], ["2,F,P,1,n/d", "2,F,P,1,n/d", "cut"]
    )
    ingest_delivery(spark, str(tmp_path), location)
    with crash(table):
        repair_quarantine(spark, location, **RULES)
    assert get_line_counts(repair_quarantine(spark, location, **RULES)) == [(5, 1, 2)]


def test_repaired_records_are_written_only_to_log_and_target_table(
    spark, tmp_path, location
):
    write_lines_file(
        tmp_path, "first", "csv", [1], [*(f"{n},F,P,1,n/d" for n in range(50)), "cut"]
    )
    ingest_delivery(spark, str(tmp_path), location)
    with written_rows() as row_counts:
        report_df = repair_quarantine(spark, location, **RULES)
    assert get_line_counts(report_df) == [(51, 1, 50)]
    assert row_counts == [50, 50, 1]


def test_new_rules_and_deliveries_append_to_repair_log(spark, tmp_path, location):
    database = Database(spark, location)
    write_lines_file(tmp_path, "first", "csv", [1, 1], ["2,F,P,1,n/d", "3,F,P,?,n/d"])
    ingest_delivery(spark, str(tmp_path), location)
    assert get_line_counts(repair_quarantine(spark, location)) == [(2, 2, 0)]
    assert get_line_counts(repair_quarantine(spark, location, null_texts=["n/d"])) == [
        (3, 1, 1)
    ]

    write_lines_file(tmp_path, "second", "csv", [4], ["2,F,P,1,n/d"])
    ingest_delivery(spark, str(tmp_path), location)
    database.table("detadoc", SALES_SCHEMAS["detadoc"]).compact()
    assert get_line_counts(
        repair_quarantine(spark, location, null_texts=["?", "n/d"])
    ) == [(6, 0, 3)]
    assert collect_rows(
        get_repair_log_table(database, "detadoc").read(),
        "reparacion",
        CORRUPT_RECORD_COLUMN,
        "cantidad",
    ) == [
        (1, "2,F,P,1,n/d", 1),
        (2, "2,F,P,1,n/d", 1),
        (2, "3,F,P,?,n/d", None),
    ]


def test_record_in_different_format_stays_quarantined(spark, tmp_path, location):
    record = '{"zona":"Z1","descripcion":"Norte","idciudad"'
    (tmp_path / "zona").mkdir()
    (tmp_path / "zona" / "zones").write_text(record)
    ingest_delivery(spark, str(tmp_path), location, file_format="json")
    repair_quarantine(spark, location, file_format="csv", **RULES)
    assert collect_rows(
        read_quarantined_records(Database(spark, location)), CORRUPT_RECORD_COLUMN
    ) == [(record,)]
