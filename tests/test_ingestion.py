"""Test that tables round-trip through files and malformed records are quarantined intact."""

import csv
import io
import json
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, nullif

from martkit.mart.ingestion import (
    ingest_delivery,
    read_quarantined_records,
    write_delivery,
)
from martkit.sources.files import CORRUPT_RECORD_COLUMN, FileFormat
from martkit.sources.inputs import read_table
from martkit.sources.schemas import BIGINT, SALES_SCHEMAS, schema_of
from martkit.sources.tables import Database, split_and_append
from tests.support import collect_rows
from tests.volumes import written_rows

# Synthetic test data: edge-case strings and deliberately malformed records.
SPECIAL_STRINGS = [
    *"""\
a " "" , ; ' \\ \\" \\N # null n/d é ñ 😀 ਊ ﻿ {}""".split(),
    *" \t\n\r\0\x85 ",
    "\r\n",
]
LINES_HEADER = "documento,tipodoc,producto,cantidad,precunit"
MALFORMED_LINES = {
    "csv": [
        "2,F,P,1,n/d",
        "3,F",
        "4,F,P,1,2,3",
        '5,F,"two\nlines",x,2',
        "6,F,P,123456789,2",
    ],
    "json": [
        '{"documento":"2","precunit":"n/d"}',
        '{"documento":"3","tipodoc":"F"',
        "junk",
        "7",
    ],
}


def stored(spark, location, table_name):
    return Database(spark, location).table(table_name, SALES_SCHEMAS[table_name]).read()


def write_lines_file(
    folder, file_name, file_format, doc_numbers, malformed=(), encoding="utf-8"
):
    if file_format == "csv":
        records = [LINES_HEADER, *(f'{n},F,"",1.50,' for n in doc_numbers)]
    else:
        common_fields = {"tipodoc": "F", "producto": "", "cantidad": 1.5}
        records = [
            json.dumps({"documento": str(n)} | common_fields) for n in doc_numbers
        ]
    step = max(len(records) // (len(malformed) + 1), 1)
    for i, record in enumerate(malformed, start=1):
        records.insert(i * step, record)
    (folder / "detadoc").mkdir(exist_ok=True)
    (folder / "detadoc" / file_name).write_text(
        "\n".join(records), encoding, newline=""
    )


@pytest.mark.parametrize(
    "layout",
    [
        FileFormat("csv"),
        FileFormat("csv", "UTF-16"),
        FileFormat("csv", "UTF-16LE", ";"),
        FileFormat("json"),
        FileFormat("json", "UTF-16LE"),
        pytest.param(FileFormat("csv", "UTF-16", compression="gzip"), id="csv.gz"),
        pytest.param(FileFormat("json", compression="gzip"), id="json.gz"),
    ],
    ids=str,
)
def test_round_trip_preserves_all_values(spark, tables, tmp_path, layout):
    rng = random.Random(1)
    texts = ["".join(rng.choices(SPECIAL_STRINGS, k=n % 6)) for n in range(3000)] + [
        None,
        "x" * 70_000,
    ]
    timestamps = [
        None,
        "1900-01-01",
        "2006-11-05 00:30",
        "2009-12-31 23:59:59.999999",
        "0001-01-01",
    ]
    amounts = [None, "-999999999999999.9999", "0.0001", 0]
    rows = [
        (
            text,
            texts[-n],
            None,
            amounts[n % 4],
            n % 2 == 0,
            None,
            None,
            text,
            timestamps[n % 5],
        )
        for n, text in enumerate(texts)
    ]
    customers_df = read_table(spark, tables(cliente=[*rows, (), *rows[:9]]), "cliente")
    layout.write(customers_df, str(tmp_path / "out"), rows_per_file=1000)
    reloaded_df = layout.read(spark, str(tmp_path / "out"), customers_df.schema)
    assert collect_rows(reloaded_df) == [
        (*row, None) for row in collect_rows(customers_df)
    ]


def test_reads_external_csv_with_custom_encoding(spark, tmp_path):
    buffer = io.StringIO()
    row = [
        "CL1",
        'Peña; "Ñ"\r\n',
        None,
        "1.5",
        "true",
        " a",
        None,
        None,
        "2006-01-02 03:04:05",
    ]
    csv.writer(buffer, delimiter=";").writerows([SALES_SCHEMAS["cliente"].names, row])
    (tmp_path / "export.txt").write_bytes(buffer.getvalue().encode("latin-1"))
    csv_format = FileFormat("csv", "ISO-8859-1", ";", "\r\n")
    assert collect_rows(
        csv_format.read(spark, str(tmp_path), SALES_SCHEMAS["cliente"])
    ) == [
        (*row[:3], Decimal("1.5"), True, *row[5:8], datetime(2006, 1, 2, 3, 4, 5), None)
    ]
    with pytest.raises(ValueError, match="line end"):
        csv_format.write(spark.range(1), str(tmp_path / "out"))


def test_written_delivery_is_ingested_unchanged(spark, shop, tmp_path, location):
    write_delivery(spark, shop, str(tmp_path), FileFormat("csv", "UTF-16"))
    report_df = ingest_delivery(spark, str(tmp_path), location, encoding="UTF-16")
    for name in SALES_SCHEMAS:
        assert collect_rows(stored(spark, location, name)) == collect_rows(
            read_table(spark, shop, name)
        )
    assert ("zona", 2, 0, 1, 13, 0) in collect_rows(report_df)


@pytest.mark.parametrize(
    "file_format, encoding", [("csv", "UTF-16"), ("json", "UTF-8")]
)
def test_every_record_is_either_accepted_or_quarantined(
    spark, tmp_path, location, file_format, encoding
):
    malformed = MALFORMED_LINES[file_format] * 4000
    write_lines_file(
        tmp_path, "lines", file_format, range(100_000), malformed, encoding
    )
    ingest_delivery(
        spark, str(tmp_path), location, file_format=file_format, encoding=encoding
    )
    assert collect_rows(stored(spark, location, "detadoc")) == sorted(
        (str(n), "F", "", Decimal("1.5"), None) for n in range(100_000)
    )
    quarantined_df = read_quarantined_records(Database(spark, location))
    assert collect_rows(quarantined_df, "tabla", CORRUPT_RECORD_COLUMN) == sorted(
        ("detadoc", text) for text in malformed
    )
    assert quarantined_df.first()["archivo"].endswith("/detadoc/lines")


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_each_record_is_written_once(spark, tmp_path, location, file_format):
    malformed = MALFORMED_LINES[file_format]
    write_lines_file(tmp_path, "lines", file_format, range(100), malformed)
    with written_rows() as counts:
        report_df = ingest_delivery(
            spark, str(tmp_path), location, file_format=file_format
        )
    assert ("detadoc", 100, len(malformed)) in collect_rows(
        report_df, "tabla", "aceptadas", "rechazadas"
    )
    assert sum(counts) == 100 + len(malformed)


def test_split_and_append_routes_each_row_to_exactly_one_table(spark, location):
    database = Database(spark, location)
    small_table = database.table("small", schema_of(small=BIGINT))
    other_table = database.table("other", schema_of(other=BIGINT))
    is_small = nullif(col("small"), lit(3)) < 5
    for tag, bounds in [
        ("a", (0, 2)),
        ("b", (2, 6)),
        ("c", (6, 8)),
        ("b", (2, 6)),
        ("d", (0, 0)),
    ]:
        batch_df = spark.range(*bounds).selectExpr("-id other", "id small")
        split_and_append(batch_df, is_small, small_table, other_table, tag=tag)
        for table in (small_table, other_table):
            assert collect_rows(spark.table(table.qualified_name)) == collect_rows(
                table.read()
            )
    assert collect_rows(small_table.read()) == [(0,), (1,), (2,), (4,)]
    assert collect_rows(other_table.read()) == [(-7,), (-6,), (-5,), (-3,)]
    assert not list(Path(location).rglob("_pending-*"))


def test_each_file_is_ingested_once_across_reruns_and_failures(
    spark, tmp_path, location, crash
):
    def ingest_and_count():
        report_df = ingest_delivery(spark, str(tmp_path), location).where(
            "tabla = 'detadoc'"
        )
        return collect_rows(report_df, "aceptadas", "rechazadas")

    write_lines_file(tmp_path, "first", "csv", [1, 1, 2], ["cut"])
    with crash("detadoc_cuarentena"):
        ingest_and_count()
    assert ingest_and_count() == [(3, 1)]
    write_lines_file(tmp_path, "second", "csv", [1], ["cut"])
    assert ingest_and_count() == ingest_and_count() == [(4, 2)]


def test_rejects_empty_folder_and_mismatched_csv_header(spark, tmp_path, location):
    with pytest.raises(FileNotFoundError):
        ingest_delivery(spark, str(tmp_path), location)
    (tmp_path / "zona").mkdir()
    (tmp_path / "zona" / "zones.csv").write_text(
        "zona,idciudad,descripcion\nZ1,1,Norte\n"
    )
    with pytest.raises(Exception, match="zones.csv"):
        ingest_delivery(spark, str(tmp_path), location)
    assert not list(Path(location).rglob("*.parquet"))
