"""Tests that CSV parsing is independent of split boundaries. All records are synthetic."""

import csv
import io
import random

import pytest

from martkit.mart.ingestion import ingest_delivery, read_quarantined_records
from martkit.sources.files import CORRUPT_RECORD_COLUMN, FileFormat
from martkit.sources.inputs import read_table
from martkit.sources.schemas import INT, TEXT, schema_of
from martkit.sources.split_csv import FILE_COLUMN, SplittableCsvReader
from martkit.sources.tables import Database
from tests.support import collect_rows
from tests.test_ingestion import (
    SPECIAL_STRINGS,
    MALFORMED_LINES,
    write_lines_file,
    stored,
)

NOTES_SCHEMA = schema_of(n=INT, one=TEXT, other=TEXT)
CSV = FileFormat("csv")


def partition_size_conf(max_bytes):
    return {"spark.sql.files.maxPartitionBytes": str(max_bytes)}


@pytest.mark.parametrize(
    "layout, block_bytes",
    [(CSV, 701), (FileFormat("csv", "ISO-8859-1", "|", "\r\n"), 2003)],
)
def test_records_match_sequential_parser(
    spark, tmp_path, configured, many_partitions, layout, block_bytes
):
    rng = random.Random(2)
    tokens = ["ñ", "a", " ", '"', '""', layout.separator, layout.line_end]

    def generate_field():
        text = "".join(rng.choices(tokens, k=rng.randint(1, 6))).replace('"', '""')
        return rng.choice([f'"{text}"', f'"{text}"', "plain", '5" pipe'])

    # This field spans entire blocks, and each of its lines looks like a valid record.
    multiline_field = layout.line_end.join([layout.separator.join("7xy")] * 800)
    expected = []
    for file_name in "ab":
        rows = [
            NOTES_SCHEMA.names,
            *([str(n), generate_field(), generate_field()] for n in range(250)),
        ]
        rows.insert(100, ["-1", f'"{multiline_field}"', "after"])
        content = layout.line_end.join(map(layout.separator.join, rows))
        (tmp_path / file_name).write_bytes(content.encode(layout.encoding))
        _, *records = csv.reader(
            io.StringIO(content, newline=""), delimiter=layout.separator
        )
        expected += [(int(n), *fields, None, file_name) for n, *fields in records]
    with configured(partition_size_conf(block_bytes)):
        actual = collect_rows(
            SplittableCsvReader(layout).read(spark, str(tmp_path), NOTES_SCHEMA)
        )
    assert [(*row[:-1], row[-1][-1]) for row in actual] == sorted(expected)


def test_round_trip_preserves_all_values(spark, tables, tmp_path, configured):
    rng = random.Random(1)
    values = ["".join(rng.choices(SPECIAL_STRINGS, k=n % 6)) for n in range(3000)] + [
        None,
        '"' * 70_000,
    ]
    rows = [
        (
            value,
            values[-n],
            None,
            "0.0001",
            n % 2 == 0,
            None,
            None,
            value,
            "2006-11-05 00:30",
        )
        for n, value in enumerate(values)
    ]
    customers_df = read_table(spark, tables(cliente=[*rows, (), *rows[:9]]), "cliente")
    CSV.write(customers_df, str(tmp_path / "out"))
    with configured(partition_size_conf(20_011)):
        parsed_df = SplittableCsvReader(CSV).read(
            spark, str(tmp_path / "out"), customers_df.schema
        )
    assert collect_rows(parsed_df.drop(FILE_COLUMN)) == [
        (*row, None) for row in collect_rows(customers_df)
    ]


def test_unterminated_and_oversized_records_are_marked_corrupt_per_line(
    spark, tmp_path
):
    oversized = ['2,"' + "x" * 20, "", 'y",z']
    unterminated = ['4,x,"cut', "off"]
    lines = ['﻿"N",one,other', '1,"a\nb",c', "", *oversized, '3,,""', *unterminated]
    (tmp_path / "notes").write_text("\n".join(lines), "utf-8")
    (tmp_path / "header_only").write_text("n,one,other\n")
    (tmp_path / "empty").write_text("")
    parsed_df = SplittableCsvReader(CSV, max_record_bytes=20).read(
        spark, str(tmp_path), NOTES_SCHEMA
    )
    assert collect_rows(parsed_df.drop(FILE_COLUMN)) == [
        (1, "a\nb", "c", None),
        (3, None, "", None),
        *((None, None, None, line) for line in sorted(oversized + unterminated)),
    ]


def test_mismatched_headers_and_unsplittable_formats_are_rejected(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("n,other,one\n1,a,b\n")
    with pytest.raises(Exception, match="swapped.csv lacks the header"):
        SplittableCsvReader(CSV).read(spark, str(tmp_path), NOTES_SCHEMA).collect()
    for file_format in (
        FileFormat("json"),
        FileFormat("csv", "UTF-16"),
        FileFormat("csv", "UTF-8", "||"),
    ):
        with pytest.raises(ValueError, match="can be split"):
            SplittableCsvReader(file_format)


def test_split_delivery_is_ingested_exactly_once_after_crash(
    spark, tmp_path, location, configured, crash
):
    malformed_lines = MALFORMED_LINES["csv"] * 100
    write_lines_file(tmp_path, "lines", "csv", range(5000), malformed_lines)
    with configured(partition_size_conf(9001)):
        with crash("detadoc_cuarentena"):
            ingest_delivery(spark, str(tmp_path), location, split_files=True)
        ingest_delivery(spark, str(tmp_path), location, split_files=True)
    accepted_rows = collect_rows(stored(spark, location, "detadoc"))
    assert accepted_rows == sorted((str(n), "F", "", 1.5, None) for n in range(5000))
    quarantined_df = read_quarantined_records(Database(spark, location))
    assert collect_rows(quarantined_df, "tabla", CORRUPT_RECORD_COLUMN) == sorted(
        ("detadoc", line) for line in malformed_lines
    )
    assert quarantined_df.first()[FILE_COLUMN].endswith("/detadoc/lines")
