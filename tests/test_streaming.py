"""Streaming jobs neither lose nor duplicate rows, regardless of where a micro-batch fails."""

from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martkit.mart.dimensions import CUSTOMER, EFFICIENCY, SATISFACTION, TIME
from martkit.mart.store import Mart
from martkit.sources.inputs import read_stream, read_table
from martkit.sources.tables import Database
from martkit.streaming.dimensions import keep_customer_dimension, keep_header_dimensions
from martkit.streaming.lines import (
    compact_matching_state,
    flag_lines_in_amount_band,
    match_headers_and_lines,
    get_matched_lines_table,
)
from martkit.streaming.totals import (
    keep_service_levels,
    keep_weekday_sales,
    get_service_levels_table,
    get_weekday_sales_table,
)
from tests.small_shop import LINES, make_customer, make_header
from tests.support import make_arrow_table, collect_rows
from tests.volumes import count_shuffled_rows, written_shuffles

ON_TIME_HEADER = make_header(
    "1", "F", "A", "2006-01-02", "2006-01-05", "2006-01-05 23:00", 10
)
LATE_DELIVERY_HEADER = make_header(
    "1", "B", "B", "2006-01-02", "2006-01-05", "2006-01-06", 0, "01", "2006-01-03"
)
LATE_ARRIVING_HEADER = make_header(
    "2", "F", None, "2006-01-02", None, None, 99, "01", "2006-01-03 00:00:00.000001"
)
UNDATED_HEADER = make_header(
    "3", "F", "A", None, "2006-01-05", "2006-01-01", None, "01", "2006-01-09"
)


class LandingFolder:
    """A landing folder for one table, read as a stream with one file per micro-batch."""

    def __init__(self, spark, folder, table):
        self._folder = folder
        self._table = table
        self._numbers = count()
        self.stream = read_stream(spark, str(folder), table, files_per_batch=1)

    def receive(self, *rows):
        path = self._folder / f"{next(self._numbers)}.parquet"
        pq.write_table(make_arrow_table(self._table, rows), path)


@pytest.fixture
def inbox(spark, tmp_path_factory):
    return lambda table: LandingFolder(spark, tmp_path_factory.mktemp(table), table)


@pytest.fixture
def database(spark, location):
    return Database(spark, location)


def test_flagged_lines_are_written_once_per_arrival(spark, inbox, location):
    lines = inbox("detadoc")
    for _ in range(2):
        lines.receive(*LINES[:3])
        flag_lines_in_amount_band(lines.stream, location).awaitTermination()
    flag_lines_in_amount_band(lines.stream, location).awaitTermination()
    assert (
        collect_rows(spark.read.parquet(location))
        == [("001", "B", "PR01", 10, 5000, 50_000)] * 2
    )


def test_header_dimensions_preserve_surrogate_keys(spark, inbox, location, crash):
    headers = inbox("documento")
    mart = Mart(spark, location)
    headers.receive(ON_TIME_HEADER)
    keep_header_dimensions(headers.stream, mart).awaitTermination()
    headers.receive(
        ON_TIME_HEADER, LATE_DELIVERY_HEADER, LATE_ARRIVING_HEADER, UNDATED_HEADER
    )
    with crash("dimeficiencia"):
        keep_header_dimensions(headers.stream, mart).awaitTermination()
    keep_header_dimensions(headers.stream, mart).awaitTermination()

    def collect_keys(dimension):
        return collect_rows(
            mart.table(dimension).read(), dimension.key, dimension.natural_key
        )

    assert collect_keys(TIME) == [(1, date(2006, 1, 2))]
    assert collect_keys(EFFICIENCY) == [(1, 0), (2, -4), (3, 1)]
    assert collect_keys(SATISFACTION) == [(1, 10), (2, 0), (3, 99)]
    assert collect_rows(mart.rejects(EFFICIENCY).read(), "origen", "filas") == [
        ("2/F", 1)
    ]


def test_running_stream_keeps_first_valid_version_per_customer(
    spark, shop, inbox, location
):
    customers = inbox("cliente")
    mart = Mart(spark, location)
    customers.receive(
        make_customer("b", "Tied"),
        make_customer("B", "First"),
        make_customer("A", None),
    )
    query = keep_customer_dimension(customers.stream, shop, mart, every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    customers.receive(
        make_customer("A", "Third", "2007-01-01"),
        make_customer("A", "Second", "2006-01-01"),
        make_customer("B", "Changed", "2006-01-01"),
    )
    keep_customer_dimension(customers.stream, shop, mart).awaitTermination()
    dimension_df = mart.table(CUSTOMER).read()
    assert collect_rows(dimension_df, "keycliente", "cliente") == [
        (1, "First"),
        (2, "Second"),
    ]
    assert collect_rows(mart.rejects(CUSTOMER).read(), "origen") == [("A",)]


def test_weekday_sales_accumulate(shop, inbox, database, crash):
    lines = inbox("detadoc")
    lines.receive(*LINES[:2])
    keep_weekday_sales(lines.stream, shop, database).awaitTermination()
    lines.receive(LINES[0], *LINES[3:6], LINES[-1])
    with crash("ventas_dia_semana"):
        keep_weekday_sales(lines.stream, shop, database).awaitTermination()
    inputs_without_headers = {"producto": read_table(database.spark, shop, "producto")}
    keep_weekday_sales(
        lines.stream, inputs_without_headers, database
    ).awaitTermination()
    assert collect_rows(get_weekday_sales_table(database).read()) == [
        ("M1", "2006-T1", "Friday", 1, 50_000),
        ("M1", "2006-T1", "Monday", 2, 40_000),
        ("M2", "2009-T2", "Monday", 2, 75),
    ]


@pytest.mark.parametrize("table", ["servicio_diario", "servicio_diario_ventas"])
def test_service_levels_deduplicate_resent_headers(inbox, database, crash, table):
    headers = inbox("documento")
    headers.receive(ON_TIME_HEADER, ON_TIME_HEADER, UNDATED_HEADER)
    keep_service_levels(headers.stream, database).awaitTermination()
    headers.receive(ON_TIME_HEADER, LATE_DELIVERY_HEADER)
    with crash(table):
        keep_service_levels(headers.stream, database).awaitTermination()
    headers.receive(LATE_DELIVERY_HEADER, LATE_ARRIVING_HEADER)
    keep_service_levels(headers.stream, database).awaitTermination()
    assert collect_rows(get_service_levels_table(database).read()) == [
        (date(2006, 1, 2), 3, 1, 1, 1, 1, 1)
    ]


@pytest.mark.parametrize(
    "table", ["cabeceras_recibidas", "lineas_con_cabecera", "lineas_en_espera"]
)
def test_lines_join_headers_in_any_arrival_order(inbox, database, crash, table):
    headers = inbox("documento")
    lines = inbox("detadoc")

    def run_stream():
        match_headers_and_lines(
            headers.stream, lines.stream, database
        ).awaitTermination()

    headers.receive(ON_TIME_HEADER)
    lines.receive(("1", "B", "early"), ("1", "B", "early"), ("404", "F", "orphan"))
    run_stream()
    headers.receive(ON_TIME_HEADER, LATE_DELIVERY_HEADER, LATE_DELIVERY_HEADER)
    lines.receive(("1", "F", "late"), ("1", "B", "together"), ("2", "F", "patient"))
    with crash(table):
        run_stream()
    headers.receive(LATE_DELIVERY_HEADER, LATE_ARRIVING_HEADER, UNDATED_HEADER)
    run_stream()
    assert collect_rows(
        get_matched_lines_table(database).read(), "producto", "cliente"
    ) == [
        ("early", "B"),
        ("early", "B"),
        ("late", "A"),
        ("patient", None),
        ("together", "B"),
    ]


def test_pending_lines_are_not_rewritten_until_compaction(inbox, database, location):
    headers = inbox("documento")
    lines = inbox("detadoc")

    def run_and_count_pending_rows_by_file():
        match_headers_and_lines(
            headers.stream, lines.stream, database
        ).awaitTermination()
        latest_version = max(Path(location, "lineas_en_espera").iterdir())
        return {
            path: pq.read_metadata(path).num_rows
            for path in latest_version.rglob("*.parquet")
        }

    lines.receive(
        ("1", "F", "early"), ("2", "F", "patient"), *[("404", "F", "orphan")] * 1000
    )
    before = run_and_count_pending_rows_by_file()
    headers.receive(ON_TIME_HEADER)
    after = run_and_count_pending_rows_by_file()
    assert before.items() <= after.items() and sum(after.values()) == 1002
    compact_matching_state(database)
    headers.receive(ON_TIME_HEADER, LATE_ARRIVING_HEADER)
    assert sum(run_and_count_pending_rows_by_file().values()) == 1001
    assert collect_rows(get_matched_lines_table(database).read(), "producto") == [
        ("early",),
        ("patient",),
    ]


def test_micro_batch_shuffles_each_line_once(inbox, database, many_partitions):
    headers = inbox("documento")
    lines = inbox("detadoc")
    headers.receive(ON_TIME_HEADER)
    lines.receive(*[("1", "F", "together"), ("404", "F", "orphan")] * 50)
    with written_shuffles() as shuffles:
        match_headers_and_lines(
            headers.stream, lines.stream, database
        ).awaitTermination()
    assert count_shuffled_rows(shuffles, "producto") == 100
    assert (
        collect_rows(get_matched_lines_table(database).read(), "producto")
        == [("together",)] * 50
    )
