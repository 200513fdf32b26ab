"""Tests that windows and alerts match batch results for any micro-batch split and evict state."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest

from martkit.sources.inputs import read_stream
from martkit.sources.tables import Database
from martkit.streaming.alerts import (
    ANNOUNCEMENT,
    EVENT_SCHEMA,
    PAYMENT,
    alert_unpaid_instalments,
    get_late_events_table,
    read_instalment_events,
    get_unpaid_alerts_table,
    read_instalment_state,
)
from martkit.streaming.returns import (
    SELLER_RETURNS_JOB,
    keep_seller_returns,
    read_seller_returns,
)
from tests.small_shop import make_header
from tests.support import make_arrow_table, collect_rows

# The test session's time zone has a DST transition three weeks after this timestamp.
START = datetime(2006, 10, 15, 0, 30)
TICK = timedelta(microseconds=1)


def day(n):
    return START + timedelta(days=n)


class StreamRunner:
    """Write each delivery to a Parquet file and restart the streaming query to process it."""

    def __init__(self, folder, table, start):
        self._folder = folder
        self._table = table
        self.start = start
        self._numbers = count()

    def __call__(self, *rows, **options):
        path = self._folder / f"{next(self._numbers)}.parquet"
        pq.write_table(make_arrow_table(self._table, rows), path)
        self.start(**options).awaitTermination()


@pytest.fixture
def database(spark, location, configured):
    with configured({"spark.sql.shuffle.partitions": "2"}):
        yield Database(spark, location)


@pytest.fixture
def receive_events(spark, tmp_path, database):
    events_df = read_instalment_events(spark, str(tmp_path))
    return StreamRunner(
        tmp_path,
        EVENT_SCHEMA,
        lambda **options: alert_unpaid_instalments(events_df, database, **options),
    )


def make_sale(document_id, customer, sold_at, arrived_at=None):
    return make_header(
        str(document_id), "F", customer, sold_at, None, None, None, arrived=arrived_at
    )


def make_announcement(document_id, event_day, due_day):
    return (
        str(document_id),
        "F",
        1,
        ANNOUNCEMENT,
        day(event_day),
        None,
        "1.5",
        day(due_day).date(),
    )


def make_payment(document_id, event_day):
    return str(document_id), "F", 1, PAYMENT, day(event_day)


def reference_sessions(headers, gap, allowed_lateness):
    on_time_sales = sorted(
        (h[2], h[3])
        for h in set(headers)
        if h[2] and h[3] and h[8] - h[3] <= allowed_lateness
    )
    sessions = []
    for customer, sold_at in on_time_sales:
        if (
            sessions
            and sessions[-1][0] == customer
            and sold_at - sessions[-1][2] <= gap
        ):
            sessions[-1] = customer, sessions[-1][1], sold_at, sessions[-1][3] + 1
        else:
            sessions.append((customer, sold_at, sold_at, 1))
    return sessions


def get_documents_in_state(database):
    return [
        document_id
        for (document_id,) in collect_rows(read_instalment_state(database), "documento")
    ]


def get_alert_deadlines(database):
    return dict(
        collect_rows(
            get_unpaid_alerts_table(database).read(), "documento", "fecha_limite"
        )
    )


def test_alert_fires_day_after_deadline_and_evicts_state(database, receive_events):
    receive_events(
        *[make_announcement("unpaid", 0, 5)] * 2,
        make_announcement("on the day", 0, 5),
        make_announcement("paid late", 0, 5),
        make_announcement("not yet due", 0, 6),
        make_payment("paid first", 1),
        make_announcement("no due date", 0, 0)[:-1],
    )
    receive_events(
        make_announcement("paid first", 5, -30), make_announcement("overdue", 5, -30)
    )
    receive_events(make_payment("stray", 5))
    receive_events(make_payment("on the day", 5.9))
    assert get_alert_deadlines(database) == {}
    assert get_documents_in_state(database) == [
        "not yet due",
        "overdue",
        "paid late",
        "stray",
        "unpaid",
    ]
    receive_events(make_payment("paid late", 6))
    assert get_alert_deadlines(database) == dict.fromkeys(
        ["overdue", "paid late", "unpaid"], day(5).date()
    )
    assert get_documents_in_state(database) == ["not yet due", "stray"]
    assert collect_rows(get_unpaid_alerts_table(database).read())[0][:6] == (
        ("overdue", "F", 1, None, 1.5, date(2006, 9, 15))
    )


@pytest.mark.parametrize(
    "options", [{"wait_days": 0}, {"wait_days": 15, "disorder_days": 4}]
)
def test_alerts_match_batch_results_regardless_of_wait_days(
    database, receive_events, crash, options
):
    rng = random.Random(3)
    max_delay_days = options.get("disorder_days", 0)
    events, expected = [], {}
    for n in range(300):
        announcement_day = rng.randrange(100)
        due_day = rng.randrange(100)
        payment_day = rng.randrange(140)
        events += [
            make_announcement(n, announcement_day, due_day),
            *[make_payment(n, payment_day)] * (payment_day < 100),
        ]
        if payment_day > max(announcement_day, due_day):
            expected[str(n)] = day(max(announcement_day, due_day)).date()
    batch_ids = [
        ((row[4] - START).days + rng.randint(0, max_delay_days)) // 26 for row in events
    ]
    for batch_id in range(4):
        batch_events = [
            row
            for row, row_batch_id in zip(events, batch_ids)
            if row_batch_id == batch_id
        ]
        if batch_id == 2:
            with crash("alertas_de_impago"):
                receive_events(*batch_events, **options)
        else:
            receive_events(*batch_events, **options)
    receive_events(make_payment("last", 200), **options)
    assert (
        get_unpaid_alerts_table(database).read().count() == len(expected)
        and get_alert_deadlines(database) == expected
    )
    assert get_documents_in_state(database) == ["last"]


def test_late_arriving_payment_is_reported_and_still_suppresses_alert(
    database, receive_events
):
    receive_events(
        make_announcement(1, 0, 50), make_announcement(2, 0, 50), make_payment(9, 30)
    )
    receive_events(
        make_payment(1, 10),
        make_announcement(3, 29, 50),
        make_announcement(4, 30, 50),
        make_payment(8, 60),
    )
    assert sorted(get_alert_deadlines(database)) == ["2", "4"]
    assert collect_rows(get_late_events_table(database).read(), "documento") == [
        ("1",),
        ("3",),
    ]


def test_sliding_windows_match_batch_results_and_are_evicted_from_state(
    spark, tmp_path, database, crash
):
    rng = random.Random(4)
    monday = datetime(2006, 10, 16)
    boundary_times = [
        monday + timedelta(days=n) - ticks_before * TICK
        for n in range(120)
        for ticks_before in (0, 1)
    ]
    sales = [
        (
            str(n),
            rng.choice("FFN"),
            rng.choice(["01", "01", "02", None]),
            sold_at,
            sold_at + delay,
        )
        for n, sold_at in enumerate(
            [datetime(1900, 1, 1), *rng.choices(boundary_times, k=600)]
        )
        for delay in [
            timedelta(days=5) + rng.choice([-timedelta(days=5), 0 * TICK, TICK])
        ]
    ]
    stream_df = read_stream(spark, str(tmp_path), "documento")
    runner = StreamRunner(
        tmp_path,
        "documento",
        lambda: keep_seller_returns(stream_df, database, late_days=5),
    )
    columns = "documento", "tipodoc", "personal", "fecha", "fechacarga"
    arrivals = [
        dict(zip(columns, row)) for row in sorted(sales * 2, key=lambda row: row[4])
    ]
    runner(*arrivals[:601])
    with crash(SELLER_RETURNS_JOB.late):
        runner(*arrivals[601:])
    runner.start().awaitTermination()

    late_sales = {
        row for row in sales if row[2] and row[4] - row[3] > timedelta(days=5)
    }
    document_counts = Counter()
    return_counts = Counter()
    for _, doc_type, seller, sold_at, _ in (
        row for row in sales if row[2] and row not in late_sales
    ):
        for weeks_back in range(4):
            window_start = sold_at.date() - timedelta(
                days=sold_at.weekday(), weeks=weeks_back
            )
            document_counts[
                seller, window_start, window_start + timedelta(days=27)
            ] += 1
            return_counts[seller, window_start, window_start + timedelta(days=27)] += (
                doc_type == "N"
            )
    windows_df = read_seller_returns(database)
    expected = sorted(
        (*window, n, return_counts[window]) for window, n in document_counts.items()
    )
    assert collect_rows(windows_df.drop("abierta")) == expected
    assert 0 < windows_df.where("abierta").count() <= 2 * 5
    assert SELLER_RETURNS_JOB.late_headers(database).read().count() == len(late_sales)
    assert not SELLER_RETURNS_JOB.overtaken_headers(database).is_loaded()
