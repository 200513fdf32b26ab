"""Test interval operators against brute-force reference implementations."""

import random
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from martkit.operators.intervals import (
    Period,
    merge_periods,
    overlap_join,
    sum_overlapping,
    subtract_periods,
)
from martkit.plans.inventory import medicine_supply_gaps
from martkit.plans.receivables import (
    customer_arrears_periods,
    open_instalments_during_delivery,
)
from tests.small_shop import make_header
from tests.support import get_physical_plan, collect_rows
from tests.volumes import count_shuffled_rows, collect_shuffle_metrics

EDGE_CASE_DATES = [None, date(1900, 1, 1), date(1969, 12, 31), date(9999, 12, 31)]

# Short intervals lie well within this range, so any interval reaching the last day is open-ended.
CALENDAR = [date(1969, 11, 1) + timedelta(n) for n in range(150)]
LOADS_SCHEMA = "key string, load int, first date, last date"


def generate_intervals(seed):
    rng, rows = random.Random(seed), []
    for n in range(400):
        start = date(2006, 1, 1) + timedelta(rng.randrange(700))
        end = start + timedelta(
            rng.choice([-1, 0, 0, 1, 7, 8, 9, 63, 64, 65, 511, 512, 5000])
        )
        bounds = [
            rng.choice(EDGE_CASE_DATES) if rng.random() < 0.1 else day
            for day in (start, end)
        ]
        rows.append((rng.choice(["a", "a", "A", None]), n, *bounds))
    return rows + rows[:5]


def intervals_overlap(left, right):
    if left[0] is None or left[0] != right[0] or None in (left[2], right[2]):
        return False
    return max(left[2], right[2]) <= min(left[3] or date.max, right[3] or date.max)


@pytest.fixture
def sides(spark, many_partitions):
    left = spark.createDataFrame(
        generate_intervals(1), "key string, id int, first date, last date"
    )
    right = spark.createDataFrame(
        generate_intervals(2), "key string, other int, since date, until date"
    )
    return left, Period("first", "last"), right


def test_overlap_join_returns_each_pair_once_without_nested_loop(sides):
    joined = overlap_join(*sides, Period("since", "until"), ["key"])
    expected = [
        (a[1], b[1])
        for a in generate_intervals(1)
        for b in generate_intervals(2)
        if intervals_overlap(a, b)
    ]
    assert collect_rows(joined, "id", "other") == sorted(expected)
    assert joined.columns == ["key", "id", "first", "last", "other", "since", "until"]

    left, period, right = sides
    keyless = overlap_join(
        left, period, right.drop("key"), Period("since", "until"), []
    )
    assert "NestedLoop" not in get_physical_plan(
        keyless
    ) and "Cartesian" not in get_physical_plan(keyless)
    assert overlap_join(
        left, period, right.limit(0), Period("since", "until"), ["key"]
    ).isEmpty()


def test_overlap_join_shuffles_rows_once_for_keys_with_few_periods(sides):
    left, period, right = sides
    joined = overlap_join(
        left, period, right.where("other < 60"), Period("since", "until"), ["key"]
    )
    assert (
        0
        < count_shuffled_rows(collect_shuffle_metrics(joined), "id")
        <= len(generate_intervals(1))
    )


@pytest.mark.parametrize("limit", [60, 180], ids=["no busy key", "one busy key"])
def test_overlap_join_is_correct_with_and_without_hot_keys(sides, limit):
    left, period, right = sides
    right = right.where(col("other") < limit)
    joined = overlap_join(left, period, right, Period("since", "until"), ["key"])
    pairs = [
        (a[1], b[1])
        for a in generate_intervals(1)
        for b in generate_intervals(2)
        if intervals_overlap(a, b)
    ]
    assert collect_rows(joined, "id", "other") == sorted(
        pair for pair in pairs if pair[1] < limit
    )


def test_sum_overlapping_matches_brute_force(sides):
    right_period = Period("since", "until")
    totals = sum_overlapping(
        *sides, ["key"], n=(right_period, lit(1)), total=(right_period, "other")
    )
    assert collect_rows(totals, "id", "n", "total") == sorted(
        (a[1], len(matched_ids), sum(matched_ids))
        for a in generate_intervals(1)
        for matched_ids in [
            [b[1] for b in generate_intervals(2) if intervals_overlap(a, b)]
        ]
    )


def test_delivery_counts_only_overlapping_instalments_of_other_sales(spark, tables):
    def make_sale(number, sold_at, delivered_at):
        return make_header(
            number, "F", "CL1", sold_at, None, delivered_at, None, arrived="2009-01-01"
        )

    folder = tables(
        documento=[
            *[make_sale("march", "2006-03-10 23:00", "2006-03-12 01:00")] * 2,
            make_sale("blank", "1900-01-01", "2006-03-10"),
            make_sale("backwards", "2006-03-12", "1900-01-01"),
            make_sale("undated", None, "2006-03-11"),
        ],
        cronograma=[
            ("march", "F", 1, 1, "2006-01-01", None),
            *[("blank", "F", 1, 10, "2006-03-10", "2006-03-10 00:01")] * 2,
            ("blank", "F", 2, 100, "2006-01-01", "2006-03-09 23:59"),
            ("backwards", "F", 1, None, "2006-03-11", None),
            ("undated", "F", 1, 1000, None, None),
        ],
    )
    assert collect_rows(open_instalments_during_delivery(spark, folder)) == [
        ("backwards", "F", "CL1", 0, 0, 0),
        ("blank", "F", "CL1", 1, 1, 1),
        ("march", "F", "CL1", 2, 10, 1),
    ]


def test_skewed_customer_does_not_cause_join_explosion(spark, many_partitions):
    n, day = 200_000, lit(date(2006, 1, 1))
    df = spark.range(n).withColumns(
        {
            "documento": col("id").cast("string"),
            **dict.fromkeys(["tipodoc", "cliente"], lit("X")),
            **dict.fromkeys(["nrocuota", "importe"], lit(1)),
            **dict.fromkeys(["fecha", "fechaentrega", "fevence", "fepago"], day),
        }
    )
    result = open_instalments_during_delivery(
        spark, {"documento": df, "cronograma": df}
    )
    assert collect_rows(result.groupBy("cuotas", "vencidas").count()) == [(n - 1, 0, n)]


def generate_short_intervals(seed):
    rng, rows = random.Random(seed), []
    for _ in range(400):
        start = rng.choice(CALENDAR[:120])
        end = start + timedelta(rng.randrange(-1, 9))
        bounds = [None if rng.random() < 0.01 else day for day in (start, end)]
        rows.append(
            (rng.choice([*"abcdefghijkl", None]), rng.choice([-3, 2, None]), *bounds)
        )
    return rows + rows[:20]


def find_containing_intervals(rows, key, day):
    return {
        n: r
        for n, r in enumerate(rows)
        if r[0] == key and intervals_overlap(r, (key, 0, day, day))
    }


def reference_date_ranges(predicate):
    """Yield (key, start, end, days) for each run of consecutive days matching the predicate."""
    for key in "abcdefghijkl":
        for is_match, run in groupby(CALENDAR, lambda day: bool(predicate(key, day))):
            if is_match:
                days = list(run)
                yield key, days[0], None if days[-1] == CALENDAR[-1] else days[-1], days


def test_merge_periods_matches_day_by_day_reference(spark, many_partitions):
    rows, expected = generate_short_intervals(1), []
    for key, start, end, days in reference_date_ranges(
        lambda key, day: find_containing_intervals(rows, key, day)
    ):
        active_by_day = [find_containing_intervals(rows, key, day) for day in days]
        loads = [
            sum(row[1] or 0 for row in active.values()) for active in active_by_day
        ]
        peaks = max(map(len, active_by_day)), max(loads)
        expected.append((key, start, end, len(set().union(*active_by_day)), *peaks))
    df = spark.createDataFrame(rows, LOADS_SCHEMA)
    period = Period("first", "last")
    assert (
        collect_rows(merge_periods(df, period, ["key"], n=lit(1), load="load"))
        == expected
    )


def test_subtract_periods_matches_day_by_day_reference(spark, many_partitions):
    left_rows = generate_short_intervals(1)
    right_rows = generate_short_intervals(2)
    period = Period("first", "last")
    expected = reference_date_ranges(
        lambda *args: find_containing_intervals(left_rows, *args)
        and not find_containing_intervals(right_rows, *args)
    )
    left_df, right_df = (
        spark.createDataFrame(rows, LOADS_SCHEMA) for rows in (left_rows, right_rows)
    )
    result = subtract_periods(left_df, period, right_df, period, ["key"])
    assert collect_rows(result) == [date_range[:3] for date_range in expected]
    assert subtract_periods(left_df, period, left_df, period, ["key"]).isEmpty()


def test_arrears_period_ends_only_when_nothing_is_overdue_for_a_day(spark, tables):
    instalments = [
        *[("1", "F", 1, 10, "2006-01-31", "2006-02-10 23:59:59")] * 2,
        ("1", "F", 2, 5, "2006-02-09", "2006-02-12"),
        ("1", "F", 3, None, "2006-02-12", "2006-02-13"),
        ("1", "F", 4, 99, "2006-02-14", "2006-02-14 23:59:59"),
        ("1", "F", 5, 7, "2006-02-14", None),
        ("1", "F", 6, 99, None, None),
    ]
    sale = make_header("1", "F", "CL1", "2006-01-01", None, None, None)
    arrears_df = customer_arrears_periods(
        spark, tables(documento=[sale] * 2, cronograma=instalments)
    )
    assert collect_rows(arrears_df) == [
        ("CL1", date(2006, 2, 1), date(2006, 2, 13), 3, 2, 15),
        ("CL1", date(2006, 2, 15), None, 1, 1, 7),
    ]


def test_supply_gaps_fall_between_lots_and_report_quantity_on_order(spark, tables):
    lots = [("1900-01-01", "2024-02-28"), ("2024-03-01 23:00", None), (None, None)]
    orders = [
        ("2024-02-29", "Enviada"),
        ("2024-02-28", None),
        (None, "Cancelada"),
        (None, None),
    ]
    source = tables(
        medicamentos=[(1,), (2,)],
        lotes=[
            {
                "lote_id": n,
                "medicamento_id": 1,
                "fecha_ingreso": entry,
                "fecha_vencimiento": expiry,
            }
            for n, (entry, expiry) in enumerate(lots)
        ],
        ordenes_compra=[
            {
                "orden_id": n,
                "fecha_emision": "2024-01-05",
                "fecha_entrega_esperada": d,
                "estado": s,
            }
            for n, (d, s) in enumerate(orders)
        ],
        detalle_ordenes_compra=[(n, n, 1, 10**n) for n in range(4)],
    )
    assert collect_rows(medicine_supply_gaps(spark, source)) == [
        (1, date(2024, 2, 29), date(2024, 2, 29), 1, 1001),
        (2, date(2024, 1, 1), date(2025, 12, 31), 731, 0),
    ]
