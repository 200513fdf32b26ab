"""Test that every captured snapshot can be reconstructed from the change log."""

import random
from collections import Counter
from datetime import date

import pytest

from martkit.cli import main
from martkit.mart.changes import ChangeLog, capture_snapshot
from martkit.operators.bags import repeat_rows
from martkit.sources.schemas import INT, TEXT, SchemaMismatchError, schema_of
from martkit.sources.tables import Database
from tests.support import collect_rows

SCHEMA = schema_of(bucket=INT, a=TEXT, b=TEXT)
FIRST, SECOND, THIRD, FOURTH = DAYS = [date(2010, 1, day) for day in (2, 4, 6, 8)]
LINE = ("1", "F", "P", 1, 5)
OTHER_LINE = ("1", "F", None, 2, 5)


def reference_changes(before, after):
    deltas = Counter(after)
    deltas.subtract(before)
    return Counter((*row, delta) for row, delta in deltas.items() if delta)


def test_changes_and_historical_snapshots_match_python_counter(
    spark, location, many_partitions
):
    rng = random.Random(5)
    values = [None, "", "x", "X"]
    rows = [(n % 40 or None, *rng.choices(values, k=2)) for n in range(400)]
    snapshots = [rows[:300], rows[20:] + rows[30:40] * 3, [], rows[:300]]
    change_log = ChangeLog(Database(spark, location), "notes", SCHEMA, ["bucket"])
    for day, snapshot in zip(DAYS, snapshots):
        change_log.capture(
            spark.createDataFrame(snapshot, SCHEMA).select("b", "bucket", "a"), day
        )
    for day, before, after in zip(DAYS, [[], *snapshots], snapshots):
        changes_df = change_log.changes(
            after=day.replace(day=day.day - 1), until=day
        ).drop("corte")
        assert Counter(collect_rows(changes_df)) == reference_changes(before, after)
        assert Counter(collect_rows(change_log.rows(day))) == Counter(after)
    assert change_log.net_changes(after=FIRST).isEmpty()
    assert change_log.rows(date(2010, 1, 1)).isEmpty()
    with pytest.raises(SchemaMismatchError):
        change_log.capture(
            spark.createDataFrame(rows, SCHEMA).drop("b"), date(2011, 1, 1)
        )


@pytest.mark.parametrize("stopped_at", ["detadoc_cambios", "detadoc_cortes"])
def test_interrupted_or_repeated_capture_is_idempotent(
    spark, tables, location, crash, stopped_at
):
    old_source = tables(detadoc=[LINE] * 3)
    new_source = tables(detadoc=[LINE, OTHER_LINE])
    capture_snapshot(spark, old_source, location, FIRST)
    with crash(stopped_at):
        capture_snapshot(spark, new_source, location, SECOND)
    expected = [(*LINE, SECOND, -2), (*OTHER_LINE, SECOND, 1)]
    assert (
        collect_rows(capture_snapshot(spark, new_source, location, SECOND)) == expected
    )
    assert collect_rows(capture_snapshot(spark, old_source, location, FIRST)) == [
        (*LINE, FIRST, 3)
    ]
    change_log = ChangeLog.of_input(Database(spark, location), "detadoc")
    assert collect_rows(change_log.rows()) == [LINE, OTHER_LINE]


def test_rejects_backdated_snapshot_even_if_latest_has_no_changes(
    spark, tables, location
):
    source = tables(detadoc=[LINE])
    main(["capture_snapshot", source, location, FIRST.isoformat()])
    assert capture_snapshot(spark, source, location, THIRD).isEmpty()
    with pytest.raises(ValueError, match="cannot capture"):
        capture_snapshot(spark, source, location, SECOND)


def test_repeat_rows_is_exact_for_small_and_large_counts(spark):
    counts = [None, -1, 0, 1, 9_999, 10_000, 10_001, 3_000_000]
    repeated_df = repeat_rows(
        spark.createDataFrame(zip(counts, counts), "id long, n long"), "n"
    )
    assert collect_rows(repeated_df.groupBy(*repeated_df.columns).count()) == [
        (n, n) for n in counts[3:]
    ]
