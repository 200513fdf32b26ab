"""Join, aggregate, merge and subtract date intervals without a nested loop join.

A period is a date interval that includes both endpoints. A null end date makes it open-ended.
A period with a null start, or that ends before it starts, is empty and overlaps nothing.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lead,
    length,
    lit,
    struct,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from martkit.functions import ColumnOrName, as_column
from martkit.operators.grouping import prepare_for_skew_join
from martkit.sources.scratch import materialize

# Bins of level n are 2 ** (3 * n + 3) days wide: a week or so, two months, a year and a half, ...
_LEVEL_BITS = 3
_OPEN_END_DAY = 2**32

# Up to this many periods per key, direct comparison is cheaper than exploding rows into bins.
_MAX_UNBINNED_PERIODS = 64


class Period(NamedTuple):
    """The date or timestamp columns holding the first and last day of each row's period."""

    first: ColumnOrName
    last: ColumnOrName

    @property
    def start(self) -> Column:
        return _day_number(self.first)

    @property
    def end(self) -> Column:
        return coalesce(_day_number(self.last), lit(_OPEN_END_DAY))

    @property
    def has_days(self) -> Column:
        return coalesce(self.start <= self.end, lit(False))

    def overlaps(self, other: "Period") -> Column:
        """Return a condition that is true where a row's two periods overlap by at least a day."""
        bounds_overlap = (self.start <= other.end) & (other.start <= self.end)
        return self.has_days & other.has_days & bounds_overlap


def overlap_join(
    left: DataFrame,
    left_period: Period,
    right: DataFrame,
    right_period: Period,
    on: Sequence[str],
) -> DataFrame:
    """Join rows that match on the ``on`` columns and have overlapping periods.

    For keys with few periods in ``right``, each left row is shuffled once and compared with all of
    them. Hot keys use a binned range join instead. Pass the side with fewer periods per key as
    ``right``.
    """
    if not on:
        return _join_on_bins(left, left_period, right, right_period, on)
    on = list(on)
    left, right = left.where(left_period.has_days), right.where(right_period.has_days)
    period_counts_df = right.groupBy(*on).agg(count("*").alias("_periods"))
    hot_keys_df = materialize(
        period_counts_df.where(col("_periods") > _MAX_UNBINNED_PERIODS).select(*on)
    )

    def join_unbinned(right_subset: DataFrame) -> DataFrame:
        left_df = left.withColumns(
            {"_start": left_period.start, "_end": left_period.end}
        )
        right_df = right_subset.withColumns(
            {"_from": right_period.start, "_to": right_period.end}
        )
        overlaps = (col("_start") <= col("_to")) & (col("_from") <= col("_end"))
        return (
            left_df.join(prepare_for_skew_join(right_df), on)
            .where(overlaps)
            .drop("_start", "_end", "_from", "_to")
        )

    if hot_keys_df.isEmpty():
        return join_unbinned(right)
    hot_left, hot_right = (
        df.join(hot_keys_df, on, "left_semi") for df in (left, right)
    )
    binned_df = _join_on_bins(hot_left, left_period, hot_right, right_period, on)
    return join_unbinned(right.join(hot_keys_df, on, "left_anti")).union(binned_df)


def _join_on_bins(
    left: DataFrame,
    left_period: Period,
    right: DataFrame,
    right_period: Period,
    on: Sequence[str],
) -> DataFrame:
    """Run ``overlap_join`` as an equi-join on date bins, which also spreads hot keys across tasks.

    Each period is assigned the lowest level whose bin width covers its length, so it spans at most
    two bins however long it is. To avoid duplicates, two periods are matched only at the higher of
    their levels, in the bin where their overlap starts.
    """
    left = _add_bin_level(left, left_period)
    right = _add_bin_level(right, right_period)
    joined_df = _explode_to_bins(left, right, "_left").join(
        _explode_to_bins(right, left, "_right"), [*on, "_bin"]
    )
    level = greatest("_left.level", "_right.level")
    overlap_start_bin = _bin_id(greatest("_left.start", "_right.start"), level)
    overlaps = (col("_left.start") <= col("_right.end")) & (
        col("_right.start") <= col("_left.end")
    )
    return joined_df.where(overlaps & (col("_bin") == overlap_start_bin)).drop(
        "_bin", "_left", "_right"
    )


def sum_overlapping(
    df: DataFrame,
    period: Period,
    other_df: DataFrame,
    on: Sequence[str],
    **totals: tuple[Period, ColumnOrName],
) -> DataFrame:
    """Add to each row the sums over ``other_df`` rows that match on ``on`` and overlap its period.

    ``totals`` maps each output column to a period and a value in ``other_df``. A sum is 0 if
    nothing overlaps. No row pairs are built: the result is the total started by the row's last day
    minus the total ended before its first. Both are running sums over one row per key and day, so
    a hot key's window partition is bounded by the number of days rather than the input size.
    """
    event_specs = {}
    for name, (other_period, value) in totals.items():
        event_specs[f"begun_{name}"] = when(
            other_period.has_days, other_period.start
        ), as_column(value)
        event_specs[f"ended_{name}"] = when(
            other_period.has_days, other_period.end + 1
        ), as_column(value)

    def build_event(event_name: str) -> Column:
        values = (
            when(lit(field == event_name), value).alias(field)
            for field, (_, value) in event_specs.items()
        )
        return struct(event_specs[event_name][0].alias("_day"), *values)

    events_df = other_df.select(*on, inline(array(*map(build_event, event_specs))))
    lookup_days_df = df.select(
        *on, explode(array(period.start, period.end)).alias("_day")
    )
    window = Window.partitionBy(*on).orderBy("_day")
    running_sums = struct(
        *(F.sum(name).over(window).alias(name) for name in event_specs)
    )
    running_sums_df = (
        events_df.unionByName(lookup_days_df, allowMissingColumns=True)
        .dropna(subset=[*on, "_day"])
        .groupBy(*on, "_day")
        .agg(*(F.sum(name).alias(name) for name in event_specs))
        .select(*on, "_day", running_sums.alias("_sums"))
    )
    enriched_df = df
    for name, day in ("_at_start", period.start), ("_at_end", period.end):
        lookup_df = prepare_for_skew_join(
            running_sums_df.withColumnRenamed("_sums", name)
        )
        enriched_df = enriched_df.withColumn("_day", day).join(
            lookup_df, [*on, "_day"], "left"
        )

    def compute_total(name: str) -> Column:
        started_sum = col(f"_at_end.begun_{name}")
        ended_sum = zeroifnull(f"_at_start.ended_{name}")
        return zeroifnull(when(period.has_days, started_sum - ended_sum)).alias(name)

    return enriched_df.select(*df.columns, *map(compute_total, totals))


def merge_periods(
    df: DataFrame, period: Period, on: Sequence[str], **peaks: ColumnOrName
) -> DataFrame:
    """Merge overlapping or adjacent periods that match on ``on``.

    Returns ``on`` and each merged period's ``first_day``, ``last_day`` (null if open-ended) and
    number of input ``periods``. ``peaks`` maps each output column to a value, and reports its peak
    daily sum within the merged period. Null values count as 0, and null keys are dropped.
    """
    events_df = _to_delta_events(df, period, on, {"_open": lit(1), **peaks})
    islands = _group_into_islands(events_df, on, col("_open") > 0)
    peak_aggs = (F.max(name).alias(name) for name in peaks)
    return islands.agg(*_ends(), F.sum("_begun").alias("periods"), *peak_aggs).drop(
        "_stretch"
    )


def subtract_periods(
    df: DataFrame,
    period: Period,
    other_df: DataFrame,
    other_period: Period,
    on: Sequence[str],
) -> DataFrame:
    """Return the maximal date ranges covered by ``df`` but not by ``other_df``.

    Periods are subtracted within each ``on`` key, and null keys are dropped. Returns ``on``,
    ``first_day`` and ``last_day``, which is null for an open-ended range.
    """
    included_events_df = _to_delta_events(
        df, period, on, {"_open": lit(1), "_covered": lit(0)}
    )
    excluded_events_df = _to_delta_events(
        other_df, other_period, on, {"_open": lit(0), "_covered": lit(1)}
    )
    is_uncovered = (col("_open") > 0) & (col("_covered") == 0)
    return (
        _group_into_islands(
            included_events_df.unionByName(excluded_events_df), on, is_uncovered
        )
        .agg(*_ends())
        .drop("_stretch")
    )


def _to_delta_events(
    df: DataFrame, period: Period, on: Sequence[str], values: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Emit two events per period: +values on its first day and -values the day after its last."""

    def build_event(day: Column, is_start: bool) -> Column:
        amounts = {name: zeroifnull(value) for name, value in values.items()}
        deltas = (
            (amount if is_start else -amount).alias(name)
            for name, amount in amounts.items()
        )
        return struct(day.alias("_day"), lit(int(is_start)).alias("_begun"), *deltas)

    events = array(build_event(period.start, True), build_event(period.end + 1, False))
    return df.where(period.has_days).select(*on, inline(events)).dropna()


def _group_into_islands(
    events_df: DataFrame, on: Sequence[str], condition: Column
) -> GroupedData:
    """Compute running sums of deltas and group the contiguous ranges where ``condition`` holds.

    Events are pre-aggregated per key and day, so a hot key has at most one row per calendar day.
    """
    value_cols = [
        name for name in events_df.columns if name not in (*on, "_day", "_begun")
    ]
    window = Window.partitionBy(*on).orderBy("_day")
    running_sums = {name: F.sum(name).over(window) for name in value_cols}
    return (
        events_df.groupBy(*on, "_day")
        .agg(*(F.sum(name).alias(name) for name in ("_begun", *value_cols)))
        .withColumns(running_sums | {"_until": lead("_day").over(window) - 1})
        .withColumn("_stretch", count_if(~condition).over(window))
        .where(condition)
        .groupBy(*on, "_stretch")
    )


def _ends() -> tuple[Column, Column]:
    def to_date(day: Column) -> Column:
        return when(day < _OPEN_END_DAY, date_from_unix_date((day - 2**31).cast("int")))

    return to_date(F.min("_day")).alias("first_day"), to_date(F.max("_until")).alias(
        "last_day"
    )


def _day_number(day: ColumnOrName) -> Column:
    """Convert a date to a non-negative day number."""
    return unix_date(as_column(day).cast("date")).cast("bigint") + 2**31


def _add_bin_level(df: DataFrame, period: Period) -> DataFrame:
    level = floor((length(F.bin(period.end - period.start)) - 1) / _LEVEL_BITS).cast(
        "int"
    )
    span = struct(
        period.start.alias("start"), period.end.alias("end"), level.alias("level")
    )
    return df.where(period.has_days).withColumn("_span", span)


def _explode_to_bins(df: DataFrame, other_df: DataFrame, span_alias: str) -> DataFrame:
    """Emit a row per bin a period spans, at its own level and each higher one in ``other_df``."""
    # Safe to collect: there are at most eleven levels.
    other_levels = lit(
        [level for (level,) in other_df.select("_span.level").distinct().collect()]
    )
    span = col("_span")
    higher_levels = F.filter(
        other_levels.cast("array<int>"), lambda level: level > span["level"]
    )
    bins = transform(
        array_append(higher_levels, span["level"]),
        lambda level: array(_bin_id(span["start"], level), _bin_id(span["end"], level)),
    )
    exploded_bins = explode(array_distinct(flatten(bins)))
    return df.withColumn("_bin", exploded_bins).withColumnRenamed("_span", span_alias)


def _bin_id(day: Column, level: Column) -> Column:
    return call_function("shiftright", day, _LEVEL_BITS * (level + 1)) * 16 + level
