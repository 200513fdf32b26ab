"""Calendar labels and date range filters, independent of the session time zone and locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, datediff, lit, lpad, month, weekday, when

from martkit.functions import ColumnOrName, as_column

MONTH_NAMES = {
    "en": "January February March April May June July August September October November December",
    "es": "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre "
    "Diciembre",
}
WEEKDAY_NAMES = {
    "en": "Monday Tuesday Wednesday Thursday Friday Saturday Sunday",
    "es": "Lunes Martes Miércoles Jueves Viernes Sábado Domingo",
}


def to_calendar_date(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed calendar days from ``start`` to ``end``; 23:59 to 00:01 counts as 1."""
    return datediff(to_calendar_date(end), to_calendar_date(start))


def weekday_names(language: str = "en") -> Column:
    """Return an array of full weekday names, indexed like ``F.weekday`` (Monday is 0)."""
    return _localized_names_array(WEEKDAY_NAMES, language)


def weekday_name(time: ColumnOrName, language: str = "en") -> Column:
    """Return the full weekday name in English (``en``) or Spanish (``es``)."""
    return weekday_names(language)[weekday(time)]


def month_name(time: ColumnOrName, language: str = "en") -> Column:
    """Return the full month name in English (``en``) or Spanish (``es``)."""
    return _localized_names_array(MONTH_NAMES, language)[month(time) - 1]


def year_label(time: ColumnOrName) -> Column:
    """Format the year, e.g. ``2006``."""
    return F.year(time).cast("string")


def semester_label(time: ColumnOrName) -> Column:
    """Format the year and semester, e.g. ``2006-S1``."""
    return concat(year_label(time), when(month(time) <= 6, "-S1").otherwise("-S2"))


def quarter_label(time: ColumnOrName) -> Column:
    """Format the year and quarter, e.g. ``2006-T1``."""
    return concat(year_label(time), lit("-T"), F.quarter(time).cast("string"))


def month_label(time: ColumnOrName) -> Column:
    """Format the year and month, e.g. ``2006-01``."""
    return concat(year_label(time), lit("-"), lpad(month(time).cast("string"), 2, "0"))


def in_period(time: ColumnOrName, start: date, end: date) -> Column:
    """Return true if ``time`` is in the half-open range ``[start, end)``.

    A range filter on the raw column allows predicate pushdown, unlike ``year(time) = y``.
    """
    return (as_column(time) >= start_of_day(start)) & (
        as_column(time) < start_of_day(end)
    )


def in_year(time: ColumnOrName, year: int | str) -> Column:
    """Return true if ``time`` is in the calendar year, given as an integer or a string."""
    return in_period(time, date(int(year), 1, 1), date(int(year) + 1, 1, 1))


def in_quarter(time: ColumnOrName, year: int | str, quarter: int) -> Column:
    """Return true if ``time`` is in the given quarter (1 to 4) of the calendar year."""
    if quarter not in (1, 2, 3, 4):
        raise ValueError(f"quarter must be 1 to 4, not {quarter!r}")
    start = date(int(year), 3 * quarter - 2, 1)
    return in_period(
        time, start, date(start.year + quarter // 4, 3 * quarter % 12 + 1, 1)
    )


def add_years(day: date, years: int) -> date:
    """Add whole years to a Python date, clamping 29 February to the 28th in non-leap years."""
    try:
        return day.replace(year=day.year + years)
    except ValueError:
        return day.replace(year=day.year + years, day=28)


def _localized_names_array(by_language: dict[str, str], language: str) -> Column:
    if language not in by_language:
        raise ValueError(
            f"language must be one of {sorted(by_language)}, not {language!r}"
        )
    return lit(by_language[language].split())
