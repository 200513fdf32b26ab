import calendar
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, date_add, lit

from martkit.functions import dates, grades, money, text
from martkit.functions.draws import SeededRandom
from tests.support import assert_count_near_expected, collect_rows


@pytest.fixture
def evaluate(spark):
    """Return a helper that casts Python values to a type and applies a column function to each."""

    def apply(function, values, data_type="string"):
        columns = [function(lit(value).cast(data_type)) for value in values]
        return list(spark.range(1).select(*columns).first())

    return apply


def test_calendar_labels_match_python_over_a_leap_year(spark):
    date_col = date_add(lit(date(2007, 12, 31)), col("id").cast("int"))
    label_funcs = (dates.month_label, dates.quarter_label, dates.semester_label)
    name_funcs = (dates.month_name, dates.weekday_name)
    result_df = spark.range(368).select(
        date_col, *(function(date_col) for function in label_funcs + name_funcs)
    )
    assert collect_rows(result_df) == [
        (
            day,
            f"{day:%Y-%m}",
            f"{day.year}-T{(day.month + 2) // 3}",
            f"{day.year}-S{(day.month + 5) // 6}",
            calendar.month_name[day.month],
            calendar.day_name[day.weekday()],
        )
        for day in (date(2007, 12, 31) + timedelta(offset) for offset in range(368))
    ]


def test_spanish_names_and_nulls(evaluate):
    days = ["2006-09-06", "2006-12-31", None]
    months = evaluate(lambda day: dates.month_name(day, "es"), days, "date")
    weekdays = evaluate(lambda day: dates.weekday_name(day, "es"), days, "date")
    assert months == ["Septiembre", "Diciembre", None]
    assert weekdays == ["Miércoles", "Domingo", None]
    assert evaluate(dates.semester_label, [None], "date") == [None]


def test_fourth_quarter_boundaries(evaluate):
    timestamps = [
        "2006-09-30 23:59:59.999999",
        "2006-10-01",
        "2006-12-31 23:59:59.999999",
        "2007-01-01",
    ]
    in_q4 = evaluate(
        lambda ts: dates.in_quarter(ts, "2006", 4), timestamps, "timestamp_ntz"
    )
    assert in_q4 == [False, True, True, False]


def test_rejects_invalid_quarter_and_unsupported_language(spark):
    with pytest.raises(ValueError, match="quarter"):
        dates.in_quarter("fecha", 2006, 5)
    with pytest.raises(ValueError, match="language"):
        dates.month_name("fecha", "fr")


def test_ratings_ignore_case_and_trailing_spaces_only(evaluate):
    ratings = ["A", "a  ", "b", " a", "á", "a\t", "AB", "", None]
    assert evaluate(grades.rating_label, ratings) == [
        "OPTIMO",
        "OPTIMO",
        "BUENA",
        *["NORMAL"] * 6,
    ]
    assert evaluate(grades.rating_category, ratings) == [
        "ALTA",
        "ALTA",
        "MEDIA",
        *["NORMAL"] * 6,
    ]


def test_grade_thresholds(evaluate):
    grade_by_delay = {
        -9: "BUENO",
        0: "BUENO",
        1: "REGULAR",
        2: "REGULAR",
        3: "MALO",
        5: "MALO",
    }
    grade_by_delay |= {6: "MUY MALO", None: None}
    assert evaluate(grades.delivery_grade, grade_by_delay, "int") == list(
        grade_by_delay.values()
    )
    class_by_score = {
        6: "DETRACTORES",
        7: "REGULARES",
        8: "REGULARES",
        9: "PROMOTORES",
        None: None,
    }
    assert evaluate(grades.promoter_class, class_by_score, "smallint") == list(
        class_by_score.values()
    )


def test_text_normalization(evaluate):
    assert evaluate(text.tidy_code, ["cl1  ", " ñ", "a\t", None]) == [
        "CL1",
        " Ñ",
        "A\t",
        None,
    ]
    assert evaluate(text.comparable_text, [" A  b ", "  ", "\t"]) == [
        "a  b",
        None,
        "\t",
    ]
    assert evaluate(text.first_word, [" Peña\ty Ríos", ""]) == ["Peña", ""]


def test_to_cents_rounds_half_away_from_zero(evaluate):
    amounts = evaluate(
        money.to_cents, ["2.675", "-2.665", "2.674999", None], "decimal(20,8)"
    )
    assert amounts == [Decimal("2.68"), Decimal("-2.67"), Decimal("2.67"), None]


def test_random_values_are_independent_across_names_tables_seeds_and_adjacent_rows(
    spark,
):
    random_cols = [
        SeededRandom(1, "one", "id").integer("a", 1, 3),
        SeededRandom(1, "one", "id").integer("b", 1, 3),
        SeededRandom(1, "two", "id").integer("a", 1, 3),
        SeededRandom(2, "one", "id").integer("a", 1, 3),
        SeededRandom(1, "one", col("id") + 1).integer("a", 1, 3),
    ]
    counts = collect_rows(
        spark.range(3**5 * 2000).groupBy(*random_cols).count(), "count"
    )
    assert len(counts) == 3**5
    for (count,) in counts:
        assert_count_near_expected(count, 2000)


def test_random_choice_supports_duplicate_and_null_values(spark):
    choice_col = SeededRandom(1, "table", "id").choice("name", ["x", "x", None])
    counts = dict(collect_rows(spark.range(30_000).groupBy(choice_col).count()))
    assert_count_near_expected(counts["x"], 20_000)
    assert_count_near_expected(counts[None], 10_000)
