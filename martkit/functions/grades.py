"""Business labels for customer ratings, delivery delays and satisfaction scores."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, rtrim, when

from martkit.functions import ColumnOrName, as_column
from martkit.functions.dates import days_between

# Labels for rating A, rating B and any other value: one set for reports and one for the mart.
RATING_LABELS = ("OPTIMO", "BUENA", "NORMAL")
RATING_CATEGORIES = ("ALTA", "MEDIA", "NORMAL")

# Label -> inclusive upper bound; the last bucket is unbounded.
DELIVERY_GRADES = {"BUENO": 0, "REGULAR": 2, "MALO": 5, "MUY MALO": None}
PROMOTER_CLASSES = {"DETRACTORES": 6, "REGULARES": 8, "PROMOTORES": None}


def has_rating(rating: ColumnOrName, letter: str) -> Column:
    """Return true if the rating equals ``letter``, ignoring case and trailing spaces."""
    return rtrim(rating).isin(letter.upper(), letter.lower())


def rating_label(rating: ColumnOrName) -> Column:
    """Map a customer rating to its report label."""
    return _label_by_rating(rating, *RATING_LABELS)


def rating_category(rating: ColumnOrName) -> Column:
    """Map a customer rating to its data mart category."""
    return _label_by_rating(rating, *RATING_CATEGORIES)


def delivery_delay() -> Column:
    """Return calendar days from a header's promised to actual delivery; null if either is null."""
    return days_between("fechaprogramada", "fechaentrega")


def delivery_grade(delay: ColumnOrName) -> Column:
    """Map a delay in days to its efficiency grade; null if the delay is null."""
    return _bucketize(delay, DELIVERY_GRADES)


def valid_satisfaction_score() -> Column:
    """Return a header's satisfaction score if it is between 0 and 10, otherwise null."""
    return when(col("satisfaccion").between(0, 10), col("satisfaccion"))


def promoter_class(score: ColumnOrName) -> Column:
    """Map a satisfaction score to its Net Promoter class; null if the score is null."""
    return _bucketize(score, PROMOTER_CLASSES)


def _label_by_rating(
    rating: ColumnOrName, a_label: str, b_label: str, default: str
) -> Column:
    label = when(has_rating(rating, "A"), a_label).when(
        has_rating(rating, "B"), b_label
    )
    return label.otherwise(default)


def _bucketize(value: ColumnOrName, upper_bounds: dict[str, int | None]) -> Column:
    value = as_column(value)
    return coalesce(
        *(
            when(
                value.isNotNull() if upper_bound is None else value <= upper_bound,
                label,
            )
            for label, upper_bound in upper_bounds.items()
        )
    )
