"""Exact decimal arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from martkit.functions import ColumnOrName
from martkit.sources.schemas import MONEY


def line_amount() -> Column:
    """Return a sale line's quantity times unit price, unrounded; null if either is null."""
    return col("cantidad") * col("precunit")


def zero_if_null(amount: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(amount, lit(0))


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum the non-null values, returning zero if there are none."""
    return zero_if_null(F.sum(amount))


def to_cents(amount: Column) -> Column:
    """Round half up to decimal(12,2). Overflow fails the job even when ANSI mode is off."""
    overflow = raise_error(concat(lit("amount out of range: "), amount.cast("string")))
    return coalesce(amount.try_cast(MONEY), when(amount.isNotNull(), overflow))
