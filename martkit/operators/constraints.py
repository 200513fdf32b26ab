"""Column constraints, checked before a write because Parquet tables cannot enforce them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from martkit.functions import any_of


@dataclass(frozen=True)
class Rule:
    """A constraint on one column. As in SQL, a null violates only ``not_null``."""

    column: str
    name: str
    offends: Callable[[Column], Column]

    @property
    def label(self) -> str:
        return f"{self.column}:{self.name}"

    def broken(self) -> Column:
        """Return a non-null boolean column that is true where the rule is violated."""
        return coalesce(self.offends(col(self.column)), lit(False))


def not_null(column: str) -> Rule:
    """Require the column to be non-null."""
    return Rule(column, "not_null", isnull)


def max_length(column: str, limit: int) -> Rule:
    """Require the string to have at most ``limit`` code points, including spaces."""
    return Rule(column, "max_length", lambda value: length(value) > limit)


def in_range(column: str, low: int, high: int) -> Rule:
    """Require the value to be between ``low`` and ``high``, inclusive."""
    return Rule(column, "range", lambda value: ~value.between(low, high))


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return a condition that is true for rows violating at least one rule."""
    return any_of(rule.broken() for rule in rules)


def violated_rule_labels(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated labels of the rules that each row violates."""
    return concat_ws(",", *(when(rule.broken(), rule.label) for rule in rules))


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count violations per rule in one pass, returning ``columna``, ``regla``, ``violaciones``."""
    counts = [
        _violation_struct(rule.column, rule.name, count_if(rule.broken()))
        for rule in rules
    ]
    return df.agg(array(*counts).alias("findings")).select(inline("findings"))


def count_duplicates(df: DataFrame, column: str) -> DataFrame:
    """Count rows beyond the first per non-null value as violations of the ``unique`` rule."""
    duplicate_count = F.count(column) - count_distinct(column)
    return df.agg(
        _violation_struct(column, "unique", duplicate_count).alias("finding")
    ).select("finding.*")


def _violation_struct(column: str, rule_name: str, count: Column) -> Column:
    return struct(
        lit(column).alias("columna"),
        lit(rule_name).alias("regla"),
        count.alias("violaciones"),
    )
