"""Column expressions composed of Spark built-ins only, with no Python UDFs."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Coerce a column name to a ``Column``, as the built-in functions do."""
    return col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, conditions, lit(False))


def any_null(*columns: ColumnOrName) -> Column:
    """Return true if any of the columns is null."""
    return any_of(map(isnull, columns))
