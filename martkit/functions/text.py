"""String normalization for codes and names."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract, rtrim, trim, upper

from martkit.functions import ColumnOrName


def tidy_code(code: ColumnOrName) -> Column:
    """Uppercase and right-trim a code to match a case-insensitive database collation."""
    return upper(rtrim(code))


def comparable_text(text: ColumnOrName) -> Column:
    """Trim and lowercase free text; null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def first_word(text: ColumnOrName) -> Column:
    """Extract the first whitespace-delimited word."""
    return regexp_extract(text, r"\S+", 0)
