"""Column expressions for integer bitmaps stored as 64-bit words."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, shiftright

from martkit.functions import ColumnOrName, as_column


def bitmap_word_index(value: ColumnOrName) -> Column:
    """Return the index of the 64-bit word that contains the bit for ``value``."""
    return shiftright(value, 6)


def bitmap_bit_mask(value: ColumnOrName) -> Column:
    """Return a 64-bit mask with only the bit for ``value`` set."""
    bit_offset = as_column(value).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
