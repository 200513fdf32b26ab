"""Deterministic random values derived from a seed and a row key.

``rand(seed)`` depends on partitioning and row order. These expressions hash the row key instead,
so generated tables are reproducible across clusters and task retries.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from hashlib import blake2b
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    date_add,
    expr,
    greatest,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from martkit.functions import ColumnOrName, as_column
from martkit.functions.dates import start_of_day

_SECONDS_PER_DAY = 86_400


class SeededRandom:
    """Generator of independent, uniformly distributed random columns for one table.

    ``name`` identifies a random stream. The same name always yields the same value for a row;
    different names, tables or seeds yield independent values. Ranges are inclusive unless stated
    otherwise.
    """

    def __init__(self, seed: int, table: str, *row_key: ColumnOrName):
        self._prefix = f"{seed}/{table}"
        self._row_key = row_key

    def integer(self, name: str, low: int | Column, high: int | Column) -> Column:
        """Return a random bigint in ``[low, high]``. The bounds may vary per row."""
        low = lit(low).cast("bigint")
        high = lit(high).cast("bigint")
        return low + pmod(self._bits(name), high - low + 1)

    def fraction(self, name: str) -> Column:
        """Return a random double in ``[0, 1)``."""
        return shiftrightunsigned(self._bits(name), 11) / float(2**53)

    def chance(self, name: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.fraction(name) < probability

    def choice(self, name: str, values: Sequence) -> Column:
        """Return a random element of ``values``, which may contain duplicates or ``None``."""
        return lit(list(values))[self.integer(name, 0, len(values) - 1).cast("int")]

    def weighted_choice(self, name: str, weights: Mapping[str, int]) -> Column:
        """Return a key of ``weights`` with probability proportional to its integer weight."""
        sample = self.integer(name, 1, sum(weights.values()))
        cum_weights = zip(weights, accumulate(weights.values()))
        return coalesce(*(when(sample <= bound, value) for value, bound in cum_weights))

    def decimal(self, name: str, low: str, high: str, places: int) -> Column:
        """Return a random decimal of scale ``places`` between string bounds such as ``"0.50"``."""
        low_int, high_int = (
            int(Decimal(bound).scaleb(places)) for bound in (low, high)
        )
        precision = len(str(max(abs(low_int), abs(high_int))))
        unscaled = self.integer(name, low_int, high_int).cast(f"decimal({precision},0)")
        return unscaled * lit(Decimal(1).scaleb(-places))

    def day(self, name: str, start: date, end: date) -> Column:
        """Return a random date in ``[start, end]``."""
        return date_add(
            lit(start), self.integer(name, 0, (end - start).days).cast("int")
        )

    def time(self, name: str, start: date, end: date) -> Column:
        """Return a random whole-second timestamp in the half-open range ``[start, end)``."""
        seconds = self.integer(name, 0, (end - start).days * _SECONDS_PER_DAY - 1)
        return start_of_day(start) + seconds * expr("INTERVAL 1 SECOND")

    def distinct_integer(self, name: str, size: int) -> Column:
        """Return a unique random bigint in ``[1, size]``. The row key must be in the same range.

        Implements the swap-or-not shuffle of Hoang, Morris and Rogaway (2012). Each round pairs up
        all values around a random pivot and swaps half of the pairs, so the result is a permutation
        for any size and each row's position can be computed independently.
        """
        (key,) = self._row_key
        modulus = lit(max(size, 1)).cast("bigint")
        n_rounds = 2 * size.bit_length() + 16
        round_keys = ", ".join(
            f"{self._stream(f'{name}/{i}')}L" for i in range(n_rounds)
        )

        def swap_or_not(position: Column, round_key: Column) -> Column:
            partner = pmod(pmod(round_key, modulus) - position, modulus)
            should_swap = xxhash64(round_key, greatest(position, partner)) < 0
            return when(should_swap, partner).otherwise(position)

        start = as_column(key).cast("bigint") - 1
        return aggregate(expr(f"array({round_keys})"), start, swap_or_not) + 1

    def _bits(self, name: str) -> Column:
        return xxhash64(lit(self._stream(name)).cast("bigint"), *self._row_key)

    def _stream(self, name: str) -> int:
        digest = blake2b(f"{self._prefix}/{name}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, signed=True)
