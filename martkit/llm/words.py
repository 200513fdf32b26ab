"""Word splitting and Rabin-Karp hashing of word windows.

A word is a run of characters other than ASCII whitespace (space, and tab through carriage
return), which matches exactly how ``bytes.split`` splits UTF-8 text.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from martkit.llm.arrays import mix64, expand_group_counts

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Odd bases of two independent polynomial hashes modulo 2^64.
HASH_BASE = 0x9E3779B97F4A7C15
SECOND_HASH_BASE = 0xD1342543DE82EF95


class Windows(NamedTuple):
    """Word windows, each defined by its text index, starting word offset in that text and width."""

    text: np.ndarray
    position: np.ndarray
    width: np.ndarray | int

    def take(self, indices: np.ndarray) -> "Windows":
        """Select the windows at ``indices``. All windows must have the same width."""
        return Windows(self.text[indices], self.position[indices], self.width)


class HashedWords:
    """Word hashes for a batch of texts, concatenated in input order."""

    def __init__(self, texts: Sequence[bytes]):
        hashes_per_text = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts
        ]
        self.hashes = np.concatenate(hashes_per_text)
        self.counts = np.fromiter(map(len, hashes_per_text), np.int64)
        self.firsts = np.cumsum(self.counts) - self.counts

    def windows(self, width: int) -> Windows:
        """Return all sliding windows of ``width`` words that do not cross a text boundary."""
        return Windows(
            *expand_group_counts(np.maximum(self.counts - width + 1, 0)), width
        )

    def hash(self, windows: Windows, base: int = HASH_BASE) -> np.ndarray:
        """Hash each window in constant time as a difference of polynomial prefix sums."""
        n_words = len(self.hashes)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(self.hashes * _powers(base, n_words), out=prefix_sums[1:])
        starts = self.firsts[windows.text] + windows.position
        window_sums = prefix_sums[starts + windows.width] - prefix_sums[starts]
        return mix64(window_sums * _powers(pow(base, -1, 2**64), n_words)[starts])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
