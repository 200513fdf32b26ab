"""b-bit MinHash signatures and their multi-index keys.

Signatures follow Li and König, "b-Bit Minwise Hashing" (2010); the keys follow Norouzi, Punjani
and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

from martkit.llm.arrays import mix64


@dataclass(frozen=True)
class MultiIndex:
    """Signatures of ``chunks * chunk_size`` symbols, each the low ``bits`` bits of one MinHash.

    The Hamming distance between two signatures is the number of symbols that differ. If it is at
    most ``max_distance``, then by the pigeonhole principle some chunk has at most ``chunk_errors``
    mismatches. There is one key per chunk and per way of omitting that many of its symbols, so the
    two signatures are guaranteed to share a key.

    With the defaults, the probability of exceeding ``max_distance`` is 2e-6 for sets with a
    Jaccard similarity of 0.75, and 1e-10 for a similarity of 0.8.
    """

    chunks: int = 40
    chunk_size: int = 5
    chunk_errors: int = 1
    bits: int = 16

    def __post_init__(self):
        if self.chunks < 1 or not 0 <= self.chunk_errors < self.chunk_size:
            raise ValueError(
                "there must be a chunk, with more symbols than allowed errors"
            )
        if not 1 <= self.bits <= 16:
            raise ValueError("a symbol has 1 to 16 bits")

    @property
    def size(self) -> int:
        return self.chunks * self.chunk_size

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def n_keys(self) -> int:
        return self.chunks * comb(self.chunk_size, self.chunk_errors)

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that sets with this Jaccard similarity exceed ``max_distance``."""
        p_mismatch = (1 - similarity) * (1 - 2**-self.bits)
        return sum(
            comb(self.size, errors)
            * p_mismatch**errors
            * (1 - p_mismatch) ** (self.size - errors)
            for errors in range(self.max_distance + 1, self.size + 1)
        )

    def sign(self, sets: list[np.ndarray]) -> list[bytes]:
        """Compute a signature for each non-empty set of well-mixed 64-bit hashes."""
        if not sets:
            return []
        hashes = np.concatenate(sets).astype(np.uint32)
        offsets = np.cumsum([0, *map(len, sets[:-1])])
        multipliers = mix64(np.arange(1, self.size + 1)).astype(np.uint32) | 1
        minhashes = [
            np.minimum.reduceat(hashes * factor, offsets) for factor in multipliers
        ]
        symbols = (np.stack(minhashes, axis=1) & (2**self.bits - 1)).astype("<u2")
        return [signature.tobytes() for signature in symbols]

    def symbols(self, signatures: list[bytes]) -> np.ndarray:
        """Decode signatures into a matrix with one row of symbols per signature."""
        return np.frombuffer(b"".join(signatures), "<u2").reshape(-1, self.size)

    def keys(self, symbols: np.ndarray) -> np.ndarray:
        """Return a row of ``n_keys`` hashed keys for each row of symbols."""
        symbol_hashes = mix64(
            symbols + (np.arange(1, self.size + 1, dtype=np.uint64) << 16)
        )
        chunks = symbol_hashes.reshape(len(symbols), self.chunks, self.chunk_size)
        subsets = combinations(
            range(self.chunk_size), self.chunk_size - self.chunk_errors
        )
        return np.hstack([sum(chunks[:, :, i] for i in subset) for subset in subsets])


def hamming_distances(symbols: np.ndarray, signature: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each row of ``symbols`` to ``signature``."""
    return (symbols != signature).sum(axis=1, dtype=np.uint16)
