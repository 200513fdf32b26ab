"""PartEnum signatures of letter multisets.

The method is from Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). A
word is encoded as a binary vector with one dimension per occurrence of each letter, e.g. the
second *e*. Inserting or deleting a letter flips one dimension, and a substitution flips two.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from martkit.llm.arrays import mix64, run_start_mask, expand_group_counts

_CODE_POINT_BITS = 21


class LetterVectors:
    """Sparse letter vectors for a batch of words, stored as hashes of their nonzero dimensions."""

    def __init__(self, words: list[str]):
        self.size = len(words)
        self.owners, _ = expand_group_counts(np.fromiter(map(len, words), np.int64))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        sorted_keys = np.sort(self.owners << _CODE_POINT_BITS | code_points)
        _, ranks = expand_group_counts(
            np.diff(
                np.flatnonzero(run_start_mask(sorted_keys)), append=len(sorted_keys)
            )
        )
        self.dimensions = mix64(
            (ranks + 1) << _CODE_POINT_BITS | sorted_keys % 2**_CODE_POINT_BITS
        )

    def folded(self) -> np.ndarray:
        """XOR-fold each vector into 64 bits. Folding never increases the Hamming distance."""
        bits = np.zeros(self.size, np.uint64)
        np.bitwise_xor.at(bits, self.owners, np.uint64(1) << (self.dimensions >> 58))
        return bits.view(np.int64)


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme in which vectors within a Hamming ``distance`` always share a signature.

    The dimensions are *partitioned* into ``groups``, so at least one group has no more than
    ``distance // groups`` differences. Each group is split into ``parts``, and every way of
    omitting that many parts is *enumerated*. A signature is the hash of the vector over the
    remaining parts. More parts give more signatures per word and fewer false positives.
    """

    distance: int
    parts: int
    groups: int = 1

    def __post_init__(self):
        if (
            self.distance < 0
            or self.groups < 1
            or self.parts <= self.distance // self.groups
        ):
            raise ValueError("a group needs more parts than its share of the distance")

    def sign(self, vectors: LetterVectors) -> np.ndarray:
        """Return a matrix with one row of signatures per vector."""
        n_parts = self.groups * self.parts
        part_hashes = np.tile(mix64(np.arange(1, n_parts + 1)), (vectors.size, 1))
        part_indices = (vectors.dimensions % n_parts).astype(np.int64)
        np.add.at(part_hashes, (vectors.owners, part_indices), vectors.dimensions)
        part_hashes = part_hashes.reshape(vectors.size, self.groups, self.parts)
        subsets = combinations(
            range(self.parts), self.parts - self.distance // self.groups
        )
        return np.hstack(
            [part_hashes[:, :, subset].sum(axis=2) for subset in subsets]
        ).view(np.int64)
