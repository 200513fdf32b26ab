"""Sequence packing using large-item matching and best-fit decreasing.

A piece longer than a third of the capacity is *large*, so at most two fit in a sequence. In
descending length order, each large piece opens a sequence and is paired with the longest large
piece that still fits. Small pieces are then placed, longest first, in the tightest gap that fits.

Pieces of equal length are interchangeable, so the packing is planned on a histogram of lengths.
The plan's size depends only on the capacity, yet it matches a single pass over the whole corpus,
so there are no per-partition half-filled sequences. Spark then assigns row numbers by length and
derives each piece's placement from its row number.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from martkit.llm.arrays import expand_group_counts
from martkit.llm.batches import Columns, map_texts
from martkit.llm.corpus import select_ids_and_texts
from martkit.llm.steps import store
from martkit.llm.tokens import encoder_for, resolve_tokenizer_path
from martkit.operators.ordered import number_rows

DEFAULT_CAPACITY = 2048


def pack_documents(
    documents: DataFrame,
    *,
    capacity: int = DEFAULT_CAPACITY,
    tokenizer: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them tightly into sequences of at most ``capacity`` tokens.

    Returns the rows of ``split_into_pieces`` with each piece's ``sequence_id`` and ``offset``.

    A null or empty text encodes to just ``end_id``. Only documents longer than ``capacity`` are
    split, and pieces of equal length are placed in ``doc_id`` order. Rows with a null ``doc_id``
    are dropped, and duplicate ids keep the greatest text. Other columns are ignored, and an empty
    corpus returns no rows.
    """
    pieces = split_into_pieces(
        documents, capacity=capacity, tokenizer=tokenizer, end_id=end_id
    )
    return place_pieces(pieces, capacity=capacity)


def split_into_pieces(
    documents: DataFrame,
    *,
    capacity: int = DEFAULT_CAPACITY,
    tokenizer: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Only a document's first piece can be partial.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    split_fn = partial(
        _encode_and_split,
        capacity=capacity,
        tokenizer=resolve_tokenizer_path(tokenizer),
        end_id=end_id,
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(select_ids_and_texts(documents), split_fn, schema)


def place_pieces(pieces: DataFrame, *, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``."""
    pieces = store(pieces.drop("sequence_id", "offset"))
    length_counts = dict(pieces.groupBy("length").count().collect())
    steps = np.array(plan_packing(length_counts, capacity), np.int64).reshape(
        -1, len(PackingStep._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(PackingStep._fields, steps.T)))
    )

    lengths = pieces.select("doc_id", "piece", "length")
    numbered = number_rows(
        lengths, "number", ["length", "doc_id", "piece"], start=0
    ).rows
    index_in_step = col("number") - col("first_piece")
    # Safe to broadcast: the plan has a few steps per possible length, regardless of corpus size.
    placements = (
        numbered.join(broadcast(plan), "length")
        .where(
            (index_in_step >= 0) & (index_in_step < col("n_sequences") * col("each"))
        )
        .select(
            "doc_id",
            "piece",
            (col("first_sequence") + call_function("div", index_in_step, "each")).alias(
                "sequence_id"
            ),
            (col("offset") + index_in_step % col("each") * col("length")).alias(
                "offset"
            ),
        )
    )
    return pieces.join(placements, ["doc_id", "piece"])


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


class PackingStep(NamedTuple):
    """An assignment of equal-length pieces to a range of consecutive sequences.

    Every sequence in the range receives ``each`` pieces, starting at ``offset``. Pieces are
    numbered from 0 in ascending length order.
    """

    length: int
    first_piece: int
    first_sequence: int
    n_sequences: int
    each: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences that have the same free space."""

    gap: int
    first: int
    size: int


def plan_packing(length_counts: Mapping[int, int], capacity: int) -> list[PackingStep]:
    """Compute the packing steps for a histogram of piece lengths."""
    if not all(
        length is not None and 1 <= length <= capacity for length in length_counts
    ):
        raise ValueError(f"every piece must hold 1 to {capacity} tokens")
    plan = _PackingPlan(length_counts, capacity)
    plan.match_large(
        sorted(length for length in length_counts if 3 * length > capacity)
    )
    for length in sorted(
        (length for length in length_counts if 3 * length <= capacity), reverse=True
    ):
        plan.fit_small(length)
    return plan.moves


class _PackingPlan:
    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self.moves: list[PackingStep] = []
        self._capacity = capacity
        self._left = dict(sorted(length_counts.items()))
        self._ends = dict(
            zip(self._left, np.cumsum(list(self._left.values())).tolist())
        )
        self._runs: list[_SequenceRun] = []
        self._n_sequences = 0

    def match_large(self, lengths: list[int]) -> None:
        """Place all pieces of the given lengths (sorted ascending), alone or in pairs."""
        while lengths:
            longest = lengths[-1]
            candidates = lengths[: bisect_right(lengths, self._capacity - longest)]
            if self._left[longest] == 1 and longest in candidates:
                candidates.pop()
            pair = [longest, *candidates[-1:]]
            run = self._open(
                min(self._left[length] // pair.count(length) for length in pair)
            )
            for length in pair:
                run = self._fill(run, length, 1)
            insort(self._runs, run)
            lengths = [length for length in lengths if self._left[length]]

    def fit_small(self, length: int) -> None:
        """Place all pieces of one length using best fit.

        The tightest gap remains the best fit until no more of these pieces fit in it.
        """
        while remaining := self._left[length]:
            run_index = bisect_left(self._runs, (length,))
            if run_index < len(self._runs):
                run = self._runs.pop(run_index)
            else:
                run = self._open(max(remaining // (self._capacity // length), 1))
            per_sequence = min(run.gap // length, remaining)
            n_used = min(run.size, remaining // per_sequence)
            insort(
                self._runs, self._fill(run._replace(size=n_used), length, per_sequence)
            )
            if n_used < run.size:
                insort(
                    self._runs,
                    _SequenceRun(run.gap, run.first + n_used, run.size - n_used),
                )

    def _open(self, size: int) -> _SequenceRun:
        self._n_sequences += size
        return _SequenceRun(self._capacity, self._n_sequences - size, size)

    def _fill(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        first_piece = self._ends[length] - self._left[length]
        offset = self._capacity - run.gap
        self.moves.append(
            PackingStep(length, first_piece, run.first, run.size, per_sequence, offset)
        )
        self._left[length] -= run.size * per_sequence
        return run._replace(gap=run.gap - per_sequence * length)


def _encode_and_split(
    texts: list[bytes],
    batch: pa.RecordBatch,
    capacity: int,
    tokenizer: str,
    end_id: int,
) -> Columns:
    ids, token_counts = encoder_for(tokenizer).encode(texts, end_id)
    n_full, remainders = np.divmod(token_counts - 1, capacity)
    doc_indices, piece_indices = expand_group_counts(n_full + 1)
    ends = remainders[doc_indices] + 1 + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    return {
        "doc_id": batch["doc_id"].to_numpy()[doc_indices],
        "piece": piece_indices,
        "start": ends - lengths,
        "length": lengths,
        "ids": [piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])],
    }
