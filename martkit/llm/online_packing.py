"""Online sequence packing using the sum-of-squares heuristic in ``FillLevels``.

The heuristic is sequential, so pieces are hash-partitioned into *lanes* of bounded size that are
packed independently. Only lengths are shuffled to the lanes; token ids are attached afterwards in
a single join. Lane assignment and ordering depend only on the ids, so the result is deterministic
across clusters and retries.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from martkit.llm.arrays import expand_group_counts
from martkit.llm.batches import Columns, map_groups, map_texts
from martkit.llm.corpus import select_ids_and_texts
from martkit.llm.fill_levels import FillLevels, Placement
from martkit.llm.steps import store
from martkit.llm.tokens import TOKEN_ID_DTYPE, encoder_for, resolve_tokenizer_path

DEFAULT_CAPACITY = 1024


def pack_online(
    documents: DataFrame,
    *,
    capacity: int = DEFAULT_CAPACITY,
    tokenizer: str | None = None,
    end_id: int = 0,
    lane_pieces: int = 50_000,
    min_gap: int | None = 16,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens`` (including the trailing
    ``end_id``), ``sequence_id`` (unique but not consecutive) and ``offset`` in that sequence,
    where pieces are contiguous.

    A document longer than ``capacity`` is split into full pieces and a remainder. Lanes average at
    most ``lane_pieces`` pieces. At the end of a lane, its least-filled sequences are split to fill
    gaps of at least ``min_gap`` tokens. Pass ``None`` to skip this and leave the gaps as padding.

    A null or empty text encodes to just ``end_id``. Ties between fill levels go to the fullest.
    Rows with a null ``doc_id`` are dropped, and duplicate ids keep the greatest text. Other
    columns are ignored, and an empty corpus returns no rows.
    """
    if capacity < 1 or lane_pieces < 1:
        raise ValueError("a sequence holds at least one token, and a lane one piece")
    split_fn = partial(
        _encode_and_split,
        capacity=capacity,
        tokenizer=resolve_tokenizer_path(tokenizer),
        end_id=end_id,
    )
    schema = "doc_id long, first long, size long, doc_tokens long, ids binary"
    pieces = store(map_texts(select_ids_and_texts(documents), split_fn, schema))

    n_lanes = max(ceil(pieces.count() / lane_pieces), 1)
    piece_hash = xxhash64("doc_id", "first")
    lane_assignments = pieces.select(
        "doc_id",
        "first",
        "size",
        piece_hash.alias("turn"),
        pmod(piece_hash, lit(n_lanes)).alias("lane"),
    )
    placements = map_groups(
        lane_assignments,
        ["lane"],
        partial(_pack_lane, capacity=capacity, n_lanes=n_lanes, min_gap=min_gap),
        "doc_id long, first long, skip long, length long, sequence_id long, offset long",
    )
    skip, length = col("skip"), col("length")
    return pieces.join(placements, ["doc_id", "first"]).select(
        "doc_id",
        (col("first") + skip).alias("start"),
        length,
        substring(
            "ids", skip * TOKEN_ID_DTYPE.itemsize + 1, length * TOKEN_ID_DTYPE.itemsize
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def build_padded_sequences(
    pieces: DataFrame, *, capacity: int = DEFAULT_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one padded row per sequence.

    Returns ``sequence_id``, ``ids``, ``n_tokens`` (excluding padding), ``doc_ids`` and ``offsets``.
    Sequences are right-padded to ``capacity`` with ``pad_id`` unless ``n_tokens`` is a power of
    two, since those can be batched by length without padding.
    """
    n_tokens = col("n_tokens")
    n_padding = (
        when(bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), n_padding)
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            concat(ids, padding).alias("ids"),
            n_tokens,
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _encode_and_split(
    texts: list[bytes],
    batch: pa.RecordBatch,
    capacity: int,
    tokenizer: str,
    end_id: int,
) -> Columns:
    ids, token_counts = encoder_for(tokenizer).encode(texts, end_id)
    doc_indices, piece_indices = expand_group_counts(-(-token_counts // capacity))
    sizes = np.minimum(token_counts[doc_indices] - piece_indices * capacity, capacity)
    return {
        "doc_id": batch["doc_id"].to_numpy()[doc_indices],
        "first": piece_indices * capacity,
        "size": sizes,
        "doc_tokens": token_counts[doc_indices],
        "ids": [piece.tobytes() for piece in np.split(ids, np.cumsum(sizes)[:-1])],
    }


def _pack_lane(
    lane: pa.Table, capacity: int, n_lanes: int, min_gap: int | None
) -> Columns:
    lane = lane.sort_by([(name, "ascending") for name in ("turn", "doc_id", "first")])
    levels = FillLevels(capacity)
    for item, size in enumerate(lane["size"].to_pylist()):
        levels.add(item, size)
    placements = Placement(*np.array(list(levels.finish(min_gap))).T)
    return {
        "doc_id": lane["doc_id"].take(placements.item),
        "first": lane["first"].take(placements.item),
        "skip": placements.skip,
        "length": placements.length,
        "sequence_id": placements.window * n_lanes + lane["lane"][0].as_py(),
        "offset": placements.offset,
    }
