"""Validate online packing output: reconstruct documents and measure padding and split overhead."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    call_function,
    col,
    collect_set,
    count,
    count_if,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
)

from martkit.functions.money import sum_or_zero
from martkit.llm.online_packing import DEFAULT_CAPACITY
from martkit.llm.tokens import TOKEN_ID_DTYPE


def unpack_documents(sequences: DataFrame, pieces: DataFrame) -> DataFrame:
    """Reconstruct each ``doc_id``'s ``ids`` from the stored output of ``build_padded_sequences``.

    ``pieces`` is the output of ``pack_online`` for some or all documents; its own token ids are
    not read. ``ids`` is null unless the recovered pieces cover the document with no gaps or
    overlaps, which exposes missing or truncated sequences. Duplicate rows count once, other
    columns are ignored, and empty ``pieces`` returns no rows.
    """
    placements = pieces.select(
        "doc_id", "doc_tokens", "start", "length", "sequence_id", "offset"
    )
    byte_length = col("length") * TOKEN_ID_DTYPE.itemsize
    byte_start = col("offset") * TOKEN_ID_DTYPE.itemsize + 1
    # Cast to string so the bytes are compared by value and concatenated in one pass.
    piece_ids = substring("ids", byte_start, byte_length).cast("string").alias("ids")
    piece_struct = struct(
        (col("start") * TOKEN_ID_DTYPE.itemsize).alias("at"), piece_ids
    )
    covered_bytes = aggregate(
        "found",
        lit(0).cast("long"),
        lambda acc, piece: when(piece["at"] == acc, acc + octet_length(piece["ids"])),
    )
    ids = array_join("found.ids", "").cast("binary")
    return (
        placements.join(sequences.select("sequence_id", "ids"), "sequence_id", "left")
        .groupBy("doc_id", "doc_tokens")
        .agg(sort_array(collect_set(piece_struct)).alias("found"))
        .select(
            "doc_id",
            when(
                covered_bytes == col("doc_tokens") * TOKEN_ID_DTYPE.itemsize, ids
            ).alias("ids"),
        )
    )


def packing_summary(
    pieces: DataFrame, *, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Summarise the output of ``pack_online`` in a single row, for tuning its ``min_gap``.

    Compare ``n_sequences`` with ``n_sequences_needed``, the minimum required for ``n_tokens``,
    and ``n_cuts`` with ``n_cuts_needed``, the splits that are unavoidable given the lengths of
    the ``n_documents`` documents. ``n_padding`` is the padding that ``build_padded_sequences``
    adds. All metrics are 0 when ``pieces`` is empty.
    """
    fill_level = col("level")
    is_first_piece = col("start") == 0
    min_splits = when(
        is_first_piece, call_function("div", col("doc_tokens") - 1, lit(capacity))
    )
    sequence_stats = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("level"),
        count_if(is_first_piece).alias("n_documents"),
        count_if(~is_first_piece).alias("n_cuts"),
        F.sum(min_splits).alias("n_cuts_needed"),
    )
    min_sequences = call_function(
        "div", sum_or_zero(fill_level) + capacity - 1, lit(capacity)
    )
    return sequence_stats.agg(
        sum_or_zero(fill_level).alias("n_tokens"),
        count("*").alias("n_sequences"),
        min_sequences.alias("n_sequences_needed"),
        sum_or_zero(when(bit_count(fill_level) > 1, capacity - fill_level)).alias(
            "n_padding"
        ),
        *(
            sum_or_zero(name).alias(name)
            for name in ("n_documents", "n_cuts", "n_cuts_needed")
        ),
    )
