from collections import Counter, defaultdict
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martkit.llm.corpus import read_corpus_table
from martkit.llm.fill_levels import FillLevels
from martkit.llm.online_packing import pack_online, build_padded_sequences
from martkit.llm.queries import online_packed_pieces
from martkit.llm.tokens import resolve_tokenizer_path
from martkit.llm.unpacking import packing_summary, unpack_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_df,
    decode_token_ids,
    random_text,
)
from tests.support import collect_rows

CAPACITY = 12
lengths = st.lists(st.integers(1, CAPACITY), max_size=80)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def reference_offsets(sizes):
    """Return each item's offset under sum-of-squares bin packing, computed by brute force."""
    fill_levels, offsets = [], []
    for size in sizes:
        candidates = []
        for i, level in enumerate([*fill_levels, 0]):
            if level + size <= CAPACITY:
                new_levels = [*fill_levels[:i], level + size, *fill_levels[i + 1 :]]
                counts = Counter(fill for fill in new_levels if fill < CAPACITY)
                candidates.append(
                    (sum(count**2 for count in counts.values()), -level, new_levels)
                )
        _, level, fill_levels = min(candidates)
        offsets.append(-level)
    return offsets


def pack_items(sizes, min_gap):
    levels = FillLevels(CAPACITY)
    for item, size in enumerate(sizes):
        levels.add(item, size)
    return sorted(levels.finish(min_gap))


def assert_contiguous_and_get_ends(spans):
    """Assert (key, start, length) spans are contiguous from 0 and return each key's end offset."""
    ends = defaultdict(int)
    for key, start, length in sorted(spans):
        assert start == ends[key] and length > 0
        ends[key] += length
    return ends


@settings(deadline=None)
@given(lengths)
def test_each_placement_minimises_sum_of_squares(sizes):
    assert [
        placement.offset for placement in pack_items(sizes, None)
    ] == reference_offsets(sizes)


@settings(deadline=None)
@given(lengths, st.sampled_from([1, 4, 99]))
def test_gap_filling_preserves_tokens_and_minimises_window_count(sizes, min_gap):
    placements = pack_items(sizes, min_gap)
    assert assert_contiguous_and_get_ends(
        (p.item, p.skip, p.length) for p in placements
    ) == dict(enumerate(sizes))
    levels = assert_contiguous_and_get_ends(
        (p.window, p.offset, p.length) for p in placements
    )
    assert all(level <= CAPACITY for level in levels.values())
    assert min_gap != 1 or len(levels) == -(-sum(sizes) // CAPACITY)
    assert min_gap != 99 or placements == pack_items(sizes, None)


def test_packing_round_trips_documents_regardless_of_partitioning(
    spark, many_partitions, encode
):
    texts = (
        [random_text(n % 23, n) for n in range(400)]
        + EDGE_CASE_TEXTS
        + [random_text(4, "copy")] * 200
    )
    options = {"capacity": 64, "lane_pieces": 300, "min_gap": 4}
    pieces_df = pack_online(make_corpus(spark, texts), **options)
    assert collect_rows(pieces_df) == collect_rows(
        pack_online(make_corpus(spark, texts).repartition(7), **options)
    )
    sequences = {
        sequence_id: decode_token_ids(ids)
        for sequence_id, ids in collect_rows(
            build_padded_sequences(pieces_df, capacity=64), "sequence_id", "ids"
        )
    }
    restored = defaultdict(list)
    for doc_id, start, length, _, doc_tokens, sequence_id, offset in collect_rows(
        pieces_df
    ):
        assert (start, doc_tokens) == (
            len(restored[doc_id]),
            len(encode(texts[doc_id])),
        )
        restored[doc_id] += sequences[sequence_id][offset : offset + length]
    assert restored == dict(enumerate(map(encode, texts)))


def test_only_documents_over_capacity_are_split_without_min_gap(spark):
    pieces_df = pack_online(
        make_corpus(spark, [random_text(n, n) for n in range(60)]),
        capacity=64,
        min_gap=None,
    )
    for start, length, doc_tokens in collect_rows(
        pieces_df, "start", "length", "doc_tokens"
    ):
        assert start % 64 == 0 and length == min(doc_tokens - start, 64)


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    rows = [
        (1, 1, 3, 8, b"\1\0\0\0" * 3),
        (1, 0, 1, 9, b"\2\0\0\0"),
        (2, 0, 3, 7, b"\3\0\0\0" * 3),
    ]
    pieces_df = make_df(
        spark, rows, "sequence_id int, offset int, length int, doc_id int, ids binary"
    )
    actual = collect_rows(build_padded_sequences(pieces_df, capacity=6, pad_id=300))
    assert [(decode_token_ids(ids), *rest) for _, ids, *rest in actual] == [
        ([2, 1, 1, 1], 4, [9, 8], [0, 1]),
        ([3, 3, 3, 300, 300, 300], 3, [7], [0]),
    ]


def test_report_covers_every_token_once_with_little_padding(spark, medium, encode):
    documents = collect_by_id(read_corpus_table(spark, medium, "documents"))
    ids_by_doc = {doc_id: encode(row["text"]) for doc_id, row in documents.items()}
    pieces = online_packed_pieces(spark, medium).collect()
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
        )
    token_counts = assert_contiguous_and_get_ends(
        (p.doc_id, p.start, p.length) for p in pieces
    )
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    levels = assert_contiguous_and_get_ends(
        (p.sequence_id, p.offset, p.length) for p in pieces
    ).values()
    assert max(levels) == 1024 and sum(levels) > 0.995 * 1024 * len(levels)


def test_unpacking_restores_documents_and_returns_null_ids_for_missing_sequences(
    spark, encode
):
    texts = [random_text(n % 40, n) for n in range(150)] + EDGE_CASE_TEXTS
    pieces_df = pack_online(make_corpus(spark, texts), capacity=64, min_gap=2)
    sequences_df = build_padded_sequences(pieces_df, capacity=64)
    placements_df = pieces_df.drop("ids")
    restored = collect_rows(
        unpack_documents(sequences_df.union(sequences_df), placements_df)
    )
    assert [decode_token_ids(ids) for _, ids in restored] == list(map(encode, texts))
    incomplete_df = unpack_documents(
        sequences_df.where("sequence_id % 9 > 0"), placements_df
    ).where("ids IS NULL")
    affected_df = placements_df.where("sequence_id % 9 = 0").select("doc_id").distinct()
    assert collect_rows(incomplete_df, "doc_id") == collect_rows(affected_df) != []
    assert unpack_documents(sequences_df, placements_df.limit(0)).isEmpty()


def test_summary_matches_actual_padding_and_split_counts(spark, encode):
    texts = [random_text(n, n) for n in range(60)]
    token_counts = [len(encode(text)) for text in texts]
    pieces_df = pack_online(make_corpus(spark, texts), capacity=64, min_gap=4)
    padded = [
        decode_token_ids(ids)
        for (ids,) in collect_rows(
            build_padded_sequences(pieces_df, capacity=64), "ids"
        )
    ]
    assert packing_summary(pieces_df, capacity=64).first().asDict() == {
        "n_tokens": sum(token_counts),
        "n_sequences": len(padded),
        "n_sequences_needed": -(-sum(token_counts) // 64),
        "n_padding": sum(map(len, padded)) - sum(token_counts),
        "n_documents": 60,
        "n_cuts": pieces_df.count() - 60,
        "n_cuts_needed": sum((count - 1) // 64 for count in token_counts),
    }
    assert collect_rows(packing_summary(pieces_df.limit(0))) == [(0,) * 7]
