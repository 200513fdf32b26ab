import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martkit.llm.corpus import read_corpus_table
from martkit.llm.packing import assemble_sequences, pack_documents, plan_packing
from martkit.llm.queries import packed_pieces
from martkit.llm.tokens import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    decode_token_ids,
    random_text,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def reference_fill_levels(lengths, capacity):
    """Return the sorted sequence fill levels from packing the pieces one at a time."""
    sorted_lengths = sorted(lengths, reverse=True)
    fill_levels = []
    large_lengths = [length for length in sorted_lengths if 3 * length > capacity]
    while large_lengths:
        fill_levels.append(large_lengths.pop(0))
        if fitting_lengths := [
            length for length in large_lengths if fill_levels[-1] + length <= capacity
        ]:
            fill_levels[-1] += large_lengths.pop(
                large_lengths.index(fitting_lengths[0])
            )
    for length in (length for length in sorted_lengths if 3 * length <= capacity):
        if candidate_levels := [
            level for level in fill_levels if level + length <= capacity
        ]:
            fill_levels[fill_levels.index(max(candidate_levels))] += length
        else:
            fill_levels.append(length)
    return sorted(fill_levels)


def assert_contiguous_and_get_fill_levels(placements):
    """Assert (sequence, offset, length) placements are contiguous and return sorted fill levels."""
    fill_levels = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += length
    return sorted(fill_levels.values())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 18), max_size=60))
def test_plan_matches_sequential_packing(lengths):
    placements = {
        step.first_piece
        + i: (
            step.first_sequence + i // step.each,
            step.offset + i % step.each * step.length,
            step.length,
        )
        for step in plan_packing(Counter(lengths), 18)
        for i in range(step.n_sequences * step.each)
    }
    assert [placements[i][2] for i in range(len(placements))] == sorted(lengths)
    assert assert_contiguous_and_get_fill_levels(
        placements.values()
    ) == reference_fill_levels(lengths, 18)


def test_plan_stays_small_for_a_trillion_pieces():
    counts = np.random.default_rng(0).integers(1, 10**9, 2048).tolist()
    assert len(plan_packing(dict(enumerate(counts, start=1)), 2048)) < 10 * 2048
    with pytest.raises(ValueError):
        plan_packing({2049: 1}, 2048)


def test_packing_round_trips_documents(spark, many_partitions, encode):
    boundary_texts = [" a" * n for n in (63, 64, 127, 128)]
    texts = [
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        *(random_text(n % 23, n) for n in range(150)),
    ]
    packed_df = pack_documents(make_corpus(spark, texts), capacity=64)
    sequences = {
        row["sequence_id"]: row for row in assemble_sequences(packed_df).collect()
    }
    pieces = sorted(packed_df.collect())
    restored = defaultdict(list)
    for piece in pieces:
        sequence = sequences[piece["sequence_id"]]
        token_ids = restored[piece["doc_id"]]
        assert piece["start"] == len(token_ids) and (
            piece["piece"] == 0 or piece["length"] == 64
        )
        assert (piece["doc_id"], piece["offset"]) in zip(
            sequence["doc_ids"], sequence["offsets"]
        )
        token_ids += decode_token_ids(sequence["ids"])[piece["offset"] :][
            : piece["length"]
        ]
    assert restored == dict(enumerate(map(encode, texts)))
    assert [piece["length"] for piece in pieces[:8]] == [64, 1, 64, 64, 64, 1, 64, 64]


def test_report_matches_single_machine_packing(spark, tiny, encode):
    documents = read_corpus_table(spark, tiny, "documents").collect()
    ids_by_doc = {
        row["doc_id"]: np.array(encode(row["text"]), TOKEN_ID_DTYPE)
        for row in documents
    }
    pieces = packed_pieces(spark, tiny).collect()
    for row in pieces:
        assert row["ids_crc32"] == zlib.crc32(
            ids_by_doc[row["doc_id"]][row["start"] :][: row["length"]]
        )
    fill_levels = assert_contiguous_and_get_fill_levels(
        (row["sequence_id"], row["offset"], row["length"]) for row in pieces
    )
    assert fill_levels == reference_fill_levels([row["length"] for row in pieces], 2048)
    assert sum(fill_levels) == sum(map(len, ids_by_doc.values()))
