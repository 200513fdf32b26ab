import io
import os
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martkit.llm import tokens
from martkit.llm.corpus import read_corpus_table
from martkit.llm.plane_files import ShardLayout, ShardReader, ShardWriter
from martkit.llm.queries import stored_token_ids
from martkit.llm.token_store import read_manifest, read_token_store, write_token_store
from martkit.llm.tokens import (
    TOKEN_ID_DTYPE,
    Encoder,
    encoder_for,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    decode_token_ids,
    random_text,
)

FRAGMENTS = [*" \n\t\x1c\x85  　 aé日😀7.'", " ", "  ", "'s", "<|endoftext|>", "the"]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def encode_token_ids(ids, layout):
    stream = io.BytesIO()
    writer = ShardWriter(stream, layout)
    for doc_id, part in enumerate(np.array_split(np.array(ids, TOKEN_ID_DTYPE), 3)):
        writer.add([doc_id], part, np.array([len(part)]))
    writer.finish()
    return stream


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
def test_cached_segment_encoding_matches_full_text_encoding(encode, texts):
    ids, lengths = encoder_for(resolve_tokenizer_path()).encode(
        [text.encode() for text in texts], 2
    )
    parts = np.split(ids, np.cumsum(lengths)[:-1])
    assert [part.tolist() for part in parts] == list(map(encode, texts))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_other_tokenizers_when_cache_is_full(monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_SEGMENTS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = Encoder(path)
    tokenizer = Tokenizer.from_file(path)
    for text in random_text(40, 1), random_text(400, 2), random_text(40, 1):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text.encode()], 0)[0].tolist() == [*expected, 0]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1)),
    st.integers(1, 20),
    st.sampled_from([1, 8]),
    st.data(),
)
def test_shard_round_trips_any_range(ids, block_size, plane_bits, data):
    reader = ShardReader(encode_token_ids(ids, ShardLayout(block_size, plane_bits)))
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    assert reader.read(start, end).tolist() == ids[start:end]
    assert reader.doc_ids.tolist() == [0, 1, 2] and reader.lengths.sum() == len(ids)


def test_unused_bit_planes_add_negligible_size_and_corruption_is_isolated_per_block():
    ids = np.random.default_rng(0).integers(0, 2**12, 200_000)
    content = bytearray(encode_token_ids(ids, ShardLayout(plane_bits=1)).getvalue())
    assert len(content) < 1.02 * 12 / 8 * len(ids)
    content[100] ^= 1
    reader = ShardReader(io.BytesIO(content))
    assert reader.read(70_000, 70_010).tolist() == ids[70_000:70_010].tolist()
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(io.BytesIO(content[:-1]))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_shards_store_all_token_ids_in_doc_id_order(
    spark, many_partitions, tmp_path, encode, plane_bits
):
    texts = dict(
        zip(
            range(90, -90, -3),
            [*EDGE_CASE_TEXTS, *(random_text(n * 9, n) for n in range(40))],
        )
    )
    store_dir = tmp_path / "a store"
    write_token_store(
        make_corpus(spark, texts), store_dir, layout=ShardLayout(100, plane_bits)
    )
    token_stream = [
        token_id for doc_id in sorted(texts) for token_id in encode(texts[doc_id])
    ]

    actual = collect_by_id(read_token_store(spark, store_dir))
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        assert (
            decode_token_ids(row["ids"])
            == encode(texts[doc_id])
            == token_stream[row["start"] :][: row["n_tokens"]]
        )
    manifest = read_manifest(spark, store_dir).collect()
    assert len(manifest) > 1
    for entry in manifest:
        with open(store_dir / entry["file"], "rb") as file:
            ids = ShardReader(file).read(0, entry["n_ids"]).tolist()
        assert ids == token_stream[entry["start"] :][: entry["n_ids"]]
    with pytest.raises(FileExistsError):
        write_token_store(make_corpus(spark, texts), store_dir)


def test_report_matches_reference_tokenization(spark, tiny, encode):
    documents = sorted(read_corpus_table(spark, tiny, "documents").collect())
    encoded_docs = [encode(row["text"]) for row in documents]
    assert sorted(stored_token_ids(spark, tiny).collect()) == [
        (
            row["doc_id"],
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, TOKEN_ID_DTYPE)),
        )
        for row, token_ids, start in zip(
            documents, encoded_docs, accumulate(map(len, encoded_docs), initial=0)
        )
    ]
