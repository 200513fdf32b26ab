"""Encode texts as token ids using a ``tokenizers`` vocabulary file.

A byte-level tokenizer never merges a visible character with the following space. Texts are
therefore split at those points, and each distinct segment is encoded once and cached. This gives
the same ids as encoding the whole text at a fraction of the cost. Other tokenizers encode each
text without splitting.
"""

import os
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

TOKEN_ID_DTYPE = np.dtype("<u4")

_DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
_REMEMBERED_SEGMENTS = 800_000
_MAX_CACHED_LENGTH = 48
_SEGMENTS_PER_CALL = 200


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return ``path``, defaulting to the byte-level vocabulary file in ``TOKENIZER_DIR``.

    The file must be readable from every executor.
    """
    return (
        str(path)
        if path
        else os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER_FILE)
    )


class Encoder:
    """A caching tokenizer that applies no special tokens, padding or truncation."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_spaces = _cuts_at_spaces(self._tokenizer)
        self._token_bytes = _token_bytes(self._tokenizer)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and the count per text."""
        texts = [text.decode(errors="replace").encode() for text in texts]
        content = b"".join(texts)
        text_ends = np.cumsum([len(text) for text in texts])
        is_split_point = np.zeros(len(content) + 1, bool)
        is_split_point[0] = is_split_point[text_ends] = True
        if self._cuts_at_spaces:
            is_split_point[_find_safe_split_points(content)] = True
        split_points = np.flatnonzero(is_split_point)
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(split_points) - 1,
            [None, pa.py_buffer(split_points), pa.py_buffer(content)],
        ).dictionary_encode()

        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._look_up(distinct_segments), pa.large_binary())
        _, offsets, data = encoded.take(segments.indices).buffers()
        ends = (
            np.frombuffer(offsets, np.int64)[np.searchsorted(split_points, text_ends)]
            // TOKEN_ID_DTYPE.itemsize
        )
        ids = np.frombuffer(data, TOKEN_ID_DTYPE, count=ends[-1])
        return np.insert(ids, ends, end_id), np.diff(ends, prepend=0) + 1

    def _look_up(self, segments: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, segments))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        # Evict the newest entries first, since frequent segments tend to be cached early.
        for _ in range(
            len(self._known) - max(_REMEMBERED_SEGMENTS - len(cache_misses), 0)
        ):
            self._known.popitem()
        for index, ids in zip(
            cache_misses, self._encode_each([segments[index] for index in cache_misses])
        ):
            encoded[index] = ids
            if len(segments[index]) <= _MAX_CACHED_LENGTH:
                self._known[segments[index]] = ids
        return encoded

    def _encode_each(self, segments: list[bytes]) -> list[bytes]:
        """Encode segments, batching those whose tokens cannot merge across the boundary.

        Batching amortises the per-call overhead, which costs about as much as encoding a word.
        """
        if not self._cuts_at_spaces:
            return list(map(self._encode_one, segments))
        content = b"".join(segments)
        segment_offsets = np.cumsum([0, *map(len, segments)])
        is_batch_boundary = ~np.isin(
            segment_offsets, _find_safe_split_points(content), kind="table"
        )
        is_batch_boundary[::_SEGMENTS_PER_CALL] = True
        batch_offsets = segment_offsets[is_batch_boundary].tolist()
        ids = b"".join(
            self._encode_one(content[start:end])
            for start, end in pairwise(batch_offsets)
        )
        token_ends = np.cumsum(self._token_bytes[np.frombuffer(ids, TOKEN_ID_DTYPE)])
        id_offsets = (
            np.searchsorted(token_ends, segment_offsets, side="right")
            * TOKEN_ID_DTYPE.itemsize
        )
        return [ids[start:end] for start, end in pairwise(id_offsets.tolist())]

    def _encode_one(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return this worker process's encoder, whose segment cache is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def _cuts_at_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            " " in token.content or token.lstrip or token.rstrip
            for token in added_tokens
        )
        and isinstance(model, BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by token id."""
    byte_lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content.encode())
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def _find_safe_split_points(content: bytes) -> np.ndarray:
    """Return the byte offsets of spaces that follow a character known not to be whitespace.

    In UTF-8, non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    """
    byte_values = np.frombuffer(b"\0\0\0" + content, np.uint8)
    space_offsets = np.flatnonzero(byte_values[3:] == ord(" "))
    third_last, second_last, last = (
        byte_values[space_offsets + shift] for shift in range(3)
    )
    follows_visible = (last > 0x20) & (last < 0x7F)
    follows_visible |= (second_last > 0xC2) & (second_last < 0xE0)
    follows_visible |= (third_last == 0xE0) | (
        (third_last > 0xE3) & (third_last < 0xF0)
    )
    return space_offsets[follows_visible]
