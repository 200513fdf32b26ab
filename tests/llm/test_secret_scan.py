"""Test secret scanning. All keys, tokens and passwords are fake and grant no access."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martkit.llm.key_formats import private_key_size
from tests.llm.corpora import make_corpus

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def random_bytes(n):
    return random.Random(n).randbytes(n)


def encode_der(tag, *parts):
    content = b"".join(parts)
    length_bytes = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length_bytes + content


def encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def b64(data):
    return base64.b64encode(data).decode()


def encode_wrapped_base64(data, line_break="\n"):
    return line_break.join(textwrap.wrap(b64(data), 64, break_on_hyphens=False))


def make_jwt(header, signature_bytes):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(0x06, bytes.fromhex("2b6570")))
PBES2_ALGORITHM_ID = encode_der(
    0x30, encode_der(0x06, bytes.fromhex("2a864886f70d01050d"))
)
KEYS = {
    "rsa": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(128 - n)) for n in range(8))
    ),
    "dsa": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(128 - n)) for n in range(5))
    ),
    "pkcs8": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ED25519_ALGORITHM_ID,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "curve": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, b"\x2a\x86\x48")),
    ),
    "encrypted": encode_der(0x30, PBES2_ALGORITHM_ID, encode_der(4, random_bytes(200))),
    "openssh": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(random_bytes(51), random_bytes(144)),
}
SIGNED_JWT = make_jwt({"alg": "HS256", "typ": "JWT"}, 32)


LINE_SEPARATORS = [
    " ",
    "\n",
    "\\r\\n",
    "\\\\n",
    "\n# ",
    "\n  // ",
    '" +\n    "',
    '\\n"\n    b"',
    "', '",
    '";\n$key .= "',
    '");\nkey.append("',
]


def wrap_with_separator(text, width, layout):
    return layout.join(
        text[start : start + width] for start in range(0, len(text), width)
    )


@settings(deadline=None)
@given(st.sampled_from(list(KEYS.values())), st.integers(0, 40), st.binary(max_size=6))
def test_parser_does_not_crash_on_corrupted_keys(key, offset, patch):
    corrupted_key = key[:offset] + patch + key[offset + len(patch) :]
    assert 0 <= private_key_size(corrupted_key) <= len(corrupted_key)
