"""Validate that decoded bytes are a private key or a signed token.

Public keys and certificates also parse successfully, but are rejected because they are not secrets.
"""

import base64
import json
import re
from collections.abc import Iterator

# DER tags (ITU-T X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_NESTING_DEPTH = 16

# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# A DER key is a sequence that starts with a version number or an algorithm OID.
_DER_LENGTH_PATTERN = rb"(?:[\x00-\x7f]|\x81.|\x82..|\x83...|\x84....)"
_KEY_START_RE = re.compile(
    rb"\x30%s(?:\x02\x01[\x00\x01]|\x30%s\x06)|%s"
    % (_DER_LENGTH_PATTERN, _DER_LENGTH_PATTERN, _OPENSSH_MAGIC),
    re.DOTALL,
)

# Valid signature lengths in bytes for each JSON Web Signature algorithm (RFC 7518, RFC 8037).
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{family}{bits}": range(128, 1025)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Invalid input returns empty bytes."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except ValueError:
        return b""


def find_private_keys(data: bytes) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each private key found anywhere in ``data``."""
    view, offset = memoryview(data), 0
    while match := _KEY_START_RE.search(data, offset):
        if size := private_key_size(view[match.start() :]):
            yield match.start(), match.start() + size
        offset = match.start() + max(size, 1)


def private_key_size(data: bytes | memoryview) -> int:
    """Return the byte length of the DER or OpenSSH private key that starts ``data``, or 0."""
    try:
        if data[: len(_OPENSSH_MAGIC)] == _OPENSSH_MAGIC:
            return _openssh_key_size(data)
        tag, fields, size = _parse_der_value(data, 0, _MAX_NESTING_DEPTH)
    except ValueError:
        return 0
    return size if tag == _SEQUENCE and _is_private_key(fields) else 0


def is_signed_token(text: str) -> bool:
    """Check whether ``header.payload.signature`` is a JWS with the right signature length.

    The expected length depends on the algorithm named in the header.
    """
    header, payload, signature = map(decode_base64, text.split("."))
    try:
        header_fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = str(header_fields.get("alg")) if isinstance(header_fields, dict) else ""
    return bool(payload) and len(signature) in _SIGNATURE_BYTES.get(algorithm, [])


def _parse_der_value(
    data: bytes, start: int, depth: int
) -> tuple[int, bytes | list, int]:
    """Parse a DER value into (tag, content, end). Nested values must fill their parent exactly."""
    tag, size = _read_bytes(data, start, 2)
    start += 2
    if size & 0x80:
        n_length_bytes = size & 0x7F
        size = int.from_bytes(_read_bytes(data, start, n_length_bytes))
        start = start + n_length_bytes
    content = _read_bytes(data, start, size)
    if not tag & _CONSTRUCTED:
        return tag, content, start + size
    if not depth:
        raise ValueError("nested deeper than any key")
    fields, offset = [], 0
    while offset < size:
        *field, offset = _parse_der_value(content, offset, depth - 1)
        fields.append(field)
    return tag, fields, start + size


def _is_private_key(fields: list) -> bool:
    tags = [tag for tag, _ in fields]
    contents = [content for _, content in fields]
    if tags == [_SEQUENCE, _OCTETS]:
        # Encrypted PKCS #8.
        return _get_algorithm_oid(contents[0]).startswith(_PBE_OID_PREFIXES)
    if tags[:1] != [_INTEGER] or contents[0] not in (b"\0", b"\1"):
        return False
    if tags[1:3] == [_SEQUENCE, _OCTETS]:
        # PKCS #8.
        return bool(_get_algorithm_oid(contents[1])) and len(contents[2]) >= 16
    if tags[1:2] == [_OCTETS]:
        # SEC 1 elliptic curve key.
        return contents[0] == b"\1" and 20 <= len(contents[1]) <= 72
    # PKCS #1 RSA key, or DSA key.
    return tags[:9] in ([_INTEGER] * 9, [_INTEGER] * 6) and len(contents[1]) >= 64


def _get_algorithm_oid(fields: list) -> bytes:
    return bytes(fields[0][1]) if fields and fields[0][0] == _OBJECT_ID else b""


def _openssh_key_size(data: bytes) -> int:
    """Measure a key by skipping its cipher, KDF, KDF options, public keys and private section."""

    def skip_strings(offset: int, n_strings: int) -> int:
        for _ in range(n_strings):
            offset += 4 + len(
                _read_bytes(
                    data, offset + 4, int.from_bytes(_read_bytes(data, offset, 4))
                )
            )
        return offset

    header_end = skip_strings(len(_OPENSSH_MAGIC), 3)
    n_keys = int.from_bytes(_read_bytes(data, header_end, 4))
    return skip_strings(header_end + 4, n_keys + 1) if n_keys else 0


def _read_bytes(data: bytes, start: int, size: int) -> bytes:
    if start + size > len(data):
        raise ValueError("a length points beyond the data")
    return data[start : start + size]
