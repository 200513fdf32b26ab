"""Detect base64- or hex-encoded private keys and signed tokens, regardless of text formatting.

An *encoded block* is a sequence of base64 or hex digit runs separated only by formatting:
whitespace, escaped line breaks, comment markers or string literal concatenation. Each block is
decoded at every alignment, so a key may start anywhere in it, even directly after its PEM header.
The key's own nested length fields determine where it ends. Decoded text is searched recursively;
each layer is shorter than the previous one, so no depth limit is needed.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import ceil, floor

from martkit.llm.key_formats import decode_base64, is_signed_token, find_private_keys

Span = tuple[str, int, int]

_DIGIT, _HEX = "[A-Za-z0-9+/_-]", "[0-9A-Fa-f]"

# Matches the code between two string literals: operators, or a statement that appends the second
# literal to a variable.
_STRING_CONCAT_PATTERN = (
    r"""["'`][\s\\+,.&|;)]*(?:[$\w]+(?: ?[+.]= ?|\.\w+\())?[bru]?["'`]"""
)
_SEPARATOR_PATTERN = rf"(?:\\[nrt]|\s// |[\s\\#>*]|{_STRING_CONCAT_PATTERN})"

# Keys are at least 27 bytes long, which is 36 base64 characters.
_MIN_ENCODED_CHARS = 36

# Prefixes of a DER sequence and an OpenSSH key, in base64 and in hex.
_KEY_PREFIXES = (
    ("M", "[A-I]"),
    "b3Bl",
    ("3", "0", *[_HEX] * 6),
    ("6", "[Ff]", "7", "0", "6", "5"),
)

# An encoded block is distinguished from prose by a key prefix, a long run, or enough consecutive
# runs of the same width.
_LONG_RUN_LENGTH = 20
_MIN_RUNS_BY_WIDTH = {
    width: ceil(_MIN_ENCODED_CHARS / width) for width in range(1, _LONG_RUN_LENGTH)
}

# Prefilter: every text that contains a confirmed secret matches this pattern.
CANDIDATE_PATTERN = "|".join(
    [
        *(f"{_SEPARATOR_PATTERN}*".join(prefix) for prefix in _KEY_PREFIXES),
        f"{_DIGIT}{{{_LONG_RUN_LENGTH}}}",
        *(
            f"{_DIGIT}{{{w}}}(?:{_SEPARATOR_PATTERN}+{_DIGIT}{{{w}}}){{{n - 1}}}"
            for w, n in _MIN_RUNS_BY_WIDTH.items()
        ),
    ]
)

_KEY_PREFIX_RE = re.compile("|".join(map("".join, _KEY_PREFIXES)))
_WRAPPED_WIDTHS_RE = re.compile(
    b"|".join(rb"\x%02x{%d}" % entry for entry in _MIN_RUNS_BY_WIDTH.items())
)
_ENCODED_BLOCK_RE = re.compile(
    f"{_DIGIT}++(?:{_SEPARATOR_PATTERN}++{_DIGIT}++)*+", re.ASCII
)
_RUN_RE = re.compile(f"{_SEPARATOR_PATTERN}*+({_DIGIT}++)", re.ASCII)
_PADDING_RE = re.compile(f"(?:{_SEPARATOR_PATTERN}*+=){{0,2}}", re.ASCII)
_HEX_RUN_RE = re.compile(f"{_HEX}{{{_MIN_ENCODED_CHARS},}}")
_JWT_RE = re.compile(r"(?<![\w-])(?=(e[wy][\w-]{14,}\.[\w-]+\.[\w-]{40,}))", re.ASCII)


def find_confirmed_secrets(text: str) -> Iterator[Span]:
    """Yield the ``signed_token``, ``private_key`` and ``encoded_secret`` spans in a text.

    A private key's span covers only the digits that encode it. An encoded secret's span is expanded
    to the boundaries of the runs that contain it.
    """
    for match in _JWT_RE.finditer(text):
        if is_signed_token(match[1]):
            yield "signed_token", *match.span(1)
    for match in _ENCODED_BLOCK_RE.finditer(text):
        if len(match[0]) >= _MIN_ENCODED_CHARS and _looks_encoded(
            runs := _RUN_RE.findall(match[0])
        ):
            yield from sorted(set(_EncodedBlock(text, match.span(), runs).secrets()))


def _looks_encoded(runs: list[str]) -> bool:
    widths = list(map(len, runs))
    return max(widths) >= _LONG_RUN_LENGTH or bool(
        _WRAPPED_WIDTHS_RE.search(bytes(widths)) or _KEY_PREFIX_RE.search("".join(runs))
    )


class _EncodedBlock:
    def __init__(self, text: str, span: tuple[int, int], runs: list[str]):
        self._text = text
        self._span = span
        self._digits = "".join(runs)
        self._firsts = list(accumulate(map(len, runs), initial=0))

    def secrets(self) -> Iterator[Span]:
        for offset, digits_per_byte, data in self._decodings():
            key_spans = [("private_key", *span) for span in find_private_keys(data)]
            nested_spans = find_confirmed_secrets(data.decode("latin-1"))
            for kind, start, end in key_spans + [
                ("encoded_secret", *span) for _, *span in nested_spans
            ]:
                start = offset + floor(start * digits_per_byte)
                end = offset + ceil(end * digits_per_byte)
                if kind == "encoded_secret":
                    start = self._firsts[self._run_of(start)]
                    end = self._firsts[self._run_of(end - 1) + 1]
                padding_match = _PADDING_RE.match(
                    self._text, self._place_of(end - 1) + 1
                )
                yield kind, self._place_of(start), padding_match.end()

    def _decodings(self) -> Iterator[tuple[int, Fraction, bytes]]:
        """Yield (digit offset, digits per byte, decoded bytes) for each base64 or hex alignment."""
        for offset in range(4):
            digits = self._digits[offset:]
            decodable_digits = digits[:-1] if len(digits) % 4 == 1 else digits
            yield offset, Fraction(4, 3), decode_base64(decodable_digits)
        for run in _HEX_RUN_RE.finditer(self._digits):
            for offset in run.start(), run.start() + 1:
                end = run.end() - (run.end() - offset) % 2
                yield offset, Fraction(2), bytes.fromhex(self._digits[offset:end])

    def _run_of(self, digit_index: int) -> int:
        return bisect_right(self._firsts, digit_index) - 1

    def _place_of(self, digit_index: int) -> int:
        run_index = self._run_of(digit_index)
        return self._run_places[run_index] + digit_index - self._firsts[run_index]

    @cached_property
    def _run_places(self) -> list[int]:
        return [run.start(1) for run in _RUN_RE.finditer(self._text, *self._span)]
