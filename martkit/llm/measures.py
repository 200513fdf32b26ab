"""Per-text metrics used by quality rules and quality models."""

import numpy as np

from martkit.llm.arrays import mix64, find_duplicate_indices
from martkit.llm.words import HashedWords

SYMBOLS = b"#*$%&|<>"

_WHITESPACE = b" \t\n\v\f\r"
_CONTINUATION_BYTES = range(0x80, 0xC0)
_REPEAT_NGRAM_SIZE = 3


class TextMetrics:
    """Metrics for a batch of UTF-8 texts. Each metric has one value per text.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts ``SYMBOLS`` characters.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier
    line. ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the
    text, including their first occurrence.
    """

    def __init__(self, texts: list[bytes]):
        self.words = HashedWords(texts)
        self._byte_counts = np.array(
            [
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                for text in texts
            ]
        )
        lines_per_text = [
            [line for line in text.split(b"\n") if line.strip()] for text in texts
        ]
        self.n_words = self.words.counts
        self.word_chars = self.count(range(256)) - self.count(
            [*_WHITESPACE, *_CONTINUATION_BYTES]
        )
        self.n_symbols = self.count(SYMBOLS)
        self.n_lines = np.array([len(lines) for lines in lines_per_text])
        self.n_dup_lines = self.n_lines - [len(set(lines)) for lines in lines_per_text]
        self.n_repeat_words = self._repeated_words(_REPEAT_NGRAM_SIZE)

    def count(self, byte_values: bytes | range | list[int]) -> np.ndarray:
        """Count the total occurrences of the given byte values in each text."""
        return self._byte_counts[:, list(byte_values)].sum(axis=1)

    def doubled_words(self) -> np.ndarray:
        """Count the words in each text that are immediately followed by the same word."""
        bigrams = self.words.windows(2)
        hashes = self.words.hashes
        starts = self.words.firsts[bigrams.text] + bigrams.position
        text_indices = bigrams.text[hashes[starts] == hashes[starts + 1]]
        return np.bincount(text_indices, minlength=len(self.n_words))

    def _repeated_words(self, width: int) -> np.ndarray:
        words = self.words
        ngrams = words.windows(width)
        repeated_ngrams = ngrams.take(
            find_duplicate_indices(words.hash(ngrams) ^ mix64(ngrams.text))
        )
        starts = words.firsts[repeated_ngrams.text] + repeated_ngrams.position
        covered = np.zeros(len(words.hashes) + 1, bool)
        for offset in range(1, width + 1):
            covered[starts + offset] = True
        prefix_sums = np.cumsum(covered)
        return prefix_sums[words.firsts + words.counts] - prefix_sums[words.firsts]
