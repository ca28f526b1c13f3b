"""Vectorized word tokenization of text batches into arrays of offsets and 64-bit hashes."""

from functools import cache

import numpy as np

from meterhouse.llm.tasks import offsets_from_sizes

WHITE_SPACE = " \t\n\v\f\r"

# SplitMix64 constants. The first is also used as the polynomial hash base.
BASE = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each uint64 value, so every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(MIX_SECOND)
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    """Return successive powers modulo 2 ** 64. Not cached, since the outer product of two small tables is cheap."""
    low_powers = np.cumprod(np.full(1024, base, np.uint64))
    high_powers = np.cumprod(np.full(count // len(low_powers) + 1, low_powers[-1]))
    return np.multiply.outer(high_powers, low_powers).ravel()[:count]


class RangeHasher:
    """Polynomial prefix hashes for hashing any slice of an integer sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums, self._inverses = (
            _powers(base, len(values) + 1) for base in (BASE, pow(BASE, -1, 1 << 64))
        )
        self._sums[1:] *= values
        np.cumsum(self._sums, out=self._sums)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix_bits((self._sums[end] - self._sums[start]) * self._inverses[start])


@cache
def _letter_codes(punctuation: bool) -> np.ndarray:
    """Build a lookup table from each code point to its lowercase code point plus 1, or 0 for word delimiters."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    characters = code_points.view("U1")
    lookup = code_points + 1
    uppercase_codes = np.flatnonzero(np.strings.isupper(characters))
    lookup[uppercase_codes] = [
        ord(chr(code).lower()[0]) + 1 for code in uppercase_codes
    ]
    lookup[
        list(map(ord, WHITE_SPACE)) if punctuation else ~np.strings.isalnum(characters)
    ] = 0
    return lookup


class Words:
    """Ordered, case-insensitive word tokens for a batch of texts. Null texts are treated as empty.

    A word is a run of alphanumeric characters or, with ``punctuation``, of non-whitespace characters. The words of
    text ``i`` are at ``offsets[i]:offsets[i + 1]``. For each word, ``hashes`` holds its hash, ``text`` the index of
    its source text, and ``start`` and ``end`` (exclusive) its code point offsets within that text.
    """

    def __init__(self, texts: list[str | None], punctuation: bool = False):
        texts = [text or "" for text in texts]
        joined = " ".join(["", *texts, ""]).encode("utf-32-le")
        char_codes = _letter_codes(punctuation).take(np.frombuffer(joined, np.uint32))
        is_word_char = char_codes != 0
        self._from, self._to = (
            (np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1).reshape(-1, 2).T
        )
        self._letters = RangeHasher(char_codes)
        text_starts = offsets_from_sizes([len(text) + 1 for text in texts]) + 1
        self.hashes = self._letters.between(self._from, self._to)
        self.offsets = np.searchsorted(self._from, text_starts)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self.start = self._from - text_starts[self.text]
        self.end = self.start + (self._to - self._from)

    def stem_hashes(self, prefix_length: int) -> np.ndarray:
        """Hash each word's prefix, inverting the bits to distinguish the result from a whole-word hash."""
        return ~self._letters.between(
            self._from, np.minimum(self._from + prefix_length, self._to)
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and per-text offsets. A shorter text yields one shingle."""
        word_counts = np.diff(self.offsets)
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        offsets = offsets_from_sizes(shingle_counts)
        starts = np.arange(offsets[-1]) + np.repeat(
            self.offsets[:-1] - offsets[:-1], shingle_counts
        )
        return (
            RangeHasher(self.hashes).between(
                starts,
                starts + np.repeat(np.minimum(word_counts, width), shingle_counts),
            ),
            offsets,
        )
