"""Split batches of texts into words and shingles, stored as flat arrays of 64-bit hashes.

An alphabet is a lookup table that maps each code point to a symbol, and separators to 0. ``bounds``
are offsets: the values for text ``i`` are ``values[bounds[i] : bounds[i + 1]]``.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

CODE_POINTS = 0x110000
WHITE_SPACE = [ord(character) for character in " \t\n\v\f\r"]

# Prepended to each text so that a rolling hash never includes the previous text.
TEXT_SEPARATOR = "\n" * 8


class Alphabet:
    """A code point lookup table, built lazily in each task because it is expensive to serialize."""

    def __init__(self, build_table: Callable[[], np.ndarray]):
        self._build, self._table = build_table, None

    def __reduce__(self):
        return Alphabet, (self._build,)

    def __call__(self, points: np.ndarray) -> np.ndarray:
        if self._table is None:
            self._table = self._build()
        return self._table.take(points)


def all_characters() -> np.ndarray:
    """Return every code point as a single-character string."""
    return np.arange(CODE_POINTS, dtype=np.uint32).view("U1")


def _build_exact_table() -> np.ndarray:
    table = np.arange(1, CODE_POINTS + 1, dtype=np.uint32)
    table[WHITE_SPACE] = 0
    return table


def _build_ascii_folded_table() -> np.ndarray:
    table = _build_exact_table()
    table[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    return table


def _build_folded_table(predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    characters = all_characters()
    is_word_char = predicate(characters)
    is_upper = np.strings.isupper(characters)
    characters[is_upper] = [
        letter.lower()[0] for letter in characters[is_upper].tolist()
    ]
    return characters.view(np.uint32) * is_word_char


# Words are delimited by ASCII whitespace, and either kept as is or have A-Z lowercased.
EXACT = Alphabet(_build_exact_table)
ASCII_FOLDED = Alphabet(_build_ascii_folded_table)
# Words are lowercased sequences of alphabetic or alphanumeric characters in any script.
LETTERS = Alphabet(lambda: _build_folded_table(np.strings.isalpha))
ALPHANUMERIC = Alphabet(lambda: _build_folded_table(np.strings.isalnum))


class Ragged(NamedTuple):
    """A ragged array with one variable-length row per text."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the length of each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def run(self, index: int) -> np.ndarray:
        """Return the values of the row at ``index``."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the row structure."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.bounds))

    def reduce(
        self, operation: np.ufunc, values: np.ndarray | None = None
    ) -> np.ndarray:
        """Reduce each row, optionally using ``values`` with the same layout. Empty rows yield 0."""
        values = self.values if values is None else values
        non_empty = self.sizes() > 0
        reduced = operation.reduceat(values, self.bounds[:-1][non_empty])
        result = np.zeros(len(non_empty), reduced.dtype)
        result[non_empty] = reduced
        return result

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        return Ragged(values, self.bounds).where(is_first[:-1])


class Words(NamedTuple):
    """Word hashes with their start and end offsets into the batch's code points."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_numbers(count: int) -> np.ndarray:
    """Return the first ``count`` odd 64-bit integers of a fixed pseudorandom sequence."""
    return mix64(np.arange(count, dtype=np.uint64)) | 1


def ragged_ranges(starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Return one row of ``range(start, start + size)`` for each start and size."""
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return Ragged(
        np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes), bounds
    )


def code_points(texts: Sequence[str]) -> Ragged:
    """Return each text's code points, with a leading ``TEXT_SEPARATOR`` and a trailing newline."""
    joined = "".join(f"{TEXT_SEPARATOR}{text}\n" for text in texts)
    bounds = np.cumsum([0, *(len(TEXT_SEPARATOR) + len(text) + 1 for text in texts)])
    return Ragged(np.frombuffer(joined.encode("utf-32-le"), "<u4"), bounds)


def split_words(points: Ragged, alphabet: Alphabet) -> Words:
    """Split on separators and hash each word, weighting symbols by their position in the word."""
    symbols = alphabet(points.values)
    in_word = symbols != 0
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    positions = ragged_ranges(np.zeros_like(starts), ends - starts)
    weights = odd_numbers(np.max(ends - starts, initial=0)).take(positions.values)
    weights *= symbols[in_word]
    hashes = mix64(np.add.reduceat(weights, positions.bounds[:-1]))
    return Words(Ragged(hashes, np.searchsorted(starts, points.bounds)), starts, ends)


def shingles(words: Ragged, width: int, whole_if_short: bool = False) -> Ragged:
    """Hash each ``width``-word shingle. With ``whole_if_short``, a shorter text is one shingle."""
    n_words = len(words.values)
    n_remaining = np.repeat(words.bounds[1:], words.sizes()) - np.arange(n_words)
    padded = np.concatenate([words.values, np.zeros(width, np.uint64)])
    hashes = np.zeros(n_words, np.uint64)
    for offset, weight in enumerate(odd_numbers(width)):
        hashes += padded[offset : offset + n_words] * weight * (n_remaining > offset)
    mask = n_remaining >= width
    if whole_if_short:
        mask[words.bounds[:-1][words.sizes() > 0]] = True
    return Ragged(mix64(hashes), words.bounds).where(mask)
