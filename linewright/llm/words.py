"""Vectorised tokenization and word hashing that avoids creating a Python object per word."""

import re
import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

_SPACE, _SYMBOL, _LETTER, _IDEOGRAPH = range(4)
# Kana and CJK ideographs, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x3FFFF))
_HASH_BASE = 0x9E3779B97F4A7C15
_WHITE_SPACE = re.compile(r"\s")
_CHUNK_SIZE = 1 << 16
_CACHED_POWERS = 1 << 18


@dataclass(frozen=True)
class HashedWords:
    """Ordered word hashes for a batch of texts. Text `i` spans `borders[i]:borders[i + 1]`."""

    hashes: np.ndarray
    borders: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.borders) - 1), np.diff(self.borders))

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split per-word values into one array per text."""
        return np.split(values, self.borders[1:-1])


def hash_words(texts: Sequence[str], verbatim: bool = False) -> HashedWords:
    """Return a 64-bit hash for each alphanumeric word. Each ideograph counts as one word.

    Case and punctuation are ignored by default. With `verbatim`, case is preserved and each run
    of other non-whitespace characters also counts as a word.
    """
    joined = "\n".join(["", *texts, ""])
    starts, hashes, offset = [], [], 0
    # Hash in chunks split at whitespace to bound memory usage on very large texts.
    while not starts or offset < len(joined) - 1:
        chunk_end = _WHITE_SPACE.search(
            joined, min(offset + _CHUNK_SIZE, len(joined) - 1)
        ).start()
        word_starts, word_hashes = _hash_chunk(joined[offset : chunk_end + 1], verbatim)
        starts.append(word_starts + offset)
        hashes.append(word_hashes)
        offset = chunk_end
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return HashedWords(
        np.concatenate(hashes), np.searchsorted(np.concatenate(starts), text_starts)
    )


class RollingHash:
    """Karp-Rabin hashes, modulo 2^64, for arbitrary slices of an unsigned integer sequence."""

    def __init__(self, values: np.ndarray) -> None:
        use_cache = len(values) <= _CACHED_POWERS
        powers, self._inverses = (
            _get_cached_powers() if use_cache else _compute_powers(len(values))
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hashes of the slices from `starts` (inclusive) to `ends` (exclusive)."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of size `length`, indexed by start position."""
        differences = self._sums[length:] - self._sums[:-length]
        return differences * self._inverses[: len(differences)]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser so that every input bit affects all output bits."""
    hashes = (hashes ^ hashes >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> np.uint64(31)


def _hash_chunk(text: str, verbatim: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return word start offsets and hashes. `text` must begin and end with whitespace."""
    class_table, lowercase_table = _character_tables()
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    classes = class_table.take(code_points)
    boundaries = (
        np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == _IDEOGRAPH)) + 1
    )
    word_indices = np.flatnonzero(
        classes[boundaries] >= (_SYMBOL if verbatim else _LETTER)
    )
    starts = boundaries[word_indices]
    ends = boundaries[word_indices + 1]
    characters = code_points if verbatim else lowercase_table.take(code_points)
    return starts, mix_hashes(RollingHash(characters).of(starts, ends))


def _compute_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    bases, inverses = (
        np.full(count, base, np.uint64)
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    return bases.cumprod(), inverses.cumprod()


@cache
def _get_cached_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_powers(_CACHED_POWERS)


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build character class and lowercase lookup tables, indexed by code point.

    Only the first two Unicode planes are scanned, as all letters beyond them are ideographs.
    """
    class_table = np.full(sys.maxunicode + 1, _SYMBOL, np.uint8)
    lowercase_table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for code_point, char in enumerate(map(chr, range(0x20000))):
        if unicodedata.category(char)[0] in "LMN":
            class_table[code_point], lowercase_table[code_point] = _LETTER, ord(
                char.lower()[0]
            )
        elif char.isspace():
            class_table[code_point] = _SPACE
    for first, last in _UNSPACED_SCRIPT_RANGES:
        class_table[first : last + 1] = _IDEOGRAPH
    return class_table, lowercase_table
