"""Greedy string tiling with running Karp-Rabin matching.

See Wise, "String similarity via greedy string tiling and running Karp-Rabin matching" (1993).
"""

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from linewright.llm.words import RollingHash


class Tile(NamedTuple):
    """A contiguous span of words shared by an item and a document."""

    item_start: int
    doc_start: int
    length: int


def greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked match of at least `min_match` words.

    Tiles never overlap in either sequence. Ties are broken by earliest position in the item,
    then in the document. The match length is found by binary search, so even highly repetitive
    input costs only a few linear passes per tile.
    """
    item_seq = _MarkedSequence(item)
    doc_seq = _MarkedSequence(doc)

    def has_no_match(length: int) -> bool:
        return not np.isin(
            doc_seq.free_windows(length)[1], item_seq.free_windows(length)[1]
        ).any()

    tiles = []
    lengths = range(min_match, min(len(item), len(doc)) + 1)
    while cutoff := bisect_left(lengths, True, key=has_no_match):
        length, lengths = lengths[cutoff - 1], lengths[: cutoff - 1]
        item_starts, item_hashes = item_seq.free_windows(length)
        doc_starts, doc_hashes = doc_seq.free_windows(length)
        shared = np.isin(item_hashes, doc_hashes)
        for item_start, item_hash in zip(
            item_starts[shared].tolist(), item_hashes[shared], strict=True
        ):
            item_span = slice(item_start, item_start + length)
            if item_seq.marked[item_span].any():
                continue
            for doc_start in doc_starts[doc_hashes == item_hash]:
                doc_span = slice(doc_start, doc_start + length)
                if not doc_seq.marked[doc_span].any() and np.array_equal(
                    item[item_span], doc[doc_span]
                ):
                    item_seq.marked[item_span] = doc_seq.marked[doc_span] = True
                    tiles.append(Tile(item_start, int(doc_start), length))
                    break
    return tiles


class _MarkedSequence:
    """A sequence of word hashes with a mask of the positions already covered by tiles."""

    def __init__(self, word_hashes: np.ndarray) -> None:
        self.marked = np.zeros(len(word_hashes), bool)
        self._hash = RollingHash(word_hashes.view(np.uint64))

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all fully unmarked windows of `length` words."""
        prefix_sums = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(prefix_sums[length:] == prefix_sums[:-length])
        return starts, self._hash.of(starts, starts + length)
