"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from buyerscope.llm.arrays import lengths_to_offsets, rolling_hashes


class Tile(NamedTuple):
    """A ``length``-word match between a document and a benchmark item, at 0-based word offsets."""

    doc_start: int
    item_start: int
    length: int


class _MarkedSequence:
    """A word sequence with a mask of the words already covered by a tile."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.marked = np.zeros(len(words), bool)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of windows that contain no marked words."""
        cumulative_marks = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return starts, rolling_hashes(self.words, length)[starts]

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked.

        Checking the endpoints is enough because no existing tile is shorter than the window.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def _iter_unmarked_matches(
    doc: _MarkedSequence, item: _MarkedSequence, length: int
) -> Iterator[Tile]:
    """Yield the first unmarked match in the document for each unmarked window of the item.

    Marks are checked lazily, so those the caller adds during iteration are respected.
    """
    doc_starts, doc_hashes = doc.free_windows(length)
    item_starts, item_hashes = item.free_windows(length)
    order = np.argsort(doc_hashes, kind="stable")
    low, high = (
        doc_hashes.searchsorted(item_hashes, side, order) for side in ("left", "right")
    )
    for window in np.flatnonzero(low < high):
        item_start = int(item_starts[window])
        if not item.is_free(item_start, length):
            continue
        pattern = item.words[item_start : item_start + length]
        for start in map(int, doc_starts[order[low[window] : high[window]]]):
            if (
                doc.is_free(start, length)
                and (doc.words[start : start + length] == pattern).all()
            ):
                yield Tile(start, item_start, length)
                break


def greedy_string_tiling(
    doc_words: np.ndarray, item_words: np.ndarray, min_length: int
) -> list[Tile]:
    """Find non-overlapping matches between a document and an item, longest first.

    Words are encoded as uint64. Ties are broken by position in the item, then by position in the
    document. The longest remaining match is found by binary search.
    """
    doc = _MarkedSequence(doc_words)
    item = _MarkedSequence(item_words)
    tiles = []

    def has_match(length: int) -> bool:
        return next(_iter_unmarked_matches(doc, item, length), None) is not None

    lengths = range(min(len(doc_words), len(item_words)), min_length - 1, -1)
    while lengths := lengths[bisect_left(lengths, True, key=has_match) :]:
        for tile in _iter_unmarked_matches(doc, item, lengths[0]):
            doc.marked[tile.doc_start : tile.doc_start + tile.length] = True
            item.marked[tile.item_start : tile.item_start + tile.length] = True
            tiles.append(tile)
        num_unmarked = len(item_words) - int(item.marked.sum())
        lengths = range(min(lengths[0] - 1, num_unmarked), min_length - 1, -1)
    return tiles
