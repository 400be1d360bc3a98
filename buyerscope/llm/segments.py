"""Split texts into minimizer-keyed segments so that identical substrings share a key.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer: the
half-length substring with the lowest hash (Roberts et al., 2004). Identical windows therefore have
the same anchor at the same offset. A *segment* is a run of consecutive windows that share an
anchor, and takes far fewer bytes than storing those windows separately.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from buyerscope.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
    mix64,
)
from buyerscope.llm.suffix_sorting import KEY_BYTES, SuffixArray, sliding_sort_keys

# Number of windows or segments processed at a time, sized so the arrays fit in the CPU cache.
TILE_SIZE = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def _key_offsets(length: int) -> list[int]:
    """Return the offsets of the fixed-width keys that cover a string of ``length`` bytes."""
    return [*range(0, length - KEY_BYTES, KEY_BYTES), length - KEY_BYTES]


def compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Compute a 64-bit hash of the ``length`` bytes at each start offset."""
    keys = sliding_sort_keys(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in _key_offsets(length):
        hashes = mix64(hashes + keys[starts + offset])
    return hashes


def _find_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Return the start offset of each window's minimizer, choosing the leftmost on ties."""
    keys = sliding_sort_keys(data) * _HASH_MULTIPLIER
    keys ^= keys >> 32
    count = len(data) - length // 2 + 1
    hashes = np.zeros(count, np.uint64)
    for offset in _key_offsets(length // 2):
        hashes += keys[offset : offset + count]
        hashes *= _HASH_MULTIPLIER
    hashes = hashes & ~_POSITION_MASK | np.arange(count, dtype=np.uint64)
    covered = 1
    num_candidates = length - length // 2 + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return (hashes & _POSITION_MASK).view(np.int64)


@dataclass(frozen=True)
class Segments:
    """Segments of ``data``, each with ``size`` windows of ``length`` bytes beginning at ``start``.

    ``lead`` is the anchor's offset from the segment start and ``fingerprint`` is its hash. A window
    is a duplicate if it also occurs in a segment with a lower ``rank``.
    """

    data: np.ndarray
    length: int
    start: np.ndarray
    size: np.ndarray
    lead: np.ndarray
    fingerprint: np.ndarray
    rank: np.ndarray

    @classmethod
    def of_texts(
        cls, data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray, length: int
    ) -> Segments:
        """Build segments that contain every window of every text exactly once."""
        num_windows = max(len(data) - length + 1, 0)
        anchor_offsets = np.empty(num_windows, np.int16)
        is_boundary = np.zeros(len(data) + 1, bool)
        for tile_start in range(0, num_windows, TILE_SIZE):
            anchors = _find_minimizers(
                data[tile_start : tile_start + TILE_SIZE + length - 1], length
            )
            anchor_offsets[tile_start : tile_start + TILE_SIZE] = anchors - np.arange(
                len(anchors)
            )
            is_boundary[tile_start : tile_start + len(anchors)] = run_start_mask(
                anchors
            )
        last_windows = offsets[1:] - length
        is_boundary[offsets] = is_boundary[np.maximum(last_windows + 1, 0)] = True
        boundaries = np.flatnonzero(is_boundary)
        text_idx = owners(np.diff(np.searchsorted(boundaries, offsets)))
        in_bounds = boundaries[:-1] <= last_windows[text_idx]
        start = boundaries[:-1][in_bounds]
        size = np.diff(boundaries)[in_bounds].astype(np.int16)
        fingerprint = compute_fingerprints(
            data, start + anchor_offsets[start], length // 2
        )
        return cls(
            data,
            length,
            start,
            size,
            anchor_offsets[start],
            fingerprint,
            ranks[text_idx[in_bounds]],
        )

    def __len__(self) -> int:
        return len(self.start)

    def __getitem__(self, index: np.ndarray | slice) -> Segments:
        columns = (self.start, self.size, self.lead, self.fingerprint, self.rank)
        return Segments(self.data, self.length, *(column[index] for column in columns))

    def byte_lengths(self) -> np.ndarray:
        """Return the length of each segment in bytes."""
        return self.size.astype(np.int64) + self.length - 1

    def windows(self) -> np.ndarray:
        """Return the start offsets of all windows in all segments."""
        return concat_ranges(self.start, self.size)

    def company(self) -> np.ndarray:
        """Return, for each segment, the total number of segments with its fingerprint."""
        _, inverse, counts = np.unique(
            self.fingerprint, return_inverse=True, return_counts=True
        )
        return counts[inverse]

    def split(self, mask: np.ndarray) -> Segments:
        """Split the segments selected by ``mask`` into single-window segments."""
        num_parts = np.where(mask, self.size, 1)
        parts = replace(self, size=self.size // num_parts)[owners(num_parts)]
        shift = concat_ranges(0, num_parts)
        return replace(
            parts, start=parts.start + shift, lead=(parts.lead - shift).astype(np.int16)
        )

    def contents(self) -> pa.ChunkedArray:
        """Return the bytes of each segment."""
        lengths = self.byte_lengths()
        width = lengths.max(initial=1)
        window_view = sliding_window_view(np.pad(self.data, (0, width)), width)
        chunks = []
        for tile in (
            slice(start, start + TILE_SIZE) for start in range(0, len(self), TILE_SIZE)
        ):
            content = window_view[self.start[tile]][
                np.arange(width) < lengths[tile, None]
            ]
            chunks.append(
                from_bytes(
                    content, lengths_to_offsets(lengths[tile]), pa.large_binary()
                )
            )
        return pa.chunked_array(chunks, pa.large_binary())

    def originals(self) -> np.ndarray:
        """Return the index of each segment's canonical copy.

        The canonical copy is the byte-identical segment with the lowest rank, then the lowest index.
        """
        canonical_idx = np.arange(len(self))
        candidates = np.flatnonzero(self.company() > 1)
        candidates = candidates[np.argsort(self.rank[candidates], kind="stable")]
        content_ids = np.asarray(
            self[candidates].contents().combine_chunks().dictionary_encode().indices
        )
        canonical_idx[candidates] = candidates[
            np.unique(content_ids, return_index=True)[1]
        ][content_ids]
        return canonical_idx

    def distinct(self) -> Segments:
        """Deduplicate segments by content, keeping the canonical copy of each."""
        return self[self.originals() == np.arange(len(self))]

    def pass_on(self, is_duplicate: np.ndarray, canonical_idx: np.ndarray) -> None:
        """Propagate ``is_duplicate`` flags in place from canonical segments to their copies.

        Higher-ranked copies are always duplicates. Same-rank copies inherit the canonical flags.
        """
        is_later_copy = self.rank > self.rank[canonical_idx]
        is_tied_copy = ~is_later_copy & (canonical_idx != np.arange(len(self)))
        is_duplicate[self[is_later_copy].windows()] = True
        is_duplicate[self[is_tied_copy].windows()] = is_duplicate[
            self[canonical_idx[is_tied_copy]].windows()
        ]

    def repeated_windows(self) -> np.ndarray:
        """Return a mask over ``data`` marking the starts of windows that occur at a lower rank too.

        Identical windows are adjacent in the suffix array, which is first bucketed by anchor and
        anchor offset. Duplicate segments and anchors that occur only once are excluded from the sort.
        """
        canonical_idx = self.originals()
        distinct = self[canonical_idx == np.arange(len(self))]
        candidates = distinct[distinct.company() > 1]
        windows = candidates.split(np.ones(len(candidates), bool))
        buckets = windows.fingerprint.astype(np.uint64) << 16 | windows.lead.astype(
            np.uint64
        )
        suffixes = SuffixArray(self.data, windows.start, buckets, self.length)
        ranks = windows.rank[suffixes.order]
        min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(suffixes.heads))
        is_duplicate = np.zeros(len(self.data), bool)
        is_duplicate[windows.start[suffixes.order]] = (
            ranks > min_ranks[np.cumsum(suffixes.heads) - 1]
        )
        self.pass_on(is_duplicate, canonical_idx)
        return is_duplicate
