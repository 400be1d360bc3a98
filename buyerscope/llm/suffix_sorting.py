"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across tied groups."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from buyerscope.llm.arrays import run_start_mask

KEY_BYTES = 8
SHALLOW_DEPTH = 2 * KEY_BYTES


def sliding_sort_keys(data: np.ndarray) -> np.ndarray:
    """View each 8-byte window as a big-endian uint64, which preserves lexicographic order."""
    return np.ndarray(max(len(data) - KEY_BYTES + 1, 0), ">u8", data, strides=(1,))


class SuffixArray:
    """Suffixes sorted by bucket, then by their first ``depth`` bytes.

    ``order`` holds indices into ``starts``. ``heads`` marks the first entry of each group with the
    same bucket and prefix, so an unmarked entry equals its predecessor. Each suffix must be at
    least ``depth`` bytes long, and ``depth`` must be greater than ``SHALLOW_DEPTH``.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
    ):
        self.order = np.argsort(buckets)
        self.heads = run_start_mask(buckets[self.order])
        if len(starts):
            self._multikey_quicksort(data, starts)
            self._blind_tries(
                sliding_window_view(data, depth)[:, SHALLOW_DEPTH:], starts
            )

    def _tied(self, positions: np.ndarray) -> np.ndarray:
        """Filter out singleton groups. ``positions`` must consist of complete groups."""
        is_group_start = self.heads[positions]
        return positions[~(is_group_start & np.roll(is_group_start, -1))]

    def _groups(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the group id of each position and the start index of each group."""
        is_group_start = self.heads[positions]
        return np.cumsum(is_group_start) - 1, np.flatnonzero(is_group_start)

    def _distribute(self, positions: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Regroup the entries at ``positions`` by label and return the sorted labels."""
        permutation = np.argsort(labels, kind="stable")
        self.order[positions] = self.order[positions[permutation]]
        self.heads[positions] = run_start_mask(labels[permutation])
        return labels[permutation]

    def _multikey_quicksort(self, data: np.ndarray, starts: np.ndarray) -> None:
        """Three-way partition each group around a pivot; equal entries advance to the next key."""
        sort_keys = sliding_sort_keys(data)
        rng = np.random.default_rng(0)
        depths = np.zeros(len(starts), np.int8)
        positions = self._tied(np.arange(len(starts)))
        while len(positions):
            group_ids, group_starts = self._groups(positions)
            keys = sort_keys[starts[self.order[positions]] + depths[positions]].astype(
                np.uint64
            )
            pivots = keys[
                rng.integers(group_starts, np.append(group_starts[1:], len(positions)))
            ][group_ids]
            sides = (
                self._distribute(
                    positions, 3 * group_ids + (keys >= pivots) + (keys > pivots)
                )
                % 3
            )
            depths[positions[sides == 1]] += KEY_BYTES
            positions = self._tied(positions[depths[positions] < SHALLOW_DEPTH])

    def _blind_tries(self, tail_view: np.ndarray, starts: np.ndarray) -> None:
        """Sort each remaining tied group with a blind trie, built one level at a time.

        Each node skips the common prefix of its suffixes and branches on the first differing byte.
        A node with no differing byte is a leaf of equal suffixes.
        """
        positions = self._tied(np.arange(len(starts)))
        while len(positions):
            node_ids, node_starts = self._groups(positions)
            tails = tail_view[starts[self.order[positions]]]
            differs = tails != tails[node_starts[node_ids]]
            first_mismatch = np.where(
                differs.any(axis=1), differs.argmax(axis=1), tails.shape[1]
            )
            prefix_lengths = np.minimum.reduceat(first_mismatch, node_starts)[node_ids]
            non_leaf = np.flatnonzero(prefix_lengths < tails.shape[1])
            self._distribute(
                positions[non_leaf],
                256 * node_ids[non_leaf] + tails[non_leaf, prefix_lengths[non_leaf]],
            )
            positions = self._tied(positions[non_leaf])
