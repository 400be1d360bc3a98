"""NumPy views of Arrow data, for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The text that a task works on at a time. Its arrays take some twenty times as much memory.
BLOCK_BYTES = 4 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each piece starts when pieces are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each start and length, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def owners(lengths: np.ndarray) -> np.ndarray:
    """For each element of pieces laid end to end, the index of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def find_true_runs(
    flags: np.ndarray, breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs of set flags, where no run goes across a break."""
    changes = np.append(run_start_mask(flags), True)
    changes[breaks] = True
    edges = np.flatnonzero(changes)
    chosen = np.flatnonzero(flags[edges[:-1]])
    return edges[chosen], edges[chosen + 1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread each bit of unsigned 64-bit values over all bits, by the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The Karp-Rabin hash, modulo 2**64, of every ``width`` consecutive unsigned 64-bit values.

    Prefix sums stand in for the rolling update, so the cost does not depend on the width.
    """
    base = 0x9E3779B97F4A7C15
    count = len(values) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * np.full(len(values), base, np.uint64).cumprod(), out=sums[1:])
    return (sums[width:] - sums[:count]) * np.full(
        count, pow(base, -1, 2**64), np.uint64
    ).cumprod()


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, laid end to end, and the offsets of the strings."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The reverse of ``raw_bytes``, for a ``large_string`` or ``large_binary`` kind."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Values cut into lists at the offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The elements of all lists."""
    return np.asarray(pc.list_flatten(lists))


def iter_text_blocks(texts: pa.Array) -> Iterator[slice]:
    """Cuts texts into blocks of at most ``BLOCK_BYTES`` plus one text."""
    block = lengths_to_offsets(np.asarray(pc.binary_length(texts)))[:-1] // BLOCK_BYTES
    bounds = [*np.flatnonzero(run_start_mask(block)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(bounds))
