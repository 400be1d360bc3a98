"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from buyerscope.llm.arrays import BLOCK_BYTES
from buyerscope.llm.documents import doc_id, sanitized_text
from buyerscope.llm.text_batches import split_text_batches
from buyerscope.llm.tokenizing import TOKEN_DTYPE, TokenEncoder
from buyerscope.operators.batches import Batches, map_batches

_INT_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("token_ids", pa.binary())]
)
# A task flushes all open sequences once their total capacity reaches this many tokens (64 MB).
OPEN_TOKENS = 2**24


class DocumentPiece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[DocumentPiece, DocumentPiece]:
        """Split into the first ``length`` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


PackedSequence = list[DocumentPiece]


class SumOfSquaresPacker:
    """Online bin packer that balances the number of open sequences across fill levels.

    This keeps gaps available for pieces of any length, so most sequences end up exactly full.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.windows: dict[int, list[PackedSequence]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level at which adding a piece minimizes the sum of squared counts.

        Ties go to the highest level. Level 0 opens a new sequence. Empty and full sequences are
        excluded from the sum.
        """
        source_counts = self.counts[: self.capacity - length + 1]
        target_counts = self.counts[length:]
        deltas = np.where(
            source_counts > 0,
            2 * (target_counts - source_counts) + 2,
            np.iinfo(np.int64).max,
        )
        deltas[0] = 2 * target_counts[0] + 1
        deltas[-1] -= 1
        return len(deltas) - 1 - int(deltas[::-1].argmin())

    def place(self, piece: DocumentPiece) -> PackedSequence | None:
        """Add a piece to a sequence, and return that sequence if it is now full."""
        level = self.best_level(len(piece.ids))
        sequence = self.windows[level].pop() if level else []
        self.counts[level] -= level > 0
        sequence.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return sequence
        self.windows[level].append(sequence)
        self.counts[level] += 1
        return None

    def close(self, max_gap: int) -> Iterator[PackedSequence]:
        """Flush all open sequences.

        Sequences with more than ``max_gap`` free slots are merged, splitting pieces as needed.
        """
        merged, free_slots = [], self.capacity
        for level in sorted(self.windows, reverse=True):
            sequences = self.windows.pop(level)
            if self.capacity - level <= max_gap:
                yield from sequences
                continue
            for piece in (piece for sequence in sequences for piece in sequence):
                if len(piece.ids) >= free_slots:
                    head, piece = piece.cut(free_slots)
                    yield [*merged, head]
                    merged, free_slots = [], self.capacity
                if len(piece.ids):
                    merged.append(piece)
                    free_slots -= len(piece.ids)
        self.counts[:] = 0
        if merged:
            yield merged


def pack_sequences(
    documents: Iterable[DocumentPiece], capacity: int, max_gap: int
) -> Iterator[PackedSequence]:
    """Pack a stream of documents into sequences.

    A document longer than ``capacity`` is split into full sequences, and its remainder is packed.
    """
    packer = SumOfSquaresPacker(capacity)
    for piece in documents:
        while len(piece.ids) > capacity:
            head, piece = piece.cut(capacity)
            yield [head]
        # Copy the slice so a buffered remainder does not keep the full token array in memory.
        if sequence := packer.place(piece._replace(ids=piece.ids.copy())):
            yield sequence
        elif packer.counts.sum() * capacity >= OPEN_TOKENS:
            yield from packer.close(max_gap)
    yield from packer.close(max_gap)


def _rows(sequences: Iterable[PackedSequence], first_id: int) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for document_id, doc_tokens, start, ids in sequence:
            yield document_id, start, len(
                ids
            ), doc_tokens, sequence_id, offset, ids.tobytes()
            offset += len(ids)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    separator: int = 0,
    max_gap: int = 32,
) -> DataFrame:
    """Tokenize each text, append the ``separator`` id, and pack sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` within the document's ``doc_tokens``, its
    ``length``, its ``offset`` in sequence ``sequence_id``, and its ``token_ids`` as little-endian
    uint32. Each partition is packed independently in id order, so there is no shuffle and retries
    are deterministic. Every sequence except a partition's last needs at most ``max_gap`` padding
    tokens. With ``max_gap`` equal to ``capacity``, documents that fit in a sequence are never split.

    Null or empty text produces only the separator. Duplicate rows are packed separately, and null
    ids are preserved. The ``tokenizer.json`` file is read on the driver and broadcast to executors.

    Texts are never truncated, extra columns are ignored, and empty input produces empty output.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_batches(batches: Batches) -> Iterator[DocumentPiece]:
        encoder = None
        for block in split_text_batches(batches):
            encoder = encoder or TokenEncoder(tokenizer_json.value)
            for document_id, ids in zip(
                block["doc_id"].to_pylist(), encoder.encode(block["text"])
            ):
                yield DocumentPiece(
                    document_id,
                    len(ids) + 1,
                    0,
                    np.append(ids, np.array(separator, TOKEN_DTYPE)),
                )

    def pack_partition(batches: Batches) -> Batches:
        sequences = pack_sequences(tokenize_batches(batches), capacity, max_gap)
        piece_rows = _rows(sequences, TaskContext.get().partitionId() << 33)
        for rows in batched(
            piece_rows, BLOCK_BYTES // (TOKEN_DTYPE.itemsize * capacity + 256) + 1
        ):
            yield pa.record_batch(list(zip(*rows)), schema=_SCHEMA)

    sorted_docs = docs.select(doc_id(), sanitized_text()).sortWithinPartitions(
        "doc_id", "text"
    )
    schema = ", ".join([*(f"{name} long" for name in _INT_COLUMNS), "token_ids binary"])
    return map_batches(sorted_docs, pack_partition, schema)
