"""Exact substring deduplication across documents using a distributed suffix array.

Documents are shuffled once into *shards*. The suffix array is partitioned into *buckets* by anchor
(the minimizer defined in ``segments``). Shards and buckets then exchange two rounds of messages:

1. Shards send their anchors, and buckets reply with those that occur more than once. Most do not.
2. Shards send the segments around those anchors, and buckets sort the suffixes and reply with the
   positions of duplicates.

Each message is one row of array columns. Hashes are only used for routing; matches are determined
by comparing bytes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from buyerscope.llm.arrays import (
    BLOCK_BYTES,
    to_list_array,
    flatten_lists,
    from_bytes,
    lengths_to_offsets,
    to_byte_buffer,
    run_start_mask,
    find_true_runs,
)
from buyerscope.llm.documents import doc_id
from buyerscope.llm.segments import Segments, compute_fingerprints
from buyerscope.llm.suffix_sorting import SHALLOW_DEPTH
from buyerscope.operators.batches import register_pickle_by_value
from buyerscope.sources.storage import materialize

# If an anchor has more segments than this in a shard, they are split into single windows that can
# be deduplicated locally. This caps the number of times a shard sends the same window.
HOT_SEGMENT_THRESHOLD = 16
MAX_WINDOW_LENGTH = 10_000


def _build_messages(
    to: str, destinations: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build one row per destination, collecting its values from each column in input order."""
    order = np.argsort(destinations, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(destinations[order]))
    offsets = np.append(group_starts, len(order))
    list_columns = {
        name: to_list_array(offsets, values[order]) for name, values in columns.items()
    }
    return pa.table(
        {to: destinations[order[group_starts]].astype(np.int64), **list_columns}
    )


def _with_source_shard(messages: pa.Table, shard: pa.Table) -> pa.Table:
    return messages.append_column("shard", pa.repeat(shard["shard"][0], len(messages)))


def _source_shards(messages: pa.Table) -> np.ndarray:
    """Return the source shard of each fingerprint."""
    return np.repeat(
        messages["shard"].to_numpy(), pc.list_value_length(messages["fingerprint"])
    )


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any span."""
    deltas = np.zeros(size + 1, np.int16)
    np.add.at(deltas, starts, np.int16(1))
    np.add.at(deltas, ends, np.int16(-1))
    return np.cumsum(deltas[:-1], dtype=np.int16) > 0


@dataclass(frozen=True)
class _ShardedDeduplicator:
    """The five deduplication steps in execution order. Each processes one shard or one bucket."""

    length: int
    buckets: int
    hot_segments: int

    def _cut(self, shard: pa.Table) -> tuple[pa.Table, np.ndarray, Segments]:
        """Return a shard's rows, offsets and segments, deterministic across steps and retries."""
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        data, offsets = to_byte_buffer(shard["text"])
        ranks = shard["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        segments = Segments.of_texts(data, offsets, ranks, self.length)
        return (
            shard,
            offsets,
            segments.split(segments.company() > HOT_SEGMENT_THRESHOLD),
        )

    def _address(self, fingerprint: np.ndarray) -> np.ndarray:
        """Pack the bucket id (high 32 bits) with the truncated fingerprint sent to it (low 32)."""
        return (
            (fingerprint >> 32) % self.buckets << 32 | fingerprint & 0xFFFFFFFF
        ).view(np.int64)

    def list_anchors(self, shard: pa.Table) -> pa.Table:
        addresses = self._address(self._cut(shard)[2].distinct().fingerprint)
        addresses, counts = np.unique(addresses, return_counts=True)
        columns = {
            "fingerprint": addresses.astype(np.int32),
            "count": np.minimum(counts, np.iinfo(np.int16).max).astype(np.int16),
        }
        return _with_source_shard(
            _build_messages("bucket", addresses >> 32, **columns), shard
        )

    def find_shared_anchors(self, messages: pa.Table) -> pa.Table:
        fingerprint = flatten_lists(messages["fingerprint"]).view(np.uint32)
        inverse = np.unique(fingerprint, return_inverse=True)[1]
        totals = np.bincount(inverse, flatten_lists(messages["count"]))[inverse]
        is_shared = totals > 1
        address = messages["bucket"][0].as_py() << 32 | fingerprint[is_shared].astype(
            np.int64
        )
        is_hot = totals[is_shared] > self.hot_segments
        return _build_messages(
            "shard", _source_shards(messages)[is_shared], address=address, hot=is_hot
        )

    def send_segments(self, shard: pa.Table, replies: pa.Table) -> pa.Table:
        segments, shared_addresses = self._cut(shard)[2].distinct(), flatten_lists(
            replies["address"]
        )

        def has_address_in(addresses: np.ndarray) -> np.ndarray:
            segment_addresses = pa.array(self._address(segments.fingerprint))
            return np.asarray(pc.is_in(segment_addresses, pa.array(addresses)))

        hot_addresses = shared_addresses[flatten_lists(replies["hot"])]
        segments = segments[has_address_in(shared_addresses)]
        segments = segments.split(has_address_in(hot_addresses))
        # Avoid skew by rekeying each window of a hot anchor on its own hash, across all buckets.
        is_hot = has_address_in(hot_addresses)
        segments.fingerprint[is_hot] = compute_fingerprints(
            segments.data, segments.start[is_hot], self.length
        )
        segments.lead[is_hot] = 0
        segments = replace(segments, fingerprint=self._address(segments.fingerprint))
        segments = segments[np.argsort(segments.fingerprint >> 32, kind="stable")]
        messages = _build_messages(
            "bucket",
            segments.fingerprint >> 32,
            fingerprint=segments.fingerprint.astype(np.int32),
            start=segments.start.astype(np.int32),
            size=segments.size,
            lead=segments.lead,
            rank=segments.rank,
        )
        content, offsets = to_byte_buffer(segments.contents())
        bounds = offsets[lengths_to_offsets(pc.list_value_length(messages["size"]))]
        compress = zstandard.ZstdCompressor(level=1).compress
        compressed = [compress(content[start:end]) for start, end in pairwise(bounds)]
        return _with_source_shard(
            messages.append_column("content", pa.array(compressed, pa.binary())), shard
        )

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        decompress = zstandard.ZstdDecompressor().decompress
        data = np.frombuffer(
            b"".join(map(decompress, messages["content"].to_pylist())), np.uint8
        )
        size, *columns = (
            flatten_lists(messages[name])
            for name in ("size", "lead", "fingerprint", "rank")
        )
        offsets = lengths_to_offsets(size + self.length - 1)
        segments = Segments(data, self.length, offsets[:-1], size, *columns)
        starts, ends = find_true_runs(segments.repeated_windows(), offsets)
        segment_idx = np.searchsorted(offsets, starts, side="right") - 1
        shard_offsets = (
            flatten_lists(messages["start"])[segment_idx]
            + starts
            - offsets[segment_idx]
        )
        runs = {
            "start": shard_offsets.astype(np.int32),
            "size": (ends - starts).astype(np.int16),
        }
        return _build_messages("shard", _source_shards(messages)[segment_idx], **runs)

    def remove_repeats(self, shard: pa.Table, replies: pa.Table) -> pa.Table:
        shard, offsets, segments = self._cut(shard)
        data = segments.data
        run_starts = flatten_lists(replies["start"])
        is_duplicate = _coverage_mask(
            len(data), run_starts, run_starts + flatten_lists(replies["size"])
        )
        segments.pass_on(is_duplicate, segments.originals())
        starts, ends = find_true_runs(is_duplicate, offsets)
        is_removed = _coverage_mask(len(data), starts, ends + self.length - 1)
        starts, ends = find_true_runs(is_removed, offsets)
        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        kept_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
        kept_bytes = from_bytes(data[~is_removed], kept_offsets, pa.large_binary())
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed_spans": to_list_array(span_offsets, spans),
                "kept_bytes": kept_bytes.cast(pa.binary()),
            }
        )


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 50,
    shard_bytes: int = BLOCK_BYTES,
    hot_segments: int = 2_000,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed_spans`` as
    end-exclusive byte offsets, and ``kept_bytes``, which may be cut inside a multi-byte character.
    Matches are found against the original input, so the result does not depend on removal order.

    Null text is treated as empty, and null ids sort last. Duplicates within a document, or between
    rows with the same id, are kept. A task needs memory for about ``shard_bytes`` of text plus the
    longest document, regardless of duplicate rows. An anchor with more than ``hot_segments``
    segments is spread across all buckets to avoid skew. Neither setting affects the result.

    Texts are never truncated, extra columns are ignored, and empty input produces empty output.
    """
    if not SHALLOW_DEPTH < length <= MAX_WINDOW_LENGTH:
        raise ValueError(
            f"length must be above {SHALLOW_DEPTH} and at most {MAX_WINDOW_LENGTH}."
        )
    texts = docs.select(
        doc_id(), coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    )
    row_size = F.length("text") + length
    sizes_by_id = texts.groupBy("doc_id").agg(
        F.sum(row_size).alias("total"), F.max(row_size).alias("longest")
    )
    size_stats = sizes_by_id.selectExpr("sum(total)", "max(total - longest)").head()
    total_bytes, max_duplicate_bytes = (value or 0 for value in size_stats)
    if max_duplicate_bytes > shard_bytes:
        # Duplicate rows hash to one shard and could overflow it, so salt with a materialized id.
        texts = materialize(texts.withColumn("number", monotonically_increasing_id()))
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(total_bytes / shard_bytes), min(shuffle_partitions, parallelism)
    )
    deduplicator = _ShardedDeduplicator(length, num_shards, hot_segments)

    def partition_and_group(id_column: str, df: DataFrame) -> GroupedData:
        """Group by shard or bucket id, assigning the ids to partitions round-robin.

        Hash partitioning would give some tasks twice as many groups.
        """
        keyed_df = df.withColumn("turn", col(id_column).cast("int"))
        return keyed_df.repartitionById(
            min(shuffle_partitions, num_shards), "turn"
        ).groupBy("turn")

    # All three shard-side steps reuse this shuffle.
    shards = partition_and_group(
        "shard", texts.withColumn("shard", pmod(xxhash64("*"), num_shards))
    )

    register_pickle_by_value()
    anchors = shards.applyInArrow(
        lambda shard: deduplicator.list_anchors(shard),
        "bucket long, fingerprint array<int>, count array<short>, shard long",
    )
    shared_anchors = partition_and_group("bucket", anchors).applyInArrow(
        lambda messages: deduplicator.find_shared_anchors(messages),
        "shard long, address array<long>, hot array<boolean>",
    )
    segments = shards.cogroup(
        partition_and_group("shard", shared_anchors)
    ).applyInArrow(
        lambda shard, replies: deduplicator.send_segments(shard, replies),
        "bucket long, fingerprint array<int>, start array<int>, size array<short>, "
        "lead array<short>, rank array<long>, content binary, shard long",
    )
    duplicate_runs = partition_and_group("bucket", segments).applyInArrow(
        lambda messages: deduplicator.find_repeats(messages),
        "shard long, start array<int>, size array<short>",
    )
    return shards.cogroup(partition_and_group("shard", duplicate_runs)).applyInArrow(
        lambda shard, replies: deduplicator.remove_repeats(shard, replies),
        "doc_id long, n_bytes long, removed_spans array<struct<start: long, end: long>>, "
        "kept_bytes binary",
    )
