"""Detect benchmark contamination in documents, even when passages are reordered or edited."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from buyerscope.llm.arrays import (
    owners,
    concat_ranges,
    run_start_mask,
    mix64,
    rolling_hashes,
)
from buyerscope.llm.documents import (
    ROW_KEY_TYPE,
    filter_by_keys,
    row_key,
    materialize_compacted,
    sanitized_text,
)
from buyerscope.llm.string_tiling import Tile, greedy_string_tiling
from buyerscope.llm.text_batches import split_text_batches
from buyerscope.llm.words import tokenize_unicode
from buyerscope.operators.batches import Batches, map_batches, group_indices_by_value
from buyerscope.operators.joins import join_lookup

# Bytes of benchmark text to broadcast at a time. Each benchmark partition costs one corpus scan.
MAX_BENCHMARK_BYTES = 16 * 2**20
_TILES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in Tile._fields]))
_FILTER_BITS = 24
_UNKNOWN_WORD_CODE = 0


def _encode_word_ids(ids: np.ndarray) -> np.ndarray:
    """Map word ids to unique, well-distributed codes that never equal ``_UNKNOWN_WORD_CODE``."""
    return mix64(ids.astype(np.uint64) + np.uint64(1))


class _SeedIndex:
    """Inverted index from seeds (hashed ``width``-grams) to positions in a benchmark partition."""

    def __init__(self, texts: pa.Array, width: int, min_coverage: float):
        self.words = tokenize_unicode(texts)
        self.width = width
        self.min_coverage = min_coverage
        self.codes, self.lengths = (
            _encode_word_ids(self.words.ids),
            self.words.lengths(),
        )
        seed_counts = np.maximum(self.lengths - width + 1, 0)
        positions = concat_ranges(self.words.bounds[:-1], seed_counts)
        seeds = rolling_hashes(self.codes, width)[positions]
        order = np.argsort(seeds)
        self.seeds, self.places, self.item_at = (
            seeds[order],
            positions[order],
            owners(self.lengths),
        )
        self.sieve = np.zeros(2**_FILTER_BITS, bool)
        self.sieve[seeds >> 64 - _FILTER_BITS] = True

    def _postings(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each seed's posting list."""
        starts = self.seeds.searchsorted(seeds)
        return starts, self.seeds.searchsorted(seeds, "right") - starts

    def _promising(self, seeds: np.ndarray) -> np.ndarray:
        """Return candidate items for which a document's seeds reach ``min_coverage``.

        Seed coverage is an upper bound on tile coverage, so no match is missed.
        """
        positions = np.sort(
            self.places[concat_ranges(*self._postings(np.unique(seeds)))]
        )
        newly_covered = np.minimum(np.diff(positions, prepend=-self.width), self.width)
        item_starts = np.flatnonzero(run_start_mask(self.item_at[positions]))
        items = self.item_at[positions[item_starts]]
        covered = np.add.reduceat(newly_covered, item_starts)
        return items[covered / self.lengths[items] >= self.min_coverage]

    def _tile(
        self, item: int, doc_codes: np.ndarray, starts: np.ndarray, seeds: np.ndarray
    ) -> list[Tile]:
        """Tile an item using only the document passages that contain one of its seeds."""
        item_codes = self.codes[self.words.bounds[item] : self.words.bounds[item + 1]]
        item_seeds = np.unique(rolling_hashes(item_codes, self.width))
        left = seeds.searchsorted(item_seeds)
        starts = starts[
            concat_ranges(left, seeds.searchsorted(item_seeds, "right") - left)
        ]
        positions = np.unique(starts[:, None] + np.arange(self.width))
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        passages, positions = np.insert(
            doc_codes[positions], gaps, _UNKNOWN_WORD_CODE
        ), np.insert(positions, gaps, -1)
        tiles = greedy_string_tiling(passages, item_codes, self.width)
        return [
            tile._replace(doc_start=int(positions[tile.doc_start])) for tile in tiles
        ]

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, float, list[Tile]]]:
        """Yield ``(row, item, coverage, tiles)`` for each pair that reaches ``min_coverage``."""
        words = tokenize_unicode(texts)
        vocab_ids = pc.index_in(words.vocabulary, self.words.vocabulary)
        codes = _encode_word_ids(
            np.asarray(vocab_ids.fill_null(len(self.words.vocabulary)))
        )[words.ids]
        seeds = rolling_hashes(codes, self.width)
        hits = np.flatnonzero(self.sieve[seeds >> 64 - _FILTER_BITS])
        hits = hits[np.argsort(seeds[hits])]
        hit_rows = words.bounds.searchsorted(hits, "right") - 1
        _, posting_counts = self._postings(seeds[hits])
        is_match = (posting_counts > 0) & (
            hits + self.width <= words.bounds[hit_rows + 1]
        )
        hits = hits[is_match]
        for row, hit_indices in group_indices_by_value(hit_rows[is_match]):
            start, end = words.bounds[row : row + 2]
            starts = hits[hit_indices] - start
            shared_seeds = seeds[hits[hit_indices]]
            for item in self._promising(shared_seeds).tolist():
                tiles = self._tile(item, codes[start:end], starts, shared_seeds)
                coverage = sum(tile.length for tile in tiles) / int(self.lengths[item])
                if coverage >= self.min_coverage:
                    yield row, item, coverage, tiles


def _find_benchmark_matches(
    docs: DataFrame, items: DataFrame, min_tile_length: int, min_coverage: float
) -> DataFrame:
    broadcast_items = docs.sparkSession.sparkContext.broadcast(items.toArrow())

    def search_partition(batches: Batches) -> Batches:
        item_ids, texts = (
            column.combine_chunks() for column in broadcast_items.value.columns
        )
        index = _SeedIndex(texts, min_tile_length, min_coverage)
        for block in split_text_batches(batches):
            if matches := list(index.leaks(block["text"])):
                rows, item_indices, coverages, tiles = map(list, zip(*matches))
                columns = [
                    block["key"].take(rows),
                    item_ids.take(item_indices),
                    coverages,
                ]
                yield pa.record_batch(
                    [*columns, pa.array(tiles, _TILES_TYPE)],
                    ["key", "item_id", "coverage", "tiles"],
                )

    return map_batches(
        docs.select(row_key(), sanitized_text()),
        search_partition,
        f"key {ROW_KEY_TYPE}, item_id {items.dtypes[0][1]}, coverage double, "
        "tiles array<struct<doc_start: long, item_start: long, length: long>>",
    )


def partition_benchmark(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split items into partitions measuring at most ``max_bytes``, excluding their longest item.

    Items are assigned by row rather than by content, so duplicates do not skew one partition.
    """
    item_bytes = octet_length("text") + 8
    total_bytes = items.agg(F.sum(item_bytes)).head()[0] or 0
    if total_bytes <= max_bytes:
        return [items]
    salted = materialize_compacted(
        items.withColumn("draw", xxhash64(monotonically_increasing_id()))
    )
    num_partitions = total_bytes // max_bytes + 1
    while True:
        partition_id = pmod("draw", num_partitions)
        sizes = dict(
            salted.groupBy(partition_id)
            .agg(F.sum(item_bytes) - F.max(item_bytes))
            .collect()
        )
        if max(sizes.values()) <= max_bytes:
            return [
                salted.filter(partition_id == index).drop("draw")
                for index in sorted(sizes)
            ]
        num_partitions = num_partitions * max(sizes.values()) // max_bytes + 1


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_length: int = 4,
    min_coverage: float = 0.5,
    benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) leaked by each document.

    Both sides are tokenised into lowercase runs of letters and digits and joined on seeds, which
    are n-grams of ``min_tile_length`` words. Candidate pairs are verified by greedy string tiling.
    A pair is a leak if its tiles cover at least ``min_coverage`` of the item's words, in any order.
    Returns the document's ``key`` (a struct containing its ``doc_id``), ``item_id``, ``coverage``
    and ``tiles``.

    The benchmark is broadcast in partitions sized by ``benchmark_bytes``; documents are never
    shuffled. Null texts and items shorter than a tile never match. Null ids are preserved, and
    duplicate rows on either side produce duplicate pairs.

    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    partitions = partition_benchmark(
        benchmark.select("item_id", sanitized_text()), benchmark_bytes
    )
    matches = [
        _find_benchmark_matches(docs, items, min_tile_length, min_coverage)
        for items in partitions
    ]
    return reduce(DataFrame.union, matches)


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and a summary of its leaks.

    ``n_items`` counts distinct leaked items. ``item_id``, ``coverage`` and ``n_tiles`` describe the
    item with the highest coverage, with ties broken by smallest id. Clean rows get null, 0 and 0.
    """
    ranked_leak = struct(
        -col("coverage"), "item_id", "coverage", size("tiles").alias("n_tiles")
    )
    summary = leaks.groupBy("key").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.min(ranked_leak).alias("worst"),
    )
    return join_lookup(
        docs.select(row_key()), materialize_compacted(summary), ["key"], ["key"]
    ).selectExpr(
        "key.doc_id",
        "n_items is not null as contaminated",
        "coalesce(n_items, 0) as n_items",
        "worst.item_id",
        "coalesce(worst.coverage, 0) as coverage",
        "coalesce(worst.n_tiles, 0) as n_tiles",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows that have no leaks, with all their columns."""
    return filter_by_keys(
        docs, materialize_compacted(leaks.select("key").distinct()), "anti"
    )
