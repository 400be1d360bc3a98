"""Connected components of similar group members, at any group size and without listing all pairs.

Each task compares the members of one bounded-size *tile* at a time and emits a spanning forest.
A small group is a single tile. A large group is split into blocks, with its pivot replicated to
each. Members connected to the pivot are connected to each other, so a large group of duplicates
takes linear work. Only the remaining *unmatched* members are then compared against every block,
so that no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from buyerscope.llm.documents import materialize_compacted
from buyerscope.operators.batches import Batches, map_batches
from buyerscope.operators.components import connected_components
from buyerscope.operators.joins import join_lookup

# Takes a list of payloads and returns the adjacency matrix of linked pairs.
PairwiseComparator = Callable[[list[bytes]], np.ndarray]

# Approximate members per block. A large payload counts as one member per ``MEMBER_BYTES``.
MAX_BLOCK_MEMBERS = 256
MEMBER_BYTES = 8 * 2**10

_TILE_KEYS = ["group", "block", "visit"]


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest index in its component."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _build_spanning_forests(
    tiles: DataFrame, comparator: PairwiseComparator
) -> DataFrame:
    """Return the ``root`` of each ``node`` within each tile of its ``group``.

    Replicated rows (``is_resident`` is false) sort first, so they are preferred as roots.
    """

    def iter_edges(batches: Batches) -> Iterator[tuple[int, int, int]]:
        rows = (
            row
            for batch in batches
            for row in zip(*(c.to_pylist() for c in batch.columns))
        )
        for (group, *_), members in groupby(
            rows, key=lambda row: row[: len(_TILE_KEYS)]
        ):
            payloads = {node: payload for *_, node, payload in members}
            nodes = list(payloads)
            for node, root in zip(
                nodes, _component_roots(comparator(list(payloads.values())))
            ):
                yield group, node, nodes[root]

    def process_partition(batches: Batches) -> Batches:
        for rows in batched(iter_edges(batches), 10_000):
            yield pa.record_batch(
                list(map(list, zip(*rows))), ["group", "node", "root"]
            )

    # Small partitions can be CPU-heavy here, so fix their count to stop AQE coalescing them.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_tiles = tiles.repartition(num_partitions, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "is_resident", "node"
    )
    forests = map_batches(
        sorted_tiles.select(*_TILE_KEYS, "node", "payload"),
        process_partition,
        "group long, node long, root long",
    )
    return materialize_compacted(forests)


def _home_block(count_col: str) -> Column:
    return array(pmod(xxhash64("node"), coalesce(count_col, lit(1))))


def _all(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _assign_tiles(
    df: DataFrame, block_ids: Column, visit_ids: Column, is_resident: Column
) -> DataFrame:
    """Replicate each row to every combination of its ``block_ids`` and ``visit_ids``."""
    df = df.withColumn("block", explode(block_ids)).withColumn(
        "visit", explode(visit_ids)
    )
    return df.select(*_TILE_KEYS, is_resident.alias("is_resident"), "node", "payload")


def find_group_components(
    members: DataFrame,
    comparator: PairwiseComparator,
    block_size: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Return the ``component`` of each ``node`` that ``comparator`` links within any of its groups.

    ``members`` must have bigint ``group`` and ``node`` columns and the node's binary ``payload``.
    """
    members = materialize_compacted(members.select("group", "node", "payload"))
    weight = greatest(length("payload") / MEMBER_BYTES, lit(1))
    num_blocks = ceil(F.sum(weight) / block_size)
    # A pivot sampled by hash most likely belongs to the largest component of its group.
    pivot = min_by("node", xxhash64("group", "node")).alias("pivot")
    groups = members.groupBy("group").agg(num_blocks.alias("blocks"), pivot)
    large_groups = materialize_compacted(groups.filter("blocks > 1"))
    sized_members = join_lookup(members, large_groups, ["group"], ["node"])
    is_pivot = col("node").eqNullSafe(col("pivot"))
    block_ids = when(is_pivot, _all("blocks")).otherwise(_home_block("blocks"))
    forests = _build_spanning_forests(
        _assign_tiles(sized_members, block_ids, lit([0]), ~is_pivot), comparator
    )
    unmatched = join_lookup(forests, large_groups, ["group"], ["node"], "inner").filter(
        "root != pivot"
    )
    if not unmatched.isEmpty():
        unmatched = materialize_compacted(unmatched.join(members, ["group", "node"]))
        unmatched_block_counts = materialize_compacted(
            unmatched.groupBy("group").agg(num_blocks.alias("visits"))
        )
        build_side, probe_side = (
            join_lookup(side, unmatched_block_counts, ["group"], ["node"], "inner")
            for side in (sized_members, unmatched)
        )
        cross_tiles = _assign_tiles(
            build_side, _home_block("blocks"), _all("visits"), lit(True)
        ).union(
            _assign_tiles(probe_side, _all("blocks"), _home_block("visits"), lit(False))
        )
        forests = forests.union(_build_spanning_forests(cross_tiles, comparator))
    edges = forests.filter("node != root").select("node", "root").distinct()
    return connected_components(materialize_compacted(edges))
