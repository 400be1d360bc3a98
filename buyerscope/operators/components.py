"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from buyerscope.operators.batches import Batches, as_matrix, map_batches
from buyerscope.operators.joins import join_lookup
from buyerscope.sources.storage import IterationCheckpoint, materialize

# Once the graph has at most this many edges (32 MB), it is solved in a single task.
SMALL_GRAPH_THRESHOLD = 2_000_000


def _solve_components_locally(batches: Batches) -> Batches:
    """Find components in memory using union-find with path compression.

    Each root is attached to its lowest neighbour until no edge connects two different roots.
    """
    edge_arrays = [as_matrix(batch, ["a", "b"]) for batch in batches]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    roots = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace node IDs in ``column`` with their component IDs, leaving unmatched nodes unchanged."""
    lookup = components.toDF(column, "_component")
    joined = join_lookup(df, lookup, [column], df.columns)
    return joined.withColumn(column, coalesce("_component", column)).select(*df.columns)


def connected_components(
    edges: DataFrame, small_graph: int = SMALL_GRAPH_THRESHOLD
) -> DataFrame:
    """Return the ``component`` of each ``node`` in a materialized edge list of two bigint columns.

    A component's ID is the ID of one of its nodes. While the graph is large, each node is merged
    into its neighbour with the lowest hash. This removes a constant fraction of the nodes for any
    graph shape and needs only aggregations and lookup joins, so high-degree nodes cause no skew.
    """
    edges = edges.toDF("a", "b")
    contractions = []
    checkpoint = IterationCheckpoint()
    while edges.count() > small_graph:
        adjacency = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) as (node, neighbour)"
        )
        representative = min_by(
            "neighbour", xxhash64(lit(len(contractions)), "neighbour")
        )
        contractions.append(
            materialize(
                adjacency.groupBy("node").agg(representative.alias("component"))
            )
        )
        relabelled = relabel(
            relabel(edges, "a", contractions[-1]), "b", contractions[-1]
        )
        edges = relabelled.filter("a != b").selectExpr(
            "least(a, b) as a", "greatest(a, b) as b"
        )
        edges = checkpoint.store(edges.distinct())
    local_components = map_batches(
        edges.coalesce(1), _solve_components_locally, "node long, component long"
    )
    components = checkpoint.store(local_components)
    for contraction in reversed(contractions):
        components = checkpoint.store(relabel(contraction, "component", components))
    return components
