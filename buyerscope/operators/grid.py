"""Spatial grid index for distance-based neighbour search using only equi-joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    inline,
    monotonically_increasing_id,
)

from buyerscope.functions.geometry import least_squared_distance, squared_distance
from buyerscope.operators.joins import join_lookup, materialize_for_stats
from buyerscope.sources.storage import materialize

# Approximate number of cell members per block when joining them to points outside the cell.
BLOCK_SIZE = 5_000
# Nearby cells are joined on regions this many eps wide, using only the first few dimensions.
REGION_WIDTH = 2.0
INDEXED_DIMENSIONS = 4


def other(names: Sequence[str]) -> list[str]:
    """Prefix column names with ``other_`` for the right side of a pair."""
    return [f"other_{name}" for name in names]


def within_eps(squared_dist: Column) -> Column:
    """Check whether a squared distance is at most the square of the row's ``eps``."""
    return squared_dist <= expr("eps * eps")


class Grid:
    """Points bucketed into cubic cells, with a materialized summary of each non-empty cell.

    The points have a ``key``, coordinates ``x0...``, ``eps``, the cell ``side`` length and a
    ``layer`` identifying their grid: the radius, or the coarser cell being split.
    ``layer_configs`` is an array of ``scope`` and ``min_samples`` structs. Only the cell summaries
    are replicated for each config, not the points.
    """

    def __init__(self, points: DataFrame, width: int, layer_configs: Column):
        self.width = width
        self.x, self.index, self.low, self.high = (
            [f"{prefix}{i}" for i in range(width)]
            for prefix in ("x", "index", "low", "high")
        )
        self.address = ["layer", *self.index]
        self.outline = ["cell", "weight", *self.x, *self.low, *self.high]
        index_exprs = (
            f"floor({x} / side) as {index}" for x, index in zip(self.x, self.index)
        )
        self.points = points.selectExpr("*", *index_exprs)
        cells = self.summarise(self.points).select("*", inline(layer_configs))
        self.cells = materialize(
            cells.withColumn("cell", monotonically_increasing_id())
        )

    def summarise(self, points: DataFrame, *extra_keys: str) -> DataFrame:
        """Compute each cell's point count, bounding box and most central member (as ``x``)."""
        offset_expr = " + ".join(
            f"abs({x} / side - {i} - 0.5D)" for x, i in zip(self.x, self.index)
        )
        aggs = ["count(*) as weight"]
        for x, low, high in zip(self.x, self.low, self.high):
            aggs += [
                f"min({x}) as {low}",
                f"max({x}) as {high}",
                f"min_by({x}, offset) as {x}",
            ]
        return (
            points.selectExpr("*", f"{offset_expr} as offset")
            .groupBy(*self.address, "eps", *extra_keys)
            .agg(*map(expr, aggs))
        )

    def members(self, cells: DataFrame, *columns: str) -> DataFrame:
        """Return the points in ``cells``, joined with their cell's config and ``columns``."""
        lookup = materialize_for_stats(
            cells.select(*self.address, "scope", "min_samples", *columns)
        )
        return join_lookup(self.points, lookup, self.address, ["key"], "inner")

    def as_other(self, cells: DataFrame, *extra_cols: str) -> DataFrame:
        """Select ``extra_cols`` and the cell summary columns, prefixing the latter with ``other_``."""
        return cells.selectExpr(
            *extra_cols, *(f"{name} as other_{name}" for name in self.outline)
        )

    def may_touch(self, low: Sequence[str], high: Sequence[str]) -> Column:
        """Check whether a bounding box is within eps of the other cell's bounding box."""
        return within_eps(
            least_squared_distance(low, high, other(self.low), other(self.high))
        )

    def nearby(
        self,
        boxes: DataFrame,
        low: Sequence[str],
        high: Sequence[str],
        cells: DataFrame,
    ) -> DataFrame:
        """Pair each bounding box with the cells within eps, using an equi-join on small regions."""
        region_cols = [f"region{i}" for i in range(min(self.width, INDEXED_DIMENSIONS))]
        # Cells are indexed by their low corner, which may be one side length beyond their points.
        low_margin = 1.001 + 1 / math.sqrt(self.width)
        high_margin = 1.001

        def region_expr(corner: str, shift: float = 0.0) -> str:
            return f"floor(({corner} / eps + {shift}D) / {REGION_WIDTH}D)"

        for name, start, end in zip(region_cols, low, high):
            region_range = f"sequence({region_expr(start, -low_margin)}, {region_expr(end, high_margin)})"
            boxes = boxes.selectExpr("*", f"explode({region_range}) as {name}")
        cell_regions = (
            f"{region_expr(corner)} as {name}"
            for name, corner in zip(region_cols, self.low)
        )
        pairs = boxes.join(
            self.as_other(cells, "scope", *cell_regions), ["scope", *region_cols]
        )
        return pairs.filter(self.may_touch(low, high)).drop(*region_cols)

    def cells_in(self, pairs: DataFrame, cells: DataFrame, *columns: str) -> DataFrame:
        """Filter ``cells`` to those referenced by the given ``columns`` of ``pairs``."""
        cell_ids = pairs.select(explode(array(*columns)).alias("cell")).distinct()
        return cells.join(cell_ids, "cell", "left_semi")

    def neighbours(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        """Join each probe point to the members of its ``other_cell`` that are within eps."""
        num_blocks = f"ceil(other_weight / {BLOCK_SIZE})"
        probes = probes.selectExpr(
            "*", f"explode(sequence(0, {num_blocks} - 1)) as block"
        )
        members = members.selectExpr(
            "cell as other_cell",
            f"pmod(xxhash64(key), ceil(weight / {BLOCK_SIZE})) as block",
            *(f"{x} as member_{x}" for x in self.x),
        )
        squared_dist = squared_distance(self.x, [f"member_{x}" for x in self.x])
        return probes.join(members, ["other_cell", "block"]).filter(
            within_eps(squared_dist)
        )
