"""Exact DBSCAN on a grid, without listing the pairs of neighbours (after Gan and Tao, 2015).

The cells are so small that any two points of one are within ``eps``. A cell with ``min_samples``
points is therefore wholly core and acts as one node, whether it holds fifty points or a third of
the table. Most other questions are settled from the cells' counts, bounding boxes and one
witness point each. Single points are compared only where those leave a doubt, on the thin
fringes of the data, and then against blocks of bounded size.

The grid suits few dimensions. With more than four the result is still exact, but slower.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, when

from buyerscope.functions.constants import array_literal
from buyerscope.functions.geometry import greatest_squared_distance, squared_distance
from buyerscope.operators.components import connected_components, relabel
from buyerscope.operators.grid import Grid, other, within_eps
from buyerscope.operators.joins import (
    join_lookup,
    materialize_for_stats,
    repartition_if_small,
)
from buyerscope.operators.ordering import add_row_numbers
from buyerscope.operators.points import CLUSTER, NOISE
from buyerscope.operators.reshape import union_all
from buyerscope.sources.literals import create_local_df
from buyerscope.sources.storage import materialize

SETTING_COL = "setting"
# Two cells are compared point by point only if one has at most this many; else both are split.
LIGHT_CELL = 500

_SCOPE_PARAMS_TYPE = "struct<scope: long, min_samples: int>"
_POINT_KEYS = ["scope", "key"]
_EDGE_COLUMNS = ["component", "other_component"]


class DbscanParams(NamedTuple):
    """A point is core if ``min_samples`` points, itself included, lie within ``eps`` of it."""

    eps: float
    min_samples: int


def _orient_cell_pairs(pairs: DataFrame, grid: Grid) -> DataFrame:
    """Each pair once, the lighter cell first, with whether their witnesses already link them."""
    once = pairs.filter(
        "if(weight = other_weight, cell < other_cell, weight < other_weight)"
    )
    return once.withColumn(
        "witnessed", within_eps(squared_distance(grid.x, other(grid.x)))
    )


def _find_component_edges(
    grid: Grid, pairs: DataFrame, members: DataFrame
) -> DataFrame:
    """The pairs of components that some two core points join.

    ``pairs`` are the cells that may do so and ``members`` their core points. Heavy pairs are
    split into finer cells until boxes rule them out, witnesses join them or one side is light.
    """
    found = []
    while True:
        light = pairs.filter(f"weight <= {LIGHT_CELL} and not witnessed")
        probes = light.select("cell", *_EDGE_COLUMNS, *other(grid.outline)).join(
            members.filter(f"weight <= {LIGHT_CELL}"), "cell"
        )
        touching = grid.neighbours(
            probes.filter(grid.may_touch(grid.x, grid.x)), members
        )
        links = touching.select(*_EDGE_COLUMNS).union(
            pairs.filter("witnessed").select(*_EDGE_COLUMNS)
        )
        found.append(materialize(links.distinct()))
        heavy = pairs.filter(f"weight > {LIGHT_CELL}").join(
            found[-1], _EDGE_COLUMNS, "left_anti"
        )
        if heavy.isEmpty():
            return union_all(found)
        sides = heavy.selectExpr(
            *_EDGE_COLUMNS,
            "stack(2, cell, other_cell, other_cell, cell) as (scope, other_scope)",
        )
        inner = members.selectExpr(
            "cell as layer", "key", "eps", "side / 2 as side", *grid.x
        )
        split = materialize_for_stats(sides.selectExpr("scope as layer").distinct())
        inner = materialize(join_lookup(inner, split, ["layer"], ["key"], "inner"))
        grid = Grid(
            inner, grid.width, expr("array(struct(layer as scope, 1 as min_samples))")
        )
        finer = sides.join(grid.cells, "scope").join(
            grid.as_other(grid.cells, "scope as other_scope"), "other_scope"
        )
        pairs = materialize(
            _orient_cell_pairs(finer.filter(grid.may_touch(grid.low, grid.high)), grid)
        )
        members = grid.members(grid.cells, "cell", "weight")


class Dbscan:
    """The density clusters of a stored table under several settings, which share all jobs."""

    def __init__(
        self,
        df: DataFrame,
        key: str,
        coordinates: Sequence[str],
        settings: Sequence[DbscanParams],
    ):
        if not settings or any(
            eps <= 0 or min_samples < 1 for eps, min_samples in settings
        ):
            raise ValueError(
                "Give at least one setting, each with eps > 0 and min_samples >= 1."
            )
        self.settings = settings
        uses: dict[float, list[dict]] = {}
        for scope, (eps, min_samples) in enumerate(settings):
            uses.setdefault(float(eps), []).append(
                {"scope": scope, "min_samples": min_samples}
            )
        # A hair under eps / √d, so that rounding cannot stretch a cell's diagonal past eps.
        layers = ", ".join(
            f"struct({layer} as layer, {eps!r}D as eps,"
            f" {eps / math.sqrt(len(coordinates)) * (1 - 1e-6)!r}D as side)"
            for layer, eps in enumerate(uses)
        )
        points = df.selectExpr(
            "struct(*) as row",
            f"`{key}` as key",
            *(f"double(`{name}`) as x{i}" for i, name in enumerate(coordinates)),
            f"inline(array({layers}))",
        )
        by_layer = array_literal(
            list(uses.values()), f"array<array<{_SCOPE_PARAMS_TYPE}>>"
        )
        self._grid = grid = Grid(points, len(coordinates), get(by_layer, "layer"))
        loose = self._loose_points()
        self._contacts = self._fringe_contacts(loose.filter("at_least < min_samples"))
        self._fringe = self._contacts.filter("cell = other_cell").select(*_POINT_KEYS)
        self._loose_cores = loose.join(self._fringe, _POINT_KEYS, "left_anti")
        dense = grid.cells.filter("weight >= min_samples")
        light = grid.summarise(self._loose_cores, "scope", "min_samples", "cell")
        self._cores = self._connect(materialize(dense.unionByName(light)))

    def labels(self) -> DataFrame:
        """The table's rows once per ``setting``, with ``cluster`` and ``is_core``.

        Clusters are numbered from 0 in order of their smallest core key, and noise is -1. A
        border point takes the lowest cluster in reach, so row order changes nothing.
        """
        founders = (
            self._core_members(self._cores, "component")
            .groupBy("component")
            .agg(expr("min(scope) as scope"), expr("min(key) as founder"))
        )
        numbers = add_row_numbers(founders, ["founder"], ["scope"])
        numbers = numbers.selectExpr("component", f"int(row_rank - 1) as {CLUSTER}")
        cells = join_lookup(self._cores, numbers, ["component"], ["cell"], "inner")
        cells = materialize(
            self._grid.cells.join(cells.select("cell", CLUSTER), "cell", "left")
        )
        fringe = materialize_for_stats(self._label_fringe(cells))
        members = self._grid.members(cells, CLUSTER)
        return join_lookup(members, fringe, _POINT_KEYS, ["key"]).selectExpr(
            f"int(scope) as {SETTING_COL}",
            "row.*",
            f"coalesce(fringe_label, {CLUSTER}) as {CLUSTER}",
            "fringe_label is null as is_core",
        )

    def counts(self) -> DataFrame:
        """Each setting's clusters, core points and noise points, without labelling any row."""
        cores = self._cores.groupBy("scope").agg(
            expr("int(count_if(cell = component)) as nb_clusters"),
            expr("sum(weight) nb_core"),
        )
        noise = (
            self._label_fringe(self._cores.withColumn(CLUSTER, lit(0)))
            .groupBy("scope")
            .agg(expr(f"count_if(fringe_label = {NOISE}) as nb_noise"))
        )
        settings = create_local_df(
            self._cores.sparkSession,
            [(scope, *setting) for scope, setting in enumerate(self.settings)],
            "scope long, eps double, min_samples int",
        )
        counted = settings.join(cores, "scope", "left").join(noise, "scope", "left")
        return counted.fillna(0).drop("scope")

    def _loose_points(self) -> DataFrame:
        """The points of cells too light to be core as a whole, with ``at_least`` neighbours."""
        grid = self._grid
        loose = repartition_if_small(
            grid.members(grid.cells.filter("weight < min_samples"), "cell")
        )
        reach = greatest_squared_distance(
            grid.x, grid.x, other(grid.low), other(grid.high)
        )
        return materialize(
            grid.nearby(loose, grid.x, grid.x, grid.cells)
            .filter(within_eps(reach))
            .groupBy(*loose.drop("row").columns)
            .agg(F.sum("other_weight").alias("at_least"))
        )

    def _fringe_contacts(self, doubtful: DataFrame) -> DataFrame:
        """Each point that proves not to be core, once for every cell that holds a neighbour."""
        grid = self._grid
        probes = grid.nearby(repartition_if_small(doubtful), grid.x, grid.x, grid.cells)
        members = grid.members(
            grid.cells_in(probes, grid.cells, "other_cell"), "cell", "weight"
        )
        return materialize(
            grid.neighbours(probes, members)
            .groupBy(
                *_POINT_KEYS,
                *grid.x,
                "eps",
                "min_samples",
                "cell",
                "other_cell",
                "other_weight",
            )
            .count()
            .withColumn(
                "count", F.sum("count").over(Window.partitionBy("key", "scope"))
            )
            .filter("count < min_samples")
        )

    def _core_members(self, cells: DataFrame, *columns: str) -> DataFrame:
        return self._grid.members(cells, *columns).join(
            self._fringe, _POINT_KEYS, "left_anti"
        )

    def _connect(self, cores: DataFrame) -> DataFrame:
        """The core cells with their ``component``: first by witnesses, then by a closer look."""
        grid = self._grid
        adjacent = _orient_cell_pairs(
            grid.nearby(repartition_if_small(cores), grid.low, grid.high, cores), grid
        )
        adjacent = materialize(adjacent.select("cell", "other_cell", "witnessed"))
        islands = connected_components(adjacent.filter("witnessed").drop("witnessed"))
        cells = relabel(
            cores.withColumn("component", col("cell")), "component", islands
        )
        pairs = adjacent.selectExpr("*", "cell as a", "other_cell as b").filter(
            "not witnessed"
        )
        pairs = relabel(relabel(pairs, "a", islands), "b", islands).filter("a != b")
        if pairs.isEmpty():
            return cells
        pairs = materialize(
            pairs.selectExpr(
                "*", "least(a, b) as component", "greatest(a, b) as other_component"
            )
            .join(cores, "cell")
            .join(grid.as_other(cores), "other_cell")
        )
        undecided = grid.cells_in(pairs, cores, "cell", "other_cell")
        bridges = _find_component_edges(
            grid, pairs, self._core_members(undecided, "cell", "weight")
        )
        return relabel(cells, "component", connected_components(bridges))

    def _label_fringe(self, cells: DataFrame) -> DataFrame:
        """Each point that is not core with the lowest cluster within eps of it, or as noise."""
        x = self._grid.x
        loose_cores = self._loose_cores.select("cell", *x).toDF(*other(["cell", *x]))
        # In a dense cell every neighbour is core; in a light one it takes a second look.
        is_dense = expr("other_weight >= min_samples")
        lowest = F.min(
            when(is_dense | within_eps(squared_distance(x, other(x))), col(CLUSTER))
        )
        return (
            self._contacts.join(loose_cores, "other_cell", "left")
            .join(cells.selectExpr("cell as other_cell", CLUSTER), "other_cell", "left")
            .groupBy(*_POINT_KEYS)
            .agg(coalesce(lowest, lit(NOISE)).alias("fringe_label"))
        )
