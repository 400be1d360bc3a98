"""Tests that DBSCAN labels exactly match a brute-force, all-pairs implementation."""

from functools import partial
from itertools import product

import numpy as np
import pytest

from buyerscope.operators import dbscan, grid
from buyerscope.operators.components import connected_components
from buyerscope.operators.dbscan import Dbscan, DbscanParams
from buyerscope.sources.literals import create_local_df
from buyerscope.sources.storage import materialize
from tests import brute_force
from tests.ahead import run_ahead
from tests.point_clouds import make_points_df, names, make_skewed_cloud


def make_diagonal_stripes():
    """Return two dense diagonal stripes 0.7071 apart, with much closer cell bounding boxes."""
    positions = np.random.default_rng(0).uniform(0, 2, (2, 400))
    points = np.concatenate(
        [np.column_stack([t + shift, -t]) for t, shift in zip(positions, (0, 1))]
    )
    return np.concatenate([points, points[[0, -1] * 100]])


LARGE_TABLE_PLAN_CASE = "skewed, with the plans of large tables"
# Maps each case name to its points and the (eps, min_samples) pairs to test.
CASES = {
    "heavy cells that almost touch": (
        make_diagonal_stripes(),
        [(0.7070, 5), (0.7072, 5)],
    ),
    LARGE_TABLE_PLAN_CASE: (
        make_skewed_cloud(1_500),
        [(0.15, 4), (0.4, 25), (0.81, 10), (9, 50)],
    ),
    # With min_samples=4, the point at 2 is a border point of two clusters and must not merge them.
    "a shared border point": (
        np.array([[4, 3.5, 3, 3.25, 2, 1, 0.5, 0, 0.75, 10, 11, 12, 30]]).T,
        [(1, 3), (1, 4), (1, 1), (1, 99)],
    ),
    "distances of exactly eps": (
        np.random.default_rng(0).integers(-4, 4, (800, 4)) * 0.5,
        list(product([0.5, 1.0], [2, 4, 20])),
    ),
    "more dimensions than indexed": (
        np.random.default_rng(0).normal(size=(300, 6)),
        [(1.3, 4)],
    ),
}


@pytest.fixture(scope="module")
def result(request, spark, large_spark):
    def run_case(case):
        points, param_grid = CASES[case]
        df = make_points_df(
            large_spark if case == LARGE_TABLE_PLAN_CASE else spark, points
        ).drop("cluster")
        model = Dbscan(
            df, "id", names(points), [DbscanParams(*params) for params in param_grid]
        )
        counts = {
            (row.eps, row.min_samples): row[2:] for row in model.counts().collect()
        }
        return model.labels().toArrow().to_pandas().sort_values("id"), counts

    # Lower the thresholds so that even small cells are partitioned into blocks and split.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(grid, "BLOCK_SIZE", 50)
        patch.setattr(dbscan, "LIGHT_CELL", 30)
        with run_ahead(request, "result", run_case) as get_result:
            yield get_result


@pytest.mark.parametrize("case", CASES)
def test_labels_and_counts_match_brute_force(case, result):
    points, param_grid = CASES[case]
    labels_pdf, counts = result(case)
    distances = brute_force.pairwise_distances(points, points)
    for index, params in enumerate(param_grid):
        labels, is_core = brute_force.dbscan(distances, *params)
        rows = labels_pdf[labels_pdf.setting == index]
        assert rows.cluster.tolist() == labels.tolist()
        assert rows.is_core.tolist() == is_core.tolist()
        assert counts[params] == (labels.max() + 1, is_core.sum(), (labels < 0).sum())


@pytest.mark.parametrize("case", ["heavy cells that almost touch"])
def test_stripes_merge_only_when_eps_exceeds_gap(case, result):
    _, counts = result(case)
    assert [counts[params][0] for params in CASES[case][1]] == [2, 1]


def test_labels_match_brute_force_with_distributed_graph_contraction(
    large_spark, monkeypatch
):
    distributed_components = partial(connected_components, small_graph=5)
    monkeypatch.setattr(dbscan, "connected_components", distributed_components)
    points = make_skewed_cloud(400)
    df = make_points_df(large_spark, points).drop("cluster")
    actual = (
        Dbscan(df, "id", names(points), [DbscanParams(0.4, 3)])
        .labels()
        .toPandas()
        .sort_values("id")
    )
    labels, _ = brute_force.dbscan(
        brute_force.pairwise_distances(points, points), 0.4, 3
    )
    assert actual.cluster.tolist() == labels.tolist()


def test_dbscan_rejects_zero_eps(spark):
    with pytest.raises(ValueError, match="eps > 0"):
        Dbscan(spark.range(1), "id", ["id"], [DbscanParams(0, 5)])


@pytest.mark.parametrize("small_graph", [60, 10_000])
def test_connected_components_of_path_star_and_pair(spark, small_graph):
    path = np.random.default_rng(0).permutation(200).tolist()
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(300, 400)),
        (900, 901),
        (900, 901),
    ]
    edges_df = materialize(create_local_df(spark, edges, "a long, b long"))
    components_df = connected_components(edges_df, small_graph)
    members = components_df.toPandas().groupby("component").node.apply(set)
    assert sorted(members, key=len) == [{900, 901}, {500, *range(300, 400)}, set(path)]
    assert all(component in nodes for component, nodes in members.items())
