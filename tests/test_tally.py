"""Tests that cluster statistics are partial aggregates whose count does not grow with the input."""

import numpy as np
import pytest

from buyerscope.operators.points import Points, compute_cluster_stats
from tests import brute_force
from tests.executed_plans import sum_plan_metric, spy_on_action
from tests.point_clouds import make_points_df, names


def test_cluster_stats_return_aggregates_instead_of_points(spark, monkeypatch):
    values = np.random.default_rng(0).normal(size=(3_000, 2))
    centres = np.array([[-1.0, 0.0], [99.0, 99.0], [1.0, 0.5]])
    points = Points.of(
        make_points_df(spark, values).repartition(2), "id", names(values)
    )
    collected_dfs = spy_on_action(monkeypatch, spark, "toArrow")
    [stats] = compute_cluster_stats(points, [(0, centres)])
    labels = brute_force.find_nearest_centres(values, centres)
    assert stats.weights.tolist() == np.bincount(labels).tolist()
    for cluster in 0, 2:
        members = values[labels == cluster]
        costs = ((members - centres[cluster]) ** 2).sum(axis=1)
        assert stats.centres[cluster] == pytest.approx(members.mean(axis=0))
        assert (stats.costs[cluster], stats.reach[cluster]) == pytest.approx(
            (costs.sum(), costs.max())
        )
        assert stats.farthest[cluster].tolist() == members[costs.argmax()].tolist()
    assert [sum_plan_metric(df, "pythonNumRowsReceived") for df in collected_dfs] == [4]
