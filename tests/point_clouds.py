"""Builders for the small point datasets used in the clustering tests."""

import numpy as np

from buyerscope.operators.points import Points
from buyerscope.sources.literals import create_local_df
from buyerscope.sources.storage import materialize


def names(values):
    return [f"x{i}" for i in range(values.shape[1])]


def make_points_df(spark, values, labels=None, groups=None):
    zeros = [0] * len(values)
    columns = [
        range(len(values)),
        *(zeros if c is None else c for c in (labels, groups)),
    ]
    schema = "id long, cluster int, part int, " + ", ".join(
        f"{name} double" for name in names(values)
    )
    return materialize(create_local_df(spark, zip(*columns, *values.T), schema))


def make_points(spark, values, labels=None, groups=None):
    return Points.of(
        make_points_df(spark, values, labels, groups), "id", names(values), "part"
    )


def make_skewed_cloud(size, seed=0):
    """Generate heavy-tailed points with a discrete coordinate; a third of them are identical."""
    rng = np.random.default_rng(seed)
    values = np.column_stack(
        [
            rng.lognormal(0, 1, size),
            rng.normal(size=size),
            rng.integers(0, 3, size) * 0.8,
        ]
    )
    values[::3] = values[0]
    return values
