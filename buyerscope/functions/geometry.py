"""Euclidean geometry for points stored as one double column per coordinate.

Expressions are unrolled over the coordinates so that they benefit from code generation;
higher-order array functions would be interpreted.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _sql_double(value: float) -> str:
    return f"({float(value)!r}D)"


def _sum_of_squares(terms: Iterable[str]) -> Column:
    return expr(" + ".join(f"pow({term}, 2D)" for term in terms))


def squared_distance(left_cols: Sequence[str], right_cols: Sequence[str]) -> Column:
    """Return the squared distance between two points given by their coordinate columns."""
    return _sum_of_squares(
        f"`{a}` - `{b}`" for a, b in zip(left_cols, right_cols, strict=True)
    )


def squared_distance_to(point_cols: Sequence[str], centre: Sequence[float]) -> Column:
    """Return the squared distance from the point in ``point_cols`` to a constant ``centre``."""
    return _sum_of_squares(
        f"`{x}` - {_sql_double(c)}" for x, c in zip(point_cols, centre, strict=True)
    )


def least_squared_distance(
    low_a: Sequence[str],
    high_a: Sequence[str],
    low_b: Sequence[str],
    high_b: Sequence[str],
) -> Column:
    """Return a lower bound on the squared distance between points in two bounding boxes.

    A single point can be passed as a box with equal low and high corners.
    """
    bounds = zip(low_a, high_a, low_b, high_b, strict=True)
    return _sum_of_squares(
        f"greatest(`{la}` - `{hb}`, `{lb}` - `{ha}`, 0D)" for la, ha, lb, hb in bounds
    )


def greatest_squared_distance(
    low_a: Sequence[str],
    high_a: Sequence[str],
    low_b: Sequence[str],
    high_b: Sequence[str],
) -> Column:
    """Return an upper bound on the squared distance between points in two bounding boxes."""
    bounds = zip(low_a, high_a, low_b, high_b, strict=True)
    return _sum_of_squares(
        f"greatest(`{ha}` - `{lb}`, `{hb}` - `{la}`)" for la, ha, lb, hb in bounds
    )


def dot_product(point_cols: Sequence[str], direction: Sequence[float]) -> Column:
    """Return the dot product of the point in ``point_cols`` and a constant vector."""
    terms = (
        f"`{x}` * {_sql_double(w)}" for x, w in zip(point_cols, direction, strict=True)
    )
    return expr(" + ".join(terms))
