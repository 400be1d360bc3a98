"""Helpers for unioning DataFrames and reshaping them from wide to long format."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    dfs_by_label: Mapping[object, DataFrame], label_col: str
) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that identifies each row's source."""
    return union_all(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    variable_col: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into ``id_cols``, ``variable_col`` and a non-null double ``value``."""
    numeric_df = df.selectExpr(
        *id_cols, *(f"cast(`{name}` as double) as `{name}`" for name in columns)
    )
    return numeric_df.unpivot(
        list(id_cols), list(columns), variable_col, "value"
    ).filter("value is not null")
