"""Feature imputation, scaling and encoding.

Fitting and transforming are separate steps, so the fitted parameters can be persisted and
applied to new customers later.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    expr,
    isnull,
    lit,
    raise_error,
    when,
)

from buyerscope.functions.constants import VECTOR_TYPE, array_literal, lookup_literal
from buyerscope.operators.joins import join_lookup
from buyerscope.operators.ordering import add_row_numbers
from buyerscope.operators.profiling import count_categories
from buyerscope.operators.spans import has_group_ranges, explode_group_ranges
from buyerscope.sources.literals import create_local_df


def get_scaled_names(features: Sequence[str]) -> list[str]:
    """Return the names of the standardised columns."""
    return [f"z_{name}" for name in features]


def _build_scaling_aggregates(features: Sequence[str]) -> list[Column]:
    """Build the aggregate expressions for the feature means and standard deviations.

    Imputed values equal the mean and add nothing to the sum of squares, so the standard
    deviation after imputation can be computed in the same pass. Constant features are detected
    by comparing min and max, because floating-point error can make their variance non-zero.
    """
    means, deviations = [], []
    for name in features:
        value = f"double(`{name}`)"
        has_variance = f"min({value}) < max({value})"
        stddev = f"sqrt(var_pop({value}) * count({value}) / count(*))"
        means.append(f"if({has_variance}, avg({value}), min({value}))")
        deviations.append(f"if({has_variance}, {stddev}, 1D)")
    return [
        expr(f"array({', '.join(means)}) as means"),
        expr(f"array({', '.join(deviations)}) as deviations"),
    ]


def _compute_pooled_statistics(
    df: DataFrame, features: Sequence[str], group_col: str
) -> DataFrame:
    """Compute each group's scaling statistics by pooling those of the ranges that contain it.

    The statistics are the same as in ``_build_scaling_aggregates``.
    """
    partial_aggregates = []
    pooled_means = {}
    means = []
    deviations = []
    group_window = f"over (partition by `{group_col}`)"
    for i, name in enumerate(features):
        value = f"double(`{name}`)"
        partial_col = f"_part{i}"
        mean_col = f"_centre{i}"
        partial_aggregates.append(
            f"struct(count({value}) n, sum({value}) total, var_pop({value}) variance,"
            f" min({value}) low, max({value}) high) as {partial_col}"
        )
        pooled_means[mean_col] = expr(
            f"try_divide(sum({partial_col}.total) {group_window}, sum({partial_col}.n) {group_window})"
        )
        mean_offset = f"try_divide({partial_col}.total, {partial_col}.n) - {mean_col}"
        stddev = f"sqrt(sum({partial_col}.n * ({partial_col}.variance + pow({mean_offset}, 2D))) / sum(_rows))"
        has_variance = f"min({partial_col}.low) < max({partial_col}.high)"
        means.append(f"if({has_variance}, min({mean_col}), min({partial_col}.low))")
        deviations.append(f"if({has_variance}, {stddev}, 1D)")
    range_stats = df.groupBy(group_col).agg(
        count("*").alias("_rows"), *map(expr, partial_aggregates)
    )
    return (
        explode_group_ranges(range_stats, group_col)
        .withColumns(pooled_means)
        .groupBy(group_col)
        .agg(
            expr(f"array({', '.join(means)}) as means"),
            expr(f"array({', '.join(deviations)}) as deviations"),
        )
    )


def z_score(feature: str, mean: str, deviation: str) -> str:
    """Return the SQL expression for a feature's z-score, which is 0 if value or mean is null."""
    return f"coalesce((double(`{feature}`) - {mean}) / {deviation}, 0D)"


def _standardise(
    df: DataFrame, features: Sequence[str], means: Column, deviations: Column
) -> DataFrame:
    scaled_exprs = (
        z_score(name, f"_means[{i}]", f"_deviations[{i}]") + f" as `{scaled_name}`"
        for i, (name, scaled_name) in enumerate(
            zip(features, get_scaled_names(features))
        )
    )
    statistics = {"_means": means, "_deviations": deviations}
    return df.withColumns(statistics).selectExpr("*", *scaled_exprs).drop(*statistics)


@dataclass(frozen=True)
class FeatureScaler:
    """Imputes nulls with the mean and standardises with the population standard deviation.

    A constant feature gets a deviation of 1. An all-null feature has no mean and always
    scales to 0.
    """

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> FeatureScaler:
        """Fit the scaler on all rows."""
        [row] = df.select(*_build_scaling_aggregates(features)).collect()
        return cls(tuple(features), tuple(row.means), tuple(row.deviations))

    @classmethod
    def fit_groups(
        cls, df: DataFrame, features: Sequence[str], group_col: str
    ) -> dict[int, FeatureScaler]:
        """Fit one scaler for each of a small number of groups, such as snapshots, in one pass.

        ``group_col`` may hold group ranges, whose rows are aggregated once for the whole range.
        """
        if has_group_ranges(df, group_col):
            statistics = _compute_pooled_statistics(df, features, group_col)
        else:
            statistics = df.groupBy(group_col).agg(*_build_scaling_aggregates(features))
        return {
            row[group_col]: cls(
                tuple(features), tuple(row.means), tuple(row.deviations)
            )
            for row in statistics.collect()
        }

    @classmethod
    def without_rows(cls, features: Sequence[str]) -> FeatureScaler:
        """Return the scaler that fitting on an empty DataFrame would produce."""
        return cls(tuple(features), (None,) * len(features), (1.0,) * len(features))

    @classmethod
    def from_frame(cls, statistics: DataFrame) -> FeatureScaler:
        """Deserialise a scaler from the output of ``to_frame``."""
        rows = statistics.select(
            "position", "feature", "mean_value", "deviation"
        ).collect()
        _, features, means, deviations = zip(*sorted(rows))
        return cls(features, means, deviations)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the scaler to a DataFrame with one row per feature."""
        rows = zip(
            range(len(self.features)), self.features, self.means, self.deviations
        )
        schema = "position int, feature string, mean_value double, deviation double"
        return create_local_df(spark, rows, schema)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a standardised ``z_`` column for each feature."""
        means = array_literal(self.means, VECTOR_TYPE)
        deviations = array_literal(self.deviations, VECTOR_TYPE)
        return _standardise(df, self.features, means, deviations)


def scale_groups(
    df: DataFrame,
    features: Sequence[str],
    group_col: str,
    scalers: Mapping[int, FeatureScaler],
) -> DataFrame:
    """Add standardised ``z_`` columns using the scaler for each row's group."""
    means = lookup_literal(
        group_col,
        {group: scaler.means for group, scaler in scalers.items()},
        VECTOR_TYPE,
    )
    deviations = {group: scaler.deviations for group, scaler in scalers.items()}
    return _standardise(
        df, features, means, lookup_literal(group_col, deviations, VECTOR_TYPE)
    )


@dataclass(frozen=True)
class CategoryEncoder:
    """Encodes categorical values as zero-based codes, assigned in code point order.

    Nulls are imputed with the mode, using the smallest value on ties. The vocabulary stays a
    DataFrame (``column_name``, ``category_value``, ``nb_rows``, ``code``), so it supports any
    cardinality and can be persisted like any other table.
    """

    columns: tuple[str, ...]
    vocabulary: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> CategoryEncoder:
        """Build the vocabulary from all rows."""
        counts = count_categories(df, columns).filter("category_value is not null")
        ranked = add_row_numbers(counts, ["category_value"], ["column_name"], "code")
        return cls(tuple(columns), ranked.withColumn("code", expr("int(code - 1)")))

    def _known(self, column: str) -> DataFrame:
        return self.vocabulary.filter(col("column_name") == column)

    @cached_property
    def _outline(self) -> dict[str, tuple[int, str]]:
        """The cardinality and mode of each column."""
        summary = self.vocabulary.groupBy("column_name").agg(
            count("*"), expr("min_by(category_value, struct(-nb_rows, category_value))")
        )
        return {
            column: (cardinality, mode)
            for column, cardinality, mode in summary.collect()
        }

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute nulls with the mode, skipping columns that had no values at fit time."""
        modes = {column: mode for column, (_, mode) in self._outline.items()}
        return df.fillna(modes) if modes else df

    def ordinal(
        self, df: DataFrame, key: str, column: str, output_col: str
    ) -> DataFrame:
        """Impute nulls and ordinal-encode ``column`` as ``output_col``. Unseen values raise."""
        codes = self._known(column).selectExpr(
            f"category_value as `{column}`", "code as _code"
        )
        unseen_error = raise_error(concat(lit(f"Unseen {column}: "), column))
        code = coalesce("_code", when(isnull(column), 0), unseen_error)
        return join_lookup(self.fill(df), codes, [column], [key]).select(
            *df.columns, code.alias(output_col)
        )

    def indicators(self, df: DataFrame, key: str, first_slot: int = 0) -> DataFrame:
        """Return the non-zero entries of a sparse one-hot matrix. Unseen values are ignored."""
        slot_offsets = []
        for column in self.columns:
            slot_offsets += [lit(column), lit(first_slot)]
            first_slot += self._outline.get(column, (0, None))[0]
        join_keys = ["column_name", "category_value"]
        unpivoted = self.fill(df).unpivot(key, list(self.columns), *join_keys)
        return join_lookup(
            unpivoted, self.vocabulary, join_keys, [key], "inner"
        ).select(
            key,
            (create_map(*slot_offsets)[col("column_name")] + col("code")).alias("slot"),
            concat_ws("=", *join_keys).alias("feature"),
            lit(1.0).alias("feature_value"),
        )


def build_model_matrix(
    df: DataFrame, key: str, scaler: FeatureScaler, encoder: CategoryEncoder
) -> DataFrame:
    """Build the feature matrix in long format, with one row per key and slot.

    Standardised numeric features take the first slots, followed by the non-zero one-hot entries.
    """
    struct_exprs = (
        f"struct({slot} as slot, '{name}' as feature, `{scaled_name}` as feature_value)"
        for slot, (name, scaled_name) in enumerate(
            zip(scaler.features, get_scaled_names(scaler.features))
        )
    )
    numeric_df = scaler.transform(df).selectExpr(
        key, f"inline(array({', '.join(struct_exprs)}))"
    )
    return numeric_df.unionByName(encoder.indicators(df, key, len(scaler.features)))
