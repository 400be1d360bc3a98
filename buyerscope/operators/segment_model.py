"""A reusable segmentation model made up of a feature scaler and cluster centres."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, broadcast, col, expr, lit

from buyerscope.operators.agreement import adjusted_rand_index
from buyerscope.operators.batches import as_matrix
from buyerscope.operators.kmeans import (
    NUM_MICRO_CLUSTERS,
    TOLERANCE,
    fit_kmeans_from_summaries,
)
from buyerscope.operators.microclusters import micro_clusters
from buyerscope.operators.points import Points, BatchUnpacker, assign_nearest_centre
from buyerscope.operators.preprocessing import (
    FeatureScaler,
    scale_groups,
    get_scaled_names,
    z_score,
)
from buyerscope.operators.spans import (
    clip_group_ranges,
    has_group_ranges,
    explode_group_ranges,
)
from buyerscope.sources.literals import create_local_df

MODEL_SCHEMA = (
    "features array<string>, means array<double>, deviations array<double>,"
    " centres array<array<double>>, cluster_sizes array<bigint>"
)


@dataclass(frozen=True)
class SegmentModel:
    """A feature scaler, cluster centres in the scaled space, and the cluster sizes at fit time."""

    scaling: FeatureScaler
    centres: Sequence[Sequence[float]]
    cluster_sizes: Sequence[int] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        features: Sequence[str],
        k: int,
        seed: int = 0,
        tolerance: float = TOLERANCE,
    ) -> SegmentModel:
        """Fit the scaler and ``k`` centres on a materialized table; no centres if it is empty."""
        single_group_df = df.withColumn("_all", lit(0))
        models = fit_models(single_group_df, key, features, "_all", k, seed, tolerance)
        return models.get(0, cls(FeatureScaler.without_rows(features), []))

    @classmethod
    def from_row(cls, row: Row) -> SegmentModel | None:
        """Deserialize a row produced by ``serialize_model``."""
        if row.features is None:
            return None
        scaler = FeatureScaler(
            tuple(row.features), tuple(row.means), tuple(row.deviations)
        )
        return cls(scaler, row.centres, row.cluster_sizes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        """Load a model from ``to_frame`` output saved as Parquet."""
        [row] = spark.read.schema(MODEL_SCHEMA).parquet(path).take(2)
        return cls.from_row(row)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single-row DataFrame."""
        return create_local_df(spark, [serialize_model(self)], MODEL_SCHEMA)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``z_`` columns, ``cluster`` and ``squared_distance``. Works on streams too."""
        scaled_cols = get_scaled_names(self.scaling.features)
        return assign_nearest_centre(
            self.scaling.transform(df), scaled_cols, self.centres
        )


def serialize_model(model: SegmentModel | None) -> tuple:
    """Return the model as a tuple matching ``MODEL_SCHEMA``, or all nulls if it is None."""
    if model is None:
        return (None,) * 5
    scaler = model.scaling
    return (
        scaler.features,
        scaler.means,
        scaler.deviations,
        model.centres,
        model.cluster_sizes,
    )


@dataclass(frozen=True)
class _GroupRangePoints(Points):
    """Points backed by rows with group ranges; a task reads a row once and scales it per group."""

    unscaled: DataFrame
    features: tuple[str, ...]
    group: str
    scalings: Mapping[int, FeatureScaler]

    def packed(self, groups: Collection[int]) -> tuple[DataFrame, BatchUnpacker]:
        aliases = [f"x{i}" for i in range(len(self.features))]
        scaler_params = [
            (
                n,
                np.array(self.scalings[n].means, float),
                np.array(self.scalings[n].deviations),
            )
            for n in groups
        ]

        def unpack(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            first = np.asarray(batch["first"])
            last = np.asarray(batch["last"])
            columns = as_matrix(batch, aliases).T.copy()
            for group_id, means, deviations in scaler_params:
                rows = np.flatnonzero((first <= group_id) & (group_id <= last))
                if len(rows):
                    scaled = (columns.take(rows, axis=1) - means[:, None]) / deviations[
                        :, None
                    ]
                    scaled[np.isnan(scaled)] = 0
                    yield group_id, scaled.T

        exprs = (
            f"double(`{feature}`) as {name}"
            for feature, name in zip(self.features, aliases)
        )
        clipped_df = clip_group_ranges(self.unscaled, self.group, groups)
        return clipped_df.selectExpr(f"`{self.group}`.*", *exprs), unpack


class GroupFitter:
    """Fits one model per group of a materialized table, in batches of groups.

    All groups are scaled and summarised up front in shared passes, so each call to ``fit`` only
    runs the Lloyd iterations. ``group_col`` may hold group IDs or group ranges. ``only``
    optionally restricts which groups are prepared.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        features: Sequence[str],
        group_col: str,
        k: int,
        seed: int = 0,
        only: Collection[int] | None = None,
    ):
        self.k, self.seed = k, seed
        has_ranges = has_group_ranges(df, group_col)
        group_filter = lit(True) if only is None else col(group_col).isin(*only)
        if only is not None:
            df = (
                clip_group_ranges(df, group_col, only)
                if has_ranges
                else df.filter(group_filter)
            )
        scalers = FeatureScaler.fit_groups(df, features, group_col)
        self.scalings = {n: scalers[n] for n in scalers if only is None or n in only}
        exploded_df = explode_group_ranges(df, group_col).filter(group_filter)
        scaled_df = scale_groups(exploded_df, features, group_col, self.scalings)
        points = Points.of(scaled_df, key, get_scaled_names(features), group_col)
        if has_ranges:
            range_args = df, tuple(features), group_col, self.scalings
            points = _GroupRangePoints(
                points.rows, key, points.coordinates, *range_args
            )
        self._points = points
        self._summaries = micro_clusters(self._points, NUM_MICRO_CLUSTERS, seed, k)

    def fit(
        self, groups: Iterable[int], tolerance: float = TOLERANCE
    ) -> dict[int, SegmentModel]:
        """Fit a model for each non-empty group in ``groups``; batching does not affect results."""
        runs = [(group_id, self.k) for group_id in groups]
        fits = fit_kmeans_from_summaries(
            self._points, self._summaries, runs, self.seed, tolerance=tolerance
        )
        return {
            group_id: SegmentModel(
                self.scalings[group_id], fit.centres.tolist(), fit.sizes
            )
            for (group_id, _), fit in fits.items()
        }


def fit_models(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    group_col: str,
    k: int,
    seed: int = 0,
    tolerance: float = TOLERANCE,
) -> dict[int, SegmentModel]:
    """Fit one model per group of a materialized table, sharing the passes over the data."""
    fitter = GroupFitter(df, key, features, group_col, k, seed)
    return fitter.fit(fitter.scalings, tolerance)


class _ModelColumns:
    """A model of up to ``k`` centres, flattened to one column per statistic and coordinate."""

    def __init__(self, name: str, features: Sequence[str], k: int):
        self.name, self.features = name, features
        self.scaled, self.means, self.deviations, *self.centres = (
            [f"_{name}_{part}_{i}" for i in range(len(features))]
            for part in ("z", "mean", "deviation", *range(k))
        )

    @property
    def schema(self) -> str:
        """The DDL schema of the model columns. Only the means are nullable."""
        required = (
            f"{column} double not null"
            for column in chain(self.deviations, *self.centres)
        )
        return ", ".join([*(f"{column} double" for column in self.means), *required])

    def values(self, model: SegmentModel) -> list[float | None]:
        """Return the model's values in ``schema`` order, padding missing centres with infinity."""
        padding = (
            [math.inf] * len(self.features) * (len(self.centres) - len(model.centres))
        )
        return [
            *model.scaling.means,
            *model.scaling.deviations,
            *chain(*model.centres),
            *padding,
        ]

    def label(self, df: DataFrame) -> DataFrame:
        """Add the column ``name`` with the segment predicted by each row's model columns."""
        z_scores = map(z_score, self.features, self.means, self.deviations)
        # Multiplication is bit-identical to ``pow`` and avoids a function call per coordinate.
        distances = (
            expr(
                " + ".join(
                    f"({z} - {c}) * ({z} - {c})" for z, c in zip(self.scaled, centre)
                )
            )
            for centre in self.centres
        )
        return (
            df.withColumns(dict(zip(self.scaled, map(expr, z_scores))))
            .withColumn("_distances", array(*distances))
            .withColumn(
                self.name, expr("array_position(_distances, array_min(_distances)) - 1")
            )
            .drop("_distances", *self.scaled)
        )


def compare_models(
    df: DataFrame,
    features: Sequence[str],
    group_col: str,
    earlier: Mapping[int, SegmentModel],
    later: Mapping[int, SegmentModel],
) -> DataFrame:
    """Compute the adjusted Rand index between two models for each group that has both.

    ``group_col`` may hold group ranges, in which case a row counts in every group in its range.

    The models are joined as flat columns. Array lookups would need a bounds check and a null check
    per value, which makes the generated method too large for the JVM to compile. With many
    centres, the large number of columns makes Spark split that method.
    """
    pairs = {n: (earlier[n], later[n]) for n in earlier.keys() & later.keys()}
    k = max([1, *(len(model.centres) for model in chain(*pairs.values()))])
    left, right = (_ModelColumns(name, features, k) for name in ("earlier", "later"))
    rows = [
        (group_id, *left.values(a), *right.values(b))
        for group_id, (a, b) in pairs.items()
    ]
    models_df = create_local_df(
        df.sparkSession, rows, f"_group long, {left.schema}, {right.schema}"
    )
    exploded_df = explode_group_ranges(df.select(group_col, *features), group_col)
    joined_df = exploded_df.join(broadcast(models_df), col(group_col) == col("_group"))
    return adjusted_rand_index(
        right.label(left.label(joined_df)), left.name, right.name, [group_col]
    )
