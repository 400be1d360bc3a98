"""Diagnostics for stored cluster labels from any algorithm, needing no refit or cluster centres."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from buyerscope.operators import describe
from buyerscope.operators.clusterings import Clusterings
from buyerscope.operators.customers import CUSTOMER_KEY, RFM, RFMS, STATE_COL
from buyerscope.operators.pca import PrincipalAxes
from buyerscope.operators.points import CLUSTER, GROUP, Points, assign_nearest_centre
from buyerscope.operators.preprocessing import FeatureScaler
from buyerscope.operators.reshape import union_all, union_with_label
from buyerscope.operators.silhouette import compute_point_silhouettes
from buyerscope.operators.tsne import LANDMARKS, PERPLEXITY, add_tsne_embedding
from buyerscope.plans.features import (
    Z_RFMS,
    materialize_scaled_customers,
    with_state_code,
)
from buyerscope.plans.inputs import InputSource
from buyerscope.plans.scoring import DEPLOYED_CENTRES, PLOT_AXES, rank_silhouettes
from buyerscope.plans.segmentation import FEATURE_SPACES
from buyerscope.plans.selection import CANDIDATES, store_candidates
from buyerscope.session import run_concurrently
from buyerscope.sources.storage import OutputFolder, materialize

__all__ = ["candidate_diagnostics", "segment_diagnostics", "tsne_projection"]

RUN = "run_name"
SILHOUETTE_TOLERANCE = 0.02
# The numeric features of each feature set.
NUMERIC_FEATURES_BY_SPACE = {"rfm": RFM, "rfms": RFMS, "rfms_state": RFMS}
# The candidates selected for pairwise feature plots.
PLOTTED_CANDIDATES = ("kmeans_rfm_4", "kmeans_rfms_5")


def _unpivot_runs(
    persons: DataFrame, runs: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return persons.unpivot(list(columns), list(runs), RUN, CLUSTER)


def _build_run_projection(
    persons: DataFrame, runs: Mapping[str, str], tolerance: float
) -> DataFrame:
    """Compute each customer's PCA coordinates and silhouette score in each run's feature space."""
    points = Points.in_spaces(
        persons, CUSTOMER_KEY, [FEATURE_SPACES[s] for s in runs.values()], list(runs)
    )
    scored = compute_point_silhouettes(Clusterings(points), tolerance)
    scored = scored.withColumn(RUN, get(lit(list(runs)), col(GROUP).cast("int")))

    def project(space: str) -> DataFrame:
        pca = PrincipalAxes.fit(persons, FEATURE_SPACES[space])
        space_df = scored.filter(
            col(RUN).isin([run for run in runs if runs[run] == space])
        )
        space_df = space_df.withColumnsRenamed(
            dict(zip(points.coordinates, FEATURE_SPACES[space]))
        )
        ratios = (
            pca.explained_ratios.tolist()
            if pca.explained_ratios.any()
            else [None, None]
        )
        ratio_cols = (
            lit(ratios[n - 1]).cast("double").alias(f"explained_ratio_{n}")
            for n in (1, 2)
        )
        return pca.transform(space_df).select(
            RUN, CUSTOMER_KEY, CLUSTER, "pc1", "pc2", *ratio_cols, "silhouette"
        )

    return union_all([project(space) for space in dict.fromkeys(runs.values())])


def write_run_diagnostics(
    persons: DataFrame,
    runs: Mapping[str, str],
    plotted_runs: Sequence[str],
    output: OutputFolder,
    tolerance: float = SILHOUETTE_TOLERANCE,
) -> DataFrame:
    """Write the PCA projection, silhouette scores and cluster summaries of each run.

    ``runs`` maps each label column of the scaled customers in ``persons`` to its feature set.
    Writes ``run_map``, ``run_histograms`` (excluding noise points), ``run_box_stats`` (including
    them), ``run_grids`` for ``plotted_runs``, and ``run_state_counts`` for runs that use the
    customer state as a feature. Returns ``run_map``.
    """
    runs_by_features: dict[tuple[str, ...], list[str]] = {}
    for run, space in runs.items():
        runs_by_features.setdefault(tuple(NUMERIC_FEATURES_BY_SPACE[space]), []).append(
            run
        )

    def summarise_runs(summarise: Callable[..., DataFrame]) -> DataFrame:
        summaries = [
            summarise(_unpivot_runs(persons, run_names, features), features, by=[RUN])
            for features, run_names in runs_by_features.items()
        ]
        return union_all(summaries)

    def build_grids(run: str) -> DataFrame:
        axes = [
            name for name in PLOT_AXES if name in NUMERIC_FEATURES_BY_SPACE[runs[run]]
        ]
        return describe.cluster_grids(_unpivot_runs(persons, [run], axes), axes)

    def count_by_state(run: str) -> DataFrame:
        return describe.category_distribution(
            _unpivot_runs(persons, [run], [STATE_COL]), STATE_COL
        )

    builders = {
        "run_map": partial(_build_run_projection, persons, runs, tolerance),
        "run_histograms": partial(summarise_runs, describe.cluster_histograms),
        "run_box_stats": partial(summarise_runs, describe.cluster_boxes),
        "run_grids": lambda: union_with_label(
            {run: build_grids(run) for run in plotted_runs}, RUN
        ),
    }
    if state_runs := [run for run, space in runs.items() if space == "rfms_state"]:
        builders["run_state_counts"] = lambda: union_with_label(
            {r: count_by_state(r) for r in state_runs}, RUN
        )

    def write_table(name: str) -> DataFrame:
        return output.write(name, builders[name]())

    return run_concurrently(
        output.spark, *(partial(write_table, name) for name in builders)
    )[0]


def candidate_diagnostics(
    spark: SparkSession,
    input_dir: InputSource,
    output_dir: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Write all seven candidate segmentations, then compute diagnostics from their labels.

    Writes the output tables of ``selection.store_candidates`` and ``write_run_diagnostics``.
    """
    output = OutputFolder(spark, output_dir)
    labelled = store_candidates(input_dir, output, seed)
    return write_run_diagnostics(labelled, CANDIDATES, PLOTTED_CANDIDATES, output)


def segment_diagnostics(
    spark: SparkSession,
    labels_path: str,
    output_dir: str | None = None,
    column: str = CLUSTER,
    feature_set: str = "rfms",
    tolerance: float = SILHOUETTE_TOLERANCE,
) -> DataFrame:
    """Compute diagnostics for one label ``column`` written by any segmentation job.

    ``feature_set`` is rfm, rfms or rfms_state. Writes the output tables of
    ``write_run_diagnostics`` and returns the PCA projection, with customers ranked by silhouette
    score within each cluster.
    """
    extra_columns = [STATE_COL] if feature_set == "rfms_state" else []
    customers = spark.read.parquet(labels_path).select(
        CUSTOMER_KEY, *NUMERIC_FEATURES_BY_SPACE[feature_set], *extra_columns, column
    )
    customers = FeatureScaler.fit(
        customers, NUMERIC_FEATURES_BY_SPACE[feature_set]
    ).transform(customers)
    customers = materialize(with_state_code(customers)) if extra_columns else customers
    output = OutputFolder(spark, output_dir)
    return rank_silhouettes(
        write_run_diagnostics(
            customers, {column: feature_set}, [column], output, tolerance
        )
    )


def tsne_projection(
    spark: SparkSession,
    input_dir: InputSource,
    labels_path: str | None = None,
    column: str = CLUSTER,
    perplexity: float = PERPLEXITY,
    seed: int = 0,
    landmarks: int = LANDMARKS,
) -> DataFrame:
    """Return each customer's segment and 2D t-SNE embedding, which preserves local neighbourhoods.

    The segment is read from ``column`` of ``labels_path`` if given, and is otherwise the nearest
    deployed centre. It does not affect the embedding. ``perplexity`` is the effective number of
    neighbours among the ``landmarks``.
    """
    customers = materialize_scaled_customers(spark, input_dir)
    embedded = add_tsne_embedding(
        customers, CUSTOMER_KEY, Z_RFMS, perplexity, seed, landmarks
    )
    if labels_path:
        labels = spark.read.parquet(labels_path).select(
            CUSTOMER_KEY, col(column).alias(CLUSTER)
        )
        embedded = embedded.join(labels, CUSTOMER_KEY, "left")
    else:
        embedded = assign_nearest_centre(embedded, Z_RFMS, DEPLOYED_CENTRES)
    return embedded.select(CUSTOMER_KEY, CLUSTER, "x", "y")
