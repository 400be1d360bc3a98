"""Scoring jobs: assign customers to segments with an existing model and profile the segments.

``model`` is either the path of a saved model, such as ``segment_model``, or a sequence of cluster
centres. When only centres are given, the scaler is fitted on the customers being scored.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, concat_ws, count, desc, lit, when

from buyerscope.operators import describe
from buyerscope.operators.clusterings import ClusteringCounts, Clusterings
from buyerscope.operators.customers import (
    NUMERIC_FEATURES,
    CUSTOMER_KEY,
    RFMS,
    STATE_COL,
)
from buyerscope.operators.joins import join_lookup, materialize_for_stats
from buyerscope.operators.ordering import add_row_numbers
from buyerscope.operators.pca import PrincipalAxes
from buyerscope.operators.points import CLUSTER, Points
from buyerscope.operators.preprocessing import FeatureScaler
from buyerscope.operators.segment_model import SegmentModel
from buyerscope.operators.silhouette import (
    compute_mean_silhouettes,
    compute_point_silhouettes,
)
from buyerscope.plans.features import (
    Z_RFMS,
    read_scaled_customers,
    materialize_customer_features,
)
from buyerscope.plans.inputs import InputSource
from buyerscope.sources.literals import create_local_df

__all__ = [
    "assign_segments",
    "segment_inertia",
    "silhouette_score",
    "silhouette_profile",
    "davies_bouldin_score",
    "segment_profile",
    "segment_profile_formatted",
    "segment_personas",
    "segment_contrasts",
    "segment_histograms",
    "segment_state_counts",
    "segment_box_stats",
    "segment_bivariate",
    "pca_axes",
    "pca_projection",
]

Centres = Sequence[Sequence[float]]
Model = Centres | str

# Deployed cluster centres, as standardised order count, recency, spend and satisfaction.
# The rows are lapsed, dissatisfied, loyal, recent and high-spending customers, in that order.
DEPLOYED_CENTRES = (
    (-0.2, -1.2, -0.1, 0.4),
    (-0.2, 0.0, -0.1, -1.9),
    (2.9, 0.4, 1.1, 0.0),
    (-0.2, 0.7, -0.2, 0.5),
    (0.2, 0.1, 3.5, 0.0),
)
# Persona labels per feature, for a segment mean that is low, near the average or high.
PERSONA_LABELS = {
    "nb_orders": ("rare", "occasional", "frequent"),
    "last_order_time": ("lapsed", "fairly recent", "recent"),
    "total_payment_value": ("low spend", "ordinary spend", "high spend"),
    "mean_review_score": ("dissatisfied", "fairly satisfied", "satisfied"),
}
# Feature order used to generate the (x, y) axis pairs of the scatter plots.
PLOT_AXES = ["nb_orders", "total_payment_value", "last_order_time", "mean_review_score"]


def _apply_model(
    spark: SparkSession, input_dir: InputSource, model: Model, also: Sequence[str] = ()
) -> tuple[SegmentModel, DataFrame]:
    customers = materialize_customer_features(spark, input_dir, [*RFMS, *also])
    if isinstance(model, str):
        segment_model = SegmentModel.load(spark, model)
    else:
        segment_model = SegmentModel(FeatureScaler.fit(customers, RFMS), model)
    return segment_model, segment_model.transform(customers)


def _label_customers(
    spark: SparkSession, input_dir: InputSource, model: Model, also: Sequence[str] = ()
) -> DataFrame:
    return _apply_model(spark, input_dir, model, also)[1]


def _build_clustering(
    spark: SparkSession, input_dir: InputSource, model: Model
) -> Clusterings:
    return Clusterings(
        Points.of(_label_customers(spark, input_dir, model), CUSTOMER_KEY, Z_RFMS)
    )


def assign_segments(
    spark: SparkSession, input_dir: InputSource, model: Model = DEPLOYED_CENTRES
) -> DataFrame:
    """Assign each customer to the nearest centre, breaking ties by lowest cluster ID."""
    return _label_customers(spark, input_dir, model).select(
        CUSTOMER_KEY, CLUSTER, "squared_distance"
    )


def segment_inertia(
    spark: SparkSession, input_dir: InputSource, model: Model = DEPLOYED_CENTRES
) -> DataFrame:
    """Compute inertia (sum of squared distances to the centre) per segment and in total."""
    segment_model, labelled = _apply_model(spark, input_dir, model)
    segment_structs = ", ".join(
        f"struct({cluster_id} as {CLUSTER}, count_if({CLUSTER} = {cluster_id}) as nb_customers,"
        f" coalesce(sum(squared_distance) filter (where {CLUSTER} = {cluster_id}), 0) as inertia,"
        " coalesce(sum(squared_distance), 0) as total_inertia)"
        for cluster_id in range(len(segment_model.centres))
    )
    return labelled.selectExpr(f"array({segment_structs}) as segments").selectExpr(
        "inline(segments)"
    )


def silhouette_score(
    spark: SparkSession,
    input_dir: InputSource,
    model: Model = DEPLOYED_CENTRES,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute the mean Euclidean silhouette score over all customers."""
    clustering = _build_clustering(spark, input_dir, model)
    counts = clustering.censuses.get(0, ClusteringCounts())
    row = (
        counts.nb_points,
        counts.nb_labels,
        compute_mean_silhouettes(clustering, tolerance).get(0),
    )
    return create_local_df(
        spark, [row], "nb_customers bigint, nb_clusters int, silhouette double"
    )


def rank_silhouettes(scores: DataFrame) -> DataFrame:
    """Add ``row_rank`` (by descending silhouette within each cluster) and ``cluster_mean``."""
    means = materialize_for_stats(
        scores.groupBy(CLUSTER).agg(avg("silhouette").alias("cluster_mean"))
    )
    ranked = add_row_numbers(scores, [desc("silhouette"), CUSTOMER_KEY], [CLUSTER])
    return join_lookup(ranked, means, [CLUSTER], [CUSTOMER_KEY]).select(
        *ranked.columns, "cluster_mean"
    )


def silhouette_profile(
    spark: SparkSession,
    input_dir: InputSource,
    model: Model = DEPLOYED_CENTRES,
    tolerance: float = 0.02,
) -> DataFrame:
    """Rank each segment's customers by silhouette, to find weak segments and poor assignments."""
    scores = compute_point_silhouettes(
        _build_clustering(spark, input_dir, model), tolerance
    )
    return rank_silhouettes(scores.select(CUSTOMER_KEY, CLUSTER, "silhouette"))


def davies_bouldin_score(
    spark: SparkSession, input_dir: InputSource, model: Model = DEPLOYED_CENTRES
) -> DataFrame:
    """Compute the Davies-Bouldin index and each segment's contribution to it."""
    clustering = _build_clustering(spark, input_dir, model)
    index_col = lit(clustering.davies_bouldin(0)).cast("double").alias("davies_bouldin")
    size_col = col("size").alias("nb_customers")
    return clustering.separations.select(
        CLUSTER, size_col, "scatter", "worst_ratio", index_col
    )


def segment_profile(
    spark: SparkSession, input_dir: InputSource, model: Model = DEPLOYED_CENTRES
) -> DataFrame:
    """Summarise each segment's size, customer share, feature ranges and most frequent state."""
    return describe.cluster_profile(
        _label_customers(spark, input_dir, model, [STATE_COL]), RFMS, [STATE_COL]
    )


def segment_profile_formatted(
    spark: SparkSession, input_dir: InputSource, model: Model = DEPLOYED_CENTRES
) -> DataFrame:
    """Format the segment profile as display strings for a business report."""
    return describe.format_profile(segment_profile(spark, input_dir, model))


def segment_personas(
    spark: SparkSession,
    input_dir: InputSource,
    model: Model = DEPLOYED_CENTRES,
    margin: float = 0.35,
) -> DataFrame:
    """Build a persona label per segment that stays comparable when a refit changes cluster IDs.

    A feature is labelled low or high when its segment mean is more than ``margin`` standard
    deviations from the average.
    """
    label_exprs = []
    for name, (low, average, high) in PERSONA_LABELS.items():
        mean = avg(f"z_{name}")
        label_exprs.append(
            when(mean < -margin, low).when(mean > margin, high).otherwise(average)
        )
    return (
        _label_customers(spark, input_dir, model)
        .groupBy(CLUSTER)
        .agg(
            count("*").alias("nb_customers"),
            concat_ws(", ", *label_exprs).alias("persona"),
        )
    )


def segment_contrasts(
    spark: SparkSession, input_dir: InputSource, model: Model = DEPLOYED_CENTRES
) -> DataFrame:
    """Compare segment and overall means for all numeric features, including non-model ones."""
    extra_features = [name for name in NUMERIC_FEATURES if name not in RFMS]
    return describe.cluster_contrasts(
        _label_customers(spark, input_dir, model, extra_features), NUMERIC_FEATURES
    )


def segment_histograms(
    spark: SparkSession, input_dir: InputSource, model: Model = DEPLOYED_CENTRES
) -> DataFrame:
    """Compute a histogram per segment and feature, binned over that segment's value range."""
    return describe.cluster_histograms(_label_customers(spark, input_dir, model), RFMS)


def segment_state_counts(
    spark: SparkSession, input_dir: InputSource, model: Model = DEPLOYED_CENTRES
) -> DataFrame:
    """Compute the distribution of customers by state within each segment."""
    return describe.category_distribution(
        _label_customers(spark, input_dir, model, [STATE_COL]), STATE_COL
    )


def segment_box_stats(
    spark: SparkSession, input_dir: InputSource, model: Model = DEPLOYED_CENTRES
) -> DataFrame:
    """Compute exact box plot statistics and outlier counts per segment and feature."""
    return describe.cluster_boxes(_label_customers(spark, input_dir, model), RFMS)


def segment_bivariate(
    spark: SparkSession, input_dir: InputSource, model: Model = DEPLOYED_CENTRES
) -> DataFrame:
    """Compute a 2D histogram per segment for each pair of features."""
    return describe.cluster_grids(_label_customers(spark, input_dir, model), PLOT_AXES)


def pca_axes(
    spark: SparkSession, input_dir: InputSource, components: int = 2
) -> DataFrame:
    """Fit PCA on the scaled features and return the loadings and explained variance ratios."""
    pca = PrincipalAxes.fit(read_scaled_customers(spark, input_dir), Z_RFMS, components)
    ratios = pca.explained_ratios
    rows = [
        (
            component + 1,
            Z_RFMS[feature],
            loading,
            ratios[component],
            ratios[: component + 1].sum(),
        )
        for (component, feature), loading in np.ndenumerate(pca.loadings)
    ]
    return create_local_df(
        spark,
        rows if ratios.any() else [],
        "component int, feature string, loading double, explained_ratio double,"
        " cumulative_ratio double",
    )


def pca_projection(
    spark: SparkSession, input_dir: InputSource, model: Model = DEPLOYED_CENTRES
) -> DataFrame:
    """Project labelled customers onto the first two principal components for plotting."""
    labelled = _label_customers(spark, input_dir, model)
    projected = PrincipalAxes.fit(labelled, Z_RFMS).transform(labelled)
    return projected.select(CUSTOMER_KEY, CLUSTER, "pc1", "pc2")
