"""Segmentation jobs: fit k-means, DBSCAN and Ward hierarchical clustering on all customers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from buyerscope.operators import describe
from buyerscope.operators.customers import (
    MODEL_FEATURES,
    CUSTOMER_KEY,
    RFM,
    RFMS,
    STATE_COL,
    build_customer_features,
)
from buyerscope.operators.dbscan import Dbscan, DbscanParams
from buyerscope.operators.kmeans import TOLERANCE, fit_kmeans
from buyerscope.operators.orders import merge_orders
from buyerscope.operators.points import (
    CLUSTER,
    Points,
    label_points,
    assign_nearest_centre,
)
from buyerscope.operators.preprocessing import get_scaled_names
from buyerscope.operators.segment_model import SegmentModel
from buyerscope.operators.ward import MICRO_CLUSTERS, WardTree, fit_ward
from buyerscope.plans.cleaning import CLEANING_INPUTS, removal_counts
from buyerscope.plans.features import (
    STATE_CODE,
    Z_RFMS,
    read_scaled_customers,
    materialize_customer_features,
    with_state_code,
)
from buyerscope.plans.inputs import (
    FEATURES,
    HAND_OFF,
    InputSource,
    StoredStage,
    read_features,
)
from buyerscope.session import run_concurrently
from buyerscope.sources.literals import create_local_df
from buyerscope.sources.marketplace import Marketplace
from buyerscope.sources.storage import OutputFolder, materialize

__all__ = [
    "segment_customers",
    "segment_report",
    "segment_from_handoff",
    "kmeans_rfm_segments",
    "kmeans_state_segments",
    "dbscan_segments",
    "dbscan_profile",
    "ward_segments",
    "ward_dendrogram",
]

# Selected hyperparameters for k-means, DBSCAN and Ward clustering.
NUM_SEGMENTS = 5
DBSCAN_PARAMS = DbscanParams(eps=1.5, min_samples=50)
WARD_CLUSTER_COUNTS = (5, 4)

# Input columns of each of the three feature sets.
FEATURE_SPACES = {
    "rfm": get_scaled_names(RFM),
    "rfms": Z_RFMS,
    "rfms_state": [*Z_RFMS, STATE_CODE],
}


def _assign_segments(customers: DataFrame, output: OutputFolder) -> DataFrame:
    """Assign each customer to a segment using the saved model."""
    model = SegmentModel.load(output.spark, output.path("segment_model"))
    return model.transform(customers).select(CUSTOMER_KEY, *RFMS, CLUSTER)


def segment_customers(
    spark: SparkSession,
    input_dir: InputSource,
    output_dir: str | None = None,
    k: int = NUM_SEGMENTS,
    seed: int = 0,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fit the selected model: k-means on order count, recency, spend and satisfaction.

    Writes ``segment_model``, then ``customer_segments`` labelled by the saved model. The fit
    converges when the centres move by less than ``tolerance`` standard deviations or, with a
    tolerance of 0, when no assignment changes.
    """
    output = OutputFolder(spark, output_dir)
    customers = materialize_customer_features(spark, input_dir, RFMS)
    model = SegmentModel.fit(customers, CUSTOMER_KEY, RFMS, k, seed, tolerance)
    output.write("segment_model", model.to_frame(spark))
    return output.write("customer_segments", _assign_segments(customers, output))


def segment_from_handoff(
    spark: SparkSession,
    handoff_dir: str,
    output_dir: str | None = None,
    table: str = HAND_OFF,
    k: int = NUM_SEGMENTS,
    seed: int = 0,
) -> DataFrame:
    """Build features and segments from the cleaned-orders hand-off, without reading raw tables.

    ``table`` may instead name a saved clean_orders or customer_features table. Writes
    ``customer_features``, ``segment_model`` and ``customer_segments``.
    """
    output = OutputFolder(spark, output_dir)
    source = StoredStage(handoff_dir, table)
    customers = read_features(spark, source, MODEL_FEATURES)
    # Materialize first when the source may be the same table that is about to be overwritten.
    customers = output.write(
        FEATURES, materialize(customers) if table == FEATURES else customers
    )
    segment_customers(
        spark, StoredStage(output.folder, FEATURES), output.folder, k, seed
    )
    model = SegmentModel.load(spark, output.path("segment_model"))
    return model.transform(customers).select(*customers.columns, CLUSTER)


def segment_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = NUM_SEGMENTS,
    seed: int = 0,
) -> DataFrame:
    """Run the end-to-end pipeline from raw tables to segment profiles.

    Writes ``clean_orders``, ``cleaning_report``, ``customer_features``, ``segment_model``,
    ``customer_segments``, ``segment_profile``, ``segment_box_stats`` and ``segment_histograms``.
    A rerun skips stages already completed for the same input files and parameters.
    """
    tables = Marketplace(spark, input_dir)
    tables.check(CLEANING_INPUTS)
    output = OutputFolder(spark, output_dir)
    input_fingerprint = tables.fingerprint(CLEANING_INPUTS)
    model_fingerprint = f"{input_fingerprint}-k{k}-seed{seed}"

    orders, _ = run_concurrently(
        spark,
        lambda: output.stage(
            "clean_orders", input_fingerprint, partial(merge_orders, tables)
        ),
        lambda: output.stage(
            "cleaning_report", input_fingerprint, partial(removal_counts, tables)
        ),
    )
    customers = output.stage(
        "customer_features",
        input_fingerprint,
        lambda: build_customer_features(orders, MODEL_FEATURES),
    )
    output.stage(
        "segment_model",
        model_fingerprint,
        lambda: SegmentModel.fit(customers, CUSTOMER_KEY, RFMS, k, seed).to_frame(
            spark
        ),
    )
    labelled = output.stage(
        "customer_segments",
        model_fingerprint,
        lambda: _assign_segments(customers, output),
    )
    report_builders = {
        "segment_profile": describe.cluster_profile,
        "segment_box_stats": describe.cluster_boxes,
        "segment_histograms": describe.cluster_histograms,
    }
    steps = [
        partial(output.stage, name, model_fingerprint, partial(build, labelled, RFMS))
        for name, build in report_builders.items()
    ]
    return run_concurrently(spark, *steps)[0].orderBy(CLUSTER)


def kmeans_rfm_segments(
    spark: SparkSession,
    input_dir: InputSource,
    output_dir: str | None = None,
    k: int = 4,
    seed: int = 0,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fit k-means on the RFM features only: order count, recency and spend.

    Writes ``rfm_model``, ``rfm_segments`` and ``rfm_segment_profile``.
    """
    output = OutputFolder(spark, output_dir)
    customers = materialize_customer_features(spark, input_dir, RFM)
    model = SegmentModel.fit(customers, CUSTOMER_KEY, RFM, k, seed, tolerance)
    output.write("rfm_model", model.to_frame(spark))
    labelled = output.write(
        "rfm_segments", model.transform(customers).select(CUSTOMER_KEY, *RFM, CLUSTER)
    )
    output.write("rfm_segment_profile", describe.cluster_profile(labelled, RFM))
    return labelled


def kmeans_state_segments(
    spark: SparkSession,
    input_dir: InputSource,
    output_dir: str | None = None,
    k: int = 4,
    seed: int = 0,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fit k-means on RFMS plus state, and write ``state_segments`` and ``state_segment_profile``.

    The state code is not scaled, so it dominates the distances.
    """
    output = OutputFolder(spark, output_dir)
    customers = materialize(
        with_state_code(read_scaled_customers(spark, input_dir, also=[STATE_COL]))
    )
    feature_cols = FEATURE_SPACES["rfms_state"]
    points = Points.in_spaces(customers, CUSTOMER_KEY, [feature_cols])
    fits = fit_kmeans(points, [(0, k)], seed, tolerance=tolerance)
    labelled = assign_nearest_centre(
        customers, feature_cols, fits[0, k].centres if fits else []
    )
    labelled = output.write("state_segments", labelled)
    output.write(
        "state_segment_profile", describe.cluster_profile(labelled, RFMS, [STATE_COL])
    )
    return labelled.select(CUSTOMER_KEY, *Z_RFMS, STATE_COL, STATE_CODE, CLUSTER)


def assign_dbscan_labels(
    customers: DataFrame, params: DbscanParams = DBSCAN_PARAMS
) -> DataFrame:
    """Run DBSCAN on scaled customers, adding the ``cluster`` and ``is_core`` columns."""
    return Dbscan(customers, CUSTOMER_KEY, Z_RFMS, [params]).labels()


def dbscan_segments(
    spark: SparkSession,
    input_dir: InputSource,
    eps: float = DBSCAN_PARAMS.eps,
    min_samples: int = DBSCAN_PARAMS.min_samples,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster customers with DBSCAN, labelling noise as -1, and write ``dbscan_segments``."""
    labelled = assign_dbscan_labels(
        read_scaled_customers(spark, input_dir), DbscanParams(eps, min_samples)
    )
    labelled = labelled.select(CUSTOMER_KEY, *RFMS, CLUSTER, "is_core")
    return (
        OutputFolder(spark, output_dir).write("dbscan_segments", labelled).drop(*RFMS)
    )


def dbscan_profile(
    spark: SparkSession,
    input_dir: InputSource,
    output_dir: str | None = None,
    eps: float = DBSCAN_PARAMS.eps,
    min_samples: int = DBSCAN_PARAMS.min_samples,
) -> DataFrame:
    """Profile the DBSCAN segments, and write ``dbscan_box_stats`` with noise points included."""
    labelled = assign_dbscan_labels(
        read_scaled_customers(spark, input_dir), DbscanParams(eps, min_samples)
    )
    labelled = materialize(labelled.select(CLUSTER, *RFMS))
    box_stats = describe.cluster_boxes(labelled, RFMS)
    OutputFolder(spark, output_dir).write("dbscan_box_stats", box_stats)
    return describe.cluster_profile(labelled, RFMS)


def fit_ward_tree(
    customers: DataFrame, seed: int = 0, leaves: int = MICRO_CLUSTERS
) -> WardTree:
    """Fit a Ward linkage tree on scaled customers."""
    return fit_ward(Points.of(customers, CUSTOMER_KEY, Z_RFMS), seed, leaves)


def ward_segments(
    spark: SparkSession,
    input_dir: InputSource,
    output_dir: str | None = None,
    seed: int = 0,
    leaves: int = MICRO_CLUSTERS,
) -> DataFrame:
    """Label customers by cutting the Ward dendrogram at five and at four clusters.

    The tree is built from at most ``leaves`` micro-clusters that cover all customers. Writes
    ``ward_segments`` and ``ward_segment_profile``.
    """
    output = OutputFolder(spark, output_dir)
    customers = read_scaled_customers(spark, input_dir)
    tree = fit_ward_tree(customers, seed, leaves)
    labellers = {
        f"{CLUSTER}_{k}": (Z_RFMS, tree.labeller(k)) for k in WARD_CLUSTER_COUNTS
    }
    labelled = output.write(
        "ward_segments", label_points(customers, labellers).drop(*Z_RFMS)
    )
    unpivoted = labelled.unpivot(RFMS, list(labellers), "cut", CLUSTER)
    output.write(
        "ward_segment_profile", describe.cluster_profile(unpivoted, RFMS, by=["cut"])
    )
    return labelled.select(CUSTOMER_KEY, *labellers)


def ward_dendrogram(
    spark: SparkSession,
    input_dir: InputSource,
    depth: int = 4,
    seed: int = 0,
    leaves: int = MICRO_CLUSTERS,
) -> DataFrame:
    """Return the top levels of the ``ward_segments`` tree; node n has children 2n and 2n + 1."""
    nodes = fit_ward_tree(
        read_scaled_customers(spark, input_dir), seed, leaves
    ).top_levels(depth)
    schema = "node int, nb_customers bigint, centre array<double>, height double"
    return create_local_df(spark, nodes, schema)
