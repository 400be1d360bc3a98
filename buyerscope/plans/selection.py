"""Model selection jobs: evaluate many candidate segmentations in shared passes over all customers."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buyerscope.operators.agreement import adjusted_rand_index
from buyerscope.operators.centre_scores import score_centres
from buyerscope.operators.customers import CUSTOMER_KEY, RFMS, STATE_COL
from buyerscope.operators.dbscan import SETTING_COL, Dbscan, DbscanParams
from buyerscope.operators.describe import cluster_profile
from buyerscope.operators.keys import seeded_split
from buyerscope.operators.kmeans import TOLERANCE, KMeansFit, fit_kmeans
from buyerscope.operators.points import CLUSTER, Points, label_points
from buyerscope.operators.preprocessing import FeatureScaler
from buyerscope.operators.scorecard import SCORECARD_SCHEMA, compute_scorecards
from buyerscope.plans.features import (
    STATE_CODE,
    Z_RFMS,
    materialize_scaled_customers,
    with_state_code,
)
from buyerscope.plans.inputs import InputSource
from buyerscope.plans.segmentation import (
    DBSCAN_PARAMS,
    FEATURE_SPACES,
    WARD_CLUSTER_COUNTS,
    assign_dbscan_labels,
    fit_ward_tree,
)
from buyerscope.session import run_concurrently
from buyerscope.sources.literals import create_local_df
from buyerscope.sources.storage import OutputFolder, materialize

__all__ = [
    "kmeans_sweep",
    "kmeans_replication",
    "dbscan_eps_scan",
    "dbscan_sweep",
    "compare_segmentations",
    "candidate_profiles",
    "segmentation_agreement",
]

# Default hyperparameter grids for the sweeps.
SWEEP_K_VALUES = tuple(range(2, 16))
SCAN_EPS_VALUES = (50.0, 25.0, 12.0, 6.0, 3.0, 1.5, 0.75, 0.5)
SWEEP_EPS_VALUES = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0)
SWEEP_MIN_SAMPLES_VALUES = (50, 100)

# KMEANS_CANDIDATES maps run names to (feature set, k); CANDIDATES maps every run to its feature set.
KMEANS_CANDIDATES = {
    "kmeans_rfm_4": ("rfm", 4),
    "kmeans_rfms_5": ("rfms", 5),
    "kmeans_rfms_6": ("rfms", 6),
    "kmeans_state_4": ("rfms_state", 4),
}
CANDIDATES = {
    **{name: space for name, (space, _) in KMEANS_CANDIDATES.items()},
    "dbscan": "rfms",
    **{f"ward_{k}": "rfms" for k in WARD_CLUSTER_COUNTS},
}


def _materialize_clustering_features(
    spark: SparkSession, input_dir: InputSource
) -> DataFrame:
    return materialize(
        with_state_code(materialize_scaled_customers(spark, input_dir, [STATE_COL]))
    )


def _fit_runs(
    customers: DataFrame, runs: dict[str, tuple[str, int]], seed: int
) -> dict[str, KMeansFit]:
    """Fit k-means for each (feature set, k) pair and return the fits by run name."""
    group_ids = {space: group for group, space in enumerate(FEATURE_SPACES)}
    points = Points.in_spaces(customers, CUSTOMER_KEY, list(FEATURE_SPACES.values()))
    group_fits = fit_kmeans(
        points, [(group_ids[space], k) for space, k in runs.values()], seed
    )
    empty_fit = KMeansFit(np.empty((0, len(points.coordinates))), [], 0.0)
    fits = {}
    for name, (space, k) in runs.items():
        fit = group_fits.get((group_ids[space], k), empty_fit)
        fits[name] = fit._replace(centres=fit.centres[:, : len(FEATURE_SPACES[space])])
    return fits


def kmeans_sweep(
    spark: SparkSession,
    input_dir: InputSource,
    ks: Sequence[int] = SWEEP_K_VALUES,
    seed: int = 0,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fit and score k-means for every k on the three feature sets, to choose k.

    Centres and scores are null when there are fewer than k distinct points.
    """
    runs = [(group, k) for group in range(len(FEATURE_SPACES)) for k in ks]
    customers = _materialize_clustering_features(spark, input_dir)
    points = Points.in_spaces(customers, CUSTOMER_KEY, list(FEATURE_SPACES.values()))
    fits = fit_kmeans(points, runs, seed, tolerance=tolerance)
    scores = score_centres(
        points, [(group, fit.centres) for (group, _), fit in fits.items()]
    )
    scores_by_run = dict(zip(fits, scores))
    nb_customers = max((sum(fit.sizes) for fit in fits.values()), default=0)
    rows = []
    for group, k in runs:
        space, fit, results = (
            list(FEATURE_SPACES)[group],
            fits.get((group, k)),
            [None] * 4,
        )
        if fit and len(fit.centres) == k:
            centres = fit.centres[:, : len(FEATURE_SPACES[space])].tolist()
            results = centres, fit.inertia, *scores_by_run[group, k]
        rows.append((space, k, nb_customers, *results))
    return create_local_df(
        spark,
        rows,
        "feature_set string, k int, nb_customers bigint, centres array<array<double>>,"
        " inertia double, silhouette double, davies_bouldin double",
    )


def kmeans_replication(
    spark: SparkSession,
    input_dir: InputSource,
    ks: Sequence[int] = SWEEP_K_VALUES,
    seed: int = 0,
) -> DataFrame:
    """Measure stability for each k as the adjusted Rand index between fits on two random halves."""
    customers = seeded_split(
        materialize_scaled_customers(spark, input_dir), CUSTOMER_KEY, seed=seed
    )
    points = Points.of(customers, CUSTOMER_KEY, Z_RFMS, "half")
    fits = fit_kmeans(points, [(half, k) for half in (1, 2) for k in ks], seed)
    ks = [k for k in ks if (1, k) in fits and (2, k) in fits]
    if not ks:
        return create_local_df(spark, [], "k int, nb_customers bigint, ari double")
    labellers = {
        f"by_{half}_{k}": (Z_RFMS, fit.labeller()) for (half, k), fit in fits.items()
    }
    pair_structs = ", ".join(
        f"struct({k} as k, by_1_{k} as first, by_2_{k} as second)" for k in ks
    )
    labels = label_points(customers.select(*Z_RFMS), labellers).selectExpr(
        f"inline(array({pair_structs}))"
    )
    agreement = adjusted_rand_index(labels, "first", "second", ["k"])
    return agreement.selectExpr("k", "nb_rows as nb_customers", "ari")


def dbscan_eps_scan(
    spark: SparkSession,
    input_dir: InputSource,
    eps_values: Sequence[float] = SCAN_EPS_VALUES,
    min_samples: int = DBSCAN_PARAMS.min_samples,
) -> DataFrame:
    """Count the DBSCAN clusters at each eps value, to find a useful search range."""
    param_grid = [DbscanParams(eps, min_samples) for eps in eps_values]
    dbscan = Dbscan(
        materialize_scaled_customers(spark, input_dir), CUSTOMER_KEY, Z_RFMS, param_grid
    )
    return dbscan.counts().drop("min_samples")


def dbscan_sweep(
    spark: SparkSession,
    input_dir: InputSource,
    eps_values: Sequence[float] = SWEEP_EPS_VALUES,
    min_samples_values: Sequence[int] = SWEEP_MIN_SAMPLES_VALUES,
) -> DataFrame:
    """Grid-search the DBSCAN parameters, scoring noise as an additional cluster."""
    param_grid = [
        DbscanParams(eps, min_samples)
        for min_samples in min_samples_values
        for eps in eps_values
    ]
    labelled = Dbscan(
        materialize_scaled_customers(spark, input_dir), CUSTOMER_KEY, Z_RFMS, param_grid
    ).labels()
    labelled = materialize(labelled.select(SETTING_COL, CUSTOMER_KEY, *Z_RFMS, CLUSTER))
    scorecards = compute_scorecards(
        Points.of(labelled, CUSTOMER_KEY, Z_RFMS, SETTING_COL), len(param_grid)
    )
    rows = [(*params, *scorecard) for params, scorecard in zip(param_grid, scorecards)]
    return create_local_df(
        spark, rows, f"eps double, min_samples int, {SCORECARD_SCHEMA}"
    ).select(
        "min_samples", "eps", "nb_clusters", "nb_noise", "silhouette", "davies_bouldin"
    )


def store_candidates(
    input_dir: InputSource, output: OutputFolder, seed: int = 0
) -> DataFrame:
    """Write and return ``candidate_labels``: customers with one label column per candidate.

    The k-means models are saved in ``candidate_scaling``, ``candidate_state_codes`` and
    ``candidate_centres``.
    """
    spark = output.spark
    customers = _materialize_clustering_features(spark, input_dir)
    state_codes = customers.select(STATE_COL, STATE_CODE).distinct()
    fits, dbscan_labelled, tree, *_ = run_concurrently(
        spark,
        lambda: _fit_runs(customers, KMEANS_CANDIDATES, seed),
        lambda: assign_dbscan_labels(customers),
        lambda: fit_ward_tree(customers, seed),
        lambda: output.write(
            "candidate_scaling", FeatureScaler.fit(customers, RFMS).to_frame(spark)
        ),
        lambda: output.write("candidate_state_codes", state_codes),
    )
    centres = [
        (name, FEATURE_SPACES[CANDIDATES[name]], fit.centres.tolist())
        for name, fit in fits.items()
    ]
    schema = "run_name string, coordinates array<string>, centres array<array<double>>"
    output.write(
        "candidate_centres", create_local_df(spark, centres, schema).coalesce(1)
    )
    labellers = {
        name: (FEATURE_SPACES[CANDIDATES[name]], fit.labeller())
        for name, fit in fits.items()
    }
    labellers |= {f"ward_{k}": (Z_RFMS, tree.labeller(k)) for k in WARD_CLUSTER_COUNTS}
    dbscan_labelled = dbscan_labelled.select(
        *customers.columns, col(CLUSTER).alias("dbscan")
    )
    labelled = label_points(dbscan_labelled, labellers).select(
        *customers.columns, *CANDIDATES
    )
    return output.write("candidate_labels", labelled)


def compare_segmentations(
    spark: SparkSession,
    input_dir: InputSource,
    output_dir: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Fit the seven candidate segmentations and score each in its own feature space.

    Writes ``candidate_comparison`` in addition to the tables written by ``store_candidates``.
    """
    output = OutputFolder(spark, output_dir)
    labelled = store_candidates(input_dir, output, seed)
    spaces = [FEATURE_SPACES[space] for space in CANDIDATES.values()]
    scorecards = compute_scorecards(
        Points.in_spaces(labelled, CUSTOMER_KEY, spaces, list(CANDIDATES)), len(spaces)
    )
    rows = [
        (name, len(space), *scorecard)
        for name, space, scorecard in zip(CANDIDATES, spaces, scorecards)
    ]
    comparison = create_local_df(
        spark, rows, f"run_name string, nb_features int, {SCORECARD_SCHEMA}"
    )
    return output.write("candidate_comparison", comparison.coalesce(1))


def candidate_profiles(
    spark: SparkSession, input_dir: InputSource, seed: int = 0
) -> DataFrame:
    """Profile the segments of all seven candidates, to judge which make business sense."""
    labelled = store_candidates(input_dir, OutputFolder(spark), seed)
    unpivoted = labelled.unpivot(RFMS, list(CANDIDATES), "run_name", CLUSTER)
    return cluster_profile(unpivoted, RFMS, by=["run_name"])


def segmentation_agreement(
    spark: SparkSession, input_dir: InputSource, seed: int = 0
) -> DataFrame:
    """Compute the adjusted Rand index for each pair of candidate segmentations."""
    pair_structs = ", ".join(
        f"struct('{a}' as run_a, '{b}' as run_b, {a} as label_a, {b} as label_b)"
        for a, b in combinations(CANDIDATES, 2)
    )
    labelled = store_candidates(input_dir, OutputFolder(spark), seed)
    labels = labelled.selectExpr(f"inline(array({pair_structs}))")
    agreement = adjusted_rand_index(labels, "label_a", "label_b", ["run_a", "run_b"])
    return agreement.selectExpr("run_a", "run_b", "nb_rows as nb_customers", "ari")
