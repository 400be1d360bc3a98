"""Tests for degenerate inputs: empty tables, identical customers and a few days of history."""

from datetime import datetime, timedelta

import pytest

from buyerscope.cli import JOBS
from tests.ahead import run_ahead
from tests.marketplaces import make_clean_rows, write_marketplace

NOON = datetime(2018, 3, 10, 12)
PURCHASES = {
    "empty": [],
    "twins": [(f"u{n}", NOON, "0.10", None) for n in range(3)],
    "brief": [
        (f"u{n}", NOON + timedelta(n), f"{n * n}.50", 1 + n % 5) for n in range(9)
    ],
}
EXTERNAL_INPUT_JOB_PREFIXES = (
    "ingest_",
    "infer_",
    "reload_",
    "stream_",
    "audit_",
    "segment_from_",
    "segment_diagnostics",
)
# Expected row counts for jobs that return rows even when the input tables are empty.
FIXED_ROW_COUNTS = {
    "approx_cardinalities": 51,
    "cleaning_report": 3,
    "column_cardinalities": 24,
    "compare_segmentations": 7,
    "correlation_matrix": 484,
    "customer_distributions": 100,
    "customer_key_check": 1,
    "dbscan_eps_scan": 8,
    "dbscan_sweep": 12,
    "duplicate_key_report": 7,
    "freeze_deployed_model": 1,
    "kmeans_sweep": 42,
    "null_profile": 43,
    "numeric_summary": 23,
    "range_checks": 30,
    "segment_inertia": 5,
    "silhouette_score": 1,
    "table_shapes": 10,
    "timestamp_summary": 8,
}
EXPECTED = {
    ("twins", "scale_rfms"): {
        "z_total_payment_value": [0] * 3,
        "z_mean_review_score": [0] * 3,
    },
    ("twins", "scale_rfms_frozen"): {"z_last_order_time": [0] * 3},
    ("twins", "segment_customers"): {"cluster": [0] * 3},
    ("twins", "ward_dendrogram"): {"nb_customers": [3], "height": [None]},
    ("twins", "kmeans_sweep"): {"centres": [None] * 42, "nb_customers": [3] * 42},
    ("twins", "tsne_projection"): {"x": [0] * 3},
    ("twins", "candidate_diagnostics"): {
        "pc1": [0] * 21,
        "explained_ratio_1": [None] * 21,
        "silhouette": [None] * 21,
    },
    ("twins", "pca_axes"): {"loading": []},
    ("twins", "pca_projection"): {"pc1": [0] * 3},
    ("twins", "silhouette_profile"): {"silhouette": [None] * 3, "row_rank": [1, 2, 3]},
    ("twins", "davies_bouldin_score"): {"scatter": [0], "davies_bouldin": [None]},
    ("twins", "segment_migration"): {"from_cluster": [-1], "share": [1]},
    ("twins", "segment_stability"): {
        "nb_customers": [3] * 16 + [0] * 11 + [3] * 5,
        "ari": [1] * 32,
    },
    ("brief", "monthly_refit"): {
        "nb_customers": [0, 0, 0, 9],
        "ari_previous": [None] * 4,
    },
    ("twins", "maintenance_horizon"): {
        "ari_series": [[None] * 16] * 2,
        "nb_days": [None] * 2,
    },
    ("brief", "upsert_customer_rfms"): {"first_step": [11] * 5 + [12] * 4},
    ("brief", "dbscan_segments"): {"cluster": [-1] * 9, "is_core": [False] * 9},
}


@pytest.fixture(scope="module")
def result(request, spark, tmp_path_factory):
    input_dirs = {
        name: write_marketplace(
            tmp_path_factory.mktemp(name), make_clean_rows(purchases)
        )
        for name, purchases in PURCHASES.items()
    }

    def run_case(case):
        dataset, job = case
        return JOBS[job](spark, input_dirs[dataset]).toArrow()

    with run_ahead(request, "result", run_case) as get_result:
        yield get_result


@pytest.mark.parametrize(
    "case",
    [("empty", job) for job in JOBS if not job.startswith(EXTERNAL_INPUT_JOB_PREFIXES)],
    ids="-".join,
)
def test_job_handles_empty_tables(case, result):
    assert len(result(case)) == FIXED_ROW_COUNTS.get(case[1], 0)


@pytest.mark.parametrize("case", EXPECTED, ids="-".join)
def test_job_output_on_degenerate_input(case, result):
    actual = result(case)
    actual = actual.sort_by([(name, "ascending") for name in actual.column_names[:2]])
    assert actual.select(list(EXPECTED[case])).to_pydict() == EXPECTED[case]
