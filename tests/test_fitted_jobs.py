"""Test model-fitting, approximate and sampling jobs against brute force on the sample tables."""

from datetime import timedelta
from functools import cached_property
from inspect import signature
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from buyerscope.cli import JOBS
from buyerscope.operators.customers import CUSTOMER_KEY, RFM, RFMS
from buyerscope.plans import backtest_sql, cleaning_sql, features_sql, scoring_sql
from buyerscope.plans.features import read_scaled_customers
from buyerscope.plans.scoring import DEPLOYED_CENTRES
from buyerscope.plans.segmentation import FEATURE_SPACES, fit_ward_tree
from buyerscope.plans.selection import CANDIDATES, kmeans_replication
from buyerscope.sources.schemas import RAW_SCHEMAS
from tests import brute_force
from tests.ahead import run_ahead
from tests.comparing import run_sql
from tests.marketplaces import DST_GAP_TIMESTAMP, make_clean_rows, write_marketplace


class SampleReference:
    """SQL and NumPy reference results for the sample tables, sorted by customer key."""

    def __init__(self, input_dir):
        self.folder = input_dir
        self.persons = self.sql(f"from ({features_sql.CUSTOMER_RFMS}) order by 1")
        encoded = self.sql(f"from ({features_sql.ENCODED_STATES}) order by 1")
        self.spaces = {
            name: encoded[columns].to_numpy(float)
            for name, columns in FEATURE_SPACES.items()
        }
        self.points = self.spaces["rfms"]
        self.between = {
            name: brute_force.pairwise_distances(x, x)
            for name, x in self.spaces.items()
        }
        self.deployed = brute_force.find_nearest_centres(self.points, DEPLOYED_CENTRES)
        self.orders = self.sql(features_sql.COUNTED_ORDERS).astype({"paid": float})

    def sql(self, query):
        return run_sql(self.folder, query).to_pandas()

    def snapshot(self, cutoff):
        grouped = self.orders[self.orders.order_purchase_timestamp < cutoff].groupby(
            CUSTOMER_KEY
        )
        last_order_time = (
            grouped.order_purchase_timestamp.max().astype("datetime64[s]").astype(int)
        )
        return np.column_stack(
            [
                grouped.size(),
                last_order_time,
                grouped.paid.sum(),
                grouped.review_score.mean(),
            ]
        )

    @cached_property
    def ward_heights(self):
        return brute_force.ward_heights(self.points)

    def assert_scores(self, row, space, labels):
        if len(set(labels)) < 2:
            assert np.isnan([row.silhouette, row.davies_bouldin]).all()
            return
        expected_silhouette = brute_force.silhouette_samples(
            self.between[space], labels
        ).mean()
        assert row.silhouette == pytest.approx(expected_silhouette, abs=0.02)
        expected_davies_bouldin = brute_force.davies_bouldin(self.spaces[space], labels)
        assert row.davies_bouldin == pytest.approx(expected_davies_bouldin)

    def assert_profile(self, profile, labels, features=RFMS):
        assert sorted(profile.cluster) == sorted(set(labels) - {-1})
        for row in profile.to_dict("records"):
            members = self.persons[labels == row["cluster"]][features].astype(float)
            assert row["cluster_name"] == f"Cluster {row['cluster'] + 1}"
            assert row["nb_customers"] == len(members)
            assert row["prop_customers"] == pytest.approx(len(members) / len(labels))
            for (statistic, name), expected in (
                members.agg(["mean", "max", "min"]).stack().items()
            ):
                actual = row[f"{statistic}_{name}"]
                if name == "last_order_time":
                    assert actual.timestamp() == int(expected)
                else:
                    assert float(actual) == pytest.approx(expected)


@pytest.fixture(scope="module")
def sample(sample_dir):
    return SampleReference(sample_dir)


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture
def stored(outputs, case, result):
    """Return a function that reads an output table written by the job under test."""
    result(case)
    return lambda name: pd.read_parquet(outputs / case / name)


@pytest.fixture(scope="module")
def result(request, spark, sample_dir, outputs):
    def run_job(name):
        writes_output = "output_dir" in signature(JOBS[name]).parameters
        options = {"output_dir": str(outputs / name)} if writes_output else {}
        result_pdf = JOBS[name](spark, sample_dir, **options).toArrow().to_pandas()
        return result_pdf.sort_values(list(result_pdf.columns[:2]), ignore_index=True)

    with run_ahead(request, "result", run_job) as get_result:
        yield get_result


def parametrize_job(name):
    return pytest.mark.parametrize("case", [name])


def to_matrix(rows):
    return np.array(list(rows))


@parametrize_job("segment_customers")
def test_selected_segmentation_is_near_optimal(case, result, sample):
    actual = result(case)
    assert actual.drop(columns="cluster").equals(sample.persons)
    brute_force.assert_near_optimal_kmeans(sample.points, actual.cluster.to_numpy(), 5)


@parametrize_job("segment_report")
def test_segment_report_matches_selected_segmentation(case, result, sample):
    sample.assert_profile(result(case), result("segment_customers").cluster)


@pytest.mark.parametrize(
    "case, space",
    [("kmeans_rfm_segments", "rfm"), ("kmeans_state_segments", "rfms_state")],
)
def test_kmeans_is_near_optimal_on_other_feature_sets(case, space, result, sample):
    brute_force.assert_near_optimal_kmeans(
        sample.spaces[space], result(case).cluster.to_numpy(), 4
    )


@parametrize_job("kmeans_rfm_segments")
def test_stored_rfm_profile_matches_labels(case, result, stored, sample):
    sample.assert_profile(stored("rfm_segment_profile"), result(case).cluster, RFM)


@parametrize_job("kmeans_state_segments")
def test_stored_state_profile_includes_most_frequent_state(
    case, result, stored, sample
):
    profile = stored("state_segment_profile")
    sample.assert_profile(profile, result(case).cluster)
    modes = (
        result(case)
        .groupby("cluster")
        .customer_state.agg(lambda states: states.mode()[0])
    )
    assert dict(zip(profile.cluster, profile.mode_customer_state)) == modes.to_dict()


@parametrize_job("ward_segments")
def test_stored_ward_profiles_cover_both_cuts(case, result, stored, sample):
    profiles = stored("ward_segment_profile")
    for cut in "cluster_5", "cluster_4":
        sample.assert_profile(profiles[profiles.cut == cut], result(case)[cut])


@parametrize_job("dbscan_profile")
def test_stored_box_stats_include_noise_points(case, result, stored, sample):
    box_stats = stored("dbscan_box_stats").query("feature == 'total_payment_value'")
    spend = sample.persons.total_payment_value.astype(float)
    medians = spend.groupby(result("dbscan_segments").cluster).median().to_dict()
    assert -1 in medians and dict(
        zip(box_stats.cluster, box_stats["median"])
    ) == pytest.approx(medians)


@parametrize_job("compare_segmentations")
def test_stored_candidate_labels_match_standalone_jobs(case, stored, candidates):
    labels_pdf = stored("candidate_labels").sort_values(CUSTOMER_KEY)
    for name, (_, labels) in candidates.items():
        assert labels_pdf[name].tolist() == labels.tolist()


@parametrize_job("kmeans_sweep")
def test_kmeans_sweep_has_near_optimal_centres_and_matching_scores(
    case, result, sample
):
    assert len(result(case)) == 42
    for row in result(case).itertuples():
        points = sample.spaces[row.feature_set]
        centres = to_matrix(row.centres)
        labels = brute_force.find_nearest_centres(points, centres)
        brute_force.assert_near_optimal_kmeans(points, labels, row.k)
        assert row.nb_customers == len(points)
        assert row.inertia == pytest.approx(((points - centres[labels]) ** 2).sum())
        sample.assert_scores(row, row.feature_set, labels)


def test_kmeans_replicates_only_at_true_cluster_count(spark, tmp_path):
    rng = np.random.default_rng(0)
    true_centres = [(0, 10, 5), (300, 10, 1), (300, 900, 5)]
    purchases = [
        (
            f"u{n}",
            DST_GAP_TIMESTAMP + timedelta(rng.normal(day)),
            f"{rng.normal(spend, 3):.2f}",
            score,
        )
        for n, (day, spend, score) in enumerate(true_centres * 100)
    ]
    input_dir = write_marketplace(tmp_path, make_clean_rows(purchases))
    ari_by_k = {
        row.k: row.ari
        for row in kmeans_replication(spark, input_dir, [3, 10]).collect()
    }
    assert ari_by_k[3] == 1 and ari_by_k[10] < 0.9


@parametrize_job("dbscan_segments")
def test_dbscan_segments_match_brute_force(case, result, sample):
    labels, is_core = brute_force.dbscan(sample.between["rfms"], 1.5, 50)
    assert result(case).cluster.tolist() == labels.tolist()
    assert result(case).is_core.tolist() == is_core.tolist()


@parametrize_job("dbscan_profile")
def test_dbscan_profile_includes_noise_in_proportion_denominator(case, result, sample):
    sample.assert_profile(
        result(case), brute_force.dbscan(sample.between["rfms"], 1.5, 50)[0]
    )


@parametrize_job("dbscan_eps_scan")
def test_eps_scan_counts_match_brute_force(case, result, sample):
    assert len(result(case)) == 8
    for eps, *counts in result(case).itertuples(index=False):
        labels, is_core = brute_force.dbscan(sample.between["rfms"], eps, 50)
        assert counts == [labels.max() + 1, is_core.sum(), (labels < 0).sum()]


@parametrize_job("dbscan_sweep")
def test_dbscan_sweep_scores_noise_as_a_cluster(case, result, sample):
    assert len(result(case)) == 12
    for row in result(case).itertuples():
        labels, _ = brute_force.dbscan(sample.between["rfms"], row.eps, row.min_samples)
        assert (row.nb_clusters, row.nb_noise) == (labels.max() + 1, (labels < 0).sum())
        sample.assert_scores(row, "rfms", labels)


@parametrize_job("ward_segments")
def test_ward_cuts_are_nested_with_near_exact_inertia(case, result, sample):
    labels_5 = result(case).cluster_5.to_numpy()
    labels_4 = result(case).cluster_4.to_numpy()
    for k, labels in (5, labels_5), (4, labels_4):
        exact_inertia = brute_force.ward_inertia(sample.ward_heights, k)
        assert set(labels) == set(range(k))
        assert brute_force.inertia(sample.points, labels) <= 1.15 * exact_inertia
    candidate_merges = [
        np.where(labels_5 == a, b, labels_5) for a, b in combinations(range(5), 2)
    ]
    best_merge = min(
        candidate_merges, key=lambda labels: brute_force.inertia(sample.points, labels)
    )
    assert brute_force.adjusted_rand_index(best_merge, labels_4) == pytest.approx(1)


@parametrize_job("ward_dendrogram")
def test_dendrogram_is_consistent_and_matches_ward_cuts(case, result, sample):
    nodes = {row.node: row for row in result(case).itertuples()}
    assert nodes[1].nb_customers == len(sample.points) and max(nodes) <= 31
    internal_nodes = [node for node in nodes.values() if not np.isnan(node.height)]
    assert len(nodes) == 2 * len(internal_nodes) + 1
    for node in internal_nodes:
        left = nodes[2 * node.node]
        right = nodes[2 * node.node + 1]
        sizes = left.nb_customers, right.nb_customers
        assert sum(sizes) == node.nb_customers
        assert np.average([left.centre, right.centre], 0, sizes) == pytest.approx(
            node.centre, abs=1e-9
        )
        distance = np.linalg.norm(left.centre - right.centre)
        assert node.height == pytest.approx(
            np.sqrt(2 * np.prod(sizes) / sum(sizes)) * distance
        )
        assert not (left.height > node.height or right.height > node.height)
    split_ids = [
        node.node for node in sorted(internal_nodes, key=lambda node: -node.height)[:4]
    ]
    cluster_sizes = [
        row.nb_customers
        for n, row in nodes.items()
        if n // 2 in split_ids and n not in split_ids
    ]
    assert sorted(cluster_sizes) == sorted(
        result("ward_segments").cluster_5.value_counts()
    )


@pytest.fixture
def candidates(result, sample):
    k6_centres = (
        result("kmeans_sweep").query("feature_set == 'rfms' and k == 6").centres.item()
    )
    return {
        "kmeans_rfm_4": ("rfm", result("kmeans_rfm_segments").cluster),
        "kmeans_rfms_5": ("rfms", result("segment_customers").cluster),
        "kmeans_rfms_6": (
            "rfms",
            brute_force.find_nearest_centres(sample.points, to_matrix(k6_centres)),
        ),
        "kmeans_state_4": ("rfms_state", result("kmeans_state_segments").cluster),
        "dbscan": ("rfms", result("dbscan_segments").cluster),
        "ward_5": ("rfms", result("ward_segments").cluster_5),
        "ward_4": ("rfms", result("ward_segments").cluster_4),
    }


@parametrize_job("compare_segmentations")
def test_comparison_metrics_match_standalone_job_labels(
    case, result, sample, candidates
):
    assert sorted(result(case).run_name) == sorted(candidates)
    for row in result(case).itertuples():
        space, labels = candidates[row.run_name]
        labels = np.asarray(labels)
        sizes = np.bincount(labels[labels >= 0])
        assert (row.nb_customers, row.nb_features) == sample.spaces[space].shape
        assert (row.nb_clusters, row.smallest_cluster) == (len(sizes), sizes.min())
        assert row.nb_noise == (labels < 0).sum()
        assert row.inertia == pytest.approx(
            brute_force.inertia(sample.spaces[space], labels)
        )
        sample.assert_scores(row, space, labels)


@parametrize_job("candidate_profiles")
def test_profiles_cover_every_candidate(case, result, sample, candidates):
    for name, (_, labels) in candidates.items():
        sample.assert_profile(result(case)[result(case).run_name == name], labels)


@parametrize_job("segmentation_agreement")
def test_agreement_covers_every_pair_of_candidates(case, result, candidates):
    assert len(result(case)) == 21
    for row in result(case).itertuples():
        label_pair = candidates[row.run_a][1], candidates[row.run_b][1]
        assert row.ari == pytest.approx(brute_force.adjusted_rand_index(*label_pair))


@parametrize_job("silhouette_score")
def test_mean_silhouette_matches_brute_force(case, result, sample):
    expected = brute_force.silhouette_samples(
        sample.between["rfms"], sample.deployed
    ).mean()
    assert result(case).iloc[0].tolist() == pytest.approx(
        [len(sample.points), 5, expected], abs=0.01
    )


@parametrize_job("silhouette_profile")
def test_silhouettes_are_ranked_within_each_segment(case, result, sample):
    actual = result(case)
    expected = brute_force.silhouette_samples(sample.between["rfms"], sample.deployed)
    assert np.abs(actual.silhouette - expected).max() <= 0.02
    sorted_pdf = actual.sort_values(
        ["silhouette", CUSTOMER_KEY], ascending=[False, True]
    )
    for _, members in sorted_pdf.groupby("cluster"):
        assert members.row_rank.tolist() == list(range(1, len(members) + 1))
        assert np.allclose(members.cluster_mean, members.silhouette.mean())


@parametrize_job("pca_projection")
def test_pca_projection_uses_leading_eigenvectors(case, result, sample):
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(sample.points.T))
    axes = np.array([v * np.sign(v[np.abs(v).argmax()]) for v in eigenvectors.T[:1:-1]])
    actual_axes = result("pca_axes").pivot(index="component", columns="feature")
    assert actual_axes.loading[FEATURE_SPACES["rfms"]].to_numpy() == pytest.approx(
        axes, abs=1e-9
    )
    explained_ratios = eigenvalues[:1:-1] / eigenvalues.sum()
    assert actual_axes.cumulative_ratio.iloc[:, 0].tolist() == pytest.approx(
        explained_ratios.cumsum()
    )
    assert np.allclose(result(case)[["pc1", "pc2"]], sample.points @ axes.T, atol=1e-9)
    assert result(case).cluster.tolist() == sample.deployed.tolist()


@parametrize_job("fit_anchor_models")
def test_anchor_models_are_fitted_only_on_data_before_cutoff(case, result, sample):
    assert len(result(case)) == 8
    for _, rows in result(case).groupby("anchor"):
        rows = rows.set_index("feature").loc[RFMS]
        features = sample.snapshot(rows.cutoff.iloc[0])
        scaled = np.nan_to_num(
            (features - rows.mean_value.to_numpy()) / rows.deviation.to_numpy()
        )
        assert set(rows.nb_customers) == {len(features)}
        assert np.allclose(scaled, brute_force.standardise(features))
        labels = brute_force.find_nearest_centres(
            scaled, to_matrix(rows.centre_values).T
        )
        brute_force.assert_near_optimal_kmeans(scaled, labels, 5)


@parametrize_job("segment_drift")
def test_drift_compares_frozen_and_refitted_models(case, result, sample):
    schedule = sample.sql(
        f"from ({backtest_sql.SCHEDULE}) where step > 0 order by 1, 2"
    )
    assert result(case).cutoff.tolist() == schedule.cutoff.tolist()
    anchors = result("fit_anchor_models").set_index(["anchor", "feature"])
    for row in result(case).itertuples():
        anchor = anchors.loc[row.anchor].loc[RFMS]
        features = sample.snapshot(row.cutoff)
        assert to_matrix(row.frozen_centres) == pytest.approx(
            to_matrix(anchor.centre_values).T
        )
        anchor_scaled = brute_force.standardise(
            features, sample.snapshot(anchor.cutoff.iloc[0])
        )
        frozen_labels = brute_force.find_nearest_centres(
            anchor_scaled, to_matrix(row.frozen_centres)
        )
        refit_labels = brute_force.find_nearest_centres(
            brute_force.standardise(features), to_matrix(row.refit_centres)
        )
        brute_force.assert_near_optimal_kmeans(
            brute_force.standardise(features), refit_labels, 5
        )
        assert row.nb_customers == len(features)
        assert row.ari == pytest.approx(
            brute_force.adjusted_rand_index(frozen_labels, refit_labels)
        )


@parametrize_job("maintenance_horizon")
def test_maintenance_horizon_ari_series_matches_drift(case, result):
    ari_series = result("segment_drift").groupby("anchor").ari.apply(list)
    assert to_matrix(result(case).ari_series) == pytest.approx(to_matrix(ari_series))


@parametrize_job("monthly_refit")
def test_monthly_refit_compares_with_previous_month(case, result, sample):
    months = result(case)
    last_purchase = sample.orders.order_purchase_timestamp.max()
    assert months.cutoff.iloc[-2] <= last_purchase < months.cutoff.iloc[-1]
    assert months.cutoff.dt.is_month_start.all() and np.isnan(months.ari_previous[0])
    for row in months.itertuples():
        features = sample.snapshot(row.cutoff)
        labels = brute_force.find_nearest_centres(
            brute_force.standardise(features), to_matrix(row.centres)
        )
        brute_force.assert_near_optimal_kmeans(
            brute_force.standardise(features), labels, 5
        )
        assert row.cluster_sizes.tolist() == np.bincount(labels).tolist()
        if row.Index:
            previous_month = months.iloc[row.Index - 1]
            previous_scaled = brute_force.standardise(
                features, sample.snapshot(previous_month.cutoff)
            )
            previous_labels = brute_force.find_nearest_centres(
                previous_scaled, to_matrix(previous_month.centres)
            )
            expected_ari = brute_force.adjusted_rand_index(previous_labels, labels)
            assert row.ari_previous == pytest.approx(expected_ari)


@parametrize_job("split_customers")
def test_split_halves_have_similar_sizes_and_means(case, result, sample):
    first, second = (sample.points[result(case).half == half] for half in (1, 2))
    num_points = len(sample.points)
    assert len(first) + len(second) == num_points
    assert abs(len(first) - len(second)) <= 5 * np.sqrt(num_points)
    assert np.abs(first.mean(axis=0) - second.mean(axis=0)).max() <= 10 / np.sqrt(
        num_points
    )


@parametrize_job("sample_multi_item_orders")
def test_sampled_orders_include_all_items(case, result, sample):
    item_counts = sample.sql("from order_items").order_id.value_counts()
    sampled_counts = result(case).order_id.value_counts()
    assert (
        len(sampled_counts) == 3
        and sampled_counts.min() > 1
        and sampled_counts.equals(item_counts[sampled_counts.index])
    )


@parametrize_job("approx_cardinalities")
def test_approx_cardinalities_are_within_five_percent(case, result, sample):
    assert len(result(case)) == sum(map(len, RAW_SCHEMAS.values()))
    tables = {name: sample.sql(f"from {name}") for name in RAW_SCHEMAS}
    for row in result(case).itertuples():
        values = tables[row.table_name][row.column_name]
        assert row.nb_values == values.count()
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)


@parametrize_job("approx_payment_quartiles")
def test_approx_quartile_rank_error_is_within_half_a_percent(case, result, sample):
    orders = sample.sql(cleaning_sql.CLEANED_ORDERS)
    groups = {
        "category": orders.preferred_product_category_name,
        "state": orders.customer_state,
    }
    assert len(result(case)) == sum(values.nunique() for values in groups.values())
    for row in result(case).itertuples():
        payments = orders.total_payment_value[
            groups[row.dimension] == row.group_value
        ].astype(float)
        assert row.nb_orders == len(payments)
        for quantile, estimate in (0.25, row.q1), (0.5, row.median), (0.75, row.q3):
            assert (payments < estimate).sum() <= (quantile + 0.005) * len(payments) + 1
            assert (payments <= estimate).sum() >= (quantile - 0.005) * len(
                payments
            ) - 1


@parametrize_job("segment_profile_formatted")
def test_segment_profile_formatting(case, result, sample):
    profile = sample.sql(f"from ({scoring_sql.SEGMENT_PROFILE}) order by cluster")
    for name, pattern in {
        "nb_customers": "{:,}",
        "prop_customers": "{:.2%}",
        "mean_last_order_time": "{:%Y-%m-%d}",
        "max_total_payment_value": "{:,.2f}",
        "min_mean_review_score": "{:.0f}",
        "mode_customer_state": "{}",
    }.items():
        assert result(case)[name].tolist() == [
            pattern.format(value) for value in profile[name]
        ]


def assert_diagnostics(actual, sample, space):
    """Check one run's PCA coordinates and silhouettes. Rows must be sorted by customer key."""
    centred = sample.spaces[space] - sample.spaces[space].mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    axes = axes[:2] * np.sign(axes[[0, 1], np.abs(axes[:2]).argmax(axis=1)])[:, None]
    assert actual[["pc1", "pc2"]].to_numpy() == pytest.approx(
        centred @ axes.T, abs=1e-6
    )
    explained_ratios = singular_values**2 / (singular_values**2).sum()
    assert actual.explained_ratio_2.to_numpy() == pytest.approx(explained_ratios[1])
    if actual.cluster.nunique() > 1:
        expected = brute_force.silhouette_samples(
            sample.between[space], actual.cluster.to_numpy()
        )
        assert np.abs(actual.silhouette.to_numpy() - expected).max() <= 0.02


@parametrize_job("candidate_diagnostics")
def test_diagnostics_use_each_candidates_feature_space(case, result, stored, sample):
    labels = stored("candidate_labels").sort_values(CUSTOMER_KEY)
    for run_name, actual in result(case).groupby("run_name"):
        assert actual.cluster.tolist() == labels[run_name].tolist()
        assert_diagnostics(actual, sample, CANDIDATES[run_name])
    num_customers = len(sample.persons)
    counts_by_run = stored("run_box_stats").groupby("run_name").nb_values
    non_null_counts = sample.persons.count()
    assert counts_by_run.sum().to_dict() == {
        run_name: non_null_counts[RFM if space == "rfm" else RFMS].sum()
        for run_name, space in CANDIDATES.items()
    }
    assert stored("run_histograms").cluster.min() == 0
    assert stored("run_state_counts").nb_customers.sum() == num_customers
    assert stored("run_grids").nb_customers.sum() >= 6 * num_customers
    assert stored("candidate_centres").centres.map(len).tolist() == [4, 5, 6, 4]


@pytest.mark.parametrize(
    "case, table, column, space",
    [
        ("kmeans_rfm_segments", "rfm_segments", "cluster", "rfm"),
        ("kmeans_state_segments", "state_segments", "cluster", "rfms_state"),
        ("dbscan_segments", "dbscan_segments", "cluster", "rfms"),
        ("ward_segments", "ward_segments", "cluster_4", "rfms"),
    ],
)
def test_segment_diagnostics_accepts_any_stored_labels(
    case, table, column, space, spark, result, outputs, sample
):
    labels = result(case)[column]
    path = str(outputs / case / table)
    actual = JOBS["segment_diagnostics"](
        spark, path, column=column, feature_set=space
    ).toPandas()
    actual = actual.sort_values(CUSTOMER_KEY)
    assert actual.cluster.tolist() == labels.tolist()
    assert_diagnostics(actual, sample, space)


@parametrize_job("tsne_projection")
def test_tsne_preserves_nearest_neighbours(case, result, sample):
    actual = result(case)
    num_points = len(sample.points)
    assert actual.cluster.tolist() == sample.deployed.tolist()
    embedding = actual[["x", "y"]].to_numpy()
    self_mask = np.diag(np.full(num_points, np.inf))
    neighbours = np.argsort(
        brute_force.pairwise_distances(embedding, embedding) + self_mask, kind="stable"
    )[:, :40]
    input_distances = sample.between["rfms"] + self_mask
    closer_counts = [
        np.sort(row).searchsorted(row[indices])
        for row, indices in zip(input_distances, neighbours)
    ]
    ranks = 1 + np.array(closer_counts)
    assert (ranks <= 40).mean() >= 0.6
    assert (
        1 - np.maximum(ranks - 40, 0).sum() / (20 * num_points * (2 * num_points - 121))
        >= 0.99
    )


@pytest.fixture(scope="module")
def odd_sample(odd_dir):
    return SampleReference(odd_dir)


@pytest.mark.parametrize("tables", ["sample", "odd_sample"])
def test_ward_has_small_leaves_and_near_exact_inertia_across_seeds(
    large_spark, request, tables
):
    tables = request.getfixturevalue(tables)
    customers_df = read_scaled_customers(large_spark, tables.folder)
    for tree in (fit_ward_tree(customers_df, seed) for seed in range(1, 4)):
        leaves = pd.DataFrame(tables.points).groupby(
            tree.labeller(len(tree.sites))(tables.points)
        )
        has_identical_points = leaves.nunique().max(axis=1) == 1
        assert (
            has_identical_points | (leaves.size() < 0.02 * len(tables.points))
        ).all()
        for k in range(2, 6):
            actual_inertia = brute_force.inertia(
                tables.points, tree.labeller(k)(tables.points)
            )
            assert actual_inertia <= 1.15 * brute_force.ward_inertia(
                tables.ward_heights, k
            )


def test_all_algorithms_on_edge_case_rows_with_large_table_plans(
    large_spark, odd_sample
):
    actual = JOBS["candidate_diagnostics"](large_spark, odd_sample.folder).toPandas()
    for run_name, rows in actual.sort_values(CUSTOMER_KEY).groupby("run_name"):
        space = CANDIDATES[run_name]
        labels = rows.cluster.to_numpy()
        assert_diagnostics(rows, odd_sample, space)
        if run_name.startswith("kmeans"):
            brute_force.assert_near_optimal_kmeans(
                odd_sample.spaces[space], labels, int(run_name[-1])
            )
        elif run_name == "dbscan":
            expected, _ = brute_force.dbscan(odd_sample.between[space], 1.5, 50)
            assert labels.tolist() == expected.tolist()
