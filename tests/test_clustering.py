"""Test k-means, Ward and cluster metrics on synthetic data against known values and brute force."""

import numpy as np
import pytest

from buyerscope.operators.agreement import adjusted_rand_index
from buyerscope.operators.batches import BLOCK_ROWS, close_site
from buyerscope.operators.clusterings import Clusterings
from buyerscope.operators.kmeans import fit_kmeans
from buyerscope.operators.microclusters import (
    micro_clusters,
    compute_squared_deviations,
)
from buyerscope.operators.pca import PrincipalAxes
from buyerscope.operators.points import (
    Points,
    assign_nearest_centre,
    compute_cluster_stats,
)
from buyerscope.operators.scorecard import compute_scorecards
from buyerscope.operators.silhouette import (
    compute_mean_silhouettes,
    compute_point_silhouettes,
)
from buyerscope.operators.ward import fit_ward
from buyerscope.sources.literals import create_local_df
from tests import brute_force
from tests.point_clouds import make_points, make_points_df, names, make_skewed_cloud

COLLINEAR_POINTS = np.array([[0.0], [1.0], [4.0], [6.0]])


def test_micro_clusters_preserve_count_mean_and_variance(spark):
    values = make_skewed_cloud(5_000)
    [summary] = micro_clusters(make_points(spark, values), 700).values()
    assert len(summary.weights) <= 700
    assert summary.weights.sum() == len(values)
    assert np.average(summary.centres, 0, summary.weights) == pytest.approx(
        values.mean(axis=0)
    )
    assert compute_squared_deviations(summary).sum() == pytest.approx(
        values.var(axis=0).sum() * len(values)
    )


def test_close_site_maps_each_site_to_itself():
    sites = np.unique(make_skewed_cloud(3_000), axis=0)
    assert close_site(sites, sites).tolist() == list(range(len(sites)))


def test_task_memory_does_not_grow_with_model_count(spark):
    num_points, num_models = 60_000, 20

    def assign_first_site(batch, sites):
        if len(batch) * num_models > BLOCK_ROWS:
            raise MemoryError(f"{len(batch)} points at once")
        return np.zeros(len(batch), dtype=np.int32)

    df = spark.range(num_points, numPartitions=1).selectExpr("id", "double(id) as x")
    requests = [(0, np.array([[float(n)]])) for n in range(num_models)]
    cluster_stats = compute_cluster_stats(
        Points.of(df, "id", ["x"]), requests, assign_first_site
    )
    assert [(s.weights[0], s.centres[0, 0]) for s in cluster_stats] == [
        (num_points, (num_points - 1) / 2)
    ] * num_models


def test_kmeans_is_near_optimal_and_independent_of_partitioning_and_other_groups(spark):
    values = make_skewed_cloud(6_000)
    single_group_fits = fit_kmeans(
        make_points(spark, values), [(0, 3), (0, 8)], summary_size=600
    )
    grouped_points = make_points(
        spark, np.concatenate([values, -values]), groups=np.repeat([4, 1], len(values))
    )
    repartitioned_points = Points(
        grouped_points.rows.repartition(5), "id", grouped_points.coordinates
    )
    multi_group_fits = fit_kmeans(
        repartitioned_points, [(1, 2), (4, 8), (9, 2)], summary_size=600
    )
    assert set(multi_group_fits) == {(1, 2), (4, 8)}
    assert multi_group_fits[4, 8].centres == pytest.approx(
        single_group_fits[0, 8].centres
    )
    for (_, k), fit in single_group_fits.items():
        labels = brute_force.find_nearest_centres(values, fit.centres)
        brute_force.assert_near_optimal_kmeans(values, labels, k)
        assert fit.sizes == np.bincount(labels).tolist()
        assert fit.inertia == pytest.approx(((values - fit.centres[labels]) ** 2).sum())


def test_kmeans_with_zero_tolerance_converges_to_cluster_means(spark):
    values = make_skewed_cloud(1_500)
    fit = fit_kmeans(
        make_points(spark, values), [(0, 4)], summary_size=60, tolerance=0
    )[0, 4]
    means = brute_force.means(
        values, brute_force.find_nearest_centres(values, fit.centres)
    )
    assert fit.centres == pytest.approx(means)


def test_kmeans_finds_rare_points_among_duplicates_without_empty_clusters(spark):
    values = np.array([[-1.0]] * 2_000 + [[1.0]] * 2_000 + [[0.01], [0.02], [0.03]])
    fits = fit_kmeans(
        make_points(spark, values), [(0, 4), (0, 5), (0, 7)], summary_size=10
    )
    assert fits[0, 5].sizes == fits[0, 7].sizes == [2_000, 1, 1, 1, 2_000]
    assert sorted(fits[0, 4].sizes) == [1, 2, 2_000, 2_000]


def test_nearest_centre_breaks_ties_by_lowest_index(spark):
    labelled_df = assign_nearest_centre(
        make_points_df(spark, COLLINEAR_POINTS).drop("cluster"), ["x0"], [[7], [1], [7]]
    )
    actual = labelled_df.orderBy("id").select("cluster", "squared_distance").collect()
    assert actual == [(1, 1), (1, 0), (0, 9), (0, 1)]


def test_ward_tree_of_four_points(spark):
    tree = fit_ward(make_points(spark, COLLINEAR_POINTS))
    assert list(tree.heights.values()) == pytest.approx([1, 2, 6.363961])
    assert tree.labeller(2)(COLLINEAR_POINTS).tolist() in ([0, 0, 1, 1], [1, 1, 0, 0])
    assert sorted(tree.labeller(9)(COLLINEAR_POINTS)) == [0, 1, 2, 3]
    assert [row[:2] for row in tree.top_levels(1)] == [(1, 4), (2, 2), (3, 2)]


def test_ward_is_exact_when_distinct_points_fit_in_summary(spark):
    values = make_skewed_cloud(600)
    expected = brute_force.ward_heights(values)
    heights = list(fit_ward(make_points(spark, values)).heights.values())
    assert heights == pytest.approx(expected[expected > 0])


def test_approximate_ward_inertia_is_close_to_exact(spark):
    values = make_skewed_cloud(2_500)
    tree = fit_ward(make_points(spark, values), summary_size=700)
    exact_heights = brute_force.ward_heights(values)
    for k in range(2, 6):
        inertia = brute_force.inertia(values, tree.labeller(k)(values))
        assert inertia <= 1.15 * brute_force.ward_inertia(exact_heights, k)


def test_metrics_for_three_labellings_of_four_points(spark):
    labels = [0, 0, 1, 1] + [-1, 5, 5, 5] + [2, 2, 2, 2]
    clusterings = Clusterings(
        make_points(
            spark, np.tile(COLLINEAR_POINTS, (3, 1)), labels, np.repeat([0, 1, 2], 4)
        )
    )
    assert clusterings.censuses[0].inertia == pytest.approx(2.5)
    assert clusterings.censuses[1][:4] == (4, 2, 1, 3)
    assert clusterings.davies_bouldin(0) == pytest.approx(1 / 3)
    assert clusterings.davies_bouldin(2) is None
    assert compute_mean_silhouettes(clusterings, 0.01) == pytest.approx(
        {0: 0.653734, 1: 0.0104167}, abs=1e-6
    )
    scores = [
        row.silhouette
        for row in compute_point_silhouettes(clusterings, 0.01).orderBy("id").collect()
    ]
    assert scores[:5] == pytest.approx([0.8, 0.75, 3 / 7, 7 / 11, 0])
    assert scores[8:] == [None] * 4


def test_coincident_clusters_score_zero(spark):
    clusterings = Clusterings(make_points(spark, np.ones((4, 2)), [0, 0, 1, 1]))
    assert clusterings.davies_bouldin(0) == 0
    assert compute_mean_silhouettes(clusterings, 0.01) == {0: 0}


@pytest.mark.parametrize("tolerance", [0.05, 0.0001])
def test_point_silhouettes_are_within_tolerance(spark, tolerance):
    values = make_skewed_cloud(3_000)
    labels = np.digitize(values[:, 0], [3, 8])
    silhouettes_df = compute_point_silhouettes(
        Clusterings(make_points(spark, values, labels)), tolerance
    )
    expected = brute_force.silhouette_samples(
        brute_force.pairwise_distances(values, values), labels
    )
    assert (
        np.abs(silhouettes_df.toPandas().sort_values("id").silhouette - expected).max()
        <= tolerance
    )


def test_metrics_are_independent_of_block_size(large_spark):
    values = make_skewed_cloud(900)
    labels = brute_force.find_nearest_centres(values, np.unique(values[:40], axis=0))
    labels[::10] = -1
    clusterings = Clusterings(make_points(large_spark, values, labels), block_size=15)
    assert clusterings.davies_bouldin(0) == pytest.approx(
        brute_force.davies_bouldin(values, labels)
    )
    actual = compute_point_silhouettes(clusterings, 0.01).toPandas().sort_values("id")
    expected = brute_force.silhouette_samples(
        brute_force.pairwise_distances(values, values), labels
    )
    assert np.abs(actual.silhouette - expected).max() <= 0.01


def test_metrics_scale_to_twenty_thousand_clusters(spark):
    # Each cluster has 100 collinear points and exactly one nearby cluster.
    df = spark.range(2_000_000).selectExpr(
        "id",
        "int(id div 100) as cluster",
        "double(id div 200 * 1000 + id div 100 * 50 + id) as x",
    )
    [scorecard] = compute_scorecards(Points.of(df, "id", ["x"]), 1, tolerance=0.1)
    cluster_pair = np.r_[:100, 150:250][:, None] * 1.0
    labels = np.arange(200) // 100
    expected = brute_force.silhouette_samples(
        brute_force.pairwise_distances(cluster_pair, cluster_pair), labels
    ).mean()
    assert scorecard[:4] == (2_000_000, 20_000, 0, 100)
    assert scorecard.silhouette == pytest.approx(expected, abs=0.02)
    assert scorecard.davies_bouldin == pytest.approx(50 / 150)


def test_adjusted_rand_index_of_known_labellings(spark):
    cases = {
        "renumbered": ([0, 0, 1, 1], [1, 1, 0, 0], 1),
        "split": ([0, 0, 1, 1], [0, 0, 1, 2], 4 / 7),
        "crossed": ([0, 0, 1, 1], [0, 1, 0, 1], -0.5),
        "all together": ([0, 0, 0], [1, 1, 1], 1),
        "all apart": ([0, 1, 2], [2, 1, 0], 1),
        "together and apart": ([0, 0, 0], [0, 1, 2], 0),
        "one row": ([0], [3], 1),
    }
    rows = [(name, *pair) for name, (a, b, _) in cases.items() for pair in zip(a, b)]
    labels_df = create_local_df(spark, rows, "name string, p int, q int")
    ari_df = adjusted_rand_index(labels_df, "p", "q", ["name"])
    expected = {name: ari for name, (_, _, ari) in cases.items()}
    assert {row.name: row.ari for row in ari_df.collect()} == pytest.approx(expected)


def test_adjusted_rand_index_does_not_overflow(spark):
    labels_df = spark.range(4_000_000).selectExpr("id % 2 as a", "id % 4 as b")
    assert adjusted_rand_index(labels_df, "a", "b").first().ari == pytest.approx(
        0.5, abs=1e-5
    )


def test_pca_matches_svd_of_centred_points(spark):
    values = make_skewed_cloud(200) + 50
    df = make_points_df(spark, values)
    pca = PrincipalAxes.fit(df, names(values))
    _, singular_values, components = np.linalg.svd(values - values.mean(axis=0))
    assert np.abs(pca.loadings) == pytest.approx(np.abs(components[:2]))
    assert pca.explained_ratios == pytest.approx(
        singular_values[:2] ** 2 / (singular_values**2).sum()
    )
    projected = (
        pca.transform(df).toPandas().sort_values("id")[["pc1", "pc2"]].to_numpy()
    )
    assert projected == pytest.approx((values - values.mean(axis=0)) @ pca.loadings.T)
