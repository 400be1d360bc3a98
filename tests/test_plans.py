"""Tests for physical plans: column pruning, predicate pushdown and avoiding costly operators."""

import re
from pathlib import Path

import numpy as np
import pytest

from buyerscope.operators.kmeans import KMeansFit
from buyerscope.operators.microclusters import add_distances_to_mean
from buyerscope.operators.points import Points, compute_group_moments, label_points
from buyerscope.operators.preprocessing import FeatureScaler
from buyerscope.operators.segment_model import SegmentModel, compare_models
from buyerscope.plans import cleaning, exploration, features, quality


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_segmentation_features_read_only_required_tables_and_columns(
    spark, tiny_dir, plan_of
):
    df = features.customer_rfms(spark, tiny_dir)
    tables = {Path(path).stem for path in df.inputFiles()}
    assert tables == {"customers", "market_orders", "order_payments", "order_reviews"}
    assert not re.search(
        "review_comment|payment_type|customer_city|Python|Window", plan_of(df)
    )


def test_collect_list_is_pruned_when_id_lists_are_unused(spark, tiny_dir, plan_of):
    for job in (
        quality.range_checks,
        exploration.null_profile,
        features.customer_basket_features,
    ):
        assert "collect_list" not in plan_of(job(spark, tiny_dir))


def test_shipping_limit_filter_is_pushed_down(spark, tiny_dir, plan_of):
    plan = plan_of(quality.far_shipping_limits(spark, tiny_dir))
    assert "GreaterThan(shipping_limit_date" in plan


def test_lookup_is_broadcast_only_when_small(spark, large_spark, tiny_dir, plan_of):
    small_plan, large_plan = (
        plan_of(cleaning.geocode_customers(s, tiny_dir)) for s in (spark, large_spark)
    )
    assert "BroadcastHashJoin" in small_plan and "_salt" not in small_plan
    assert "SortMergeJoin" in large_plan and "_salt" in large_plan


def test_distances_to_mean_avoid_join_for_single_group(spark, plan_of):
    points = Points.of(spark.range(9).selectExpr("id", "id / 2 as x"), "id", ["x"])
    assert "Join" not in plan_of(
        add_distances_to_mean(points, compute_group_moments(points))
    )


def test_compare_models_avoids_python_udfs(spark, plan_of):
    df = spark.range(8).selectExpr("int(id % 2) as date", "id as x")
    scaler = FeatureScaler(("x",), (0.0,), (1.0,))
    old_models = {
        0: SegmentModel(scaler, [[0], [7]]),
        1: SegmentModel(scaler, [[0], [7]]),
    }
    new_models = {0: SegmentModel(scaler, [[7], [0]]), 1: SegmentModel(scaler, [[3]])}
    comparison_df = compare_models(df, ["x"], "date", old_models, new_models)
    assert "Python" not in plan_of(comparison_df)
    assert sorted(comparison_df.collect()) == [(0, 4, 4, 1), (1, 4, 2, 0)]


def test_global_rank_avoids_single_partition_shuffle(spark, tiny_dir, plan_of):
    assert "SinglePartition" not in plan_of(
        quality.payment_reconciliation(spark, tiny_dir)
    )


def test_label_points_uses_single_udf_with_only_feature_columns(spark, plan_of):
    df = spark.range(9).selectExpr("id", "id / 2 as x")
    labeller = KMeansFit(np.array([[0.0], [4.0]]), [], 0.0).labeller()
    labelled_df = label_points(df, {"a": (["x"], labeller), "b": (["x"], labeller)})
    assert re.findall(r"run\((\w+)#\d+\)", plan_of(labelled_df)) == ["x"]
    assert [row.b for row in labelled_df.collect()] == [0] * 5 + [1] * 4
