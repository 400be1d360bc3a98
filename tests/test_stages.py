"""Tests for jobs that start from stored orders, features or labels, without the raw tables."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from buyerscope import cli
from buyerscope.plans import (
    backtest,
    cleaning,
    exchange,
    features,
    scoring,
    segmentation,
)
from buyerscope.plans.inputs import FEATURES, HAND_OFF, ORDERS, STAGES, StoredStage
from buyerscope.session import run_concurrently
from buyerscope.sources.csv_files import write_csv
from buyerscope.sources.schemas import SchemaError
from tests.comparing import assert_same_table


@pytest.fixture(scope="module")
def stages(spark, tiny_dir, tmp_path_factory):
    stages_dir = str(tmp_path_factory.mktemp("stages"))
    cleaning.clean_orders(spark, tiny_dir, stages_dir)
    exchange.export_clean_orders_csv(spark, tiny_dir, stages_dir)
    features.customer_features(spark, StoredStage(stages_dir, ORDERS), stages_dir)
    return stages_dir


def test_features_and_segments_from_each_stage_match_raw_tables(
    spark, tiny_dir, stages
):
    labels_df = segmentation.segment_customers(spark, tiny_dir).select(
        "customer_unique_id", "cluster"
    )
    expected_df = features.customer_features(spark, tiny_dir).join(
        labels_df, "customer_unique_id"
    )
    # The CSV hand-off cannot distinguish the literal text "Not applicable" from a null.
    comment_cols = ["share_review_comment_title", "share_review_comment_message"]
    for table in STAGES:
        actual_df = segmentation.segment_from_handoff(spark, stages, table=table)
        ignored_cols = comment_cols if table == HAND_OFF else []
        assert_same_table(
            actual_df.drop(*ignored_cols), expected_df.drop(*ignored_cols)
        )


def test_scoring_starts_from_stored_features(spark, tiny_dir, stages, tmp_path):
    output_path = str(tmp_path / "profile")
    cli.main(
        ["--save", output_path, "segment_profile", stages, "--start-from", FEATURES]
    )
    assert_same_table(
        spark.read.parquet(output_path), scoring.segment_profile(spark, tiny_dir)
    )


def test_audit_from_reference_date_matches_raw_tables(
    spark, tiny_dir, stages, tmp_path
):
    options = {
        "reference_date": "2017-09-01",
        "step_days": 100,
        "steps": 5,
        "threshold": 0.99,
    }
    audit, horizon = run_concurrently(
        spark,
        lambda: backtest.audit_deployed_model(
            spark, stages, output_dir=str(tmp_path), table=HAND_OFF, **options
        ),
        lambda: backtest.maintenance_horizon(spark, tiny_dir, **options).head(),
    )
    audit, stored_df = sorted(audit.collect()), spark.read.parquet(
        str(tmp_path / "audit_horizon")
    )
    dates = [datetime(2017, 9, 1) + timedelta(100 * step) for step in range(6)]
    assert [row.cutoff for row in audit] == dates
    assert [row.ari for row in audit] == pytest.approx([1, *horizon.ari_series])
    assert [row.is_obsolete for row in audit] == [
        date >= horizon.obsolete_date for date in dates
    ]
    assert stored_df.select("nb_days", "nb_weeks").head() == (
        horizon.nb_days,
        horizon.nb_weeks,
    )


def test_audit_starting_before_first_order_has_null_ari(spark, stages):
    audit_df = backtest.audit_deployed_model(
        spark, stages, "2015-01-01", step_days=1_200, steps=1
    )
    first, second = sorted(audit_df.collect())
    assert (first.nb_customers, first.centres) == (0, None)
    assert (len(second.centres), second.ari, second.is_obsolete) == (5, None, False)


def test_job_rejects_invalid_or_downstream_stage(spark, stages, tmp_path):
    orders_df = spark.read.parquet(f"{stages}/{ORDERS}")
    orders_df.drop("review_score").write.parquet(str(tmp_path / ORDERS))
    with pytest.raises(SchemaError, match="review_score should be int but is missing"):
        segmentation.segment_from_handoff(spark, str(tmp_path), table=ORDERS)
    write_csv(
        orders_df.withColumn("nb_payments", orders_df.order_status),
        str(tmp_path),
        "clean_orders",
    )
    with pytest.raises(PySparkException, match="Malformed int in nb_payments"):
        segmentation.segment_from_handoff(spark, str(tmp_path))
    with pytest.raises(ValueError, match="needs clean_orders"):
        backtest.backtest_schedule(spark, StoredStage(stages, FEATURES))
