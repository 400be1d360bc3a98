"""Tests for spans: one row per unchanged date range gives the same results as one row per date."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from buyerscope.operators.history import build_snapshots
from buyerscope.operators.segment_model import GroupFitter
from buyerscope.operators.spans import explode_group_ranges, span
from buyerscope.plans import backtest
from tests.executed_plans import sum_plan_metric, spy_on_action


def test_models_fitted_on_spans_match_exploded_rows(spark):
    feature_exprs = {
        "time": "1.5e9 + 1e6 * sin(id)",
        "gappy": "if(id % 3 = 0, null, cos(id * id))",
        "late": "if(id % 4 = 3, sqrt(id), null)",
        "constant": "0.1D",
    }
    spans_df = spark.range(400, numPartitions=2).select(
        "id",
        span(F.expr("int(id % 4)"), F.expr("int(id % 4 + id % 3)")).alias("date"),
        *(F.expr(expr).alias(name) for name, expr in feature_exprs.items()),
    )
    actual, expected = (
        GroupFitter(df, "id", list(feature_exprs), "date", 3, only=[0, 3, 5, 9]).fit(
            [0, 3, 5, 9]
        )
        for df in (spans_df, explode_group_ranges(spans_df, "date"))
    )
    assert actual.keys() == expected.keys() == {0, 3, 5}
    assert actual[0].scaling.means[2:] == (None, 0.1)
    for date, model in expected.items():
        assert actual[date].cluster_sizes == model.cluster_sizes
        means = (np.array(m.scaling.means, float) for m in (actual[date], model))
        assert np.allclose(*means, rtol=1e-12, atol=1e-12, equal_nan=True)
        assert actual[date].scaling.deviations == pytest.approx(
            model.scaling.deviations, rel=1e-9
        )
        assert np.allclose(actual[date].centres, model.centres, atol=1e-9)


def test_spans_require_ascending_cutoffs(spark):
    with pytest.raises(ValueError, match="ascending"):
        build_snapshots(
            spark.range(0), [datetime(2018, 2, 1), datetime(2018, 1, 1)], spans=True
        )


def test_refit_iterations_do_not_explode_customers_by_date(
    spark, tiny_dir, monkeypatch
):
    collected_dfs = spy_on_action(monkeypatch, spark, "toArrow")
    backtest.segment_drift(spark, tiny_dir, steps=3, reference_date="2018-03-01")
    iteration_dfs = [df for df in collected_dfs if "site" in df.columns]
    assert {
        sum_plan_metric(df, "numOutputRows", "Generate") for df in iteration_dfs
    } == {0}
