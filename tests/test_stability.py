"""Tests for segment stability: per-date cost and interleaved cutoffs from the two anchors."""

import numpy as np

from buyerscope.operators.customers import RFMS
from buyerscope.operators.history import SNAPSHOT_COL, build_snapshots
from buyerscope.plans import backtest
from buyerscope.plans.inputs import read_history
from buyerscope.plans.scoring import DEPLOYED_CENTRES
from tests import brute_force
from tests.executed_plans import sum_plan_metric, spy_on_action


def test_scaler_fitting_does_not_explode_customers_by_date(
    spark, sample_dir, monkeypatch
):
    collected_dfs = spy_on_action(monkeypatch, spark, "collect")
    rows = backtest.segment_stability(spark, sample_dir, steps=4).collect()
    [scaler_stats_df] = [df for df in collected_dfs if "deviations" in df.columns]
    assert sum_plan_metric(scaler_stats_df, "numOutputRows", "Generate") < min(
        row.nb_customers for row in rows
    )


def test_interleaved_cutoffs_use_their_own_anchor_scaler(spark, tiny_dir):
    history = read_history(spark, tiny_dir)
    schedule = history.schedule(step_days=200, steps=2)
    cutoffs = [entry.cutoff for entry in schedule]
    assert cutoffs != sorted(cutoffs)
    snapshots_pdf = build_snapshots(history.orders, cutoffs).toPandas()
    features_by_step = {
        (entry.anchor, entry.step): snapshots_pdf[snapshots_pdf[SNAPSHOT_COL] == n][
            RFMS
        ].to_numpy(float)
        for n, entry in enumerate(schedule)
    }
    rows = backtest.segment_stability(spark, tiny_dir, step_days=200, steps=2).collect()
    assert len(rows) == 4
    for row in rows:
        features = features_by_step[row.anchor, row.step]
        frozen_labels, current_labels = (
            brute_force.find_nearest_centres(
                brute_force.standardise(features, reference), np.array(DEPLOYED_CENTRES)
            )
            for reference in (features_by_step[row.anchor, 0], features)
        )
        assert (row.nb_customers, row.nb_changed) == (
            len(features),
            (frozen_labels != current_labels).sum(),
        )
