"""Model comparison scores every customer at every date, so its generated code must JIT-compile."""

import re

import numpy as np
import pytest

from buyerscope.operators.preprocessing import FeatureScaler
from buyerscope.operators.segment_model import SegmentModel, compare_models
from buyerscope.plans import backtest, cleaning
from tests import brute_force
from tests.point_clouds import make_points_df, names

# The JVM does not JIT-compile methods above this bytecode size, however often they are called.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture
def longest_method(capsys):
    def get_max_method_bytes(df):
        df.collect()
        df.explain("codegen")
        return max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
        )

    return get_max_method_bytes


@pytest.fixture
def comparisons(monkeypatch):
    """Capture the DataFrames that `compare_models` returns during backtests."""
    captured_dfs = []

    def spy_compare_models(*args):
        captured_dfs.append(comparison_df := compare_models(*args))
        return comparison_df

    monkeypatch.setattr(backtest, "compare_models", spy_compare_models)
    return captured_dfs


@pytest.mark.parametrize("k", [5, 10, 15, 30])
def test_compare_models_applies_per_group_models(spark, longest_method, k):
    rng = np.random.default_rng(k)
    points = rng.normal(size=(300, 4))
    groups = np.arange(300) % 3
    features = tuple(names(points))

    def make_model(num_clusters):
        scaler = FeatureScaler(
            features, (*rng.normal(size=3), None), tuple(1 + rng.random(4))
        )
        return SegmentModel(scaler, rng.normal(size=(num_clusters, 4)).tolist())

    def predict(model, group):
        centred = points[groups == group] - np.array(model.scaling.means, dtype=float)
        scaled = np.nan_to_num(centred / model.scaling.deviations)
        return brute_force.find_nearest_centres(scaled, np.array(model.centres))

    old_models = {0: make_model(k), 1: make_model(2)}
    new_models = {0: make_model(3), 1: make_model(k), 2: make_model(k)}
    comparison_df = compare_models(
        make_points_df(spark, points, groups=groups),
        features,
        "part",
        old_models,
        new_models,
    )
    expected = [
        (n, 100, (predict(old_models[n], n) != predict(new_models[n], n)).sum())
        for n in old_models
    ]
    assert sorted(row[:3] for row in comparison_df.collect()) == expected
    assert longest_method(comparison_df) <= MAX_COMPILED_METHOD_BYTES


def test_maintenance_horizon_codegen_is_within_jit_limit(
    spark, tiny_dir, comparisons, longest_method
):
    backtest.maintenance_horizon(spark, tiny_dir, steps=1)
    assert max(map(longest_method, comparisons)) <= MAX_COMPILED_METHOD_BYTES


def test_audit_codegen_is_within_jit_limit(
    spark, tiny_dir, tmp_path, comparisons, longest_method
):
    cleaning.clean_orders(spark, tiny_dir, str(tmp_path))
    backtest.audit_deployed_model(spark, str(tmp_path), "2018-03-01", steps=1)
    assert max(map(longest_method, comparisons)) <= MAX_COMPILED_METHOD_BYTES


def test_drift_codegen_is_within_jit_limit_for_large_k(
    spark, tiny_dir, comparisons, longest_method
):
    backtest.segment_drift(spark, tiny_dir, steps=1, k=9)
    assert max(map(longest_method, comparisons)) <= MAX_COMPILED_METHOD_BYTES


def test_stability_codegen_is_within_jit_limit(spark, tiny_dir, longest_method):
    assert (
        longest_method(backtest.segment_stability(spark, tiny_dir))
        <= MAX_COMPILED_METHOD_BYTES
    )
