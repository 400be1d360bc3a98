"""Tests for relational and statistical operators: expected results and handling of data skew."""

from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc, expr, spark_partition_id

from buyerscope.operators import distributions, keys, orders
from buyerscope.operators.correlation import pairwise_correlations
from buyerscope.operators.describe import cluster_profile
from buyerscope.operators.joins import is_broadcastable, join_lookup
from buyerscope.operators.order_updates import parse_updates
from buyerscope.operators.ordering import add_row_numbers, preview, sort_rows
from buyerscope.operators.preprocessing import CategoryEncoder, FeatureScaler
from buyerscope.plans.backtest import compute_stability_horizons
from buyerscope.sources.literals import create_local_df
from tests.comparing import assert_same_table
from tests.marketplaces import make_raw_df


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(large_spark):
    """Return a skewed DataFrame where 90% of rows have key 0 and a few have a null key."""
    key_expr = "case when id % 10 > 0 then 0 when id % 700 > 0 then id % 70 end as k"
    return large_spark.range(9_000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_matches_unsalted_join(large_spark, skewed, how):
    lookup_df = large_spark.range(40).selectExpr("id % 30 as k", "id as payload")
    salted_df = join_lookup(skewed, lookup_df, ["k"], ["id"], how)
    assert_same_table(salted_df, skewed.join(lookup_df, "k", how))


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_distributes_hot_key_across_partitions(
    large_spark, skewed, hot_key
):
    fact_df = skewed.replace({0: hot_key}, subset="k")
    lookup_df = large_spark.range(70).toDF("k")
    assert (
        get_max_partition_fraction(join_lookup(fact_df, lookup_df, ["k"], ["id"])) < 0.5
    )


@pytest.mark.parametrize(
    "limit, small", [("-1", False), ("700b", False), ("1KB", True)]
)
def test_broadcast_check_uses_session_threshold_and_works_with_defaults(
    spark, limit, small
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    lookup_df = session.range(100)
    assert is_broadcastable(lookup_df) is small
    assert join_lookup(session.range(7), lookup_df, ["id"], ["id"]).count() == 7


def test_add_row_numbers_distributes_hot_key_and_treats_null_as_group(skewed):
    ranked_df = add_row_numbers(skewed, [desc("id")], ["k"])
    rank_col = expr(
        "bigint(row_number() over (partition by k order by id desc)) as row_rank"
    )
    assert_same_table(ranked_df, skewed.select("*", rank_col))
    assert get_max_partition_fraction(ranked_df.where("row_rank > 0")) < 0.5


def test_nulls_sort_last_in_both_directions(spark):
    df = create_local_df(spark, [[2], [None], [1]], "v int")
    assert [row.v for row in sort_rows(df, ["v"], descending=["v"]).collect()] == [
        2,
        1,
        None,
    ]
    assert preview(df, ["v"]).collect() == [(1, 1), (2, 2), (3, None)]


def test_deduplication_keeps_first_row_with_nulls_and_reports_later_rows(spark):
    df = create_local_df(
        spark, [(1, 2, "b"), (1, 1, None), (2, 5, "c")], "k int, at int, v string"
    )
    assert sorted(keys.deduplicate_by_key(df, ["k"], ["at"]).collect()) == [
        (1, 1, None),
        (2, 5, "c"),
    ]
    assert keys.find_duplicate_rows(df, ["k"], ["at"]).collect() == [(1, 2, "b", 2)]


def test_sampling_depends_on_seed_not_row_order(spark):
    df = spark.range(200).selectExpr("id", "id % 150 as k")
    shuffled_df = df.orderBy(desc("id")).repartition(3)
    assert_same_table(keys.seeded_split(df, "id"), keys.seeded_split(shuffled_df, "id"))
    sample, same_seed_sample, other_seed_sample = (
        sorted(keys.sample_duplicate_keys(input_df, "k", 3, seed).collect())
        for input_df, seed in ((df, 0), (shuffled_df, 0), (df, 1))
    )
    assert sample == same_seed_sample != other_seed_sample and len(sample) == 6


def test_deduplicate_reviews_can_leave_order_without_review(spark):
    records = enumerate([("r1", "o1"), ("r1", "o2"), ("r2", "o2")])
    rows = [{"row_seq": n, "review_id": r, "order_id": o} for n, (r, o) in records]
    deduplicated_df = orders.deduplicate_reviews(
        make_raw_df(spark, "order_reviews", rows)
    )
    assert deduplicated_df.select("review_id", "order_id").collect() == [("r1", "o1")]


def test_payment_difference_equal_to_tolerance_is_not_reported(spark):
    amounts = {"even": "1.30", "over": "1.31", "without items": "9.00"}
    price = {"price": Decimal("0.10"), "freight_value": Decimal("0.20")}
    items_df = make_raw_df(
        spark, "order_items", [{"order_id": o, **price} for o in ("even", "over")]
    )
    payments = [
        {"order_id": o, "payment_value": Decimal(value)} for o, value in amounts.items()
    ]
    mismatches_df = orders.find_payment_mismatches(
        items_df, make_raw_df(spark, "order_payments", payments)
    )
    assert mismatches_df.select("order_id", "payment_check").collect() == [
        ("over", Decimal("1.01"))
    ]


def test_strict_parsing_error_identifies_malformed_update(spark):
    # The day-first date is synthetic test data.
    rows = [{"update_seq": 1}, {"update_seq": 7, "order_approved_at": "31/12/2017"}]
    assert (
        parse_updates(
            make_raw_df(spark, "order_updates", rows[:1]), strict=True
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="order_approved_at in update 7"):
        parse_updates(make_raw_df(spark, "order_updates", rows), strict=True).count()


def test_box_stats_for_multi_value_and_single_value_groups(large_spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", 7.0)]
    stats_df = distributions.box_stats(
        create_local_df(large_spark, rows, "g string, value double"), ["g"]
    )
    assert sorted(stats_df.collect()) == [
        ("a", 4, 1.75, 2.5, 4.75, 1.0, 4.75, 1),
        ("b", 1, 7.0, 7.0, 7.0, 7.0, 7.0, 0),
    ]


def test_histogram_includes_last_bin_edge_and_widens_zero_range(spark):
    rows = [("a", 0.0), ("a", 5.0), ("a", 10.0), ("b", 3.0)]
    bins_df = distributions.histogram(
        create_local_df(spark, rows, "g string, value double"), ["g"], 2
    )
    assert sorted(bins_df.drop("density").collect()) == [
        ("a", 0, 0.0, 5.0, 1),
        ("a", 1, 5.0, 10.0, 2),
        ("b", 0, 2.5, 3.0, 0),
        ("b", 1, 3.0, 3.5, 1),
    ]


def test_correlations_across_batches_with_nulls_and_large_offset(spark):
    df = spark.range(0, 70_000, numPartitions=3).selectExpr(
        "1e9 + sin(id) + id / 5e4 as far",
        "if(id % 3 = 0 or id < 30000, null, sin(id) + cos(id)) as gappy",
        "if(id % 3 = 0, id, 0.1D) as flat_beside_gappy",
        "double(null) as absent",
    )
    actual = pairwise_correlations(df, df.columns).toPandas()
    actual = actual.pivot(index="column_a", columns="column_b", values="correlation")
    expected = df.toArrow().to_pandas().eval("far = far - 1e9").corr()
    assert np.isnan(actual.loc["gappy", "flat_beside_gappy"])
    pd.testing.assert_frame_equal(
        actual, expected, check_like=True, check_names=False, rtol=0, atol=1e-6
    )


def test_scaler_handles_missing_values_and_constant_and_all_null_columns(spark):
    rows = [(value, 0.1, None) for value in (0.0, 1.0, 4.0, 6.0, None)]
    df = create_local_df(spark, rows, "varying double, constant double, unknown double")
    scaler = FeatureScaler.fit(df, df.columns)
    assert scaler.means == (2.75, 0.1, None)
    assert scaler.deviations == pytest.approx((np.std([0, 1, 4, 6, 2.75]), 1, 1))
    assert FeatureScaler.from_frame(scaler.to_frame(spark)) == scaler
    scaled_df = scaler.transform(create_local_df(spark, [(None, 2.1, 9.0)], df.schema))
    assert scaled_df.first()[3:] == (0, 2, 0)


def test_unseen_category_has_no_indicator_and_fails_ordinal_encoding(spark):
    schema = "id int, state string"
    train_df = create_local_df(
        spark, enumerate(["b", "b", "Z", "a", "a", None]), schema
    )
    encoder = CategoryEncoder.fit(train_df, ["state"])
    new_df = create_local_df(spark, enumerate([None, "b", "new"]), schema)
    assert sorted(encoder.indicators(new_df, "id", first_slot=10).collect()) == [
        (0, 11, "state=a", 1.0),
        (1, 12, "state=b", 1.0),
    ]
    with pytest.raises(PySparkException, match="Unseen state: new"):
        encoder.ordinal(new_df, "id", "state", "code").collect()


def test_ordinal_code_is_zero_for_all_null_column(spark):
    df = create_local_df(spark, [(0, None)], "id int, state string")
    assert CategoryEncoder.fit(df, ["state"]).ordinal(
        df, "id", "state", "code"
    ).first() == (0, None, 0)


def test_cluster_profile_omits_noise_row_but_counts_noise_in_shares(spark):
    rows = [(0, 1.0, "x"), (0, None, None), (1, None, None), (-1, 9.0, "x")]
    labelled_df = create_local_df(spark, rows, "cluster int, v double, c string")
    assert sorted(cluster_profile(labelled_df, ["v"], ["c"]).collect()) == [
        (0, "Cluster 1", 2, 0.5, 1.0, 1.0, 1.0, "x", 0.5),
        (1, "Cluster 2", 1, 0.25, None, None, None, None, None),
    ]


def test_horizon_is_first_step_strictly_below_threshold(spark):
    ari_series = {"falls": [None, 0.8, 0.79, 0.85], "holds": [0.9, 0.8]}
    rows = [
        (anchor, step, datetime(2018, 1, 1 + 7 * step), ari)
        for anchor, values in ari_series.items()
        for step, ari in enumerate(values, start=1)
    ]
    df = create_local_df(
        spark, rows, "anchor string, step int, cutoff timestamp_ntz, ari double"
    )
    assert sorted(
        compute_stability_horizons(df, step_days=7, threshold=0.8).collect()
    ) == [
        (
            "falls",
            datetime(2018, 1, 1),
            ari_series["falls"],
            datetime(2018, 1, 22),
            0.79,
            21,
            3,
        ),
        ("holds", datetime(2018, 1, 1), ari_series["holds"], None, None, None, None),
    ]
