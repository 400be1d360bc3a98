"""Edge-case tests for column expressions, using a session time zone with daylight saving time."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from buyerscope.functions import formatting, numeric, text, time
from buyerscope.sources.literals import create_local_df
from tests.marketplaces import MALFORMED_TIMES, DST_GAP_TIMESTAMP

CASES = [
    (numeric.round_half_even, "double", {2.5: 2, 3.5: 4, -0.5: 0, None: None}),
    (time.whole_days, "long", {-3_600: -1, 0: 0, 86_399: 0, 86_400: 1, -86_400: -1}),
    (time.to_epoch_seconds, "timestamp_ntz", {DST_GAP_TIMESTAMP: 1_508_027_400.0}),
    (
        time.from_epoch_seconds,
        "double",
        {1_508_027_400.0: DST_GAP_TIMESTAMP, None: None},
    ),
    (
        time.days_since,
        "timestamp_ntz",
        {datetime(2016, 1, 2): 0, datetime(2016, 1, 1): -1},
    ),
    (
        time.parse_timestamp,
        "string",
        {
            "2017-10-15 00:30:00": DST_GAP_TIMESTAMP,
            "2016-02-29": datetime(2016, 2, 29),
            "0001-01-01": datetime(1, 1, 1),
            **dict.fromkeys(MALFORMED_TIMES),
        },
    ),
    (
        text.normalize_text,
        "string",
        {"\t São  BENTO\xa0\n": "são  bento", " ": "", None: None},
    ),
    (
        text.is_present,
        "string",
        {None: False, "": False, "Not applicable": False, " ": True},
    ),
    (text.mark_absent, "int", {None: "Not applicable", 4: "4"}),
    (
        text.unmark_absent,
        "string",
        {"Not applicable": None, "not applicable": "not applicable"},
    ),
    (
        formatting.as_number,
        "double",
        {1234.5: "1,234.50", 1.015: "1.02", 0.125: "0.12"},
    ),
    (
        formatting.as_whole_number,
        "double",
        {12345.0: "12,345", 2.5: "2", 3.5: "4", None: None},
    ),
    (
        formatting.as_percentage,
        "double",
        {0.075: "7.50%", 1 / 32: "3.12%", 1.0: "100.00%"},
    ),
    (formatting.as_date, "timestamp_ntz", {DST_GAP_TIMESTAMP: "2017-10-15"}),
]


@pytest.mark.parametrize(
    "function, kind, expected", CASES, ids=[c[0].__name__ for c in CASES]
)
def test_column_expression(large_spark, function, kind, expected):
    df = create_local_df(large_spark, [[value] for value in expected], f"value {kind}")
    actual = df.select(function(col("value"))).toArrow().column(0).to_pylist()
    assert actual == list(expected.values())


def test_most_frequent_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    rows = [(1, "b"), (1, "é"), (1, "Z"), (1, None), (1, None), (2, None)]
    modes_df = (
        create_local_df(spark, rows, "k int, v string")
        .groupBy("k")
        .agg(numeric.most_frequent("v"))
    )
    assert dict(modes_df.collect()) == {1: "Z", 2: None}


def test_money_mean_is_exact_for_identical_prices(spark):
    prices_df = spark.range(21_000).selectExpr(
        "cast(id % 3000 / 100 as decimal(18, 2)) as price"
    )
    means = prices_df.groupBy("price").agg(numeric.money_mean("price")).collect()
    assert all(float(price) == mean for price, mean in means)


def test_mean_timestamp_rounds_down(spark):
    mean_df = spark.range(-2, 0).select(time.mean_timestamp(col("id")).cast("string"))
    assert mean_df.first()[0] == "1969-12-31 23:59:58"
