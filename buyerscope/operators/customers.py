"""Customer-level features aggregated from cleaned orders.

Every feature supports partial aggregation, so any combination of them needs a single shuffle,
regardless of how many orders a customer has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    lit,
    min_by,
    sort_array,
    struct,
)

from buyerscope.functions.numeric import floor_div, money_mean, money_sum, most_frequent
from buyerscope.functions.text import is_present
from buyerscope.functions.time import (
    days_since,
    delay_seconds,
    seconds_between,
    to_epoch_seconds,
    whole_days,
)

CUSTOMER_KEY = "customer_unique_id"
STATE_COL = "customer_state"
PURCHASE_TS_COL = "order_purchase_timestamp"

# Segmentation features: frequency, recency and monetary value (RFM), plus satisfaction (RFMS).
RFM = ["nb_orders", "last_order_time", "total_payment_value"]
RFMS = [*RFM, "mean_review_score"]

TIMING_FEATURES = [
    "nb_orders",
    "order_times",
    "first_order_at",
    "last_order_at",
    "mean_time_between_orders",
    "last_order_day",
]
BASKET_FEATURES = [
    "total_nb_items",
    "mean_nb_items",
    "mean_price",
    "mean_freight_value",
    "preferred_product_category_name",
]
REVIEW_FEATURES = [
    "share_review",
    "share_review_comment_title",
    "share_review_comment_message",
    "mean_review_score",
    "mean_time_for_review",
]
PAYMENT_FEATURES = [
    "preferred_payment_type",
    "total_payment_value",
    "mean_payment_value",
]
MODEL_FEATURES = [
    "nb_orders",
    STATE_COL,
    "customer_geolocation_lat",
    "customer_geolocation_lng",
    "last_order_time",
    "first_order_time",
    "mean_time_between_orders",
    *BASKET_FEATURES,
    *REVIEW_FEATURES,
    *PAYMENT_FEATURES,
]
CATEGORICAL_FEATURES = [
    STATE_COL,
    "preferred_product_category_name",
    "preferred_payment_type",
]
NUMERIC_FEATURES = [name for name in MODEL_FEATURES if name not in CATEGORICAL_FEATURES]


class Feature(NamedTuple):
    """An aggregate function and its input columns from the cleaned orders."""

    aggregate: Callable[..., Column]
    inputs: Sequence[str]


def _at_first_purchase(value: Column, purchase: Column, order_id: Column) -> Column:
    return min_by(value, struct(purchase, order_id))


def _mean_gap_days(purchase: Column) -> Column:
    """Return the mean gap between orders in days. Gaps sum to the span, so no sort is needed."""
    span = seconds_between(F.min(purchase), F.max(purchase))
    return whole_days(floor_div(span, greatest(count("*") - 1, lit(1))))


def _mean_delay_days(delivered: Column, answered: Column) -> Column:
    return whole_days(floor_div(F.sum(delay_seconds(delivered, answered)), count("*")))


def _present_ratio(text: Column) -> Column:
    return avg(is_present(text).cast("int"))


FEATURES = {
    "nb_orders": Feature(lambda: count("*"), []),
    **{
        name: Feature(_at_first_purchase, [name, PURCHASE_TS_COL, "order_id"])
        for name in (STATE_COL, "customer_geolocation_lat", "customer_geolocation_lng")
    },
    "order_times": Feature(lambda ts: sort_array(collect_list(ts)), [PURCHASE_TS_COL]),
    "first_order_at": Feature(F.min, [PURCHASE_TS_COL]),
    "last_order_at": Feature(F.max, [PURCHASE_TS_COL]),
    "first_order_time": Feature(
        lambda ts: to_epoch_seconds(F.min(ts)), [PURCHASE_TS_COL]
    ),
    "last_order_time": Feature(
        lambda ts: to_epoch_seconds(F.max(ts)), [PURCHASE_TS_COL]
    ),
    "last_order_day": Feature(lambda ts: days_since(F.max(ts)), [PURCHASE_TS_COL]),
    "mean_time_between_orders": Feature(_mean_gap_days, [PURCHASE_TS_COL]),
    "total_nb_items": Feature(
        lambda items: coalesce(F.sum(items), lit(0)), ["nb_items"]
    ),
    "mean_nb_items": Feature(avg, ["nb_items"]),
    "mean_price": Feature(money_mean, ["total_price"]),
    "mean_freight_value": Feature(money_mean, ["total_freight_value"]),
    "preferred_product_category_name": Feature(
        most_frequent, ["preferred_product_category_name"]
    ),
    "share_review": Feature(_present_ratio, ["review_id"]),
    "share_review_comment_title": Feature(_present_ratio, ["review_comment_title"]),
    "share_review_comment_message": Feature(_present_ratio, ["review_comment_message"]),
    "mean_review_score": Feature(avg, ["review_score"]),
    "mean_time_for_review": Feature(
        _mean_delay_days, ["order_delivered_customer_date", "review_answer_timestamp"]
    ),
    "preferred_payment_type": Feature(most_frequent, ["preferred_payment_type"]),
    "total_payment_value": Feature(money_sum, ["total_payment_value"]),
    "mean_payment_value": Feature(money_mean, ["total_payment_value"]),
}


def build_customer_features(
    orders: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute the given features per customer from cleaned orders, regardless of order status."""
    aggregates = [
        FEATURES[name].aggregate(*map(col, FEATURES[name].inputs)).alias(name)
        for name in feature_names
    ]
    return orders.filter(isnotnull(CUSTOMER_KEY)).groupBy(CUSTOMER_KEY).agg(*aggregates)


def required_order_columns(feature_names: Sequence[str]) -> list[str]:
    """Return the cleaned order columns needed to compute the given features."""
    return [
        CUSTOMER_KEY,
        *sorted({column for name in feature_names for column in FEATURES[name].inputs}),
    ]
