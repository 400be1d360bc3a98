"""Point-in-time snapshots of the segmentation features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    try_divide,
    xxhash64,
)

from buyerscope.functions.constants import array_literal
from buyerscope.functions.numeric import MONEY_TYPE
from buyerscope.functions.time import timestamp_literal, to_epoch_seconds
from buyerscope.operators.customers import CUSTOMER_KEY, PURCHASE_TS_COL, RFMS
from buyerscope.operators.joins import repartition_if_small
from buyerscope.operators.spans import span
from buyerscope.sources.schemas import AMOUNT, DOUBLE, LONG, TEXT, build_schema
from buyerscope.sources.storage import materialize

SNAPSHOT_COL = "snapshot"
RFMS_INPUTS = ["customers", "market_orders", "order_payments", "order_reviews"]
# Cleaned order columns required for the RFMS features, in addition to the purchase timestamp.
RFMS_COLUMNS = (CUSTOMER_KEY, "total_payment_value", "review_score")

ANCHORS = ("middle", "recent")
# Anchor name for a backtest that starts on a user-supplied date.
CUSTOM_ANCHOR = "chosen"
# Default number of backtest steps and days per step.
STEPS, STEP_DAYS = 16, 7
# The recent backtest starts this many days before the last purchase.
RECENT_DAYS = 80

# The RFMS features, plus the sum and count needed to update the mean score incrementally.
RFMS_TOTALS_SCHEMA = build_schema(
    customer_unique_id=TEXT,
    nb_orders=LONG,
    last_order_time=DOUBLE,
    total_payment_value=AMOUNT,
    mean_review_score=DOUBLE,
    score_sum=LONG,
    nb_scores=LONG,
)


class BacktestDate(NamedTuple):
    """A cutoff date in a backtest schedule. Step 0 is the anchor date."""

    anchor: str
    step: int
    cutoff: datetime


BACKTEST_DATE_SCHEMA = "anchor string, step int, cutoff timestamp_ntz"


def order_totals(orders: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return each cleaned order's contribution to its customer's totals."""
    return orders.filter(isnotnull(CUSTOMER_KEY)).select(
        CUSTOMER_KEY,
        lit(1).cast("long").alias("nb_orders"),
        to_epoch_seconds(col(PURCHASE_TS_COL)).alias("last_order_time"),
        "total_payment_value",
        expr("double(review_score) as mean_review_score"),
        expr("bigint(coalesce(review_score, 0)) as score_sum"),
        expr("bigint(review_score is not null) as nb_scores"),
        *extra_cols,
    )


def _totals_aggs(window: WindowSpec | None = None) -> list[Column]:
    """Build the aggregate expressions that merge partial totals, optionally over a window."""

    def aggregate(agg_func, name: str) -> Column:
        return agg_func(name) if window is None else agg_func(name).over(window)

    score_sum = aggregate(F.sum, "score_sum")
    nb_scores = aggregate(F.sum, "nb_scores")
    return [
        aggregate(F.sum, "nb_orders").alias("nb_orders"),
        aggregate(F.max, "last_order_time").alias("last_order_time"),
        aggregate(F.sum, "total_payment_value")
        .cast(MONEY_TYPE)
        .alias("total_payment_value"),
        try_divide(score_sum, nb_scores).alias("mean_review_score"),
        score_sum.alias("score_sum"),
        nb_scores.alias("nb_scores"),
    ]


def combine_totals(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial totals into one row per customer. Also supports streaming DataFrames."""
    return totals.groupBy(CUSTOMER_KEY).agg(*_totals_aggs(), *extra_aggs)


def orders_before(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the orders purchased strictly before ``cutoff``."""
    return orders.filter(col(PURCHASE_TS_COL) < timestamp_literal(cutoff))


def first_cutoff_after(cutoffs: Sequence[datetime]) -> Column:
    """Return the index of the first cutoff after the purchase, or null. ``cutoffs`` must ascend."""
    cases = (
        f"when {PURCHASE_TS_COL} < TIMESTAMP_NTZ '{ts}' then {i}"
        for i, ts in enumerate(cutoffs)
    )
    return expr(f"case {' '.join(cases)} end" if cutoffs else "int(null)")


def build_snapshots(
    orders: DataFrame, cutoffs: Sequence[datetime], spans: bool = False
) -> DataFrame:
    """Compute each customer's features as of each cutoff, with the cutoff index in ``snapshot``.

    Orders are aggregated once per customer and period between cutoffs. Each customer state is
    materialized once and exploded on read, so neither shuffles nor storage grow with the number of
    cutoffs. Only the purchase time is compared: a review counts even if answered after the cutoff.

    With ``spans``, intended for model input, states are not exploded: ``snapshot`` holds the span
    of cutoffs for which the state is valid, and the features are cast to double. This requires
    ascending cutoffs.
    """
    if spans and list(cutoffs) != sorted(cutoffs):
        raise ValueError("Spans need ascending cutoffs.")
    sorted_indices = sorted(range(len(cutoffs)), key=cutoffs.__getitem__)
    period = first_cutoff_after(sorted(cutoffs)).alias("period")
    grouped = (
        order_totals(orders, period)
        .filter("period is not null")
        .groupBy(CUSTOMER_KEY, "period")
    )
    window = Window.partitionBy(CUSTOMER_KEY).orderBy("period")
    length = lead("period", 1, len(cutoffs)).over(window) - col("period")
    states = repartition_if_small(grouped.agg(*_totals_aggs()), CUSTOMER_KEY).select(
        CUSTOMER_KEY, *_totals_aggs(window), "period", length.alias("length")
    )
    if spans:
        feature_cols = [col(name).cast("double") for name in RFMS]
        last_period = expr("period + length - 1 as last")
        stored = materialize(
            states.select(CUSTOMER_KEY, *feature_cols, "period", last_period)
        )
        return stored.select(
            span(col("period"), col("last")).alias(SNAPSHOT_COL), CUSTOMER_KEY, *RFMS
        )
    stored = materialize(states.select(CUSTOMER_KEY, *RFMS, "period", "length"))
    snapshot_ids = F.slice(
        array_literal(sorted_indices, "array<int>"), col("period") + 1, "length"
    )
    return stored.select(explode(snapshot_ids).alias(SNAPSHOT_COL), CUSTOMER_KEY, *RFMS)


@dataclass(frozen=True)
class OrderHistory:
    """Cleaned orders and the backtest dates derived from their purchase date range."""

    orders: DataFrame

    @cached_property
    def span(self) -> tuple[datetime | None, datetime | None]:
        """The earliest and latest purchase timestamps."""
        bounds = self.orders.selectExpr(
            f"string(min({PURCHASE_TS_COL}))", f"string(max({PURCHASE_TS_COL}))"
        )
        first, last = (
            text and datetime.fromisoformat(text) for text in bounds.collect()[0]
        )
        return first, last

    @property
    def anchors(self) -> dict[str, datetime]:
        """Backtest start dates: the midpoint of the history and ``RECENT_DAYS`` before its end."""
        first, last = self.span
        if first is None:
            return {}
        return dict(
            zip(ANCHORS, (first + (last - first) / 2, last - timedelta(RECENT_DAYS)))
        )

    def schedule(
        self,
        step_days: int = STEP_DAYS,
        steps: int = STEPS,
        reference_date: str | None = None,
    ) -> list[BacktestDate]:
        """Return backtest dates starting at each anchor, or at an ISO ``reference_date`` if given."""
        if step_days < 1 or steps < 0:
            raise ValueError(
                "step_days must be positive, and steps must not be negative."
            )
        custom_anchors = reference_date and {
            CUSTOM_ANCHOR: datetime.fromisoformat(str(reference_date))
        }
        return [
            BacktestDate(anchor, step, start + timedelta(step * step_days))
            for anchor, start in (custom_anchors or self.anchors).items()
            for step in range(steps + 1)
        ]

    def month_starts(self) -> list[datetime]:
        """Return month starts after the recent anchor, through the first after the last purchase."""
        if not self.anchors:
            return []
        first, last = (
            12 * ts.year + ts.month for ts in (self.anchors["recent"], self.span[1])
        )
        return [
            datetime(month // 12, month % 12 + 1, 1) for month in range(first, last + 1)
        ]

    def digests(self, cutoffs: Sequence[datetime]) -> list[str]:
        """Return a checksum of the orders before each cutoff. ``cutoffs`` must ascend."""
        checksum = F.sum(xxhash64(*self.orders.columns).cast("decimal(20, 0)"))
        period_checksums = dict(
            self.orders.groupBy(first_cutoff_after(cutoffs)).agg(checksum).collect()
        )
        running_totals = accumulate(
            int(period_checksums.get(period, 0)) for period in range(len(cutoffs))
        )
        return [f"{total % 2**64:016x}" for total in running_totals]

    def totals(self, anchor: str | None = None) -> DataFrame:
        """Return each customer's totals as of an anchor, or over the whole history."""
        orders = self.orders
        if anchor is not None and self.anchors:
            orders = orders_before(orders, self.anchors[anchor])
        return combine_totals(order_totals(orders))
