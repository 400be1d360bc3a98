"""Entry points for the streaming jobs, which read each table from ``<feed_dir>/<table>``.

By default, a job processes all available data and exits. With a trigger ``interval`` such as
"1 minute", it runs until stopped. Restarting with the same ``output_dir`` resumes from the
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerscope.sources.marketplace import Marketplace
from buyerscope.streaming.customers import maintain_rfms, maintain_segments
from buyerscope.streaming.feeds import read_feed
from buyerscope.streaming.payments import maintain_mismatches
from buyerscope.streaming.reviews import maintain_reviews

__all__ = [
    "stream_customer_rfms",
    "stream_segment_scoring",
    "stream_dedup_reviews",
    "stream_payment_reconciliation",
]


def stream_customer_rfms(
    spark: SparkSession,
    input_dir: str,
    feed_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Update each customer's four RFMS segmentation features as orders arrive."""
    orders_df = read_feed(spark, feed_dir, "market_orders")
    return maintain_rfms(orders_df, Marketplace(spark, input_dir), output_dir, interval)


def stream_segment_scoring(
    spark: SparkSession,
    input_dir: str,
    feed_dir: str,
    model_path: str,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Rescore customers with a saved segmentation model as their orders arrive."""
    orders_df = read_feed(spark, feed_dir, "market_orders")
    tables = Marketplace(spark, input_dir)
    return maintain_segments(orders_df, tables, model_path, output_dir, interval)


def stream_dedup_reviews(
    spark: SparkSession, feed_dir: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain a deduplicated review table from a stream of review records."""
    return maintain_reviews(
        read_feed(spark, feed_dir, "order_reviews"), output_dir, interval
    )


def stream_payment_reconciliation(
    spark: SparkSession, feed_dir: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Reconcile the item and payment streams and maintain a table of mismatched orders."""
    items_df, payments_df = (
        read_feed(spark, feed_dir, t) for t in ("order_items", "order_payments")
    )
    return maintain_mismatches(items_df, payments_df, output_dir, interval)
