"""Cleaning jobs that turn the raw tables into one cleaned, typed row per paid order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, when

from buyerscope.operators import orders
from buyerscope.session import run_concurrently
from buyerscope.sources.marketplace import Marketplace, Tables
from buyerscope.sources.schemas import RAW_SCHEMAS
from buyerscope.sources.storage import OutputFolder

__all__ = [
    "zip_centroids",
    "geocode_customers",
    "translate_categories",
    "order_item_rollup",
    "order_payment_rollup",
    "dedup_reviews",
    "cleaning_report",
    "clean_orders",
    "rejected_orders",
]

# The sellers table is loaded and profiled, but has no customer attributes, so cleaning skips it.
CLEANING_INPUTS = [name for name in RAW_SCHEMAS if name != "sellers"]


def zip_centroids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean latitude and longitude of each zip prefix."""
    return orders.compute_zip_centroids(Marketplace(spark, input_dir)["geolocation"])


def geocode_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each customer row to the centroid of its zip prefix."""
    tables = Marketplace(spark, input_dir)
    return orders.geocode(tables["customers"], tables["geolocation"])


def translate_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Translate product category names to English."""
    tables = Marketplace(spark, input_dir)
    return orders.translate(tables["products"], tables["category_translation"])


def order_item_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate order items and their product attributes to one row per order."""
    items = Marketplace(spark, input_dir)["order_items"]
    return orders.aggregate_items(items, translate_categories(spark, input_dir))


def order_payment_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate payments to one row per order."""
    return orders.aggregate_payments(Marketplace(spark, input_dir)["order_payments"])


def dedup_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate reviews to at most one review per order and one order per review."""
    return orders.deduplicate_reviews(Marketplace(spark, input_dir)["order_reviews"])


def removal_counts(tables: Tables) -> DataFrame:
    """Count the orders before and after each cleaning filter, in the order the filters apply."""
    paid_orders = (
        tables["order_payments"].select("order_id", lit(True).alias("paid")).distinct()
    )
    reason = when(isnull("paid"), "no_payment").otherwise(
        orders.get_missing_delivery_reason()
    )
    step_exprs, remaining_expr = [], "count(*)"
    for step, reason_name in enumerate(orders.REJECTION_REASONS, start=1):
        removed_expr = f"count_if(reason = '{reason_name}')"
        step_exprs.append(
            f"struct({step} as step, '{reason_name}' as reason, {remaining_expr} as nb_before,"
            f" {removed_expr} as nb_removed, {remaining_expr} - {removed_expr} as nb_after)"
        )
        remaining_expr = f"{remaining_expr} - {removed_expr}"
    return (
        tables["market_orders"]
        .join(paid_orders, "order_id", "full")
        .select(reason.alias("reason"))
        .selectExpr(f"array({', '.join(step_exprs)}) as steps")
        .selectExpr("inline(steps)")
    )


def cleaning_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many orders each cleaning step removes."""
    return removal_counts(Marketplace(spark, input_dir))


def clean_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and join the raw tables, then write ``clean_orders`` and ``cleaning_report``.

    Rows with implausible values or payment mismatches are kept; the quality jobs report them.
    """
    tables = Marketplace(spark, input_dir)
    tables.check(CLEANING_INPUTS)
    output = OutputFolder(spark, output_dir)
    cleaned, _ = run_concurrently(
        spark,
        lambda: output.write("clean_orders", orders.merge_orders(tables)),
        lambda: output.write("cleaning_report", removal_counts(tables)),
    )
    return cleaned


def rejected_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the orders that cleaning removes, with rejection reasons, to ``rejected_orders``."""
    tables = Marketplace(spark, input_dir)
    rejected = orders.find_rejected_orders(
        tables["market_orders"], tables["order_payments"]
    )
    return OutputFolder(spark, output_dir).write("rejected_orders", rejected)
