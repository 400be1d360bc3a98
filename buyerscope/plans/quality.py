"""Data quality checks for referential integrity, duplicate records and out-of-range values."""

from __future__ import annotations

from collections import ChainMap
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnull, lit
from pyspark.sql.types import NumericType, TimestampNTZType

from buyerscope.functions.time import timestamp_literal
from buyerscope.operators import keys, orders
from buyerscope.operators.joins import join_lookup, materialize_for_stats
from buyerscope.operators.ordering import add_row_numbers
from buyerscope.operators.profiling import count_rule_violations
from buyerscope.operators.reshape import union_all, union_with_label
from buyerscope.sources.marketplace import Marketplace
from buyerscope.sources.schemas import CLEAN_ORDERS, get_columns_of_type

__all__ = [
    "missing_keys",
    "customer_key_check",
    "orphan_orders",
    "duplicate_key_report",
    "repeat_customer_rows",
    "further_payments",
    "conflicting_reviews",
    "sample_multi_item_orders",
    "payment_reconciliation",
    "range_checks",
    "far_shipping_limits",
    "missing_deliveries_by_status",
]

# Each check finds values in the first (table, column) pair that are missing from the second.
KEY_CHECKS = {
    "zip_without_location": (
        ("customers", "customer_zip_code_prefix"),
        ("geolocation", "geolocation_zip_code_prefix"),
    ),
    "category_without_translation": (
        ("products", "product_category_name"),
        ("category_translation", "product_category_name"),
    ),
    "unknown_product": (("order_items", "product_id"), ("products", "product_id")),
    "unsold_product": (("products", "product_id"), ("order_items", "product_id")),
    "order_without_items": (("market_orders", "order_id"), ("order_items", "order_id")),
    "order_without_payment": (
        ("market_orders", "order_id"),
        ("order_payments", "order_id"),
    ),
}

# Join and aggregation keys, by table.
MERGE_KEYS = [
    ("geolocation", ["geolocation_zip_code_prefix"]),
    ("customers", ["customer_unique_id"]),
    ("order_items", ["order_id"]),
    ("order_reviews", ["review_id"]),
    ("order_reviews", ["order_id"]),
    ("order_payments", ["order_id"]),
    ("order_payments", ["order_id", "payment_sequential"]),
]

# Valid ranges (inclusive). All other numeric columns must be positive.
VALID_RANGE_RULES = {
    "customer_zip_code_prefix": "between 1001 and 99990",
    "customer_geolocation_lat": "between -90 and 90",
    "customer_geolocation_lng": "between -180 and 180",
    "review_score": "between 1 and 5",
    "nb_payments": ">= 1",
    "mean_payment_installments": ">= 1",
}
# The years covered by the exports.
FIRST_YEAR, LAST_YEAR = 2016, 2018


def missing_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find keys in one raw table that have no match in the related table."""
    tables = Marketplace(spark, input_dir)
    unmatched_by_check = {
        check_name: keys.find_unmatched_keys(
            *(tables[table].select(column) for table, column in column_refs)
        ).selectExpr("string(key) as key_value")
        for check_name, column_refs in KEY_CHECKS.items()
    }
    return union_with_label(unmatched_by_check, "check_name")


def customer_key_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that customers and orders contain the same customer ids with the same counts."""
    tables = Marketplace(spark, input_dir)
    return keys.compare_keys(
        tables["customers"].select("customer_id"),
        tables["market_orders"].select("customer_id"),
    ).toDF(
        "nb_customer_rows",
        "nb_order_rows",
        "only_in_customers",
        "only_in_orders",
        "same_keys",
    )


def orphan_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the orders that have no items or no payment, with their customer details."""
    tables = Marketplace(spark, input_dir)
    flagged_df = tables["market_orders"]
    for child_table, flag_col in ("order_items", "lacks_items"), (
        "order_payments",
        "lacks_payment",
    ):
        flagged_df = keys.flag_childless_parents(
            flagged_df, tables[child_table], "order_id", flag_col
        )
    orphans_df = materialize_for_stats(
        flagged_df.filter("lacks_items or lacks_payment")
    )
    return join_lookup(
        orphans_df, tables["customers"], ["customer_id"], ["order_id"]
    ).select(
        "order_id",
        "customer_unique_id",
        "customer_state",
        "order_status",
        "order_purchase_timestamp",
        "lacks_items",
        "lacks_payment",
    )


def duplicate_key_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicate counts for each join and aggregation key."""
    tables = Marketplace(spark, input_dir)
    return union_all(
        keys.key_uniqueness_stats(tables[table], key_columns).select(
            lit(table).alias("table_name"),
            lit(",".join(key_columns)).alias("key_columns"),
            "*",
        )
        for table, key_columns in MERGE_KEYS
    )


def repeat_customer_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each repeat customer's rows after the first, ordered by ``customer_id``."""
    customers_df = Marketplace(spark, input_dir)["customers"]
    return keys.find_duplicate_rows(
        customers_df, ["customer_unique_id"], ["customer_id"]
    )


def further_payments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each order's payments after the first, distinguishing split payments from duplicates."""
    payments_df = Marketplace(spark, input_dir)["order_payments"]
    payment_key = ["order_id", "payment_sequential"]
    ranked_df = keys.rank_duplicates(payments_df, ["order_id"], ["payment_sequential"])
    duplicate_keys_df = (
        ranked_df.groupBy(*payment_key)
        .agg(F.min("occurrence").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    additional_payments_df = join_lookup(
        ranked_df.filter("occurrence > 1"),
        materialize_for_stats(duplicate_keys_df),
        payment_key,
        ["occurrence"],
    ).selectExpr(
        "order_id",
        "int(occurrence) as occurrence",
        *payments_df.drop("order_id").columns,
        "coalesce(occurrence > original, false) as is_repeat",
    )
    return add_row_numbers(additional_payments_df, ["order_id", "occurrence"])


def conflicting_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return reviews with a duplicate review id or order id, flagging those deduplication keeps."""
    tables = Marketplace(spark, input_dir)
    reviews_df = tables["order_reviews"]
    conflicts_df = reviews_df.select("row_seq", "review_id", "order_id", "review_score")
    for key, count_col in ("review_id", "nb_same_review"), (
        "order_id",
        "nb_same_order",
    ):
        duplicate_keys_df = (
            reviews_df.groupBy(key)
            .agg(count("*").alias(count_col))
            .filter(col(count_col) > 1)
        )
        conflicts_df = join_lookup(
            conflicts_df, materialize_for_stats(duplicate_keys_df), [key], ["row_seq"]
        ).fillna({count_col: 1})
    conflicts_df = materialize_for_stats(
        conflicts_df.filter("nb_same_review > 1 or nb_same_order > 1")
    )
    for table, key in ("market_orders", "order_id"), ("customers", "customer_id"):
        conflicts_df = join_lookup(conflicts_df, tables[table], [key], ["row_seq"])
    flagged_df = keys.flag_childless_parents(
        conflicts_df, orders.deduplicate_reviews(reviews_df), "row_seq", "is_dropped"
    )
    return flagged_df.selectExpr(
        "row_seq",
        "review_id",
        "order_id",
        "review_score",
        "nb_same_review",
        "nb_same_order",
        "customer_unique_id",
        "not is_dropped as is_kept",
    )


def sample_multi_item_orders(
    spark: SparkSession, input_dir: str, size: int = 3, seed: int = 0
) -> DataFrame:
    """Sample a few multi-item orders and return all their item rows for inspection."""
    tables = Marketplace(spark, input_dir)
    sample_df = materialize_for_stats(
        keys.sample_duplicate_keys(tables["order_items"], "order_id", size, seed)
    )
    products_df = tables["products"].join(
        sample_df.select("product_id").distinct(), "product_id", "left_semi"
    )
    translated_df = orders.translate(products_df, tables["category_translation"])
    return orders.join_product_attributes(sample_df, translated_df).select(
        *sample_df.columns, orders.CATEGORY
    )


def payment_reconciliation(
    spark: SparkSession, input_dir: str, tolerance: float = orders.PAYMENT_TOLERANCE
) -> DataFrame:
    """Report orders whose payments differ from price plus freight, ranked by largest mismatch."""
    tables = Marketplace(spark, input_dir)
    mismatches_df = orders.find_payment_mismatches(
        tables["order_items"], tables["order_payments"], tolerance
    )
    return add_row_numbers(mismatches_df, [desc("payment_check"), "order_id"])


def range_checks(
    spark: SparkSession,
    input_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Count the out-of-range values in each numeric and timestamp column of the cleaned orders."""
    rules = {
        name: f"{name} {VALID_RANGE_RULES.get(name, '> 0')}"
        for name in get_columns_of_type(CLEAN_ORDERS, NumericType)
    } | {
        name: f"year({name}) between {first_year:d} and {last_year:d}"
        for name in get_columns_of_type(CLEAN_ORDERS, TimestampNTZType)
    }
    return count_rule_violations(
        orders.merge_orders(Marketplace(spark, input_dir), list(rules)), rules
    )


def far_shipping_limits(
    spark: SparkSession, input_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Find the orders whose shipping deadline falls after ``last_year``, with their sellers."""
    columns = [
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "shipping_limit_date",
        "seller_id",
    ]
    tables = Marketplace(spark, input_dir)
    period_end = timestamp_literal(datetime(last_year, 12, 31, 23, 59, 59))
    is_out_of_range = col("shipping_limit_date") > period_end
    # Only orders with an out-of-range item can qualify, and that filter is pushed down to the scan.
    items_df = tables["order_items"]
    candidate_orders_df = materialize_for_stats(
        items_df.filter(is_out_of_range).select("order_id").distinct()
    )
    candidate_items_df = join_lookup(
        items_df, candidate_orders_df, ["order_id"], ["order_item_id"], "left_semi"
    )
    return orders.merge_orders(
        ChainMap({"order_items": candidate_items_df}, tables), columns
    ).filter(is_out_of_range)


def missing_deliveries_by_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count null delivery dates by status, to distinguish undelivered orders from bad records."""
    tables = Marketplace(spark, input_dir)
    paid_orders_df = tables["order_payments"].select("order_id").distinct()
    no_carrier_date = isnull("order_delivered_carrier_date")
    no_customer_date = isnull("order_delivered_customer_date")
    return (
        tables["market_orders"]
        .join(paid_orders_df, "order_id", "left_semi")
        .groupBy("order_status")
        .agg(
            count("*").alias("nb_orders"),
            count_if(no_carrier_date).alias("nb_no_carrier_date"),
            count_if(no_customer_date).alias("nb_no_customer_date"),
            count_if(no_carrier_date & no_customer_date).alias("nb_no_dates"),
        )
    )
