"""Clean and join the raw marketplace tables into one row per paid order.

Every child table is reduced to one row per order before it is joined, so joins do not fan out
and skewed orders with many rows are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    isnull,
    min_by,
    sort_array,
    struct,
    when,
)

from buyerscope.functions.numeric import (
    MONEY_TYPE,
    money_mean,
    money_sum,
    most_frequent,
    round_half_even,
)
from buyerscope.operators.joins import join_lookup, materialize_for_stats
from buyerscope.operators.keys import flag_childless_parents, deduplicate_by_key
from buyerscope.operators.reshape import union_with_label
from buyerscope.sources.literals import create_local_df
from buyerscope.sources.marketplace import Tables
from buyerscope.sources.schemas import CLEAN_ORDERS, RAW_SCHEMAS, REVIEW_COLUMNS

# English names of two categories missing from the marketplace's translation table.
EXTRA_TRANSLATIONS = {
    "pc_gamer": "pc_gamer",
    "portateis_cozinha_e_preparadores_de_alimentos": "portable_kitchen_and_food_preparation",
}
# Maximum difference between payments and price plus freight before an order is reported.
PAYMENT_TOLERANCE = 1

# Maps each per-order mean to its source column. The "lenght" typos come from the raw export.
PRODUCT_MEANS = {
    "mean_product_name_length": "product_name_lenght",
    "mean_product_description_length": "product_description_lenght",
    "mean_product_photos_qty": "product_photos_qty",
    "mean_product_weight_g": "product_weight_g",
    "mean_product_length_cm": "product_length_cm",
    "mean_product_height_cm": "product_height_cm",
    "mean_product_width_cm": "product_width_cm",
}

CATEGORY = "product_category_name"
ZIP_PREFIX = "customer_zip_code_prefix"
REJECTION_REASONS = ["no_payment", "no_carrier_date", "no_customer_date"]

_COORDINATES = {"customer_geolocation_lat", "customer_geolocation_lng"}
_CUSTOMER_COLUMNS = {*RAW_SCHEMAS["customers"].names, *_COORDINATES} - {"customer_id"}
_PRODUCT_COLUMNS = {"preferred_product_category_name", *PRODUCT_MEANS}
_ITEM_COLUMNS = {
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "nb_items",
    "total_price",
    "total_freight_value",
    "mean_price",
    "mean_freight_value",
    *_PRODUCT_COLUMNS,
}


def compute_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Return the mean coordinates of each zip prefix, without deduplicating points."""
    return geolocation.groupBy("geolocation_zip_code_prefix").agg(
        count("*").alias("nb_points"),
        avg("geolocation_lat").alias("geolocation_lat"),
        avg("geolocation_lng").alias("geolocation_lng"),
    )


def geocode(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Add the centroid of each customer's zip prefix, or nulls if the prefix is unknown."""
    centroids = compute_zip_centroids(geolocation).selectExpr(
        f"geolocation_zip_code_prefix as {ZIP_PREFIX}",
        "geolocation_lat as customer_geolocation_lat",
        "geolocation_lng as customer_geolocation_lng",
    )
    geocoded = join_lookup(
        customers, materialize_for_stats(centroids), [ZIP_PREFIX], ["customer_id"]
    )
    return geocoded.select(*customers.columns, *sorted(_COORDINATES))


def fill_missing_translations(translations: DataFrame) -> DataFrame:
    """Add ``EXTRA_TRANSLATIONS`` to the translation table. Existing entries take precedence."""
    extra_translations = create_local_df(
        translations.sparkSession,
        EXTRA_TRANSLATIONS.items(),
        RAW_SCHEMAS["category_translation"],
    )
    combined = union_with_label({0: translations, 1: extra_translations}, "priority")
    return deduplicate_by_key(combined, [CATEGORY], ["priority"]).drop("priority")


def translate(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Translate product categories to English. Categories without a translation become null."""
    joined = join_lookup(
        products, fill_missing_translations(translations), [CATEGORY], ["product_id"]
    )
    return joined.withColumn(CATEGORY, col(f"{CATEGORY}_english")).select(
        *products.columns
    )


def join_product_attributes(items: DataFrame, products: DataFrame) -> DataFrame:
    """Left join product attributes onto order items. Unknown products get nulls."""
    return join_lookup(items, products, ["product_id"], ["order_id", "order_item_id"])


def _collect_in_item_order(column: str) -> Column:
    return sort_array(collect_list(struct("order_item_id", column)))[column].alias(
        column
    )


def aggregate_items(items: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Aggregate items to one row per order.

    If ``products`` is given, also add the most frequent category and mean product attributes.
    ``nb_items`` is the highest item number, not the row count.
    """
    aggregates = [
        _collect_in_item_order("product_id"),
        _collect_in_item_order("seller_id"),
        min_by("shipping_limit_date", "order_item_id").alias("shipping_limit_date"),
        F.max("order_item_id").alias("nb_items"),
        money_sum("price").alias("total_price"),
        money_sum("freight_value").alias("total_freight_value"),
        money_mean("price").alias("mean_price"),
        money_mean("freight_value").alias("mean_freight_value"),
    ]
    if products is not None:
        items = join_product_attributes(items, products)
        aggregates.append(
            most_frequent(CATEGORY).alias("preferred_product_category_name")
        )
        aggregates += [
            avg(source).alias(name) for name, source in PRODUCT_MEANS.items()
        ]
    return items.groupBy("order_id").agg(*aggregates)


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments to one row per order.

    ``nb_payments`` is the highest payment number, not the row count.
    """
    return payments.groupBy("order_id").agg(
        F.max("payment_sequential").alias("nb_payments"),
        most_frequent("payment_type").alias("preferred_payment_type"),
        round_half_even(avg("payment_installments")).alias("mean_payment_installments"),
        money_sum("payment_value").alias("total_payment_value"),
        money_mean("payment_value").alias("mean_payment_value"),
        F.max("payment_value").alias("max_payment_value"),
        F.min("payment_value").alias("min_payment_value"),
    )


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate by ``order_id`` and then by ``review_id``, keeping the first record each time.

    The order of the steps matters, and the second can drop an order's only review.
    """
    deduplicated = deduplicate_by_key(
        deduplicate_by_key(reviews, ["order_id"], ["row_seq"]),
        ["review_id"],
        ["row_seq"],
    )
    return deduplicated.select("row_seq", "order_id", *REVIEW_COLUMNS)


def get_missing_delivery_reason() -> Column:
    """Return the rejection reason for a 'delivered' order missing a delivery date, else null."""
    is_delivered = col("order_status") == "delivered"
    return when(
        is_delivered & isnull("order_delivered_carrier_date"), "no_carrier_date"
    ).when(is_delivered & isnull("order_delivered_customer_date"), "no_customer_date")


def compute_payment_difference() -> Column:
    """Return the absolute difference between an order's payments and its price plus freight."""
    return expr("abs(total_price + total_freight_value - total_payment_value)").cast(
        MONEY_TYPE
    )


def merge_orders(
    tables: Tables, columns: Sequence[str] = tuple(CLEAN_ORDERS.names)
) -> DataFrame:
    """Build one row per paid order, excluding delivered orders that lack a delivery date.

    Only the tables needed for ``columns`` are read. Spark prunes unused aggregates by itself,
    but cannot know that an unused lookup table has a unique join key and would still join it.
    """
    requested_columns = set(columns)
    orders = tables["market_orders"]
    if requested_columns & _CUSTOMER_COLUMNS:
        customers = tables["customers"]
        if requested_columns & _COORDINATES:
            customers = geocode(customers, tables["geolocation"])
        orders = join_lookup(orders, customers, ["customer_id"], ["order_id"])
    merged = (
        aggregate_payments(tables["order_payments"])
        .join(orders, "order_id", "left")
        .filter(get_missing_delivery_reason().isNull())
    )
    if requested_columns & _ITEM_COLUMNS:
        products = None
        if requested_columns & _PRODUCT_COLUMNS:
            products = translate(tables["products"], tables["category_translation"])
        merged = merged.join(
            aggregate_items(tables["order_items"], products), "order_id", "left"
        )
    if requested_columns.intersection(REVIEW_COLUMNS):
        merged = merged.join(
            deduplicate_reviews(tables["order_reviews"]), "order_id", "left"
        )
    return merged.select(*columns)


def find_rejected_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the orders dropped during cleaning, each with the first ``reason`` that applies."""
    reason = when(col("unpaid"), "no_payment").otherwise(get_missing_delivery_reason())
    return (
        flag_childless_parents(orders, payments, "order_id", "unpaid")
        .withColumn("reason", reason)
        .filter("reason is not null")
        .select(
            "order_id",
            "customer_id",
            "order_status",
            "order_purchase_timestamp",
            "reason",
        )
    )


def find_payment_mismatches(
    items: DataFrame, payments: DataFrame, tolerance: float = PAYMENT_TOLERANCE
) -> DataFrame:
    """Return orders whose payments differ from price plus freight by more than ``tolerance``.

    Only orders with both items and payments are checked.
    """
    return (
        aggregate_items(items)
        .join(aggregate_payments(payments), "order_id")
        .select(
            "order_id",
            compute_payment_difference().alias("payment_check"),
            "total_price",
            "total_freight_value",
            "nb_items",
            "nb_payments",
            "total_payment_value",
        )
        .filter(col("payment_check") > tolerance)
    )
