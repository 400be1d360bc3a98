"""Exploration jobs that compute profiles and chart data for the raw and cleaned tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor
from pyspark.sql.types import ArrayType, NumericType, TimestampNTZType

from buyerscope.functions.time import (
    from_epoch_seconds,
    mean_timestamp,
    to_epoch_seconds,
)
from buyerscope.operators import distributions, profiling
from buyerscope.operators.correlation import pairwise_correlations
from buyerscope.operators.distributions import BINS
from buyerscope.operators.ordering import preview
from buyerscope.operators.orders import (
    ZIP_PREFIX,
    merge_orders,
    compute_payment_difference,
)
from buyerscope.operators.reshape import unpivot_numeric, union_with_label
from buyerscope.plans.inputs import InputSource, read_features, read_orders
from buyerscope.sources.literals import create_local_df
from buyerscope.sources.marketplace import Marketplace
from buyerscope.sources.schemas import (
    CLEAN_ORDERS,
    RAW_SCHEMAS,
    STRUCTURAL_COLUMNS,
    get_columns_of_type,
)
from buyerscope.sources.storage import materialize

__all__ = [
    "table_shapes",
    "column_cardinalities",
    "approx_cardinalities",
    "null_profile",
    "numeric_summary",
    "timestamp_summary",
    "categorical_values",
    "city_spelling_variants",
    "preview_clean_orders",
    "approx_payment_quartiles",
    "payment_box_stats",
    "order_histograms",
    "customer_distributions",
    "order_value_shares",
    "order_count_distribution",
    "correlation_matrix",
]

NUMERIC_COLUMNS = get_columns_of_type(CLEAN_ORDERS, NumericType)
TIME_COLUMNS = get_columns_of_type(CLEAN_ORDERS, TimestampNTZType)
MEASURES = [name for name in NUMERIC_COLUMNS if name != ZIP_PREFIX]
CATEGORICAL_COLUMNS = [
    "customer_city",
    "customer_state",
    "order_status",
    "preferred_product_category_name",
    "preferred_payment_type",
]
RANKED_COLUMNS = [
    "preferred_product_category_name",
    "preferred_payment_type",
    "customer_state",
]
CARDINALITY_TABLES = ["customers", "geolocation", "order_items", "products"]
PREVIEW_COLUMNS = [
    "order_id",
    "customer_unique_id",
    "customer_state",
    "order_status",
    "order_purchase_timestamp",
    "total_payment_value",
]
CUSTOMER_MEASURES = {
    "total_nb_items": "items",
    "total_payment_value": "spend",
    "mean_review_score": "score",
}
# Fixed histogram ranges for item count and spend per customer.
CUSTOMER_HISTOGRAM_RANGES = [("items", 0.0, 8.0), ("spend", 0.0, 1500.0)]


def _profile_tables(
    tables: Marketplace,
    table_names: Iterable[str],
    profile: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return union_with_label(
        {name: profile(tables[name]) for name in table_names}, "table_name"
    )


def table_shapes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each table's shape and the difference between its row count and the order count."""
    tables = Marketplace(spark, input_dir)
    shapes = {name: profiling.get_table_shape(tables[name]) for name in RAW_SCHEMAS}
    # The cleaned table's row count depends only on orders and payments.
    shapes["clean_orders"] = profiling.get_table_shape(
        merge_orders(tables, ["order_id"]), CLEAN_ORDERS
    )
    row_count_diff = (
        col("nb_rows") - tables["market_orders"].select(count("*")).scalar()
    )
    return union_with_label(shapes, "table_name").select(
        "table_name",
        "nb_rows",
        "nb_columns",
        row_count_diff.alias("row_gap"),
        "schema_text",
    )


def column_cardinalities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact distinct counts for the customer, geolocation, item and product columns."""
    return _profile_tables(
        Marketplace(spark, input_dir), CARDINALITY_TABLES, profiling.distinct_counts
    )


def approx_cardinalities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct count of every raw column, for when exact counts are too expensive."""
    tables = Marketplace(spark, input_dir)
    return _profile_tables(tables, RAW_SCHEMAS, profiling.estimated_distinct_counts)


def null_profile(
    spark: SparkSession, input_dir: InputSource, only_missing: bool = False
) -> DataFrame:
    """Count the nulls in each column of the cleaned orders."""
    is_structural = col("column_name").isin(STRUCTURAL_COLUMNS).alias("is_structural")
    # The id arrays are null exactly when nb_items is, so count its nulls to avoid building them.
    cleaned = read_orders(spark, input_dir, CLEAN_ORDERS.names).withColumns(
        {name: col("nb_items") for name in get_columns_of_type(CLEAN_ORDERS, ArrayType)}
    )
    null_counts = profiling.count_nulls(cleaned)
    if only_missing:
        null_counts = null_counts.filter("nb_null > 0")
    return null_counts.select(
        "column_name", "nb_null", "share_null", is_structural, "total_null"
    )


def _summarise_columns(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute quartiles and ``aggregates`` of ``value`` per column, including all-null columns."""
    values = unpivot_numeric(materialize(df), df.columns, "column_name")
    summaries = distributions.exact_quartiles(values, ["column_name"], *aggregates)
    column_names_df = create_local_df(
        df.sparkSession, [[name] for name in df.columns], "column_name string"
    )
    return column_names_df.join(summaries, "column_name", "left").fillna(
        {"nb_values": 0}
    )


def numeric_summary(spark: SparkSession, input_dir: InputSource) -> DataFrame:
    """Compute summary statistics for the cleaned orders' numeric columns and payment difference."""
    numeric_df = read_orders(spark, input_dir, NUMERIC_COLUMNS)
    return _summarise_columns(
        numeric_df.withColumn("payment_check", compute_payment_difference()),
        F.max("mean").alias("mean_value"),
        expr(
            "sqrt(try_divide(sum(copies * pow(value - mean, 2)), nb_values - 1)) as std_value"
        ),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ).select(
        "column_name",
        "nb_values",
        "mean_value",
        "std_value",
        "min_value",
        *distributions.QUARTILES,
        "max_value",
    )


def timestamp_summary(spark: SparkSession, input_dir: InputSource) -> DataFrame:
    """Compute the min, max, mean and median of each timestamp column of the cleaned orders."""
    epoch_seconds_df = read_orders(spark, input_dir, TIME_COLUMNS).withColumns(
        {name: to_epoch_seconds(col(name)) for name in TIME_COLUMNS}
    )
    return _summarise_columns(
        epoch_seconds_df,
        from_epoch_seconds(F.min("value")).alias("min_time"),
        from_epoch_seconds(F.max("value")).alias("max_time"),
        mean_timestamp(col("value"), col("copies")).alias("mean_time"),
    ).select(
        "column_name",
        "nb_values",
        "min_time",
        "max_time",
        "mean_time",
        from_epoch_seconds(floor("median")).alias("median_time"),
    )


def categorical_values(spark: SparkSession, input_dir: InputSource) -> DataFrame:
    """List the distinct values of the categorical columns of the cleaned orders."""
    cleaned = read_orders(spark, input_dir, CATEGORICAL_COLUMNS)
    return profiling.count_categories(cleaned, CATEGORICAL_COLUMNS).drop("nb_rows")


def city_spelling_variants(spark: SparkSession, input_dir: InputSource) -> DataFrame:
    """Count the spelling variants of each city name."""
    cities = read_orders(spark, input_dir, ["customer_city"])
    return profiling.find_spelling_variants(cities, "customer_city").toDF(
        "city", "nb_spellings", "nb_orders", "total_spellings", "total_cities"
    )


def preview_clean_orders(
    spark: SparkSession, input_dir: InputSource, size: int = 5
) -> DataFrame:
    """Return the first ``size`` cleaned orders by purchase timestamp."""
    cleaned = read_orders(spark, input_dir, PREVIEW_COLUMNS)
    return preview(cleaned, ["order_purchase_timestamp", "order_id"], size)


def _read_payments_by_group(spark: SparkSession, input_dir: InputSource) -> DataFrame:
    columns = [
        "preferred_product_category_name",
        "customer_state",
        "total_payment_value",
    ]
    return (
        read_orders(spark, input_dir, columns)
        .toDF("category", "state", "value")
        .unpivot("value", ["category", "state"], "dimension", "group_value")
        .filter("group_value is not null")
    )


def approx_payment_quartiles(spark: SparkSession, input_dir: InputSource) -> DataFrame:
    """Estimate the quartiles of order payments per category and per state in a single pass."""
    return distributions.approx_quartiles(
        _read_payments_by_group(spark, input_dir), ["dimension", "group_value"]
    ).withColumnRenamed("nb_values", "nb_orders")


def payment_box_stats(spark: SparkSession, input_dir: InputSource) -> DataFrame:
    """Compute exact box plot statistics of order payments per category and per state."""
    payments = _read_payments_by_group(spark, input_dir)
    stats = distributions.box_stats(payments, ["dimension", "group_value"])
    return stats.withColumnRenamed("nb_values", "nb_orders").drop("nb_outliers")


def order_histograms(
    spark: SparkSession, input_dir: InputSource, bins: int = BINS
) -> DataFrame:
    """Compute a density histogram for each measure of the cleaned orders."""
    measures = materialize(read_orders(spark, input_dir, MEASURES))
    values = unpivot_numeric(measures, MEASURES, "column_name")
    return distributions.histogram(values, ["column_name"], bins)


def customer_distributions(
    spark: SparkSession, input_dir: InputSource, bins: int = BINS
) -> DataFrame:
    """Compute histograms of item count, spend and mean review score per customer."""
    customers = read_features(spark, input_dir, list(CUSTOMER_MEASURES))
    customers = materialize(
        customers.select(*CUSTOMER_MEASURES).withColumnsRenamed(CUSTOMER_MEASURES)
    )
    values = unpivot_numeric(customers, customers.columns, "measure")
    ranges = create_local_df(
        spark, CUSTOMER_HISTOGRAM_RANGES, "measure string, low double, high double"
    ).union(
        distributions.group_value_ranges(
            unpivot_numeric(customers, ["score"], "measure"), ["measure"]
        )
    )
    counts = distributions.histogram(values, ["measure"], bins, ranges)
    return counts.withColumnRenamed("nb_values", "nb_customers").drop("density")


def order_value_shares(spark: SparkSession, input_dir: InputSource) -> DataFrame:
    """Rank categories, payment types and states by their number and share of orders."""
    cleaned = read_orders(spark, input_dir, RANKED_COLUMNS)
    shares = profiling.compute_value_shares(
        cleaned, RANKED_COLUMNS, among_all_rows=["customer_state"]
    )
    return shares.withColumnRenamed("nb_rows", "nb_orders")


def order_count_distribution(spark: SparkSession, input_dir: InputSource) -> DataFrame:
    """Count customers by the number of orders they placed."""
    customers = read_features(spark, input_dir, ["nb_orders"])
    return customers.groupBy("nb_orders").agg(count("*").alias("nb_customers"))


def correlation_matrix(spark: SparkSession, input_dir: InputSource) -> DataFrame:
    """Compute the Pearson correlation of every pair of numeric columns of the cleaned orders."""
    return pairwise_correlations(
        read_orders(spark, input_dir, NUMERIC_COLUMNS), NUMERIC_COLUMNS
    )
