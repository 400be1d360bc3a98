"""Parsing and validation of incremental order updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    assert_true,
    coalesce,
    col,
    concat,
    format_string,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import TimestampNTZType

from buyerscope.functions.text import unmark_absent
from buyerscope.functions.time import parse_timestamp
from buyerscope.sources.schemas import (
    DELIVERY_COLUMNS,
    ORDER_UPDATES,
    RAW_SCHEMAS,
    get_columns_of_type,
)

TIME_COLUMNS = get_columns_of_type(RAW_SCHEMAS["market_orders"], TimestampNTZType)
REQUIRED_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_estimated_delivery_date",
]


def _is_malformed(col_name: str) -> Column:
    raw_value = col("original")[col_name]
    if col_name in DELIVERY_COLUMNS:
        raw_value = unmark_absent(raw_value)
    return (raw_value != "") & isnull(col_name)


def parse_updates(updates: DataFrame, strict: bool = False) -> DataFrame:
    """Deduplicate updates and parse their timestamps, keeping the raw values in ``original``.

    Malformed timestamps are counted and set to null, or fail the job if ``strict`` is true.
    """
    malformed_cols = array_compact(
        array(*(when(_is_malformed(c), c) for c in TIME_COLUMNS))
    )
    parsed = (
        updates.select(*ORDER_UPDATES.names)
        .distinct()
        .withColumn("original", struct(*ORDER_UPDATES.names))
        .withColumns({name: parse_timestamp(col(name)) for name in TIME_COLUMNS})
        .withColumn("malformed", malformed_cols)
        .selectExpr(
            "*", "size(malformed) nb_malformed", "get(malformed, 0) first_malformed"
        )
        .drop("malformed")
    )
    if strict:
        error_message = format_string(
            "Malformed %s in update %d", "first_malformed", "update_seq"
        )
        parsed = parsed.filter(
            isnull(assert_true(col("nb_malformed") == 0, error_message))
        )
    return parsed


def get_invalid_reason() -> Column:
    """Return the reason a parsed update fails validation, or null if it is valid."""
    missing_reasons = (
        when(isnull(name), f"missing {name}") for name in REQUIRED_COLUMNS
    )
    return coalesce(concat(lit("malformed "), "first_malformed"), *missing_reasons)


def get_latest_updates(valid_updates: DataFrame, target: DataFrame) -> DataFrame:
    """Return the latest update for each order, unless the ``target`` row is at least as recent."""
    latest_row = max_by(struct(*target.columns), "update_seq").alias("row")
    applied_seqs = target.select("order_id", col("update_seq").alias("applied_seq"))
    return (
        valid_updates.groupBy("order_id")
        .agg(latest_row)
        .join(applied_seqs, "order_id", "left")
        .filter("applied_seq is null or row.update_seq > applied_seq")
        .select("row.*")
    )
