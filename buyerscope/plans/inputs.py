"""Read job inputs from the raw tables or from the stored output of an upstream stage."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from buyerscope.operators.customers import (
    PURCHASE_TS_COL,
    required_order_columns,
    build_customer_features,
)
from buyerscope.operators.history import RFMS_COLUMNS, RFMS_INPUTS, OrderHistory
from buyerscope.operators.orders import merge_orders
from buyerscope.sources.csv_files import read_csv
from buyerscope.sources.literals import create_local_df
from buyerscope.sources.marketplace import Marketplace
from buyerscope.sources.schemas import CLEAN_ORDERS, STRUCTURAL_COLUMNS, check_schema
from buyerscope.sources.storage import fingerprint, materialize

ORDERS, HAND_OFF, FEATURES = STAGES = (
    "clean_orders",
    "clean_orders.csv",
    "customer_features",
)


class StoredStage(NamedTuple):
    """One of the ``STAGES`` in an output folder, used as job input instead of the raw tables."""

    folder: str
    table: str

    @property
    def path(self) -> str:
        """The path of the stored table."""
        return f"{self.folder}/{self.table}"


InputSource = str | StoredStage


def _checked(spark: SparkSession, source: StoredStage, schema: StructType) -> DataFrame:
    df = spark.read.parquet(source.path)
    check_schema(source.table, df.schema, schema)
    return df.select(*schema.names)


def read_orders(
    spark: SparkSession, source: InputSource, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` of the cleaned orders, failing on a missing column or malformed value."""
    if isinstance(source, str):
        return merge_orders(Marketplace(spark, source), columns)
    if source.table == ORDERS:
        return _checked(
            spark, source, StructType([CLEAN_ORDERS[name] for name in columns])
        )
    if source.table == HAND_OFF:
        # Materialize to parse every field once; column pruning would skip unselected fields.
        orders_df = read_csv(spark, source.path, CLEAN_ORDERS, STRUCTURAL_COLUMNS)
        return materialize(orders_df).select(*columns)
    raise ValueError(f"This job needs {ORDERS} or {HAND_OFF}, not {source.table}.")


def read_features(
    spark: SparkSession, source: InputSource, feature_names: Sequence[str]
) -> DataFrame:
    """Return the named features per customer, reading only the required tables and columns."""
    if isinstance(source, StoredStage) and source.table == FEATURES:
        empty_features_df = build_customer_features(
            create_local_df(spark, [], CLEAN_ORDERS), feature_names
        )
        return _checked(spark, source, empty_features_df.schema)
    return build_customer_features(
        read_orders(spark, source, required_order_columns(feature_names)), feature_names
    )


def read_history(
    spark: SparkSession, source: InputSource, columns: Sequence[str] = RFMS_COLUMNS
) -> OrderHistory:
    """Materialize the purchase timestamp and ``columns`` of the cleaned orders as a history."""
    return OrderHistory(
        materialize(read_orders(spark, source, [PURCHASE_TS_COL, *columns]))
    )


def compute_history_fingerprint(spark: SparkSession, source: InputSource) -> str:
    """Return a fingerprint of the order history's input files, so a rerun can detect changes."""
    if isinstance(source, str):
        return Marketplace(spark, source).fingerprint(RFMS_INPUTS)
    return fingerprint(spark, [source.path])
