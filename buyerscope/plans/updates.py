"""Order update jobs: parse incremental exports, upsert them into orders and refresh segments."""

from __future__ import annotations

from collections import ChainMap
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.types import StructType

from buyerscope.operators.customers import (
    CUSTOMER_KEY,
    RFMS,
    required_order_columns,
    build_customer_features,
)
from buyerscope.operators.history import RFMS_TOTALS_SCHEMA
from buyerscope.operators.order_updates import (
    get_invalid_reason,
    get_latest_updates,
    parse_updates,
)
from buyerscope.operators.orders import merge_orders
from buyerscope.operators.points import CLUSTER
from buyerscope.operators.segment_model import SegmentModel
from buyerscope.plans.backtest import deployed_model
from buyerscope.plans.inputs import read_history
from buyerscope.plans.scoring import DEPLOYED_CENTRES, Centres
from buyerscope.sources.keyed_table import KeyedTable
from buyerscope.sources.marketplace import Marketplace
from buyerscope.sources.schemas import (
    INT,
    LONG,
    ORDER_UPDATES,
    RAW_SCHEMAS,
    TEXT,
    build_schema,
)
from buyerscope.sources.storage import OutputFolder, materialize

__all__ = ["parse_order_timestamps", "upsert_order_updates", "refresh_segments"]


def get_order_table(output: OutputFolder) -> KeyedTable:
    """Return the orders table, which tracks the ``update_seq`` last applied to each order."""
    schema = StructType([*RAW_SCHEMAS["market_orders"], *build_schema(update_seq=LONG)])
    return KeyedTable(output.spark, output.path("orders"), schema, "order_id")


def get_quarantine_table(output: OutputFolder) -> KeyedTable:
    """Return the quarantine table of invalid updates, with raw values and rejection reasons."""
    schema = StructType([*ORDER_UPDATES, *build_schema(reason=TEXT)])
    return KeyedTable(
        output.spark, output.path("quarantined_updates"), schema, "update_seq"
    )


def get_refreshed_table(output: OutputFolder) -> KeyedTable:
    """Return the table of each customer's RFMS features and segment after all updates so far."""
    schema = StructType(
        [
            *(RFMS_TOTALS_SCHEMA[name] for name in (CUSTOMER_KEY, *RFMS)),
            *build_schema(cluster=INT),
        ]
    )
    return KeyedTable(
        output.spark, output.path("refreshed_segments"), schema, CUSTOMER_KEY
    )


def parse_order_timestamps(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the timestamp strings in order updates and flag malformed values."""
    return parse_updates(Marketplace(spark, input_dir)["order_updates"], strict).drop(
        "original"
    )


def merge_updates(
    updates: DataFrame, orders: KeyedTable, quarantine: KeyedTable
) -> None:
    """Upsert one batch of updates. Stale, duplicate and replayed updates have no effect."""
    parsed = materialize(
        parse_updates(updates).withColumn("reason", get_invalid_reason())
    )
    invalid = parsed.filter("reason is not null").select("original.*", "reason")
    quarantine.upsert(invalid, quarantine.version + 1)
    valid = parsed.filter("reason is null")
    orders.upsert(
        get_latest_updates(valid, orders.read(keys=valid)), orders.version + 1
    )


def upsert_order_updates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid updates into ``orders`` and write invalid ones to ``quarantined_updates``.

    The ``orders`` table is initialised from the raw orders. An update replaces the whole row.
    """
    tables = Marketplace(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    orders = get_order_table(output)
    orders.replace(
        tables["market_orders"].withColumn("update_seq", lit(None).cast(LONG)), 0
    )
    merge_updates(tables["order_updates"], orders, get_quarantine_table(output))
    return orders.read()


def _classify_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each customer's new features, previous and current segment, and ``change`` type."""
    previous_cluster = col(CLUSTER).alias("previous_cluster")
    previous = before.select(CUSTOMER_KEY, struct(*RFMS).alias("old"), previous_cluster)
    change_type = (
        when(isnull("old"), "new")
        .when(isnull(CLUSTER), "removed")
        .when(col("old") == struct(*RFMS), "same")
        .otherwise("changed")
    )
    joined = after.join(previous, CUSTOMER_KEY, "full")
    return joined.select(
        CUSTOMER_KEY, *RFMS, "previous_cluster", CLUSTER, change_type.alias("change")
    )


def refresh_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    centres: Centres = DEPLOYED_CENTRES,
) -> DataFrame:
    """Refresh features and segments for late, corrected and cancelled orders with a frozen model.

    The first run writes ``frozen_model`` (the centres and a scaler fitted at mid-history) and the
    ``starting_segments`` baseline. Every run applies the updates with ``upsert_order_updates`` and
    writes the affected customers to ``refreshed_segments``. Returns each customer's change from
    the baseline, which does not depend on how the updates were batched or ordered.
    """
    output = OutputFolder(spark, output_dir)
    table = get_refreshed_table(output)
    get_history = cache(lambda: read_history(spark, input_dir))
    output.stage(
        "frozen_model",
        "once",
        lambda: deployed_model(get_history(), centres).to_frame(spark),
    )
    model = SegmentModel.load(spark, output.path("frozen_model"))

    def label_customers(customers: DataFrame) -> DataFrame:
        return model.transform(customers).select(*table.schema.names)

    baseline = output.stage(
        "starting_segments", "once", lambda: label_customers(get_history().totals())
    )
    table.replace(baseline, 0)
    updated_tables = {
        "market_orders": upsert_order_updates(spark, input_dir, output.folder)
    }
    orders = merge_orders(
        ChainMap(updated_tables, Marketplace(spark, input_dir)),
        required_order_columns(RFMS),
    )
    table.synchronize(label_customers(build_customer_features(orders, RFMS)))
    return _classify_changes(baseline, table.read())
