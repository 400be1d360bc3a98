"""Streaming reconciliation of order items against payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from buyerscope.functions.numeric import money_sum
from buyerscope.operators.orders import PAYMENT_TOLERANCE, compute_payment_difference
from buyerscope.sources.keyed_table import KeyedTable
from buyerscope.sources.schemas import AMOUNT, TEXT, build_schema
from buyerscope.sources.storage import OutputFolder, materialize
from buyerscope.streaming.feeds import run_foreach_batch


def get_mismatch_table(output: OutputFolder) -> KeyedTable:
    """Return the table of orders whose payment total currently differs from price plus freight."""
    schema = build_schema(
        order_id=TEXT,
        payment_check=AMOUNT,
        total_price=AMOUNT,
        total_freight_value=AMOUNT,
        total_payment_value=AMOUNT,
    )
    return KeyedTable(output.spark, output.path("open_mismatches"), schema, "order_id")


def maintain_mismatches(
    items_df: DataFrame,
    payments_df: DataFrame,
    output_dir: str | None = None,
    interval: str | None = None,
    tolerance: float = PAYMENT_TOLERANCE,
) -> DataFrame:
    """Incrementally update ``open_mismatches``, deleting orders once their amounts reconcile.

    The streams are unioned and aggregated instead of using a stream-stream join, so the state is
    only three sums per order and an order's rows may arrive arbitrarily far apart.
    """
    table = get_mismatch_table(OutputFolder(items_df.sparkSession, output_dir))
    balances_df = (
        items_df.select("order_id", "price", "freight_value")
        .unionByName(
            payments_df.select("order_id", "payment_value"), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(
            money_sum("price").alias("total_price"),
            money_sum("freight_value").alias("total_freight_value"),
            money_sum("payment_value").alias("total_payment_value"),
        )
        .withColumn("payment_check", compute_payment_difference())
        .withColumn("settled", col("payment_check") <= tolerance)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        open_mismatches_df = table.read(keys=batch_df).select(
            "order_id", lit(True).alias("listed")
        )
        changes_df = batch_df.join(open_mismatches_df, "order_id", "left").filter(
            "listed or not settled"
        )
        table.upsert(changes_df, batch_id, deleted="settled")

    return run_foreach_batch(balances_df, table, upsert_batch, interval)
