"""Incrementally update customer features and segments from a stream of orders.

No watermark is used, so late orders are never dropped. The stored table is the only state, and
each micro-batch reads and upserts only the affected customers.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from buyerscope.operators.customers import CUSTOMER_KEY, PURCHASE_TS_COL, RFMS
from buyerscope.operators.history import (
    RFMS_TOTALS_SCHEMA,
    combine_totals,
    order_totals,
)
from buyerscope.operators.joins import join_lookup
from buyerscope.operators.orders import (
    get_missing_delivery_reason,
    aggregate_payments,
    deduplicate_reviews,
)
from buyerscope.operators.points import CLUSTER
from buyerscope.operators.segment_model import SegmentModel
from buyerscope.session import run_concurrently
from buyerscope.sources.keyed_table import KeyedTable
from buyerscope.sources.marketplace import Tables
from buyerscope.sources.schemas import DOUBLE, INT, build_schema
from buyerscope.sources.storage import OutputFolder, materialize, create_scratch_folder
from buyerscope.streaming.feeds import run_foreach_batch


def get_rfms_table(output: OutputFolder) -> KeyedTable:
    """Return the table of per-customer totals, including the four RFMS segmentation features."""
    return KeyedTable(
        output.spark, output.path("live_rfms"), RFMS_TOTALS_SCHEMA, CUSTOMER_KEY
    )


def get_segment_table(output: OutputFolder) -> KeyedTable:
    """Return the table of per-customer totals and segment assignments."""
    schema = StructType(
        [*RFMS_TOTALS_SCHEMA, *build_schema(cluster=INT, squared_distance=DOUBLE)]
    )
    return KeyedTable(output.spark, output.path("live_segments"), schema, CUSTOMER_KEY)


def _build_lookup_table(rows: DataFrame, key: str) -> KeyedTable:
    """Write static data once, partitioned by ``key``, for lookups from each micro-batch."""
    table = KeyedTable(
        rows.sparkSession, create_scratch_folder(rows.sparkSession), rows.schema, key
    )
    table.replace(rows, 0)
    return table


def _maintain_customer_table(
    orders_df: DataFrame,
    tables: Tables,
    target_table: KeyedTable,
    score_fn: Callable[[DataFrame], DataFrame],
    interval: str | None,
) -> DataFrame:
    paid_orders_df = (
        aggregate_payments(tables["order_payments"])
        .join(deduplicate_reviews(tables["order_reviews"]), "order_id", "left")
        .select("order_id", "total_payment_value", "review_score")
    )
    # Join customers first, so hot-key detection scans the batch instead of recomputing a join.
    lookup_tables = run_concurrently(
        orders_df.sparkSession,
        partial(
            _build_lookup_table,
            tables["customers"].select("customer_id", CUSTOMER_KEY),
            "customer_id",
        ),
        partial(_build_lookup_table, paid_orders_df, "order_id"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = batch_df
        for lookup_table in lookup_tables:
            lookup_df = lookup_table.read(keys=batch_df)
            enriched_df = join_lookup(
                enriched_df, lookup_df, [lookup_table.key], ["order_id"], "inner"
            )
        batch_totals_df = materialize(order_totals(enriched_df))
        existing_totals_df = target_table.read(keys=batch_totals_df).select(
            *batch_totals_df.columns
        )
        target_table.upsert(
            score_fn(combine_totals(batch_totals_df.union(existing_totals_df))),
            batch_id,
        )

    valid_orders_df = orders_df.filter(get_missing_delivery_reason().isNull()).select(
        "order_id", "customer_id", PURCHASE_TS_COL
    )
    return run_foreach_batch(valid_orders_df, target_table, upsert_batch, interval)


def maintain_rfms(
    orders_df: DataFrame,
    tables: Tables,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update ``live_rfms`` from a stream of orders. The other tables are static."""
    table = get_rfms_table(OutputFolder(orders_df.sparkSession, output_dir))
    return _maintain_customer_table(
        orders_df, tables, table, lambda totals_df: totals_df, interval
    ).select(CUSTOMER_KEY, *RFMS)


def maintain_segments(
    orders_df: DataFrame,
    tables: Tables,
    model_path: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update ``live_segments`` by rescoring customers with a saved model as their orders arrive."""
    model = SegmentModel.load(orders_df.sparkSession, model_path)
    table = get_segment_table(OutputFolder(orders_df.sparkSession, output_dir))
    segments_df = _maintain_customer_table(
        orders_df, tables, table, model.transform, interval
    )
    return segments_df.select(CUSTOMER_KEY, "nb_orders", CLUSTER, "squared_distance")
