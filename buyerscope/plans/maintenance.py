"""Maintenance jobs: the monthly model refit and the weekly feature table upsert."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, lit, when
from pyspark.sql.types import StructType

from buyerscope.functions.numeric import floor_div
from buyerscope.functions.time import seconds_between, timestamp_literal, whole_days
from buyerscope.operators.customers import CUSTOMER_KEY, PURCHASE_TS_COL, RFMS
from buyerscope.operators.history import (
    RFMS_TOTALS_SCHEMA,
    SNAPSHOT_COL,
    OrderHistory,
    combine_totals,
    order_totals,
    build_snapshots,
)
from buyerscope.operators.segment_model import (
    MODEL_SCHEMA,
    SegmentModel,
    compare_models,
    fit_models,
    serialize_model,
)
from buyerscope.plans.backtest import deployed_model
from buyerscope.plans.inputs import InputSource, read_history
from buyerscope.plans.scoring import DEPLOYED_CENTRES, Centres
from buyerscope.plans.segmentation import NUM_SEGMENTS
from buyerscope.sources.keyed_table import KeyedTable
from buyerscope.sources.literals import create_local_df
from buyerscope.sources.schemas import INT, TEXT, build_schema
from buyerscope.sources.storage import OutputFolder

__all__ = ["freeze_deployed_model", "monthly_refit", "upsert_customer_rfms"]

# The stamp column is a fingerprint of the orders, k and seed used to fit a model.
_MONTH_SCHEMA = (
    "month string, stamp string, previous_stamp string, cutoff timestamp_ntz,"
    f" nb_customers bigint, ari_previous double, {MODEL_SCHEMA}"
)


def get_segment_table(output: OutputFolder) -> KeyedTable:
    """Return the table of customer segments assigned by the latest monthly model."""
    schema = build_schema(customer_unique_id=TEXT, cluster=INT)
    return KeyedTable(
        output.spark, output.path("current_segments"), schema, CUSTOMER_KEY
    )


def get_feature_table(output: OutputFolder) -> KeyedTable:
    """Return the table of each customer's totals and the first and last batch they ordered in."""
    schema = StructType(
        [*RFMS_TOTALS_SCHEMA, *build_schema(first_step=INT, last_step=INT)]
    )
    return KeyedTable(output.spark, output.path("weekly_rfms"), schema, CUSTOMER_KEY)


def freeze_deployed_model(
    spark: SparkSession,
    input_dir: InputSource,
    output_dir: str | None = None,
    centres: Centres = DEPLOYED_CENTRES,
) -> DataFrame:
    """Save the centres and the history-midpoint scaler as ``deployed_model`` for live scoring."""
    model = deployed_model(read_history(spark, input_dir), centres)
    return OutputFolder(spark, output_dir).write(
        "deployed_model", model.to_frame(spark)
    )


def _fit_months(
    history: OrderHistory,
    pending_months: Sequence[datetime],
    models: dict[datetime, SegmentModel | None],
    fingerprints: Mapping[datetime, str],
    model_store: OutputFolder,
    k: int,
    seed: int,
) -> None:
    """Fit models for ``pending_months`` in one batch, add them to ``models`` and save each."""
    snapshots_df = build_snapshots(history.orders, pending_months)
    fitted_models = fit_models(snapshots_df, CUSTOMER_KEY, RFMS, SNAPSHOT_COL, k, seed)
    models |= {
        month: fitted_models.get(index) for index, month in enumerate(pending_months)
    }
    previous_months = {
        month: previous_month for previous_month, month in pairwise(fingerprints)
    }
    previous_models = {
        index: models.get(previous_months.get(month))
        for index, month in enumerate(pending_months)
    }
    previous_models = {
        index: model for index, model in previous_models.items() if model
    }
    comparison_df = compare_models(
        snapshots_df, RFMS, SNAPSHOT_COL, previous_models, fitted_models
    )
    ari_by_snapshot = dict(comparison_df.select(SNAPSHOT_COL, "ari").collect())
    for index, month in enumerate(pending_months):
        month_key, model = f"{month:%Y-%m}", models[month]
        num_customers = sum(model.cluster_sizes) if model else 0
        lineage = (
            month_key,
            fingerprints[month],
            fingerprints.get(previous_months.get(month)),
        )
        row = (
            *lineage,
            month,
            num_customers,
            ari_by_snapshot.get(index),
            *serialize_model(model),
        )
        model_store.write(
            month_key, create_local_df(model_store.spark, [row], _MONTH_SCHEMA)
        )


def monthly_refit(
    spark: SparkSession,
    input_dir: InputSource,
    output_dir: str | None = None,
    k: int = NUM_SEGMENTS,
    seed: int = 0,
) -> DataFrame:
    """Refit at each recent month start, save every model and publish the latest segments.

    Models are written to ``monthly_models/<yyyy-MM>`` and labels to ``current_segments``, which is
    replaced atomically. A rerun skips a stored month only if its orders, ``k`` and ``seed`` are
    unchanged, so late-arriving orders and an incomplete last month are backfilled.
    """
    output = OutputFolder(spark, output_dir)
    model_store = OutputFolder(spark, output.path("monthly_models"))
    history = read_history(spark, input_dir)
    months = history.month_starts()
    digests = history.digests(months)
    fingerprints = {
        month: f"{digest}-k{k}-seed{seed}" for month, digest in zip(months, digests)
    }
    month_keys = [f"{month:%Y-%m}" for month in months]
    stored_rows = {
        row.month: row for row in model_store.read_finished(_MONTH_SCHEMA).collect()
    }
    models = {
        month: SegmentModel.from_row(row)
        for previous_month, month, row in zip(
            [None, *months], months, map(stored_rows.get, month_keys)
        )
        if row and row.stamp == fingerprints[month]
        if previous_month is None or row.previous_stamp == fingerprints[previous_month]
    }
    if pending_months := [month for month in months if month not in models]:
        _fit_months(history, pending_months, models, fingerprints, model_store, k, seed)

    def publish_segments() -> DataFrame:
        table = get_segment_table(output)
        table.replace(models[months[-1]].transform(history.totals()), table.version + 1)
        return create_local_df(
            spark, [(month_keys[-1], table.version)], "month string, version long"
        )

    if months and models[months[-1]]:
        output.stage("published_month", fingerprints[months[-1]], publish_segments)
    # The first month in the window has no previous model, so null any ARI stored by an earlier run.
    ari_previous = when(col("month").isin(month_keys[1:]), col("ari_previous")).alias(
        "ari_previous"
    )
    return (
        model_store.read_finished(_MONTH_SCHEMA)
        .filter(col("month").isin(month_keys))
        .select("cutoff", "nb_customers", "centres", "cluster_sizes", ari_previous)
    )


def _combine_batches(totals_df: DataFrame) -> DataFrame:
    return combine_totals(
        totals_df,
        expr("min(first_step) as first_step"),
        expr("max(last_step) as last_step"),
    )


def _add_step_columns(totals_df: DataFrame, step: int | str) -> DataFrame:
    return totals_df.selectExpr(
        *RFMS_TOTALS_SCHEMA.names, f"{step} as first_step", f"{step} as last_step"
    )


def merge_batch(
    table: KeyedTable, totals_df: DataFrame, step: int, version: int
) -> None:
    """Add a batch of order totals to the customers' rows. Replaying a batch is a no-op."""
    batch_df = _add_step_columns(totals_df, step)
    table.upsert(
        _combine_batches(batch_df.unionByName(table.read(keys=batch_df))), version
    )


def _resolve_first_week_start(
    output: OutputFolder, history: OrderHistory
) -> datetime | None:
    """Return the ``recent`` anchor saved by the first run; it must not shift as new orders arrive."""
    if not history.anchors:
        return None
    anchor_df = create_local_df(
        output.spark, [[history.anchors["recent"].isoformat()]], "start string"
    )
    stored_df = output.stage("weekly_rfms_start", "once", lambda: anchor_df)
    return datetime.fromisoformat(stored_df.first().start)


def upsert_customer_rfms(
    spark: SparkSession, input_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Initialise ``weekly_rfms`` at the ``recent`` anchor and upsert each later week's orders.

    Only the customers who ordered in a week are read and rewritten. A rerun, after an interruption
    or on a newer export, first reconciles customers with late-arriving, updated or deleted orders
    in the weeks already merged, then resumes from the next week.
    """
    output = OutputFolder(spark, output_dir)
    table = get_feature_table(output)
    history = read_history(spark, input_dir)
    if start := _resolve_first_week_start(output, history):
        elapsed_seconds = seconds_between(
            timestamp_literal(start), col(PURCHASE_TS_COL)
        )
        week_index = (
            greatest(floor_div(whole_days(elapsed_seconds), 7) + 1, lit(0))
            .cast("int")
            .alias("step")
        )
        # Partition by week so that each batch reads only its own orders.
        staging = OutputFolder(spark)
        weekly_df = staging.write(
            "weeks", order_totals(history.orders, week_index), partition_by=["step"]
        )
        [last_merged_step] = (
            table.read().selectExpr("coalesce(max(last_step), -1)").first()
        )
        if last_merged_step >= 0:
            table.synchronize(
                _combine_batches(
                    _add_step_columns(
                        weekly_df.filter(f"step <= {last_merged_step}"), "step"
                    )
                )
            )
        for [step] in sorted(
            weekly_df.filter(f"step > {last_merged_step}")
            .select("step")
            .distinct()
            .collect()
        ):
            totals_df = spark.read.schema(RFMS_TOTALS_SCHEMA).parquet(
                staging.path(f"weeks/step={step}")
            )
            merge_batch(table, totals_df, step, table.version + 1)
    return table.read().select(CUSTOMER_KEY, *RFMS, "first_step", "last_step")
