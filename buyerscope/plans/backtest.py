"""Backtests that replay order history to measure how long a frozen segmentation stays valid."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial
from itertools import accumulate, batched, chain
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from buyerscope.functions.numeric import money_sum, round_half_even
from buyerscope.functions.time import shift_days
from buyerscope.operators.customers import CUSTOMER_KEY, RFMS
from buyerscope.operators.history import (
    BACKTEST_DATE_SCHEMA,
    SNAPSHOT_COL,
    STEP_DAYS,
    STEPS,
    BacktestDate,
    OrderHistory,
    first_cutoff_after,
    build_snapshots,
)
from buyerscope.operators.points import CLUSTER
from buyerscope.operators.preprocessing import FeatureScaler
from buyerscope.operators.segment_model import (
    MODEL_SCHEMA,
    GroupFitter,
    SegmentModel,
    compare_models,
    fit_models,
    serialize_model,
)
from buyerscope.plans.inputs import (
    ORDERS,
    InputSource,
    StoredStage,
    compute_history_fingerprint,
    read_history,
)
from buyerscope.plans.scoring import DEPLOYED_CENTRES, Centres
from buyerscope.plans.segmentation import NUM_SEGMENTS
from buyerscope.session import run_concurrently
from buyerscope.sources.literals import create_local_df
from buyerscope.sources.storage import OutputFolder

__all__ = [
    "backtest_schedule",
    "rfms_snapshots",
    "fit_anchor_models",
    "segment_drift",
    "maintenance_horizon",
    "audit_deployed_model",
    "segment_stability",
    "feature_drift",
    "segment_migration",
    "segment_repurchase",
]

# A frozen model is obsolete once its adjusted Rand index (ARI) against a refit falls below this.
ARI_THRESHOLD = 0.8
NEW_CUSTOMER_LABEL = -1
# Dates in a batch share passes over the data. An interrupted run loses only in-flight batches.
DATES_PER_BATCH, BATCHES_AT_ONCE = 4, 2
# Number of batches that share the passes that scale and summarise the snapshots.
BATCHES_PER_SUMMARY = 4

_PROGRESS_SCHEMA = f"seen_until string, {MODEL_SCHEMA}"


def _build_schedule_df(spark: SparkSession, dates: Sequence[BacktestDate]) -> DataFrame:
    rows = [(snapshot_id, *date) for snapshot_id, date in enumerate(dates)]
    return create_local_df(spark, rows, f"{SNAPSHOT_COL} int, {BACKTEST_DATE_SCHEMA}")


def _build_snapshots(history: OrderHistory, dates: Sequence[BacktestDate]) -> DataFrame:
    return build_snapshots(history.orders, [date.cutoff for date in dates])


def backtest_schedule(
    spark: SparkSession,
    input_dir: InputSource,
    step_days: int = STEP_DAYS,
    steps: int = STEPS,
) -> DataFrame:
    """List the dates of both backtests with the cumulative order count at each cutoff."""
    history = read_history(spark, input_dir, columns=())
    dates = sorted(history.schedule(step_days, steps), key=lambda date: date.cutoff)
    period = first_cutoff_after([date.cutoff for date in dates])
    new_orders = dict(history.orders.groupBy(period).count().collect())
    totals = accumulate(new_orders.get(i, 0) for i in range(len(dates)))
    rows = [
        (*date, count, date.cutoff > history.span[1])
        for date, count in zip(dates, totals)
    ]
    schema = f"{BACKTEST_DATE_SCHEMA}, nb_orders bigint, past_end boolean"
    return create_local_df(spark, sorted(rows), schema)


def rfms_snapshots(
    spark: SparkSession,
    input_dir: InputSource,
    output_dir: str | None = None,
    step_days: int = STEP_DAYS,
    steps: int = STEPS,
) -> DataFrame:
    """Write every customer's features as of each backtest date to ``rfms_snapshots``.

    The table is partitioned by anchor and step, so that each date can be read on its own.
    """
    history = read_history(spark, input_dir)
    dates = history.schedule(step_days, steps)
    snapshots_df = _build_snapshots(history, dates).join(
        broadcast(_build_schedule_df(spark, dates)), SNAPSHOT_COL
    )
    return OutputFolder(spark, output_dir).write(
        "rfms_snapshots",
        snapshots_df.select(*BacktestDate._fields, CUSTOMER_KEY, *RFMS),
        ["anchor", "step"],
    )


def fit_anchor_models(
    spark: SparkSession,
    input_dir: InputSource,
    output_dir: str | None = None,
    k: int = NUM_SEGMENTS,
    seed: int = 0,
) -> DataFrame:
    """Fit a model as of each anchor, store it as ``anchor_models/<anchor>`` and list it."""
    output = OutputFolder(spark, output_dir)
    history = read_history(spark, input_dir)
    dates = history.schedule(steps=0)
    snapshots_df = _build_snapshots(history, dates)
    rows = []
    for snapshot_id, model in fit_models(
        snapshots_df, CUSTOMER_KEY, RFMS, SNAPSHOT_COL, k, seed
    ).items():
        anchor, _, cutoff = dates[snapshot_id]
        output.write(f"anchor_models/{anchor}", model.to_frame(spark))
        params = zip(
            RFMS, model.scaling.means, model.scaling.deviations, zip(*model.centres)
        )
        rows += [
            (anchor, name, cutoff, sum(model.cluster_sizes), *rest)
            for name, *rest in params
        ]
    return create_local_df(
        spark,
        rows,
        "anchor string, feature string, cutoff timestamp_ntz, nb_customers bigint,"
        " mean_value double, deviation double, centre_values array<double>",
    )


def _refit(
    fitter: GroupFitter, snapshot_ids: Sequence[int]
) -> dict[int, SegmentModel | None]:
    """Fit a model for each given snapshot, mapping empty snapshots to None."""
    return dict.fromkeys(snapshot_ids) | fitter.fit(snapshot_ids)


def _load_or_fit_models(
    checkpoints: OutputFolder,
    snapshots_df: DataFrame,
    cutoffs: Sequence[datetime],
    k: int,
    seed: int,
    dates_per_batch: int,
) -> dict[int, SegmentModel | None]:
    """Load checkpointed snapshot models, then fit and checkpoint the rest batch by batch."""
    cutoff_keys = [cutoff.isoformat() for cutoff in cutoffs]
    saved = {
        row.seen_until: row
        for row in checkpoints.read_finished(_PROGRESS_SCHEMA).collect()
    }
    models = {
        n: SegmentModel.from_row(saved[key])
        for n, key in enumerate(cutoff_keys)
        if key in saved
    }
    batches = list(
        batched(
            (n for n in range(len(cutoff_keys)) if n not in models), dates_per_batch
        )
    )

    def run_worker(worker_id: int) -> None:
        for batch_group in batched(
            batches[worker_id::BATCHES_AT_ONCE], BATCHES_PER_SUMMARY
        ):
            fitter = GroupFitter(
                snapshots_df,
                CUSTOMER_KEY,
                RFMS,
                SNAPSHOT_COL,
                k,
                seed,
                [*chain(*batch_group)],
            )
            for batch in batch_group:
                models.update(_refit(fitter, batch))
                rows = [(cutoff_keys[n], *serialize_model(models[n])) for n in batch]
                batch_df = create_local_df(
                    checkpoints.spark, rows, _PROGRESS_SCHEMA
                ).coalesce(1)
                checkpoints.write(f"from-{cutoffs[batch[0]]:%Y%m%dT%H%M%S%f}", batch_df)

    run_concurrently(
        checkpoints.spark, *(partial(run_worker, n) for n in range(BATCHES_AT_ONCE))
    )
    return models


def _run_backtest(
    output: OutputFolder,
    source: InputSource,
    build_schedule: Callable[[OrderHistory], list[BacktestDate]],
    k: int,
    seed: int,
    dates_per_batch: int = DATES_PER_BATCH,
) -> DataFrame:
    """Return each date's customer count, refit model, anchor centres and ARI against the anchor."""
    spark = output.spark
    checkpoint_key = f"{compute_history_fingerprint(spark, source)}-k{k}-seed{seed}"
    history = read_history(spark, source)
    dates = build_schedule(history)
    # Dates after the last purchase all cover the same orders, so they share a single fit.
    end = history.span[1] + timedelta(seconds=1) if history.span[1] else datetime.max
    cutoffs = sorted({min(date.cutoff, end) for date in dates})
    snapshot_ids = {date: cutoffs.index(min(date.cutoff, end)) for date in dates}
    snapshots_df = build_snapshots(history.orders, cutoffs, spans=True)
    checkpoints = OutputFolder(spark, output.path(f"drift_progress/{checkpoint_key}"))
    models = _load_or_fit_models(
        checkpoints, snapshots_df, cutoffs, k, seed, dates_per_batch
    )

    def compare_with_anchor(anchor_date: BacktestDate) -> list[tuple]:
        series_ids = {
            date: n
            for date, n in snapshot_ids.items()
            if date.anchor == anchor_date.anchor
        }
        frozen = models[series_ids[anchor_date]]
        refits = {n: models[n] for n in series_ids.values() if models[n]}
        baselines = dict.fromkeys(refits, frozen) if frozen else {}
        comparison_df = compare_models(
            snapshots_df, RFMS, SNAPSHOT_COL, baselines, refits
        )
        ari_by_snapshot = dict(comparison_df.select(SNAPSHOT_COL, "ari").collect())
        return [
            (
                *date,
                frozen and frozen.centres,
                ari_by_snapshot.get(n),
                *serialize_model(models[n]),
            )
            for date, n in series_ids.items()
        ]

    series = run_concurrently(
        spark, *(partial(compare_with_anchor, date) for date in dates if not date.step)
    )
    schema = f"{BACKTEST_DATE_SCHEMA}, frozen_centres array<array<double>>, ari double"
    return create_local_df(
        spark, chain(*series), f"{schema}, {MODEL_SCHEMA}"
    ).withColumn(
        "nb_customers",
        expr("coalesce(aggregate(cluster_sizes, 0L, (a, b) -> a + b), 0)"),
    )


def segment_drift(
    spark: SparkSession,
    input_dir: InputSource,
    output_dir: str | None = None,
    step_days: int = STEP_DAYS,
    steps: int = STEPS,
    k: int = NUM_SEGMENTS,
    seed: int = 0,
    dates_per_batch: int = DATES_PER_BATCH,
    reference_date: str | None = None,
) -> DataFrame:
    """Write the ARI between each anchor's frozen model and later refits to ``segment_drift``.

    A ``reference_date`` such as 2018-03-01 replaces the two anchors. Dates are fitted in batches,
    and each batch is checkpointed under ``drift_progress`` as soon as it completes. A rerun on the
    same input files fits only the missing dates.
    """
    output = OutputFolder(spark, output_dir)
    build_schedule = methodcaller("schedule", step_days, steps, reference_date)
    series_df = _run_backtest(
        output, input_dir, build_schedule, k, seed, dates_per_batch
    ).selectExpr(
        *BacktestDate._fields,
        "nb_customers",
        "frozen_centres",
        "centres as refit_centres",
        "ari",
    )
    return output.write("segment_drift", series_df.filter("step > 0").coalesce(1))


def compute_stability_horizons(
    series_df: DataFrame, step_days: int, threshold: float
) -> DataFrame:
    """Find when each anchor's ARI first falls strictly below ``threshold``, even if it recovers."""
    entry = struct("step", "cutoff", "ari")
    nb_days = col("first_low.step") * step_days
    return (
        series_df.groupBy("anchor")
        .agg(
            F.min(shift_days(col("cutoff"), -step_days * col("step"))).alias(
                "reference_date"
            ),
            sort_array(collect_list(entry))["ari"].alias("ari_series"),
            F.min(when(col("ari") < threshold, entry)).alias("first_low"),
        )
        .select(
            "anchor",
            "reference_date",
            "ari_series",
            col("first_low.cutoff").alias("obsolete_date"),
            col("first_low.ari").alias("obsolete_ari"),
            nb_days.alias("nb_days"),
            round_half_even(nb_days / 7).alias("nb_weeks"),
        )
    )


def maintenance_horizon(
    spark: SparkSession,
    input_dir: InputSource,
    output_dir: str | None = None,
    step_days: int = STEP_DAYS,
    steps: int = STEPS,
    threshold: float = ARI_THRESHOLD,
    reference_date: str | None = None,
) -> DataFrame:
    """Write the number of days until a frozen model is obsolete to ``maintenance_horizon``.

    A model is frozen at each of the two anchors, or at ``reference_date`` (e.g. 2018-03-01) if set.
    """
    output = OutputFolder(spark, output_dir)
    series_df = segment_drift(
        spark, input_dir, output.folder, step_days, steps, reference_date=reference_date
    )
    return output.write(
        "maintenance_horizon",
        compute_stability_horizons(series_df, step_days, threshold),
    )


def audit_deployed_model(
    spark: SparkSession,
    orders_dir: str,
    reference_date: str,
    output_dir: str | None = None,
    table: str = ORDERS,
    step_days: int = STEP_DAYS,
    steps: int = STEPS,
    threshold: float = ARI_THRESHOLD,
    k: int = NUM_SEGMENTS,
    seed: int = 0,
) -> DataFrame:
    """Use stored cleaned orders to find when the model deployed on ``reference_date`` went stale.

    ``table`` is clean_orders or its export, clean_orders.csv. Writes each date's model and its ARI
    against the deployed model to ``audit_series``, and the first obsolete date, if any, with the
    days and weeks until then to ``audit_horizon``.
    """
    output = OutputFolder(spark, output_dir)
    build_schedule = methodcaller("schedule", step_days, steps, reference_date)
    series_df = _run_backtest(
        output, StoredStage(orders_dir, table), build_schedule, k, seed
    )
    horizon_df = output.write(
        "audit_horizon", compute_stability_horizons(series_df, step_days, threshold)
    )
    is_obsolete = col("cutoff") >= horizon_df.select("obsolete_date").scalar()
    audit_df = series_df.withColumn(
        "is_obsolete", coalesce(is_obsolete, lit(False))
    ).select(
        "step",
        "cutoff",
        "nb_customers",
        "means",
        "deviations",
        "centres",
        "ari",
        "is_obsolete",
    )
    return output.write("audit_series", audit_df.coalesce(1))


def segment_stability(
    spark: SparkSession,
    input_dir: InputSource,
    centres: Centres = DEPLOYED_CENTRES,
    step_days: int = STEP_DAYS,
    steps: int = STEPS,
    threshold: float = ARI_THRESHOLD,
) -> DataFrame:
    """Measure how labels drift when the centres stay fixed and only the scaler is updated."""
    history = read_history(spark, input_dir)
    dates = sorted(history.schedule(step_days, steps), key=lambda date: date.cutoff)
    snapshots_df = build_snapshots(
        history.orders, [date.cutoff for date in dates], spans=True
    )
    scalers = FeatureScaler.fit_groups(snapshots_df, RFMS, SNAPSHOT_COL)
    empty_scaler = FeatureScaler.without_rows(RFMS)
    current = {
        n: SegmentModel(scalers.get(n, empty_scaler), centres)
        for n in range(len(dates))
    }
    anchor_models = {
        date.anchor: current[n] for n, date in enumerate(dates) if not date.step
    }
    frozen = {
        n: anchor_models[date.anchor] for n, date in enumerate(dates) if date.step
    }
    low_ari_step = when(col("ari") < threshold, col("step"))
    first_below = col("step").eqNullSafe(
        F.min(low_ari_step).over(Window.partitionBy("anchor"))
    )
    return (
        _build_schedule_df(spark, dates)
        .filter("step > 0")
        .join(
            compare_models(snapshots_df, RFMS, SNAPSHOT_COL, frozen, current),
            SNAPSHOT_COL,
            "left",
        )
        .fillna({"nb_rows": 0, "nb_changed": 0, "ari": 1.0})
        .withColumnRenamed("nb_rows", "nb_customers")
        .withColumn("first_below", first_below)
        .drop(SNAPSHOT_COL)
    )


def feature_drift(
    spark: SparkSession,
    input_dir: InputSource,
    step_days: int = STEP_DAYS,
    steps: int = STEPS,
) -> DataFrame:
    """Measure how each feature's mean and standard deviation drift after each anchor.

    This shows which features make a frozen model go stale. ``mean_shift`` and ``deviation_ratio``
    are in units of the anchor's standard deviation.
    """
    history = read_history(spark, input_dir)
    dates = history.schedule(step_days, steps)
    scalers = FeatureScaler.fit_groups(
        _build_snapshots(history, dates), RFMS, SNAPSHOT_COL
    )
    rows = []
    for snapshot_id, current in scalers.items():
        date = dates[snapshot_id]
        if date.step and (baseline := scalers.get(snapshot_id - date.step)):
            stats = zip(
                RFMS,
                current.means,
                current.deviations,
                baseline.means,
                baseline.deviations,
            )
            rows += [(*date, *values) for values in stats]
    schema = "feature string, mean_value double, deviation double, m double, d double"
    return (
        create_local_df(spark, rows, f"{BACKTEST_DATE_SCHEMA}, {schema}")
        .selectExpr(
            "*",
            "(mean_value - m) / d as mean_shift",
            "deviation / d as deviation_ratio",
        )
        .drop("m", "d")
    )


def deployed_model(
    history: OrderHistory, centres: Centres = DEPLOYED_CENTRES
) -> SegmentModel:
    """Build a model from the given centres and a scaler fitted as of the middle anchor."""
    return SegmentModel(FeatureScaler.fit(history.totals("middle"), RFMS), centres)


def _build_segment_transitions(
    spark: SparkSession, input_dir: InputSource, centres: Centres
) -> DataFrame:
    """Return each customer's segment, order count and spend at two points in time.

    ``from_`` columns are as of the middle anchor, and ``to_`` columns cover the full history.
    """
    history = read_history(spark, input_dir)
    cutoffs = {"from": history.anchors.get("middle", datetime.min), "to": datetime.max}
    scored_df = deployed_model(history, centres).transform(
        build_snapshots(history.orders, list(cutoffs.values()))
    )
    return scored_df.groupBy(CUSTOMER_KEY).agg(
        *(
            expr(
                f"max({name}) filter (where {SNAPSHOT_COL} = {snapshot_id}) as {prefix}_{name}"
            )
            for snapshot_id, prefix in enumerate(cutoffs)
            for name in (CLUSTER, "nb_orders", "total_payment_value")
        )
    )


def segment_migration(
    spark: SparkSession, input_dir: InputSource, centres: Centres = DEPLOYED_CENTRES
) -> DataFrame:
    """Count segment transitions since the middle anchor; new customers have ``from_cluster`` -1."""
    from_cluster_total = F.sum("nb_customers").over(Window.partitionBy("from_cluster"))
    return (
        _build_segment_transitions(spark, input_dir, centres)
        .fillna({"from_cluster": NEW_CUSTOMER_LABEL})
        .groupBy("from_cluster", "to_cluster")
        .agg(F.count("*").alias("nb_customers"))
        .withColumn("share", col("nb_customers") / from_cluster_total)
    )


def segment_repurchase(
    spark: SparkSession, input_dir: InputSource, centres: Centres = DEPLOYED_CENTRES
) -> DataFrame:
    """Aggregate later purchases by segment as of the middle anchor to assess predictive value."""
    later_orders = col("to_nb_orders") - col("from_nb_orders")
    later_spend = col("to_total_payment_value") - col("from_total_payment_value")
    return (
        _build_segment_transitions(spark, input_dir, centres)
        .filter("from_cluster is not null")
        .groupBy(col("from_cluster").alias(CLUSTER))
        .agg(
            F.count("*").alias("nb_customers"),
            avg((later_orders > 0).cast("int")).alias("share_returning"),
            F.sum(later_orders).alias("nb_later_orders"),
            money_sum(later_spend).alias("later_payment_value"),
        )
    )
