"""Business-level profiles of customer segments, independent of the clustering method.

Inputs must have a ``cluster`` column and unscaled features.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    isnotnull,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import DecimalType, StructField

from buyerscope.functions import formatting
from buyerscope.functions.numeric import money_mean
from buyerscope.functions.time import from_epoch_seconds, mean_timestamp
from buyerscope.operators import distributions
from buyerscope.operators.distributions import BINS
from buyerscope.operators.joins import join_lookup, materialize_for_stats
from buyerscope.operators.points import CLUSTER, NOISE
from buyerscope.operators.reshape import unpivot_numeric

# Features stored as Unix epoch seconds and displayed as timestamps.
EPOCH_FEATURES = ("last_order_time", "first_order_time")

# Report formatter for each profile column; None leaves the value unchanged.
REPORT_FORMATS = {
    "cluster_name": None,
    "nb_customers": formatting.as_whole_number,
    "prop_customers": formatting.as_percentage,
    "mean_nb_orders": formatting.as_number,
    "mean_last_order_time": formatting.as_date,
    "max_last_order_time": formatting.as_date,
    "min_last_order_time": formatting.as_date,
    "mean_total_payment_value": formatting.as_number,
    "max_total_payment_value": formatting.as_number,
    "min_total_payment_value": formatting.as_number,
    "mean_mean_review_score": formatting.as_number,
    "max_mean_review_score": formatting.as_whole_number,
    "min_mean_review_score": formatting.as_whole_number,
    "mode_customer_state": None,
    "mode_share_customer_state": formatting.as_percentage,
}


def _mean_max_min_aggs(field: StructField) -> list[Column]:
    name, value = field.name, col(field.name)
    mean = avg(value)
    high = F.max(value)
    low = F.min(value)
    if isinstance(field.dataType, DecimalType):
        mean = money_mean(value)
    elif name in EPOCH_FEATURES:
        mean = mean_timestamp(value)
        high = from_epoch_seconds(high)
        low = from_epoch_seconds(low)
    return [
        mean.alias(f"mean_{name}"),
        high.alias(f"max_{name}"),
        low.alias(f"min_{name}"),
    ]


def category_distribution(labelled: DataFrame, category: str) -> DataFrame:
    """Count customers per cluster and non-null category value, with their share of the cluster."""
    counts = labelled.groupBy(CLUSTER, category).agg(count("*").alias("nb_customers"))
    sizes = materialize_for_stats(
        labelled.groupBy(CLUSTER).agg(count("*").alias("size"))
    )
    return join_lookup(
        counts.filter(isnotnull(category)), sizes, [CLUSTER], [category]
    ).select(CLUSTER, category, "nb_customers", expr("nb_customers / size as share"))


def _category_mode(
    labelled: DataFrame, cluster: Sequence[str], category: str
) -> DataFrame:
    non_null_count = when(isnotnull(category), col("count"))
    sort_key = when(isnotnull(category), struct(-col("count"), category))
    return (
        labelled.groupBy(*cluster, category)
        .count()
        .groupBy(*cluster)
        .agg(
            min_by(category, sort_key).alias(f"mode_{category}"),
            (F.max(non_null_count) / F.sum("count")).alias(f"mode_share_{category}"),
        )
    )


def cluster_profile(
    labelled: DataFrame,
    features: Sequence[str],
    categories: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each cluster's size, share, feature mean/max/min and category modes.

    Noise is excluded from the output but included in the denominator of the shares. The ``by``
    columns distinguish multiple clusterings of the same customers.
    """
    cluster_keys = [*by, CLUSTER]
    feature_aggs = [
        agg for name in features for agg in _mean_max_min_aggs(labelled.schema[name])
    ]
    cluster_stats = labelled.groupBy(*cluster_keys).agg(
        count("*").alias("size"), struct(*feature_aggs).alias("ranges")
    )
    total_customers = labelled.groupBy(*by).count().select(F.max("count")).scalar()
    profile = cluster_stats.filter(col(CLUSTER) != NOISE).select(
        *cluster_keys,
        expr(f"concat('Cluster ', {CLUSTER} + 1) as cluster_name"),
        col("size").alias("nb_customers"),
        (col("size") / total_customers).alias("prop_customers"),
        "ranges.*",
    )
    for category in categories:
        profile = profile.join(
            _category_mode(labelled, cluster_keys, category), cluster_keys
        )
    return profile


def format_profile(profile: DataFrame) -> DataFrame:
    """Select the report columns of a profile and format them for display."""
    return profile.select(
        *(
            (formatter(col(name)) if formatter else col(name)).alias(name)
            for name, formatter in REPORT_FORMATS.items()
            if name in profile.columns
        )
    )


def cluster_histograms(
    labelled: DataFrame,
    features: Sequence[str],
    bins: int = BINS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a histogram per cluster and feature over the cluster's own range, excluding noise."""
    clustered = labelled.filter(col(CLUSTER) != NOISE)
    values = unpivot_numeric(clustered, features, "feature", [*by, CLUSTER])
    counts = distributions.histogram(values, [*by, CLUSTER, "feature"], bins)
    return counts.withColumnRenamed("nb_values", "nb_customers").drop("density")


def cluster_boxes(
    labelled: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute box plot statistics per cluster and feature, including noise."""
    values = unpivot_numeric(labelled, features, "feature", [*by, CLUSTER])
    return distributions.box_stats(values, [*by, CLUSTER, "feature"])


def cluster_grids(
    labelled: DataFrame, features: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Compute a 2D histogram per cluster and feature pair, as a scalable form of scatter plot.

    Bin ranges are computed over all rows so that clusters can be overlaid.
    """
    range_aggs = [array(*distributions.value_range(name)) for name in features]
    [bounds] = labelled.select(*range_aggs).collect()
    bin_columns = [
        distributions.bin_index(
            col(name).cast("double"), lit(low), lit(high), bins
        ).alias(name)
        for name, (low, high) in zip(features, bounds)
    ]
    pairs_sql = ", ".join(
        f"struct('{x}' as feature_x, '{y}' as feature_y, `{x}` as bin_x, `{y}` as bin_y)"
        for x, y in combinations(features, 2)
    )
    cells = labelled.select(CLUSTER, *bin_columns).selectExpr(
        CLUSTER, f"inline(array({pairs_sql}))"
    )
    return cells.dropna().groupBy(*cells.columns).agg(count("*").alias("nb_customers"))


def cluster_contrasts(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compare each cluster's feature means with the overall means, ignoring nulls.

    ``contrast`` is the difference in standard deviations. ``explained_share`` is the ratio of
    between-cluster variance to total variance. Both are null for a constant feature.
    """
    feature_window = Window.partitionBy("feature")

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("nb_values") * value).over(feature_window) / F.sum(
            "nb_values"
        ).over(feature_window)

    mean_diff = col("mean_value") - col("overall_mean")
    total_variance = weighted_mean(col("variance") + mean_diff * mean_diff)
    return (
        unpivot_numeric(labelled, features, "feature", [CLUSTER])
        .groupBy(CLUSTER, "feature")
        .agg(
            count("*").alias("nb_values"),
            avg("value").alias("mean_value"),
            var_pop("value").alias("variance"),
        )
        .withColumn("overall_mean", weighted_mean(col("mean_value")))
        .withColumn("contrast", try_divide(mean_diff, sqrt(total_variance)))
        .withColumn(
            "explained_share",
            try_divide(weighted_mean(mean_diff * mean_diff), total_variance),
        )
        .drop("variance")
    )
