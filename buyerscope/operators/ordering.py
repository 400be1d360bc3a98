"""Sorting, row numbering and running totals that avoid processing a large group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    desc_nulls_last,
    isnull,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from buyerscope.functions.constants import lookup_literal
from buyerscope.operators.joins import is_broadcastable
from buyerscope.sources.storage import materialize

SortKeys = Sequence[Column | str]


def sort_rows(
    df: DataFrame, order_by: Sequence[str], descending: Sequence[str] = ()
) -> DataFrame:
    """Sort by the named columns, with nulls last in either direction."""
    return df.orderBy(
        *(
            desc_nulls_last(name) if name in descending else asc_nulls_last(name)
            for name in order_by
        )
    )


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows in ascending order, numbered in ``row_rank``."""
    sort_key = struct(*(key for name in order_by for key in (isnull(name), col(name))))
    sorted_rows = sort_array(collect_list(struct(sort_key, struct("*").alias("row"))))[
        "row"
    ]
    top_rows = sort_rows(df, order_by).limit(num_rows).agg(sorted_rows.alias("rows"))
    return top_rows.select(posexplode("rows")).selectExpr(
        "pos + 1 as row_rank", "col.*"
    )


def _cumulative_window(partition_by: Sequence[str], order_by: SortKeys) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _add_partition_offsets(
    partitioned: DataFrame, group_by: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``_carried``, the total of the row's group across all preceding partitions."""
    totals = partitioned.groupBy("_slice", *group_by).agg(
        F.sum(amount).alias("_amount")
    )
    if not group_by:
        partition_totals = dict(sorted(totals.collect()))
        offsets = dict(
            zip(partition_totals, accumulate(partition_totals.values(), initial=0))
        )
        return partitioned.withColumn(
            "_carried", lookup_literal("_slice", offsets, "bigint")
        )
    join_key = struct("_slice", *group_by).alias("_piece")
    preceding_total = F.sum("_amount").over(
        _cumulative_window(group_by, ["_slice"])
    ) - col("_amount")
    # Only a partition's first group can start in an earlier one: at most one row per partition.
    offsets_df = totals.select(join_key, preceding_total.alias("_carried")).filter(
        "_carried != 0"
    )
    joined = partitioned.select("*", join_key).join(
        broadcast(offsets_df), "_piece", "left"
    )
    return joined.fillna({"_carried": 0})


def add_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortKeys,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the inclusive cumulative sum of an integer ``amount`` within each ``group_by`` group.

    Unless the input is grouped and known to be small, rows are range-partitioned evenly regardless
    of group size. Each partition computes a local sum and adds the offset from preceding partitions.
    """
    if group_by and is_broadcastable(df):
        return df.withColumn(
            output_col, F.sum(amount).over(_cumulative_window(group_by, order_by))
        )
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    total = F.sum(amount).over(
        _cumulative_window(["_slice", *group_by], order_by)
    ) + col("_carried")
    # Hash partitioning on the partition ID would put several on one task and leave others idle.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_offsets = _add_partition_offsets(
        partitioned, group_by, amount
    ).repartitionById(num_partitions, "_slice")
    return with_offsets.select(*df.columns, total.alias(output_col))


def add_row_numbers(
    df: DataFrame,
    order_by: SortKeys,
    group_by: Sequence[str] = (),
    output_col: str = "row_rank",
) -> DataFrame:
    """Add 1-based row numbers, globally or per ``group_by`` group. Scales to any group size."""
    return add_running_total(df, group_by, order_by, lit(1), output_col)
