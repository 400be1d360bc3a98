"""Key-based deduplication, integrity checks and sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from buyerscope.functions.numeric import seeded_uniform
from buyerscope.operators.joins import join_lookup, materialize_for_stats
from buyerscope.operators.ordering import add_row_numbers
from buyerscope.sources.storage import materialize


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row for each key, preserving its null values.

    ``order_by`` must uniquely order a key's rows unless they are exact duplicates. Rows are
    partially aggregated before the shuffle, and unused columns are pruned from the scan.
    """
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    first_values = [
        min_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*first_values).select(*df.columns)


def rank_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the rows with duplicate keys, numbered within each key in ``occurrence``.

    File position breaks ties, which lets a large group of exact duplicates span many tasks.
    """
    # Wrap the key in a struct so that duplicate null keys match in the join.
    key = struct(*keys).alias("_keys")
    duplicate_keys = materialize_for_stats(
        df.groupBy(key).count().filter("count > 1").select("_keys")
    )
    duplicates = join_lookup(
        df.select("*", key), duplicate_keys, ["_keys"], df.columns, "semi"
    ).drop("_keys")
    indexed = materialize(
        duplicates.withColumn("_position", monotonically_increasing_id())
    )
    return add_row_numbers(indexed, [*order_by, "_position"], keys, "occurrence").drop(
        "_position"
    )


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return all but the first row for each key, with their ``occurrence`` numbers."""
    return rank_duplicates(df, keys, order_by).filter("occurrence > 1")


def key_uniqueness_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single row of uniqueness statistics for ``keys``."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("n"))
        .selectExpr(
            "coalesce(sum(n), 0) as nb_rows",
            "count(*) as nb_keys",
            "count_if(n > 1) as nb_repeated_keys",
            "coalesce(sum(n - 1), 0) as nb_surplus_rows",
            "coalesce(max(n), 0) as max_rows_per_key",
        )
    )


def _count_key_occurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each value in two single-column DataFrames, using one shuffle and no join."""
    tagged = left.toDF("key").selectExpr("key", "true as is_left")
    tagged = tagged.union(right.toDF("key").selectExpr("key", "false"))
    return tagged.groupBy("key").agg(
        expr("count_if(is_left) as nb_left"), expr("count_if(not is_left) as nb_right")
    )


def find_unmatched_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct non-null values in ``left`` but not in ``right``, as ``key``.

    Both inputs must have a single column.
    """
    return (
        _count_key_occurrences(left, right)
        .filter("key is not null and nb_right = 0")
        .select("key")
    )


def compare_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two single-column DataFrames as multisets and return one summary row."""
    return (
        _count_key_occurrences(left, right)
        .selectExpr(
            "coalesce(sum(nb_left), 0) as nb_left_rows",
            "coalesce(sum(nb_right), 0) as nb_right_rows",
            "coalesce(sum(greatest(nb_left - nb_right, 0)), 0) as only_left",
            "coalesce(sum(greatest(nb_right - nb_left, 0)), 0) as only_right",
        )
        .withColumn("same_keys", expr("only_left = 0 and only_right = 0"))
    )


def flag_childless_parents(
    parents: DataFrame, children: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column that is true for parent rows with no matching child row."""
    child_keys = children.select(key).distinct().withColumn(flag_col, lit(False))
    return parents.join(child_keys, key, "left").fillna({flag_col: True})


def sample_duplicate_keys(
    df: DataFrame, key: str, num_keys: int, seed: int
) -> DataFrame:
    """Return all rows for a random sample of up to ``num_keys`` duplicate keys."""
    duplicate_keys = df.groupBy(key).count().filter("count > 1")
    sampled_keys = duplicate_keys.orderBy(
        seeded_uniform(key, seed, "sample"), key
    ).limit(num_keys)
    return df.join(broadcast(sampled_keys), key, "left_semi")


def seeded_split(
    df: DataFrame, key: str, fraction: float = 0.5, seed: int = 0
) -> DataFrame:
    """Add ``half``: 1 with probability ``fraction``, else 2. Stable per key as the table grows."""
    in_first_split = seeded_uniform(key, seed, "split") < fraction
    return df.withColumn("half", when(in_first_split, 1).otherwise(2))
