"""DataFrame size estimation and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    pmod,
    struct,
    xxhash64,
)

from buyerscope.sources.literals import create_local_df
from buyerscope.sources.storage import materialize

# Maximum number of hot keys (keys too large for one task) to salt, largest first.
MAX_HOT_KEYS = 10_000
# Expected count, in the hot key detection sample, of a key that exactly fills one task.
SAMPLE_HITS_PER_TASK = 200
TYPICAL_ROW_BYTES = 128
MIN_SPLIT_BYTES = 4 * 2**20
# Fixed Bloom filter size in 64-bit words. The false positive rate is about 50% at 20 million keys.
BLOOM_FILTER_WORDS = 2**19


def _get_bytes_conf(df: DataFrame, conf_key: str) -> int:
    value = df.sparkSession.conf.get(conf_key).lower().removesuffix("b")
    power = "kmgtp".find(value[-1]) + 1
    return int(value[:-1] if power else value) * 1024**power


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of a DataFrame's source tables from plan statistics, without a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    tables = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(int(table.computeStats().sizeInBytes()) for table in tables.values())


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a DataFrame is within the broadcast threshold, assuming no row fan-out."""
    return estimate_input_bytes(df) <= _get_bytes_conf(
        df, "spark.sql.autoBroadcastJoinThreshold"
    )


def materialize_for_stats(df: DataFrame) -> DataFrame:
    """Materialize a filtered or aggregated result of large tables to get accurate size statistics."""
    return df if is_broadcastable(df) else materialize(df)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input too small for Spark to split, to parallelise expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *keys)
        if estimate_input_bytes(df) < cores * MIN_SPLIT_BYTES
        else df
    )


def bloom_prefilter(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Keep the rows whose ``on`` is in ``keys``, plus false positives, without shuffling ``df``.

    Intended for key sets too large to broadcast: each key sets three bits in one word of a Bloom
    filter, and only the filter is broadcast.
    """
    key_hash = f"xxhash64(try_cast(`{on}` as {df.schema[on].dataType.simpleString()}))"
    word_index = expr(f"pmod(shiftright({key_hash}, 32), {BLOOM_FILTER_WORDS})")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (8, 16, 24)
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({mask}) as _bits")
    )
    might_contain = (word_index == col("_word")) & expr(f"(({mask}) & ~_bits) = 0")
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def _detect_hot_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return the keys too large for one task with their salt count in ``_salts``, or None.

    Sampling only affects how the work is distributed. It never changes the result of a join.
    """
    task_bytes = _get_bytes_conf(
        facts, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    task_rows = task_bytes / TYPICAL_ROW_BYTES
    fraction = min(SAMPLE_HITS_PER_TASK / task_rows, 1.0)
    salt_counts = (
        facts.select(*on)
        .sample(fraction, seed=0)
        .groupBy(*on)
        .agg(ceil(count("*") / (fraction * task_rows)).alias("_salts"))
    )
    rows = salt_counts.filter("_salts > 1").orderBy(desc("_salts")).take(MAX_HOT_KEYS)
    return (
        create_local_df(facts.sparkSession, rows, salt_counts.schema) if rows else None
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with a left, inner, semi or anti join.

    Broadcasts the lookup if it is small enough, and otherwise falls back to ``salted_join``.
    """
    if is_broadcastable(lookup):
        return facts.join(broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, salt_cols, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    join_hint: str | None = None,
) -> DataFrame:
    """Join with the fact table's hot keys salted, replicating lookup rows only for those keys.

    The salt is a hash of ``salt_cols`` rather than a random number, so partitioning is
    deterministic across task retries. Exact duplicates therefore share a salt; adaptive query
    execution splits those by input file. ``join_hint`` is applied to the lookup side.
    """

    def apply_hint(df: DataFrame) -> DataFrame:
        return df.hint(join_hint) if join_hint else df

    # A salt derived only from the join key would not reduce skew.
    hot_keys = None if set(salt_cols) <= set(on) else _detect_hot_keys(facts, on)
    if hot_keys is None:
        return facts.join(apply_hint(lookup), list(on), how)
    # Wrap the key in a struct so that null keys can be salted too.
    key = struct(*on).alias("_key")
    salt_counts = broadcast(hot_keys.select(key, "_salts"))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_counts = (
            df.select("*", key).join(salt_counts, "_key", "left").fillna({"_salts": 1})
        )
        return with_counts.select(*df.columns, salt.alias("_salt"))

    salted_facts = add_salt(facts, pmod(xxhash64(*salt_cols), "_salts"))
    replicated_lookup = add_salt(lookup, expr("explode(sequence(0, _salts - 1))"))
    return salted_facts.join(apply_hint(replicated_lookup), [*on, "_salt"], how).drop(
        "_salt"
    )
