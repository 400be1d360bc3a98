"""Document table helpers shared by the corpus operators.

A document table has an integer ``doc_id`` and a string ``text``. Other columns do not affect the
results, and are overwritten if they share a name with an output column.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from buyerscope.functions.text import named
from buyerscope.operators.joins import estimate_input_bytes
from buyerscope.sources.storage import materialize

ROW_KEY_TYPE = "struct<doc_id: long, mark: long>"
# Hint for the narrow side of a join when it grows with the corpus. A shuffle hash join avoids both
# broadcasting the narrow side and sorting the wide side.
SCALABLE_JOIN_HINT = "shuffle_hash"
TARGET_FILE_BYTES = 32 * 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def row_key() -> Column:
    """Build a key from the id and text hash, identifying rows even with null or duplicate ids."""
    return struct(doc_id(), xxhash64("text", isnull("text")).alias("mark")).alias("key")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, clean up each query's shuffle files once its result is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def compact_small_partitions(df: DataFrame) -> DataFrame:
    """Repartition shuffle output into fewer partitions if it would produce many small files."""
    spark = df.sparkSession
    num_files = max(
        spark.sparkContext.defaultParallelism,
        estimate_input_bytes(df) // TARGET_FILE_BYTES,
    )
    is_overpartitioned = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) > 10 * num_files
    )
    return df.repartition(num_files) if is_overpartitioned else df


def materialize_compacted(df: DataFrame) -> DataFrame:
    """Compact small partitions and materialise the result as a scratch table in shared storage."""
    return materialize(compact_small_partitions(df))


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents by a ``semi`` or ``anti`` join on a materialised table's row ``key``."""
    keyed = docs.select(row_key(), struct("*").alias("row"))
    return keyed.join(keys.select("key"), "key", how).select("row.*")


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per ``key`` marked ``kept``; ``decisions.rows`` is each key's row count."""
    duplicate_keys = materialize_compacted(
        decisions.filter("not kept or rows > 1").select("key", "kept")
    )
    unique_docs = compact_small_partitions(
        filter_by_keys(docs, duplicate_keys.hint(SCALABLE_JOIN_HINT), "anti")
    )
    repeated_keys = duplicate_keys.filter("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_docs = filter_by_keys(docs, materialize(repeated_keys), "semi")
    deduplicated = repeated_docs.select(
        row_key(), struct("*").alias("row")
    ).dropDuplicates(["key"])
    return unique_docs.union(deduplicated.select("row.*"))


def with_struct_fields(
    df: DataFrame, fields: Column, row_col: str | None = None
) -> DataFrame:
    """Add the fields of an expensive struct as columns, replacing any with the same name.

    If ``row_col`` is given, that struct column's fields are used instead of the top-level columns.
    The ``inline`` generator stops Catalyst from recomputing the new fields in a downstream filter.
    """
    new_columns = inline(array(fields))
    new_names = {name.lower() for name in df.select(new_columns).columns}
    existing_names = df.schema[row_col].dataType.names if row_col else df.columns
    retained_names = [name for name in existing_names if name.lower() not in new_names]
    columns = (
        col(row_col)[name].alias(name) if row_col else named(name)
        for name in retained_names
    )
    return df.select(*columns, new_columns)
