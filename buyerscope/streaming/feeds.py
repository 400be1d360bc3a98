"""Helpers for reading export files as streams and writing micro-batches to keyed tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from buyerscope.sources.keyed_table import KeyedTable
from buyerscope.sources.schemas import INPUT_SCHEMAS
from buyerscope.sources.storage import scratch_scope

# Default maxFilesPerTrigger, which limits the micro-batch size when processing a backlog.
FILES_PER_BATCH = 1_000


def read_feed(
    spark: SparkSession,
    feed_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``<feed_dir>/<table_name>`` using the table's declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{feed_dir}/{table_name}"
    )


def run_foreach_batch(
    stream_df: DataFrame,
    table: KeyedTable,
    batch_fn: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> DataFrame:
    """Call ``batch_fn`` with each micro-batch and its ID; return the table's rows on termination.

    Without a trigger ``interval`` such as "1 minute", the query stops after processing all
    available data. ``batch_fn`` must commit to ``table`` using the batch ID as the version, so
    that a batch replayed after a restart is detected and applied exactly once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version:
            with scratch_scope(batch_df.sparkSession):
                batch_fn(batch_df, batch_id)
        else:
            # A replayed batch must still be executed, or the query's state store would not advance.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{table.folder}/_stream")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()
