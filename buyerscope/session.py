"""SparkSession setup and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Defaults tuned for these jobs; no result depends on them.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The clustering jobs generate and reuse more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, so Spark should split such stages instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Every sort and aggregate in a task zero-fills a whole memory page, up to 64 MB by default.
    # This size is 4 MB including the array header, and lets one task address 32 GB.
    "spark.buffer.pageSize": str(4 * 2**20 - 16),
    # The payment stream holds one state row per order, so keep its state on disk in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("buyerscope")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps in parallel threads, so straggler tasks do not idle the cluster."""
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
