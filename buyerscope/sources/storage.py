"""Table storage and scratch space on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from buyerscope.functions.text import named
from buyerscope.sources.literals import create_local_df

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SCOPE_PROPERTY = "buyerscope.scratch.scope"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    children = fs.listStatus(hadoop_path)
    return sorted(
        child.getPath().getName() for child in children if child.isDirectory()
    )


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to ``new_path``, which must not already exist."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Cannot move {path} to {new_path}.")


def move_to_backup(spark: SparkSession, path: str) -> None:
    """Move any existing data at ``path`` to a timestamped backup in the sibling ``_replaced``."""
    if exists(spark, path):
        parent, _, name = path.rpartition("/")
        timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        move(spark, path, f"{parent}/_replaced/{name}-{timestamp}")


def list_committed_tables(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the tables in ``folder`` that have a ``_SUCCESS`` marker."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    children = [status.getPath() for status in fs.listStatus(hadoop_path)]
    return sorted(
        child.getName() for child in children if fs.exists(child.suffix("/_SUCCESS"))
    )


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash each path with its size, file count and modification time, for change detection."""
    metadata = []
    for path in paths:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        summary = fs.getContentSummary(hadoop_path)
        modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
        metadata.append(
            (path, summary.getLength(), summary.getFileCount(), modified_at)
        )
    return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    # Local mode runs in a single process, so the driver and executor share the temp directory.
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the shared checkpoint directory and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    scope_path = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    path = f"{scope_path or _get_checkpoint_root(spark)}/buyerscope-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    if not scope_path:
        fs.deleteOnExit(hadoop_path)
    return path


class ManagedFolder(NamedTuple):
    """A folder that this application created and can therefore safely delete."""

    spark: SparkSession
    path: str

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def _write_and_reload(df: DataFrame, new_folder: str) -> DataFrame:
    df.write.mode("append").parquet(new_folder)
    return df.sparkSession.read.schema(df.schema).parquet(new_folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so it is computed only once.

    Unlike caching, this survives executor loss and truncates the lineage. Unlike an RDD
    checkpoint, the result is columnar and gives the optimizer accurate size statistics.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession))


class IterationCheckpoint:
    """A checkpoint for iterative algorithms that retains only the latest state."""

    def __init__(self) -> None:
        self._latest: ManagedFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, which may read the previous checkpoint, then delete that one."""
        folder = ManagedFolder(df.sparkSession, create_scratch_folder(df.sparkSession))
        checkpointed_df = _write_and_reload(df, folder.path)
        if self._latest:
            self._latest.discard()
        self._latest = folder
        return checkpointed_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in the block on exit. Intended for long-running applications.

    DataFrames created in the block may depend on scratch tables, so write or collect them inside it.
    """
    sc = spark.sparkContext
    parent_scope_path = sc.getLocalProperty(_SCOPE_PROPERTY)
    scope_folder = ManagedFolder(spark, create_scratch_folder(spark))
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, parent_scope_path)
        scope_folder.discard()


class OutputFolder:
    """A job's named output tables, stored in scratch space if no folder is given."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark)

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}"

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table, backing up any existing table of the same name, and read it back."""
        move_to_backup(self.spark, self.path(name))
        df.write.parquet(self.path(name), partitionBy=list(partition_by))
        reloaded_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return reloaded_df.select(*map(named, df.columns))

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.parquet(self.path(name))

    def read_finished(self, schema: str) -> DataFrame:
        """Read the union of all committed tables in the folder, which must share one schema."""
        paths = [
            self.path(name) for name in list_committed_tables(self.spark, self.folder)
        ]
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def stage(
        self, name: str, cache_key: str, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Build and write a table, or reuse it if a run with the same ``cache_key`` finished it."""
        fs, marker_path = _resolve_hadoop_path(
            self.spark, f"{self.path(name)}/_FINISHED_{cache_key}"
        )
        if fs.exists(marker_path):
            return self.read(name)
        df = self.write(name, build_fn())
        fs.createNewFile(marker_path)
        return df
