"""A versioned, merge-on-read Parquet table with one current row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, lit, pmod, struct, xxhash64
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from buyerscope.operators.joins import is_broadcastable, join_lookup, bloom_prefilter
from buyerscope.sources.literals import create_local_df
from buyerscope.sources.storage import (
    ManagedFolder,
    list_committed_tables,
    materialize,
    move_to_backup,
    list_subfolders,
)

_FULL = "full"
_PARTS = "parts"
_CHANGES = "changes"
_CHANGE_FIELDS = [
    StructField("_deleted", BooleanType()),
    StructField("_version", LongType()),
]
_PART = "part"


class KeyedTable:
    """A single-writer table of ``full-``, ``parts-`` and ``changes-<version>`` Parquet folders.

    A full snapshot is hash-partitioned and sorted by ``filed_by``, which must be the key or a
    column functionally dependent on it. The partition count is the session's number of shuffle
    partitions. An upsert writes only the changed rows, as a delta. After ``compact_after`` deltas,
    compaction rewrites the affected partitions. Key lookups use partition pruning and shuffle
    little more than the matching rows, so the cost of a batch scales with the batch size rather
    than the table size.

    A folder is visible to readers only once its write is committed, so an interrupted job never
    leaves a partially written table, and a committed version is never overwritten. A writer
    deletes its own folders once two compactions have superseded them. Folders from earlier runs
    are left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        compact_after: int = 16,
        filed_by: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = key
        self.compact_after = compact_after
        self.filed_by = filed_by or key
        self._kinds: dict[int, str] = {}
        self._listings: dict[int, list[str]] = {}
        self._written: list[ManagedFolder] = []
        # A compaction folder sorts after the delta of the same version, so it takes precedence.
        for name in list_committed_tables(spark, folder):
            commit_type, version = name.split("-")
            self._kinds[int(version)] = commit_type

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        return max(self._kinds, default=-1)

    def read(
        self, version: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest.

        If ``keys`` is given, return only rows whose ``filed_by`` value appears in its column of the
        same name. ``keys`` is scanned more than once, so materialize it if it is costly to compute.
        """
        partition_paths, delta_paths = self._layout(
            self.version if version is None else version
        )
        changes_df = self._scan(delta_paths)
        if keys is None:
            df = self._scan(list(partition_paths.values()))
            if delta_paths:
                unchanged_df = df.join(
                    changes_df.select(self.key), self.key, "left_anti"
                )
                df = self._newest(changes_df).unionByName(unchanged_df)
        else:
            distinct_keys_df = keys.select(self.filed_by).distinct()
            df = self._scan(list(partition_paths.values()))
            if is_broadcastable(df):
                df = df.union(changes_df).join(
                    distinct_keys_df, self.filed_by, "left_semi"
                )
            else:
                matching_partitions = (
                    self._parts_of(keys, partition_paths) & partition_paths.keys()
                )
                df = self._scan(
                    [partition_paths[partition] for partition in matching_partitions]
                ).union(changes_df)
                df = (
                    df
                    if is_broadcastable(keys)
                    else bloom_prefilter(df, keys, self.filed_by)
                )
                df = join_lookup(
                    df, distinct_keys_df, [self.filed_by], [self.key], "semi"
                )
            df = self._newest(df) if delta_paths else df
        return df.filter("not _deleted").selectExpr(*self.schema.names)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table with ``rows``. No-op unless ``version`` is newer than the latest."""
        if version > self.version:
            self._write(
                _FULL, version, self._stamped(rows, version), self._session_parts()
            )

    def upsert(self, rows: DataFrame, version: int, deleted: str | None = None) -> None:
        """Upsert ``rows`` by key, deleting those where the column named by ``deleted`` is true.

        No-op unless ``version`` is newer than the latest, which makes retries idempotent.
        """
        if version <= self.version:
            return
        if self.version < 0:
            self.replace(rows.filter(~col(deleted)) if deleted else rows, version)
            return
        self._write(_CHANGES, version, self._stamped(rows, version, deleted))
        if len(self._layout(version)[1]) >= self.compact_after:
            self.compact()

    def synchronize(self, rows: DataFrame) -> None:
        """Sync the table to ``rows``, committing only the differences, if any, as a new version."""
        if self.version < 0:
            self.replace(rows, 0)
            return
        row_struct = struct(*self.schema.names)
        source_df, target_df = (
            df.select(self.key, row_struct.alias(name))
            for name, df in (("new", rows), ("old", self.read()))
        )
        diff_df = source_df.join(target_df, self.key, "full").filter("not new <=> old")
        changes_df = diff_df.selectExpr(
            "coalesce(new, old) as row", "new is null as gone"
        )
        changes_df = materialize(changes_df.select("row.*", "gone"))
        if not changes_df.isEmpty():
            self.upsert(changes_df, self.version + 1, deleted="gone")

    def compact(self) -> None:
        """Merge the pending deltas into the affected partitions."""
        partition_paths, delta_paths = self._layout(self.version)
        if not delta_paths:
            return
        changes_df = self._scan(delta_paths)
        affected_partitions = (
            self._parts_of(changes_df, partition_paths) & partition_paths.keys()
        )
        # Keep the latest tombstones so that a partition with no remaining rows is still rewritten.
        df = (
            self._scan(
                [partition_paths[partition] for partition in affected_partitions]
            )
            .filter("not _deleted")
            .union(changes_df)
        )
        if affected_partitions == partition_paths.keys():
            self._write(_FULL, self.version, self._newest(df), self._session_parts())
        else:
            self._write(
                _PARTS,
                self.version,
                self._newest(df),
                _get_partition_count(partition_paths),
            )

    def _session_parts(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _part(self, num_partitions: int) -> Column:
        return format_string(
            f"%d-of-{num_partitions}", pmod(xxhash64(self.filed_by), num_partitions)
        )

    def _parts_of(self, rows: DataFrame, partition_paths: dict[str, str]) -> set[str]:
        """Return the names of the partitions that ``rows`` hash to under the given partitioning."""
        return {
            partition
            for [partition] in rows.select(
                self._part(_get_partition_count(partition_paths))
            )
            .distinct()
            .collect()
        }

    def _layout(self, version: int) -> tuple[dict[str, str], list[str]]:
        """Return the partition paths and the uncompacted delta paths as of ``version``."""
        partition_paths, delta_paths = {}, []
        versions = sorted(v for v in self._kinds if v <= version)
        snapshot_version = max(
            (v for v in versions if self._kinds[v] == _FULL), default=0
        )
        for commit_version in (v for v in versions if v >= snapshot_version):
            path = self._path(self._kinds[commit_version], commit_version)
            if self._kinds[commit_version] == _CHANGES:
                delta_paths.append(path)
                continue
            if commit_version not in self._listings:
                self._listings[commit_version] = list_subfolders(self.spark, path)
            partition_paths |= {
                name.partition("=")[2]: f"{path}/{name}"
                for name in self._listings[commit_version]
            }
            delta_paths = []
        return partition_paths, delta_paths

    def _path(self, commit_type: str, version: int) -> str:
        return f"{self.folder}/{commit_type}-{version:012d}"

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = StructType([*self.schema, *_CHANGE_FIELDS])
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _stamped(
        self, rows: DataFrame, version: int, deleted: str | None = None
    ) -> DataFrame:
        return rows.select(
            *self.schema.names,
            (col(deleted) if deleted else lit(False)).alias("_deleted"),
            lit(version).cast("long").alias("_version"),
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_df = rows.groupBy(self.key).agg(
            expr("max_by(struct(*), _version) as row")
        )
        return latest_df.select("row.*")

    def _write(
        self, commit_type: str, version: int, rows: DataFrame, num_partitions: int = 0
    ) -> None:
        if num_partitions:
            rows = rows.withColumn(_PART, self._part(num_partitions)).hint(
                "rebalance", _PART
            )
            rows = rows.sortWithinPartitions(_PART, self.filed_by)
        path = self._path(commit_type, version)
        move_to_backup(self.spark, path)
        rows.write.parquet(path, partitionBy=[_PART] if num_partitions else [])
        self._kinds[version] = commit_type
        self._written.append(ManagedFolder(self.spark, path))
        if num_partitions:
            self._clear_away()

    def _clear_away(self) -> None:
        """Delete obsolete folders created by this writer.

        Versions from the previous compaction onward are retained for in-flight readers.
        """
        min_retained_version = sorted(
            v for v, commit_type in self._kinds.items() if commit_type != _CHANGES
        )[-2:][0]
        referenced_paths = {
            path.rpartition("/")[0]
            for path in self._layout(min_retained_version)[0].values()
        }
        for folder in list(self._written):
            if (
                int(folder.path.rpartition("-")[2]) < min_retained_version
                and folder.path not in referenced_paths
            ):
                self._written.remove(folder)
                folder.discard()


def _get_partition_count(partition_paths: dict[str, str]) -> int:
    """Parse the table's partition count from a partition name (``<index>-of-<count>``)."""
    return int(next(iter(partition_paths), "1").rpartition("-")[2])
