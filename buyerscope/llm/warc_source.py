"""Python data source that provides the ``warc`` format for ``spark.read`` and ``df.write``.

Paths can be on any file system that PyArrow supports, such as local, HDFS, S3 or GCS.
"""

from __future__ import annotations

import io
import operator
import os
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from buyerscope.llm.arrays import BLOCK_BYTES
from buyerscope.llm.warc_records import (
    CRLF,
    Headers,
    WarcError,
    encode_record,
    encode_gzip_member,
    read_records,
    split_block,
)
from buyerscope.operators.batches import register_pickle_by_value

# Header fields exposed as top-level columns. These support filter pushdown.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        *((name, pa.string()) for name in HEADER_COLUMNS),
        ("content_length", pa.int64()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("http_headers", pa.string()),
        ("payload", pa.binary()),
    ]
)
WARC_SUFFIXES = (".warc", ".warc.gz")
TARGET_FILE_BYTES = 128 * 2**20
# Estimated cost of opening a file, in bytes read. Limits the number of small files per task.
FILE_OPEN_COST_BYTES = 256 * 2**10

_COLUMN_TO_HEADER = {name: field.lower() for name, field in HEADER_COLUMNS.items()} | {
    "content_length": "content-length"
}
_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else os.path.abspath(path))


def _header_value(headers: Headers, column: str) -> str | int | None:
    value = headers.get(_COLUMN_TO_HEADER[column])
    return int(value) if column == "content_length" else value


def _can_push_down(condition: source.Filter) -> bool:
    if isinstance(condition, source.Not):
        return _can_push_down(condition.child)
    supported_types = (*_COMPARISONS, source.In, source.IsNull, source.IsNotNull)
    return (
        isinstance(condition, supported_types)
        and condition.attribute[0] in _COLUMN_TO_HEADER
    )


def _evaluate_filter(condition: source.Filter, headers: Headers) -> bool | None:
    """Evaluate a filter against a record's headers using SQL three-valued logic."""
    if isinstance(condition, source.Not):
        child_result = _evaluate_filter(condition.child, headers)
        return None if child_result is None else not child_result
    value = _header_value(headers, condition.attribute[0])
    if isinstance(condition, (source.IsNull, source.IsNotNull)):
        return (value is None) == isinstance(condition, source.IsNull)
    if value is None or condition.value is None:
        return None
    if isinstance(condition, source.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)


class WarcReader(source.DataSourceReader):
    """Reads a single archive, or all ``.warc`` and ``.warc.gz`` files in a directory tree."""

    def __init__(self, options: Mapping[str, str]):
        self.path = options["path"]
        self.with_payloads = options.get("payloads", "true").lower() == "true"
        self.partition_bytes = int(options.get("partition_bytes", TARGET_FILE_BYTES))
        self.min_partitions = int(options.get("min_partitions", 1))
        self.conditions: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self.conditions = [
            condition for condition in filters if _can_push_down(condition)
        ]
        return [condition for condition in filters if not _can_push_down(condition)]

    def _archives(self) -> list[fs.FileInfo]:
        filesystem, path = _resolve_path(self.path)
        if (path_info := filesystem.get_file_info(path)).is_file:
            return [path_info]
        entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        return [
            file
            for file in entries
            if file.is_file and file.path.endswith(WARC_SUFFIXES)
        ]

    def partitions(self) -> list[source.InputPartition]:
        """Bin-pack whole files into partitions, largest first. WARC files are not splittable."""
        files = sorted(
            ((file.size + FILE_OPEN_COST_BYTES, file.path) for file in self._archives())
        )[::-1]
        target_bytes = min(
            self.partition_bytes, sum(size for size, _ in files) / self.min_partitions
        )
        file_groups, current_bytes = [[]], 0
        for size, path in files:
            if current_bytes and current_bytes + size > target_bytes:
                file_groups.append([])
                current_bytes = 0
            file_groups[-1].append(path)
            current_bytes += size
        return [source.InputPartition(paths) for paths in file_groups]

    def _is_wanted(self, headers: Headers) -> bool:
        return all(
            _evaluate_filter(condition, headers) for condition in self.conditions
        )

    def _rows(self, path: str) -> Iterator[tuple]:
        with io.BufferedReader(
            _resolve_path(self.path)[0].open_input_file(path), 2**20
        ) as file:
            try:
                for record in read_records(file, self._is_wanted, self.with_payloads):
                    header_values = (
                        _header_value(record.headers, name)
                        for name in _COLUMN_TO_HEADER
                    )
                    yield path, record.offset, *header_values, record.headers, *split_block(
                        record
                    )
            except (WarcError, zlib.error) as error:
                raise WarcError(
                    f"{path}, before byte {file.tell()}: {error}"
                ) from error

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row[-1] or b"") + 1024
            if batch_bytes >= BLOCK_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=SCHEMA)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=SCHEMA)


@dataclass
class _WarcCommitMessage(source.WriterCommitMessage):
    paths: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Appends ``.warc.gz`` files to a directory.

    Each task attempt writes its own temporary files with an ``.open`` suffix, which readers ignore.
    Once all tasks have finished, the commit renames only the files from successful attempts.
    """

    def __init__(self, options: Mapping[str, str]):
        self.path = options["path"]
        self.file_bytes = int(options.get("file_bytes", TARGET_FILE_BYTES))
        self.level = int(options.get("compression_level", 3))

    def _encode(self, row: dict) -> bytes:
        headers = [(field, row.get(name)) for name, field in HEADER_COLUMNS.items()]
        extra_headers = row.get("headers") or []
        headers += [
            field
            for field in extra_headers
            if field[0].lower() not in _COLUMN_TO_HEADER.values()
        ]
        block = row.get("payload") or b""
        if row.get("http_headers") is not None:
            block = row["http_headers"].encode() + CRLF * 2 + block
        non_null_headers = [
            (name, value) for name, value in headers if value is not None
        ]
        return encode_gzip_member(encode_record(non_null_headers, block), self.level)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, folder = _resolve_path(self.path)
        chunks = (
            batch[start : start + 256]
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        members = (self._encode(row) for chunk in chunks for row in chunk.to_pylist())
        message = _WarcCommitMessage([])
        for first_member in members:
            filesystem.create_dir(folder)
            message.paths.append(
                posixpath.join(folder, f"part-{uuid.uuid4().hex}.warc.gz.open")
            )
            with filesystem.open_output_stream(message.paths[-1], None, 2**20) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    if file.tell() >= self.file_bytes:
                        break
        return message

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, folder = _resolve_path(self.path)
        filesystem.create_dir(folder)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(path, path.removesuffix(".open"))

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, _ = _resolve_path(self.path)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            filesystem.delete_file(path)


class WarcDataSource(source.DataSource):
    """One row per WARC record: file, offset, main header fields, all ``headers`` and content."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(SCHEMA)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("Archives are only ever added to; use mode 'append'.")
        return WarcWriter(self.options)


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` data source with the session and enable filter pushdown."""
    register_pickle_by_value()
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark resolves Python data sources through the active session, which is unset in new threads.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", payloads: bool = True
) -> DataFrame:
    """Read records from an archive or a directory of archives. Malformed archives raise an error.

    Predicates in ``where`` on header columns are pushed down and evaluated before a record's block
    is read. If ``payloads`` is false, no blocks are read, and ``http_headers`` and ``payload`` are
    null.

    Prefer this to ``spark.read``. Spark 4.1 keeps one set of pushed filters per load of a Python
    data source, so it loses rows if the same load is filtered in two different ways. This function
    adds a generator expression as a barrier that stops later filters from being pushed down.
    """
    register_warc(spark)
    parallelism = spark.sparkContext.defaultParallelism
    records = spark.read.load(
        path, "warc", payloads=payloads, min_partitions=parallelism
    ).where(where)
    return records.selectExpr("inline(array(struct(*)))")


def write_warc(
    records: DataFrame, folder: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Append ``records`` to ``folder``. Accepts any subset of the ``read_warc`` columns."""
    register_warc(records.sparkSession)
    records.write.save(folder, "warc", "append", file_bytes=file_bytes)
