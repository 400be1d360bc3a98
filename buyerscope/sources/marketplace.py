"""Access to raw marketplace tables, stored in a folder with one ``<table>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from buyerscope.session import run_concurrently
from buyerscope.sources.schemas import INPUT_SCHEMAS, check_schema
from buyerscope.sources.storage import exists, fingerprint

Tables = Mapping[str, DataFrame]


class Marketplace(Mapping[str, DataFrame]):
    """A lazy mapping of raw table names to DataFrames.

    Only the requested tables need to exist and match their declared schemas.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._checked: set[str] = set()

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def check(self, names: Iterable[str]) -> None:
        """Validate the tables against their declared schemas; raise ``SchemaError`` on mismatch."""
        run_concurrently(
            self.spark, *(partial(self._check_once, name) for name in names)
        )

    def _check_once(self, name: str) -> None:
        if name not in self._checked:
            check_schema(
                name,
                self.spark.read.parquet(self.path(name)).schema,
                INPUT_SCHEMAS[name],
            )
            self._checked.add(name)

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a digest for detecting changes to these tables between runs."""
        return fingerprint(self.spark, [self.path(name) for name in names])

    def __getitem__(self, name: str) -> DataFrame:
        # Validate first: reading with an explicit schema silently fills missing columns with nulls.
        self._check_once(name)
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def __iter__(self) -> Iterator[str]:
        return (name for name in INPUT_SCHEMAS if exists(self.spark, self.path(name)))

    def __len__(self) -> int:
        return sum(1 for _ in self)
