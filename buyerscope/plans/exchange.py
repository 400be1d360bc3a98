"""CSV jobs that ingest the raw exports, and export and reload the cleaned orders."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, inline, lit, struct
from pyspark.sql.types import StructField

from buyerscope.functions.text import named
from buyerscope.functions.time import to_epoch_seconds
from buyerscope.operators.orders import merge_orders
from buyerscope.operators.profiling import build_load_report
from buyerscope.operators.reshape import union_with_label
from buyerscope.session import run_concurrently
from buyerscope.sources.csv_files import (
    INFERRED_TYPES,
    read_csv,
    read_fields,
    read_csv_with_inferred_schema,
    write_csv,
)
from buyerscope.sources.marketplace import Marketplace
from buyerscope.sources.schemas import (
    CLEAN_ORDERS,
    RAW_SCHEMAS,
    STRUCTURAL_COLUMNS,
    TEXT,
    TIME,
)
from buyerscope.sources.storage import OutputFolder, ManagedFolder, move, move_to_backup

__all__ = [
    "ingest_raw_csv",
    "infer_csv_schemas",
    "export_clean_orders_csv",
    "reload_clean_orders_csv",
]

# These tables hold only ids, numbers and timestamps. No field contains a line break, so their
# files are splittable.
SINGLE_LINE_TABLES = ("geolocation", "order_items")

# The exported columns that are read back as text to show how they were serialized.
ENCODED_FIELDS = [
    "order_id",
    "product_id",
    "seller_id",
    "order_approved_at",
    *STRUCTURAL_COLUMNS,
    "total_payment_value",
]


def _load_tables(
    output: OutputFolder,
    table_names: Sequence[str],
    read_table: Callable[[str], DataFrame],
) -> None:
    """Write each table once to a per-run staging folder, then move all into place on success."""
    spark = output.spark
    staging = OutputFolder(spark, output.path(f"_incoming-{uuid.uuid4().hex}"))

    def stage_table(name: str) -> None:
        read_table(name).write.parquet(staging.path(name))

    try:
        run_concurrently(spark, *(partial(stage_table, name) for name in table_names))
        for name in table_names:
            path = output.path(f"{name}.parquet")
            move_to_backup(spark, path)
            move(spark, staging.path(name), path)
    finally:
        ManagedFolder(spark, staging.folder).discard()


def ingest_raw_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    single_line: Sequence[str] = SINGLE_LINE_TABLES,
) -> DataFrame:
    """Load the nine ``<table>.csv`` exports into typed tables and return a load report.

    ``output_dir`` then serves as the input folder of all other jobs. A missing column or a
    malformed value fails the load before any existing table is replaced; replaced tables are
    backed up under ``_replaced``. List in ``single_line`` every export that has no line break
    in any field, so that Spark can split its files across tasks.
    """
    output = OutputFolder(spark, output_dir)

    def read_table(name: str) -> DataFrame:
        path = f"{input_dir}/{name}.csv"
        return read_csv(
            spark, path, RAW_SCHEMAS[name], multi_line=name not in single_line
        )

    _load_tables(output, list(RAW_SCHEMAS), read_table)
    loaded = Marketplace(spark, output.folder)
    loaded.check(RAW_SCHEMAS)
    return union_with_label(
        {name: build_load_report(loaded[name]) for name in RAW_SCHEMAS}, "table_name"
    )


def _build_type_report(table: DataFrame) -> DataFrame:
    """Report each column's inferred type, row count, null count, and min and max as doubles."""
    type_names = {data_type: name for name, data_type in INFERRED_TYPES.items()}

    def build_column_stats(field: StructField) -> Column:
        value = named(field.name)
        numeric_value = {TEXT: lit(None), TIME: to_epoch_seconds(value)}.get(
            field.dataType, value
        )
        return struct(
            lit(field.name).alias("column_name"),
            lit(type_names[field.dataType]).alias("kind"),
            count("*").alias("nb_rows"),
            count_if(value.isNull()).alias("nb_null"),
            F.min(numeric_value.cast("double")).alias("min_value"),
            F.max(numeric_value.cast("double")).alias("max_value"),
        )

    return table.agg(array(*map(build_column_stats, table.schema)).alias("all")).select(
        inline("all")
    )


def infer_csv_schemas(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = tuple(RAW_SCHEMAS),
    single_line: Sequence[str] = (),
) -> DataFrame:
    """Load ``<table>.csv`` exports with schema inference and report the inferred types.

    Each table is written to ``<table>.parquet`` with integer, float, timestamp and string
    columns. See ``ingest_raw_csv`` for the other arguments.
    """
    output = OutputFolder(spark, output_dir)

    def read_table(name: str) -> DataFrame:
        return read_csv_with_inferred_schema(
            spark, f"{input_dir}/{name}.csv", name not in single_line
        )

    _load_tables(output, tables, read_table)
    reports = {
        name: _build_type_report(output.read(f"{name}.parquet")) for name in tables
    }
    return union_with_label(reports, "table_name")


def export_clean_orders_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned orders to ``clean_orders.csv`` and return ``ENCODED_FIELDS`` as raw text.

    Nulls for orders that were never reviewed or delivered are written as 'Not applicable'.
    """
    cleaned = merge_orders(Marketplace(spark, input_dir))
    folder = OutputFolder(spark, output_dir).folder
    path = write_csv(cleaned, folder, "clean_orders", marked=STRUCTURAL_COLUMNS)
    return read_fields(spark, path, ENCODED_FIELDS)


def reload_clean_orders_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the exported ``clean_orders.csv`` back with the ``CLEAN_ORDERS`` schema."""
    return read_csv(
        spark, f"{input_dir}/clean_orders.csv", CLEAN_ORDERS, STRUCTURAL_COLUMNS
    )
