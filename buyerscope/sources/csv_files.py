"""Lossless CSV I/O: UTF-8 with a header, quotes escaped by doubling, and nulls as empty fields."""

from __future__ import annotations

import csv
from collections.abc import Collection
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    from_json,
    length,
    lit,
    nullif,
    raise_error,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from buyerscope.functions.text import mark_absent, named, unmark_absent
from buyerscope.functions.time import parse_timestamp
from buyerscope.sources.schemas import DOUBLE, LONG, TEXT, TIME, SchemaError
from buyerscope.sources.storage import move_to_backup

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_JSON_STRING_PATTERN = r'\s*+"(?:[^"\\]++|\\.)*+"\s*+'
# Candidate types for schema inference, in order of precedence.
INFERRED_TYPES = {"integer": LONG, "float": DOUBLE, "timestamp": TIME, "text": TEXT}


def encode_fields(df: DataFrame, marked: Collection[str] = ()) -> DataFrame:
    """Every column as the text to write: lists as JSON, 'Not applicable' in ``marked`` nulls."""

    def encode(field: StructField) -> Column:
        value = col(field.name)
        text = (
            to_json(value)
            if isinstance(field.dataType, ArrayType)
            else value.cast("string")
        )
        return (mark_absent(text) if field.name in marked else text).alias(field.name)

    return df.select(*map(encode, df.schema))


def write_csv(
    df: DataFrame, folder: str, name: str, marked: Collection[str] = ()
) -> str:
    """Write ``df`` to ``<folder>/<name>.csv``, backing up any existing output; return the path."""
    path = f"{folder}/{name}.csv"
    move_to_backup(df.sparkSession, path)
    encode_fields(df, marked).write.options(
        **_CSV_OPTIONS, emptyValue="", lineSep="\n"
    ).csv(path)
    return path


def read_fields(
    spark: SparkSession,
    path: str,
    columns: Collection[str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file or folder as strings, selecting ``columns`` (default: all) by header name.

    All files in a folder must have the same header. Files whose fields may contain line breaks
    (``multi_line``) are not splittable, so large exports should be delivered as multiple files.
    """
    first_row = spark.read.text(path, lineSep="\n").first()
    header_line = (
        first_row.value.removeprefix("\N{BYTE ORDER MARK}") if first_row else ""
    )
    header = next(csv.reader([header_line]))
    columns = header if columns is None else columns
    invalid_columns = [name for name in columns if header.count(name) != 1]
    if invalid_columns:
        raise SchemaError(
            f"{path}: columns missing or repeated: {', '.join(invalid_columns)}"
        )
    reader = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
    if multi_line:
        # Set lineSep explicitly: with auto-detection, the parser converts CRLF inside fields to LF.
        reader = reader.options(
            multiLine=True, lineSep="\r\n" if header_line.endswith("\r") else "\n"
        )
    string_schema = StructType([StructField(name, StringType()) for name in header])
    return reader.schema(string_schema).csv(path).select(*map(named, columns))


def _parse_field(text: Column, data_type: DataType) -> Column:
    """Strictly parse a string column as ``data_type``, returning null for malformed values.

    A plain cast would trim whitespace, round and accept NaN.
    """
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(text)
    value = (
        from_json(text, data_type)
        if isinstance(data_type, ArrayType)
        else text.try_cast(data_type)
    )
    if isinstance(data_type, ArrayType):
        pattern = rf"\[(?:{_JSON_STRING_PATTERN}(?:,{_JSON_STRING_PATTERN})*+|\s*)\]"
    elif isinstance(data_type, IntegralType):
        pattern = r"[+-]?[0-9]+"
    elif isinstance(data_type, DecimalType):
        pattern = rf"[+-]?[0-9]+(\.[0-9]{{0,{data_type.scale}}}0*)?"
    elif isinstance(data_type, FractionalType):
        pattern = r"[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        value = when(F.abs(value) < float("inf"), value)
    else:
        return value
    return when(text.rlike(rf"\A{pattern}\z"), value)


def decode_fields(
    raw_df: DataFrame, schema: StructType, marked: Collection[str] = ()
) -> DataFrame:
    """Parse string columns into the types in ``schema``; the inverse of ``encode_fields``.

    A malformed value fails the job and is included in the error message.
    """

    def decode(field: StructField) -> Column:
        text = (
            unmark_absent(named(field.name))
            if field.name in marked
            else named(field.name)
        )
        if isinstance(field.dataType, StringType):
            return text.alias(field.name)
        error_prefix = lit(
            f"Malformed {field.dataType.simpleString()} in {field.name}: "
        )
        error = when(text.isNotNull(), raise_error(concat(error_prefix, text)))
        return coalesce(_parse_field(text, field.dataType), error).alias(field.name)

    return raw_df.select(*map(decode, schema))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    marked: Collection[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file or folder with the given schema."""
    return decode_fields(
        read_fields(spark, path, schema.names, multi_line), schema, marked
    )


def infer_schema(raw_df: DataFrame) -> StructType:
    """Infer each string column's type as the first of ``INFERRED_TYPES`` to parse all its values.

    All rows are checked in a single pass. Timestamps must include a time of day, and all-null
    columns remain strings. Spark's built-in inference would trim whitespace and treat "NaN" or
    "1d" as numbers.
    """

    def matches_type(text: Column, data_type: DataType) -> Column:
        parsed = _parse_field(
            when(length(text) == 19, text) if data_type == TIME else text, data_type
        )
        return count(parsed) == nullif(count(text), lit(0))

    candidate_types = list(INFERRED_TYPES.values())
    type_checks = [
        array(*(matches_type(named(name), data_type) for data_type in candidate_types))
        for name in raw_df.columns
    ]
    [check_results] = raw_df.agg(array(*type_checks)).head()
    column_types = (
        next(compress(candidate_types, matches), TEXT) for matches in check_results
    )
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in zip(raw_df.columns, column_types)
        ]
    )


def read_csv_with_inferred_schema(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read a CSV file or folder, inferring the schema from its header and values."""
    raw_df = read_fields(spark, path, multi_line=multi_line)
    return decode_fields(raw_df, infer_schema(raw_df))
