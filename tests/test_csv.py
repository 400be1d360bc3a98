"""Tests for CSV round trips and ingestion failures. All file contents are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from buyerscope.operators.orders import merge_orders
from buyerscope.plans import exchange
from buyerscope.sources.csv_files import read_csv, write_csv
from buyerscope.sources.literals import create_local_df
from buyerscope.sources.marketplace import Marketplace
from buyerscope.sources.schemas import (
    AMOUNT,
    CLEAN_ORDERS,
    DOUBLE,
    INT,
    RAW_SCHEMAS,
    REVIEW_COLUMNS,
    TEXT,
    TIME,
    SchemaError,
    build_schema,
)
from tests.comparing import assert_same_table
from tests.marketplaces import EDGE_CASE_TEXTS, write_marketplace


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('",\r\n\\\0\t #é\ufeff a', min_size=1), min_size=100))
@example([text for text in EDGE_CASE_TEXTS if text != ""])
def test_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    df = create_local_df(
        spark, [(t, n, t) for n, t in enumerate(texts)], "a string, n int, b string"
    )
    path = write_csv(df, str(tmp_path_factory.mktemp("csv")), "texts")
    assert_same_table(read_csv(spark, path, df.schema), df)


def test_resolves_columns_by_name_with_bom_and_crlf(spark, tmp_path):
    path = tmp_path / "export.csv"
    content = '\ufeffat,extra,note,paid\r\n2018-01-02,x,"a\r\nb\nc",1.5\r\n,,"",\r\n'
    path.write_bytes(content.encode())
    actual_df = read_csv(
        spark, str(path), build_schema(paid=AMOUNT, note=TEXT, at=TIME)
    )
    assert actual_df.collect() == [
        (Decimal("1.50"), "a\r\nb\nc", datetime(2018, 1, 2)),
        (None,) * 3,
    ]


def test_missing_column_raises_schema_error(spark, tmp_path):
    (tmp_path / "export.csv").write_text("a,b\n1,2\n")
    with pytest.raises(SchemaError, match="missing or repeated: c"):
        read_csv(spark, str(tmp_path), build_schema(a=INT, c=INT))


@pytest.mark.parametrize("second_file", ["a,c\n1,2\n", "a,b\n1\n", "a,b\n1,2,3\n"])
def test_mismatched_header_or_field_count_raises(spark, tmp_path, second_file):
    (tmp_path / "first.csv").write_text("a,b\n1,2\n3,4\n5,6\n")
    (tmp_path / "second.csv").write_text(second_file)
    with pytest.raises((Py4JJavaError, SchemaError), match="second.csv"):
        read_csv(spark, str(tmp_path), build_schema(a=INT, b=INT)).collect()


@pytest.mark.parametrize(
    "kind, field",
    [
        (INT, "4.0"),
        (INT, "99999999999"),
        (AMOUNT, "1.005"),
        (AMOUNT, '"1,000.00"'),
        (DOUBLE, "NaN"),
        (DOUBLE, "1e999"),
        (DOUBLE, "Not applicable"),
        (TIME, "2018-02-30 00:00:00"),
        (CLEAN_ORDERS["product_id"].dataType, '"[""a"""'),
        (CLEAN_ORDERS["product_id"].dataType, "[a]"),
        (CLEAN_ORDERS["product_id"].dataType, '"[""a""] junk [""b""]"'),
        (CLEAN_ORDERS["product_id"].dataType, '"[1,{""x"":2},null]"'),
        (CLEAN_ORDERS["product_id"].dataType, '"[""a"",null]"'),
    ],
)
def test_malformed_value_raises(spark, tmp_path, kind, field):
    (tmp_path / "export.csv").write_text(f"n,v\n1,{field}\n")
    with pytest.raises(PySparkException, match="Malformed .* in v"):
        read_csv(spark, str(tmp_path), build_schema(n=INT, v=kind)).collect()


def test_raw_ingestion_preserves_data_and_is_idempotent(large_spark, odd_dir, tmp_path):
    source_tables = Marketplace(large_spark, odd_dir)
    loaded_tables = Marketplace(large_spark, str(tmp_path / "tables"))
    for name in RAW_SCHEMAS:
        table = source_tables[name]
        write_csv(table.select(*reversed(table.columns)), str(tmp_path), name)
    exchange.ingest_raw_csv(large_spark, str(tmp_path), loaded_tables.folder)
    report = exchange.ingest_raw_csv(
        large_spark, str(tmp_path), loaded_tables.folder
    ).collect()
    expected = {
        name: source_tables[name].replace("", None).toArrow() for name in RAW_SCHEMAS
    }
    for name, table in expected.items():
        assert_same_table(loaded_tables[name], table)
    for name, column, *counts, total_length in report:
        values = expected[name][column].to_pylist()
        non_null = [value for value in values if value is not None]
        assert counts == [len(values), len(values) - len(non_null), len(set(non_null))]
        assert total_length == (
            sum(map(len, non_null)) if isinstance(non_null[0], str) else None
        )


def test_failed_ingestion_leaves_existing_tables_unchanged(spark, tmp_path):
    for name, schema in RAW_SCHEMAS.items():
        (tmp_path / f"{name}.csv").write_text(",".join(schema.names) + "\n")
    with (tmp_path / "geolocation.csv").open("a") as csv_file:
        csv_file.write("1001,north,west\n")
    tables_dir = write_marketplace(tmp_path, {"geolocation": [(1001, 1.0, 2.0)]})
    with pytest.raises(
        PySparkException, match="Malformed double in geolocation_lat: north"
    ):
        exchange.ingest_raw_csv(spark, str(tmp_path), tables_dir)
    assert Marketplace(spark, tables_dir)["geolocation"].collect() == [(1001, 1.0, 2.0)]


def test_clean_orders_round_trip_nulls_only_empty_and_sentinel_strings(
    large_spark, odd_dir, tmp_path
):
    write_csv(large_spark.range(3), str(tmp_path), "clean_orders")
    exchange.export_clean_orders_csv(large_spark, odd_dir, str(tmp_path))
    cleaned_df = merge_orders(Marketplace(large_spark, odd_dir))
    expected_df = cleaned_df.replace("", None).replace(
        "Not applicable", None, REVIEW_COLUMNS
    )
    assert_same_table(
        exchange.reload_clean_orders_csv(large_spark, str(tmp_path)), expected_df
    )


def test_round_trip_preserves_large_array(spark, tmp_path):
    df = create_local_df(spark, [[['a"\\,]'] * 50_000], [[]]], "ids array<string>")
    assert_same_table(
        read_csv(spark, write_csv(df, str(tmp_path), "ids"), df.schema), df
    )


def test_schema_inference_uses_all_records(spark, tmp_path):
    columns = {
        "whole": (["+1", "-007", ""], "integer", 1, -7, 1),
        "too.large": (["1", "9223372036854775808", "2"], "float", 0, 1, 2.0**63),
        "real": (["1", ".5", "-2e1"], "float", 0, -20, 1),
        "at": (
            ["1970-01-01 00:01:00", "", "1970-01-02 00:00:00"],
            "timestamp",
            1,
            60,
            86_400,
        ),
        "day": (["2018-01-01"] * 3, "text", 0, None, None),
        "unreal": (
            ["2018-01-01 00:00:00", "2018-02-30 00:00:00", ""],
            "text",
            1,
            None,
            None,
        ),
        "padded": (["1", "2", " 3"], "text", 0, None, None),
        "words": (["1", "null", '"two\nlines"'], "text", 0, None, None),
        "nothing": ([""] * 3, "text", 3, None, None),
    }
    records = zip(*(fields for fields, *_ in columns.values()))
    (tmp_path / "t.csv").write_text(
        "\n".join(map(",".join, [columns, *records])) + "\n"
    )
    report_df = exchange.infer_csv_schemas(
        spark, str(tmp_path), str(tmp_path), tables=["t"]
    )
    expected = [
        ("t", name, dtype, 3, *stats) for name, (_, dtype, *stats) in columns.items()
    ]
    assert report_df.collect() == expected
    loaded_df = spark.read.parquet(str(tmp_path / "t.parquet"))
    assert loaded_df.head()[:4] == (1, 1.0, 1.0, datetime(1970, 1, 1, 0, 1))
