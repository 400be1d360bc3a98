"""Helpers for comparing a job's output with a DuckDB query over the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from buyerscope.sources.schemas import INPUT_SCHEMAS


def run_sql(data_dir, sql):
    """Run SQL against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"create view {name} as from read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def _normalise_type(arrow_type):
    return (
        [_normalise_type(arrow_type.value_type)]
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def _sorted_rows(table):
    def sort_key(row):
        floats = [value for value in row if isinstance(value, float)]
        return [
            repr(value) for value in row if not isinstance(value, (float, list))
        ], floats

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-10, abs_tol=1e-9)
    if isinstance(found, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    return found == expected


def assert_same_table(found, expected):
    """Assert that two DataFrames or Arrow tables have the same schema and rows, in any row order."""
    found, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (found, expected)
    )
    schemas = [
        [(field.name, _normalise_type(field.type)) for field in t.schema]
        for t in (found, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} instead of {schemas[1]}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"
    for row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert _values_match(row, expected_row), f"{row} instead of {expected_row}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame equals the result of running ``sql`` on the tables in ``data_dir``."""
    assert_same_table(df, run_sql(data_dir, sql))
