"""Data profiling for whole tables, with one result row per column or value."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
)
from pyspark.sql.types import StringType, StructType

from buyerscope.functions.text import normalize_text
from buyerscope.operators.ordering import add_row_numbers
from buyerscope.sources.schemas import get_columns_of_type
from buyerscope.sources.storage import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def profile_columns(
    df: DataFrame, columns: Sequence[str], build_metrics: Callable[[str], Sequence[str]]
) -> DataFrame:
    """Compute one row of metrics per column in a single scan.

    ``build_metrics`` maps a column name to its aliased SQL aggregate expressions.
    """
    struct_exprs = (
        f"struct('{name}' as column_name, {', '.join(build_metrics(name))})"
        for name in columns
    )
    return df.selectExpr(f"array({', '.join(struct_exprs)}) as measures").selectExpr(
        "inline(measures)"
    )


def get_table_shape(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Return one row with the row count, column count and schema (default: ``df``'s) as text."""
    columns = [
        f"{field.name} {field.dataType.simpleString()}" for field in schema or df.schema
    ]
    return df.select(
        count("*").alias("nb_rows"),
        lit(len(columns)).alias("nb_columns"),
        lit(", ".join(columns)).alias("schema_text"),
    )


def build_load_report(df: DataFrame) -> DataFrame:
    """Count the rows, nulls, distinct values and characters of each column to validate a load."""
    string_columns = get_columns_of_type(df.schema, StringType)

    def build_metrics(name: str) -> list[str]:
        total_length = (
            f"coalesce(sum(length(`{name}`)), 0)"
            if name in string_columns
            else "bigint(null)"
        )
        return [
            "count(*) as nb_rows",
            f"count(*) - count(`{name}`) as nb_null",
            f"count(distinct `{name}`) as nb_distinct",
            f"{total_length} as total_length",
        ]

    return profile_columns(df, df.columns, build_metrics)


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact distinct count of each column, both excluding and including null."""
    return profile_columns(
        df,
        df.columns,
        lambda name: [
            f"count(distinct `{name}`) as nb_distinct",
            f"count(distinct `{name}`) + int(count(*) > count(`{name}`)) as nb_distinct_with_null",
        ],
    )


def estimated_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct count with HyperLogLog, without shuffling input rows."""

    def build_metrics(name: str) -> list[str]:
        sketch = f"hll_sketch_agg(nvl2(`{name}`, xxhash64(`{name}`), null), {SKETCH_PRECISION})"
        return [
            f"count(`{name}`) as nb_values",
            f"hll_sketch_estimate({sketch}) approx_distinct",
        ]

    return profile_columns(df, df.columns, build_metrics)


def count_nulls(df: DataFrame) -> DataFrame:
    """Return each column's null count and null rate, plus the null count across all columns."""
    null_counts_sql = ", ".join(f"count(*) - count(`{name}`)" for name in df.columns)
    return (
        df.selectExpr("count(*) as nb_rows", f"array({null_counts_sql}) as counts")
        .select(
            "*",
            explode(map_from_arrays(lit(df.columns), "counts")).alias(
                "name", "nb_null"
            ),
        )
        .selectExpr(
            "name as column_name",
            "nb_null",
            "try_divide(nb_null, nb_rows) as share_null",
            "aggregate(counts, 0L, (total, n) -> total + n) as total_null",
        )
    )


def count_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count the values that violate each column's rule, a SQL predicate. Nulls are ignored."""
    return profile_columns(
        df,
        list(rules),
        lambda name: [
            f"count(`{name}`) as nb_checked",
            f"count_if(not ({rules[name]})) as nb_violations",
        ],
    ).withColumn("passed", col("nb_violations") == 0)


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each distinct value of each column, including null."""
    unpivoted = df.unpivot([], list(columns), "column_name", "category_value")
    return unpivoted.groupBy("column_name", "category_value").agg(
        count("*").alias("nb_rows")
    )


def compute_value_shares(
    df: DataFrame, columns: Sequence[str], among_all_rows: Collection[str] = ()
) -> DataFrame:
    """Rank each column's non-null values by frequency.

    Shares are relative to the non-null rows, or to all rows for columns in ``among_all_rows``.
    """
    counts = count_categories(df, columns).filter(
        isnotnull("category_value") | col("column_name").isin(*among_all_rows)
    )
    order_by = [isnull("category_value"), desc("nb_rows"), "category_value"]
    ranked = add_row_numbers(counts, order_by, ["column_name"])
    totals = ranked.groupBy("column_name").agg(F.sum("nb_rows").alias("total"))
    return (
        ranked.filter("category_value is not null")
        .join(broadcast(totals), "column_name")
        .selectExpr(
            "column_name",
            "category_value",
            "nb_rows",
            "nb_rows / total share",
            "row_rank",
        )
    )


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Count the spellings and rows for each normalised value.

    Every row also has the column's distinct counts before and after normalisation.
    """
    spellings = df.filter(isnotnull(column)).groupBy(column).count()
    variants = spellings.groupBy(normalize_text(col(column)).alias("text")).agg(
        count("*").alias("nb_spellings"), F.sum("count").alias("nb_rows")
    )
    variants = materialize(variants)
    return variants.select(
        "*",
        variants.select(F.sum("nb_spellings")).scalar().alias("total_spellings"),
        variants.select(count("*")).scalar().alias("total_texts"),
    )
