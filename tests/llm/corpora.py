"""Helpers for building small test corpora. All generated words are synthetic."""

import random
from pathlib import Path

import duckdb

from buyerscope.sources.literals import create_local_df

# Extra column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "count",
    "node",
    "group",
    "shard",
    "digest",
    "pos",
    "col",
    "a.b",
    "x y",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "123 ?!",
    "é",
    "😀 漢字 \u00a0\u0085\x1f",
    "a" * 200_000,
    "ab " * 60_000,
]


def words(count, seed, alphabet="abcdefghij"):
    """Generate ``count`` random words from the given alphabet."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def generate_random_text(count, seed, alphabet="abcdefghij"):
    """Generate a text of ``count`` space-separated random words."""
    return " ".join(words(count, seed, alphabet))


def make_documents_df(spark, rows, schema="doc_id long, text string"):
    """Build a three-partition DataFrame from the rows, with the conflicting columns appended."""
    extra_columns = [f"'extra' as `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    return (
        create_local_df(spark, rows, schema)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def collect_by_id(df, id_col="doc_id"):
    """Collect the rows into a dict keyed by id, asserting that the ids are unique."""
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def query(data_dir, sql):
    """Run SQL against the corpus tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "labels", "benchmark"):
            connection.execute(
                f"create view {name} as from '{Path(data_dir, name)}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def load_sample_texts(data_dir, table="documents", id_col="doc_id"):
    """Load the texts of a sample table into a dict keyed by id."""
    return dict(
        zip(
            *query(data_dir, f"select {id_col}, text from {table}").to_pydict().values()
        )
    )
