"""Builders for small marketplace test datasets. All rows, including corrupt ones, are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from buyerscope.operators.orders import EXTRA_TRANSLATIONS
from buyerscope.sources.literals import create_local_df
from buyerscope.sources.schemas import INPUT_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "null",
    "Not applicable",
    "not applicable",
    ' "quoted", with a comma ',
    "two\nlines",
    "two\r\nlines",
    "ends in \\",
    '\\"',
    "#hash",
    "📦 ação",
    "long " * 7_000,
]
CITIES = [
    None,
    "Rio",
    "rio",
    " RIO\t",
    "\N{NO-BREAK SPACE}rio",
    "Río",
    "São Luz",
    "SÃO LUZ",
    " ",
]
MALFORMED_TIMES = [
    "2018-02-30 10:00:00",
    "31/12/2017",
    "2018-05-23 18:5",
    "0000-01-01",
    "2018-01-01 24:00:00",
    "2018-01-01T10:00:00",
    " 2018-01-01",
    "2018-01-01\n",
    "２０１８-01-01",
    "not applicable",
]
# Falls in a daylight saving gap, so it does not exist in the `large_spark` session time zone.
DST_GAP_TIMESTAMP = datetime(2017, 10, 15, 0, 30)


def make_arrow_table(table_name, rows):
    """Build an Arrow table from tuples, using the raw table's declared schema."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_raw_df(spark, table_name, rows):
    """Build a raw table DataFrame from dictionaries; omitted columns are null."""
    schema = INPUT_SCHEMAS[table_name]
    return create_local_df(
        spark, [[row.get(c) for c in schema.names] for row in rows], schema
    )


def write_marketplace(directory, rows_by_table):
    """Write all raw tables as Parquet; tables missing from ``rows_by_table`` are empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def make_clean_rows(purchases):
    """Build valid rows by table, with one order per (unique customer ID, time, amount, score)."""
    rows = {name: [] for name in INPUT_SCHEMAS}
    for i, (unique_id, ts, amount, score) in enumerate(purchases):
        order_id, customer_id = f"o{i}", f"c{i}"
        rows["customers"].append((customer_id, unique_id, 2000, "town", "AA"))
        rows["market_orders"].append(
            (order_id, customer_id, "delivered", ts, ts, ts, ts, ts)
        )
        rows["order_payments"].append((order_id, 1, "card", 1, Decimal(amount)))
        if score:
            rows["order_reviews"].append(
                (i, f"r{i}", order_id, score, None, None, ts, ts)
            )
    return rows


def make_dirty_rows(num_orders=240):
    """Build rows by table with nulls, duplicates, orphaned foreign keys and skewed keys.

    Each hot key accounts for about a third of the rows.
    """
    rng = random.Random(7)
    rows = {name: [] for name in INPUT_SCHEMAS}

    def sample_skewed_key(prefix, cardinality):
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"

    def maybe_null(value):
        return value if rng.random() < 0.9 else None

    def sample_amount():
        return Decimal(rng.choice([0, 1990, rng.randrange(40_000)])) / 100

    def append_with_duplicates(table, *row):
        rows[table] += [row] * rng.choice([1, 1, 1, 1, 2])

    rows["category_translation"] = [("a", "Apples"), ("b", "éclairs"), ("c", "Apples")]
    rows["category_translation"].append(("pc_gamer", "gaming"))
    categories = [None, "a", "A", "b", "c", *EXTRA_TRANSLATIONS]
    for i in range(20):
        measurements = [maybe_null(float(rng.randrange(50))) for _ in range(6)]
        rows["products"].append(
            (f"p{i}", rng.choice(categories), *measurements, maybe_null(3.0))
        )
        rows["sellers"].append((f"s{i}", i, rng.choice(CITIES), maybe_null("AA")))
    for _ in range(60):
        zip_prefix = 1000 + int(sample_skewed_key("", 6))
        append_with_duplicates(
            "geolocation",
            zip_prefix,
            maybe_null(rng.uniform(-95, 0)),
            maybe_null(rng.uniform(-400, 0)),
        )
    rows["geolocation"].append((1006, None, None))

    for i in range(num_orders):
        order_id, customer_id = f"o{i}", f"c{i}"
        state = rng.choice([None, "AA", "AA", "aa", "BB", "ÉÉ"])
        address = 1000 + int(sample_skewed_key("", 8)), rng.choice(CITIES), state
        rows["customers"].append(
            (customer_id, sample_skewed_key("u", num_orders), *address)
        )
        offset = rng.randint(-21_000_000, 21_000_000) if i % 9 else 0
        purchased_at = DST_GAP_TIMESTAMP + timedelta(seconds=offset)
        event_times = [
            purchased_at + timedelta(seconds=rng.randint(-9_000, 900_000))
            for _ in range(6)
        ]
        status = rng.choice(["delivered"] * 5 + ["Delivered", "cancelled"])
        order_customer_id = rng.choice([customer_id] * 8 + ["c0", "nobody"])
        if i % 40 != 39:
            order_times = (
                purchased_at,
                *map(maybe_null, event_times[:3]),
                event_times[3],
            )
            rows["market_orders"].append(
                (order_id, order_customer_id, status, *order_times)
            )
        for item_id in rng.sample(range(1, 6), rng.choice([0, 1, 1, 1, 2, 3])):
            shipping_limit = event_times[4] + timedelta(
                rng.choice([item_id] * 9 + [900])
            )
            item_fields = (
                sample_skewed_key("p", 22),
                sample_skewed_key("s", 20),
                shipping_limit,
                sample_amount(),
                sample_amount(),
            )
            append_with_duplicates("order_items", order_id, item_id, *item_fields)
        for payment_seq in rng.sample(range(1, 5), rng.choice([0, *[1] * 7, 2, 3])):
            payment_type = rng.choice(["card", "Card", "slip"])
            append_with_duplicates(
                "order_payments",
                order_id,
                payment_seq,
                payment_type,
                rng.randrange(5),
                sample_amount(),
            )
        for _ in range(rng.choice([0, 1, 1, 2])):
            ids = sample_skewed_key("r", 4 * num_orders), rng.choice(
                [order_id, order_id, "o0"]
            )
            review_fields = (
                rng.randint(1, 5),
                *rng.choices(EDGE_CASE_TEXTS, k=2),
                *event_times[4:],
            )
            rows["order_reviews"].append((rng.randrange(10**12), *ids, *review_fields))
        if i % 2:
            time_variants = [
                None,
                "",
                "Not applicable",
                str(purchased_at.date()),
                rng.choice(MALFORMED_TIMES),
            ]
            raw_times = rng.choices([str(purchased_at)] * 12 + time_variants, k=5)
            ids = maybe_null(sample_skewed_key("o", num_orders + 50)), maybe_null(
                customer_id
            )
            append_with_duplicates(
                "order_updates", i, *ids, maybe_null(status), *raw_times
            )
    for table in "order_items", "order_payments":
        rows[table] += rows[table][:1] * (len(rows[table]) // 2)
    for table_rows in rows.values():
        rng.shuffle(table_rows)
    return rows
