"""Tests that streaming jobs match batch results regardless of batching, crashes and replays."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from buyerscope.plans import cleaning_sql, features_sql, quality_sql, scoring_sql
from buyerscope.plans.maintenance import freeze_deployed_model
from buyerscope.sources.keyed_table import KeyedTable
from buyerscope.streaming import jobs
from tests.comparing import assert_matches_sql
from tests.marketplaces import DST_GAP_TIMESTAMP, make_arrow_table, make_dirty_rows


@pytest.fixture
def folders(tmp_path):
    return {"feed_dir": str(tmp_path / "feed"), "output_dir": str(tmp_path / "out")}


@pytest.fixture
def deliver(tmp_path):
    """Return a function that adds a Parquet file to each named table's feed directory."""

    def write_files(**tables):
        for name, rows in tables.items():
            table_dir = tmp_path / "feed" / name
            table_dir.mkdir(parents=True, exist_ok=True)
            file_index = len(list(table_dir.iterdir()))
            pq.write_table(
                make_arrow_table(name, rows), table_dir / f"{file_index}.parquet"
            )

    return write_files


@pytest.fixture
def in_thirds(deliver, monkeypatch):
    """Run a job on the dirty rows in three batches; the second run crashes just after its write."""

    def run_in_batches(run_job, *table_names):
        rows = make_dirty_rows()
        batches = [
            {name: rows[name][start::3] for name in table_names} for start in range(3)
        ]
        original_upsert = KeyedTable.upsert

        def upsert_then_crash(*args, **kwargs):
            original_upsert(*args, **kwargs)
            raise RuntimeError("killed")

        deliver(**batches[0])
        run_job()
        deliver(**batches[1])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="killed"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_crash)
            run_job()
        deliver(**batches[2])
        return run_job()

    return run_in_batches


def test_features_count_each_order_exactly_once(spark, odd_dir, folders, in_thirds):
    final_df = in_thirds(
        lambda: jobs.stream_customer_rfms(spark, odd_dir, **folders), "market_orders"
    )
    assert_matches_sql(final_df, odd_dir, features_sql.CUSTOMER_RFMS)


def test_scoring_matches_batch_result(large_spark, odd_dir, folders, in_thirds):
    freeze_deployed_model(large_spark, odd_dir, folders["output_dir"])
    folders["model_path"] = f"{folders['output_dir']}/deployed_model"
    final_df = in_thirds(
        lambda: jobs.stream_segment_scoring(large_spark, odd_dir, **folders),
        "market_orders",
    ).drop("nb_orders")
    scored_sql = scoring_sql.nearest_centre_sql(features_sql.FROZEN_SCALED_RFMS)
    assert_matches_sql(
        final_df, odd_dir, f"select {', '.join(final_df.columns)} from ({scored_sql})"
    )


def test_review_deduplication_matches_batch_result(spark, odd_dir, folders, in_thirds):
    final_df = in_thirds(
        lambda: jobs.stream_dedup_reviews(spark, **folders), "order_reviews"
    )
    assert_matches_sql(final_df, odd_dir, cleaning_sql.DEDUPLICATED_REVIEWS)


def test_payment_reconciliation_matches_batch_result(
    spark, odd_dir, folders, in_thirds
):
    def run_job():
        return jobs.stream_payment_reconciliation(spark, **folders)

    final_df = in_thirds(run_job, "order_items", "order_payments")
    expected_sql = (
        f"select {', '.join(final_df.columns)} from ({quality_sql.PAYMENT_MISMATCHES})"
    )
    assert_matches_sql(final_df, odd_dir, expected_sql)


def test_late_record_restores_review_of_another_order(spark, folders, deliver):
    def process_batch(*records):
        deliver(
            order_reviews=[
                (*r, 5, None, None, DST_GAP_TIMESTAMP, DST_GAP_TIMESTAMP)
                for r in records
            ]
        )
        return sorted(
            row.row_seq for row in jobs.stream_dedup_reviews(spark, **folders).collect()
        )

    assert process_batch((5, "r1", "o1"), (6, "r1", "o2"), (7, "r3", "o3")) == [5, 7]
    assert process_batch((1, "r2", "o1"), (2, "r2", "o3")) == [1, 6]


def test_later_payment_resolves_mismatch(spark, folders, deliver):
    def process_batch(**tables):
        deliver(**tables)
        mismatches_df = jobs.stream_payment_reconciliation(spark, **folders)
        return [row.payment_check for row in mismatches_df.collect()]

    item = "o1", 1, "p1", "s1", DST_GAP_TIMESTAMP, Decimal(10), Decimal(2)
    assert process_batch(order_items=[item], order_payments=[]) == []
    assert process_batch(order_payments=[("o1", 1, "card", 1, Decimal(5))]) == [7]
    assert process_batch(order_payments=[("o1", 2, "card", 1, Decimal(6))]) == []


def test_single_row_batch_reads_one_partition_per_table(
    large_spark, odd_dir, folders, deliver, monkeypatch
):
    orders = make_dirty_rows()["market_orders"]
    original_read = KeyedTable.read
    partitions_read = []

    def read_spy(table, version=None, keys=None):
        df = original_read(table, version, keys)
        if keys is not None:
            partitions_read.append(
                {path.split("/")[-2] for path in df.inputFiles() if "/part=" in path}
            )
        return df

    deliver(market_orders=orders[1:])
    jobs.stream_customer_rfms(large_spark, odd_dir, **folders)
    deliver(market_orders=orders[:1])
    monkeypatch.setattr(KeyedTable, "read", read_spy)
    final_df = jobs.stream_customer_rfms(large_spark, odd_dir, **folders)
    assert len(partitions_read) == 3 and max(map(len, partitions_read)) == 1
    assert_matches_sql(final_df, odd_dir, features_sql.CUSTOMER_RFMS)
