"""Tests for table storage, job reruns and crash recovery."""

from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from buyerscope.operators import describe
from buyerscope.operators.customers import CUSTOMER_KEY, RFMS
from buyerscope.operators.segment_model import SegmentModel
from buyerscope.plans import (
    backtest,
    cleaning,
    features,
    features_sql,
    maintenance,
    maintenance_sql,
    scoring,
    segmentation,
    updates,
    updates_sql,
)
from buyerscope.session import run_concurrently
from buyerscope.sources.keyed_table import KeyedTable
from buyerscope.sources.literals import create_local_df
from buyerscope.sources.marketplace import Marketplace
from buyerscope.sources.schemas import INT, TEXT, SchemaError, build_schema
from buyerscope.sources.storage import (
    IterationCheckpoint,
    OutputFolder,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tests.comparing import assert_matches_sql, assert_same_table
from tests.executed_plans import count_shuffled_rows
from tests.marketplaces import make_dirty_rows, make_clean_rows, write_marketplace


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def list_part_files(folder):
    return sorted(Path(folder).rglob("part-*"))


def inject_crash_at_call(monkeypatch, target, attr_name, call_number):
    """Raise ``SimulatedCrash`` on a function's nth call; return every call's positional args."""
    original, calls = getattr(target, attr_name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) == call_number:
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(target, attr_name, wrapper)
    return calls


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.getLocalProperty.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)


def test_scratch_scope_deletes_only_its_own_tables(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    existing_df = materialize(session.range(3))
    files_before = list_part_files(tmp_path)
    with scratch_scope(session):
        run_concurrently(session, lambda: materialize(existing_df))
        assert files_before and len(list_part_files(tmp_path)) > len(files_before)
    assert list_part_files(tmp_path) == files_before


def test_keyed_table_versioning(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), build_schema(k=INT, v=TEXT), "k", compact_after=3
        )

    def upsert(version, *rows):
        changes_df = create_local_df(spark, rows, "k int, v string").selectExpr(
            "*", "v = '-' as gone"
        )
        open_table().upsert(changes_df, version, deleted="gone")

    def read_state(**kwargs):
        return dict(open_table().read(**kwargs).collect())

    assert (open_table().version, read_state()) == (-1, {})
    upsert(0, (1, "a"), (2, "b"), (9, "-"))
    upsert(1, (2, "c"), (3, "d"))
    upsert(1, (2, "replayed"))
    upsert(2, (4, "half written"))
    (tmp_path / "changes-000000000002" / "_SUCCESS").unlink()
    assert (open_table().version, read_state()) == (1, {1: "a", 2: "c", 3: "d"})
    upsert(2, (1, "-"), (3, "-"))
    upsert(3, (3, "back"))
    compacted_df = spark.read.parquet(str(tmp_path / "full-000000000003")).where(
        "not _deleted"
    )
    assert read_state() == dict(compacted_df.select("k", "v").collect())
    assert read_state() == {2: "c", 3: "back"}
    assert read_state(version=1, keys=create_local_df(spark, [[1], [3]], "k int")) == {
        1: "a",
        3: "d",
    }


def test_keyed_table_reads_and_rewrites_only_affected_partitions(large_spark, tmp_path):
    def open_table():
        return KeyedTable(
            large_spark, str(tmp_path), build_schema(k=INT, v=INT), "k", compact_after=2
        )

    def make_df(pairs):
        return create_local_df(large_spark, pairs, "k int, v int").selectExpr(
            "*", "v < 0 as gone"
        )

    # The table starts with one partition; later batches add, empty and repopulate others.
    table, expected = open_table(), {}
    batches = [[(0, 0)], [(k, k) for k in range(1, 9)], [(0, -1)], [(1, 7)], [(1, 8)]]
    batches += [[(k, -1) for k in range(2, 9)], [], [(2, 5)], [(2, 6)], [(3, 1)]]
    for version, batch in enumerate(batches):
        table.upsert(make_df(batch), version, deleted="gone")
        expected = {k: v for k, v in (expected | dict(batch)).items() if v >= 0}
        assert dict(open_table().read().collect()) == expected
        if version == 4:
            assert len(list_part_files(tmp_path / "parts-000000000004")) == 1
            actual_df = table.read(keys=make_df([(1, 0)]))
            assert actual_df.collect() == [(1, 8)]
            assert sum(tmp_path.name in path for path in actual_df.inputFiles()) == 1


def test_lookup_with_non_broadcastable_keys_does_not_shuffle_table(
    large_spark, tmp_path
):
    df = large_spark.range(20_000).selectExpr("string(id) as k", "id as v")
    table = KeyedTable(large_spark, str(tmp_path), df.schema, "k")
    table.replace(df, 0)
    table.upsert(df.where("v % 200 = 0").selectExpr("k", "-v as v"), 1)
    lookup_keys = [*map(str, range(0, 20_000, 100)), "100", "unknown", None]
    actual_df = table.read(
        keys=create_local_df(large_spark, zip(lookup_keys), "k string")
    )
    expected = [(str(n), n if n % 200 else -n) for n in range(0, 20_000, 100)]
    assert sorted(actual_df.collect()) == sorted(expected)
    assert 0 < count_shuffled_rows(actual_df) < 5 * len(lookup_keys)


def test_iteration_checkpoint_deletes_previous_state(spark):
    checkpoint = IterationCheckpoint()
    first_df = checkpoint.store(spark.range(3))
    paths = [Path(urlparse(path).path) for path in first_df.inputFiles()]
    assert checkpoint.store(first_df.where("id > 0")).count() == 2
    assert paths and not any(path.exists() for path in paths)


def test_writer_deletes_only_its_own_old_versions(spark, tmp_path):
    df = create_local_df(spark, [[1]], "k int")
    KeyedTable(spark, str(tmp_path), df.schema, "k").replace(df, 0)
    second_writer = KeyedTable(spark, str(tmp_path), df.schema, "k")
    for version in 1, 2, 3:
        second_writer.replace(df, version)
    assert sorted(int(folder.name[-1]) for folder in tmp_path.iterdir()) == [0, 2, 3]


def test_cleaning_rejects_missing_column_or_type_mismatch(spark, tmp_path):
    data_dir = write_marketplace(tmp_path, {})
    path = tmp_path / "geolocation.parquet"
    pq.write_table(
        pq.read_table(path).rename_columns(["geolocation_lat", "x", "y"]), path
    )
    with pytest.raises(
        SchemaError, match="lat should be double but is bigint.*lng.* is missing"
    ):
        cleaning.clean_orders(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_job_rejects_table_with_missing_column(spark, tmp_path):
    data_dir = write_marketplace(tmp_path, make_dirty_rows())
    path = tmp_path / "market_orders.parquet"
    pq.write_table(
        pq.read_table(path).drop_columns("order_delivered_carrier_date"), path
    )
    with pytest.raises(SchemaError, match="order_delivered_carrier_date .* is missing"):
        features.customer_rfms(spark, data_dir)


def test_rerun_overwrites_cleaned_orders(spark, tiny_dir, tmp_path):
    row_counts = [
        cleaning.clean_orders(spark, tiny_dir, str(tmp_path)).count() for _ in range(2)
    ]
    report = (
        OutputFolder(spark, str(tmp_path))
        .read("cleaning_report")
        .orderBy("step")
        .collect()
    )
    assert row_counts == [report[-1].nb_after] * 2


def test_report_resumes_after_crash_and_recomputes_on_new_input(
    spark, tmp_path, monkeypatch
):
    purchases = [
        (f"u{n}", datetime(2018, 1, 1) + timedelta(n), f"{n}.10", 5) for n in range(12)
    ]
    data_dir = write_marketplace(tmp_path, make_clean_rows(purchases))
    output_dir = tmp_path / "out"
    inject_crash_at_call(monkeypatch, describe, "cluster_boxes", 1)
    with pytest.raises(SimulatedCrash):
        segmentation.segment_report(spark, data_dir, str(output_dir))
    completed_files = list_part_files(output_dir)
    report_df = segmentation.segment_report(spark, data_dir, str(output_dir))
    assert sum(row.nb_customers for row in report_df.collect()) == 12
    assert list_part_files(output_dir) == sorted(
        completed_files + list_part_files(output_dir / "segment_box_stats")
    )

    write_marketplace(tmp_path, make_clean_rows(purchases[:7]))
    report_df = segmentation.segment_report(spark, data_dir, str(output_dir))
    assert sum(row.nb_customers for row in report_df.collect()) == 7


def test_resumed_backtest_fits_only_unfinished_dates(
    spark, tiny_dir, tmp_path, monkeypatch
):
    uninterrupted_df = backtest.segment_drift(spark, tiny_dir)
    calls = inject_crash_at_call(monkeypatch, backtest, "_refit", 5)
    with pytest.raises(SimulatedCrash):
        backtest.segment_drift(spark, tiny_dir, str(tmp_path))
    resumed_df = backtest.segment_drift(spark, tiny_dir, str(tmp_path))
    failed_batch = calls.pop(4)[1]
    fitted_indices = sorted(index for call in calls for index in call[1])
    assert len(failed_batch) == backtest.DATES_PER_BATCH and fitted_indices == list(
        range(30)
    )
    assert_same_table(resumed_df, uninterrupted_df)


def test_saved_anchor_model_labels_new_customers(spark, tiny_dir, tmp_path):
    backtest.fit_anchor_models(spark, tiny_dir, str(tmp_path))
    model = SegmentModel.load(spark, str(tmp_path / "anchor_models" / "middle"))
    labels = model.transform(features.customer_rfms(spark, tiny_dir)).toPandas().cluster
    assert len(labels) > sum(model.cluster_sizes) and set(labels) <= set(range(5))


def test_scoring_with_saved_model_reproduces_training_labels(spark, tiny_dir, tmp_path):
    fitted_df = segmentation.segment_customers(spark, tiny_dir, str(tmp_path))
    scored_df = scoring.assign_segments(
        spark, tiny_dir, str(tmp_path / "segment_model")
    )
    assert_same_table(
        scored_df.select(CUSTOMER_KEY, "cluster"),
        fitted_df.select(CUSTOMER_KEY, "cluster"),
    )


def test_snapshot_partition_can_be_read_independently(spark, tiny_dir, tmp_path):
    snapshots_df = backtest.rfms_snapshots(spark, tiny_dir, str(tmp_path), steps=1)
    partition_df = spark.read.parquet(
        str(tmp_path / "rfms_snapshots" / "anchor=recent" / "step=1")
    )
    expected_df = snapshots_df.where("anchor = 'recent' and step = 1").drop(
        "anchor", "step"
    )
    assert_same_table(partition_df, expected_df)


def test_monthly_refit_publishes_only_when_complete(
    spark, tiny_dir, tmp_path, monkeypatch
):
    output = OutputFolder(spark, str(tmp_path))
    inject_crash_at_call(monkeypatch, OutputFolder, "write", 2)
    with pytest.raises(SimulatedCrash):
        maintenance.monthly_refit(spark, tiny_dir, output.folder)
    first_month_files = list_part_files(tmp_path)
    assert first_month_files and maintenance.get_segment_table(output).read().isEmpty()

    months = sorted(maintenance.monthly_refit(spark, tiny_dir, output.folder).collect())
    assert set(first_month_files) < set(list_part_files(tmp_path))
    assert [month.ari_previous is None for month in months] == [True] + [False] * (
        len(months) - 1
    )
    latest_model = SegmentModel.load(
        spark, output.path(f"monthly_models/{months[-1].cutoff:%Y-%m}")
    )
    expected_df = latest_model.transform(
        features.customer_rfms(spark, tiny_dir)
    ).select(CUSTOMER_KEY, "cluster")
    assert_same_table(maintenance.get_segment_table(output).read(), expected_df)


def test_weekly_features_resume_and_ignore_replayed_batch(
    spark, tiny_dir, tmp_path, monkeypatch
):
    calls = inject_crash_at_call(monkeypatch, maintenance, "merge_batch", 4)
    with pytest.raises(SimulatedCrash):
        maintenance.upsert_customer_rfms(spark, tiny_dir, str(tmp_path))
    maintenance.merge_batch(*calls[2])
    final_df = maintenance.upsert_customer_rfms(spark, tiny_dir, str(tmp_path))
    assert [step for _, _, step, _ in calls[:6]] == [0, 1, 2, 3, 2, 3]
    assert_matches_sql(final_df, tiny_dir, maintenance_sql.WEEKLY_RFMS)


def test_weekly_features_ingest_newer_export(spark, tmp_path):
    day_offsets = [0, 50, 100, 101, 130, 400]
    purchases = [
        (f"u{n % 2}", datetime(2017, 1, 1) + timedelta(n), "5.10", n % 3)
        for n in day_offsets
    ]
    for num_purchases in 3, 6:
        data_dir = write_marketplace(
            tmp_path, make_clean_rows(purchases[:num_purchases])
        )
        rfms_df = maintenance.upsert_customer_rfms(
            spark, data_dir, str(tmp_path / "out")
        )
        assert_matches_sql(
            rfms_df.select(CUSTOMER_KEY, *RFMS), data_dir, features_sql.CUSTOMER_RFMS
        )


def make_incremental_exports():
    """Return two exports; the second has late-arriving, deleted and new orders in recent months."""
    start = datetime(2018, 1, 3)
    purchases = [
        (f"u{n % 23}", start + timedelta(4 * n), f"{n * n}.10", n % 6)
        for n in range(37)
    ]
    deleted_purchases = [("gone", start + timedelta(100), "9.99", 1)]
    return [*purchases[:24], *purchases[26:32], *deleted_purchases], purchases


def test_weekly_features_reconcile_late_arriving_and_deleted_orders(spark, tmp_path):
    first_export, second_export = make_incremental_exports()
    for purchases in first_export, [
        *second_export,
        ("early", datetime(2017, 1, 1), "1.00", 2),
    ]:
        data_dir = write_marketplace(tmp_path, make_clean_rows(purchases))
        rfms_df = maintenance.upsert_customer_rfms(
            spark, data_dir, str(tmp_path / "out")
        )
        assert_matches_sql(
            rfms_df.select(CUSTOMER_KEY, *RFMS), data_dir, features_sql.CUSTOMER_RFMS
        )


def test_monthly_refit_recomputes_only_changed_months(spark, tmp_path, monkeypatch):
    output = OutputFolder(spark, str(tmp_path / "out"))
    fit_calls = inject_crash_at_call(monkeypatch, maintenance, "_fit_months", 0)
    for purchases in make_incremental_exports():
        data_dir = write_marketplace(tmp_path, make_clean_rows(purchases))
        months = maintenance.monthly_refit(spark, data_dir, output.folder).toArrow()
    assert fit_calls[1][1] == [datetime(2018, 5, 1), datetime(2018, 6, 1)]
    assert (
        len(months) == 3 and maintenance.get_segment_table(output).read().count() == 23
    )
    files_before = list_part_files(output.folder)
    maintenance.monthly_refit(spark, data_dir, output.folder)
    assert list_part_files(output.folder) == files_before
    assert_same_table(months, maintenance.monthly_refit(spark, data_dir))

    three_cluster_df = maintenance.monthly_refit(spark, data_dir, output.folder, k=3)
    assert {len(row.centres) for row in three_cluster_df.collect()} == {3}
    assert set(maintenance.get_segment_table(output).read().toPandas().cluster) == {
        0,
        1,
        2,
    }


def test_refresh_segments_recovers_from_crash_across_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    rows = make_dirty_rows()
    output = OutputFolder(spark, str(tmp_path / "out"))
    newest_first = sorted(rows["order_updates"], key=lambda row: -row[0])
    inject_crash_at_call(monkeypatch, KeyedTable, "synchronize", 1)
    data_dir = write_marketplace(tmp_path, rows | {"order_updates": newest_first[:60]})
    with pytest.raises(SimulatedCrash):
        updates.refresh_segments(spark, data_dir, output.folder)
    model_files = list_part_files(output.path("frozen_model"))
    write_marketplace(tmp_path, rows | {"order_updates": newest_first[40:]})
    final_df = updates.refresh_segments(spark, data_dir, output.folder)
    assert_matches_sql(final_df, odd_dir, updates_sql.REFRESHED_SEGMENTS)
    changes_df = spark.read.parquet(
        output.path("refreshed_segments/changes-000000000001")
    )
    assert changes_df.count() == final_df.where("change != 'same'").count()
    assert list_part_files(output.path("frozen_model")) == model_files


def test_upsert_handles_out_of_order_and_duplicate_updates(spark, odd_dir, tmp_path):
    rows = make_dirty_rows()
    output = OutputFolder(spark, str(tmp_path / "out"))
    newest_first = sorted(rows["order_updates"], key=lambda row: -row[0])
    for batch in newest_first[:60], newest_first[40:]:
        data_dir = write_marketplace(tmp_path, rows | {"order_updates": batch})
        final_df = updates.upsert_order_updates(spark, data_dir, output.folder)
    assert_matches_sql(final_df, odd_dir, updates_sql.UPDATED_ORDERS)

    quarantined_df = updates.get_quarantine_table(output).read()
    raw_updates_df = Marketplace(spark, odd_dir)["order_updates"].distinct()
    assert_same_table(
        quarantined_df.drop("reason"),
        raw_updates_df.join(quarantined_df, "update_seq", "semi"),
    )
    assert {"missing order_id", "malformed order_approved_at"} <= set(
        quarantined_df.toPandas().reason
    )
