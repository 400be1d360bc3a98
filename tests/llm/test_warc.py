"""Tests for WARC records, the WARC data source and the page archive. All pages are synthetic."""

import gzip
import io
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import datasource

from buyerscope.llm import jobs, jobs_sql
from buyerscope.llm.page_archive import build_page_records, read_pages
from buyerscope.llm.warc_records import (
    WarcError,
    encode_record,
    encode_gzip_member,
    read_records,
)
from buyerscope.llm.warc_source import WarcReader, read_warc, write_warc
from tests.comparing import assert_same_table
from tests.llm.corpora import make_documents_df, generate_random_text, query

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = {
    "warcinfo": b"",
    "response": generate_random_text(9_000, 1).encode(),
    "request": b"\r\n\r\nWARC/1.1\r\n",
}
RECORDS = [
    encode_record([("WARC-Type", record_type)], block)
    for record_type, block in BLOCKS.items()
]
ARCHIVE_LAYOUTS = {
    "plain": b"".join(RECORDS),
    "skippable members": b"".join(encode_gzip_member(record, 3) for record in RECORDS),
    "ordinary members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
}


def read_blocks_by_type(archive_bytes, record_types=BLOCKS):
    file = io.BufferedReader(io.BytesIO(archive_bytes))
    records = read_records(file, lambda headers: headers["warc-type"] in record_types)
    return {record.headers["warc-type"]: record.block for record in records}


@pytest.mark.parametrize("layout", ARCHIVE_LAYOUTS)
def test_records_are_read_and_skipped_in_every_layout(layout):
    assert read_blocks_by_type(ARCHIVE_LAYOUTS[layout]) == BLOCKS
    assert read_blocks_by_type(ARCHIVE_LAYOUTS[layout], ["request"]) == {
        "request": BLOCKS["request"]
    }
    for record_types in (BLOCKS, []):
        with pytest.raises(WarcError):
            read_blocks_by_type(ARCHIVE_LAYOUTS[layout][:5_000], record_types)


def test_skipped_payloads_are_not_decompressed():
    archive_bytes = ARCHIVE_LAYOUTS["skippable members"]
    # Deliberately corrupt the compressed payload of the response record.
    corrupted_bytes = archive_bytes[:20_000] + b"\xff" * 500 + archive_bytes[20_500:]
    assert read_blocks_by_type(corrupted_bytes, ["request"]) == {
        "request": BLOCKS["request"]
    }


def test_parses_folded_and_repeated_headers():
    archive_bytes = b"\r\nWARC/1.0\r\nA: one\r\n\ttwo\r\na:three\r\ncontent-LENGTH: 2\r\n\r\nhi\r\n\r\n"
    [record] = read_records(
        io.BufferedReader(io.BytesIO(archive_bytes)), lambda headers: True
    )
    assert record == (2, {"a": "one two, three", "content-length": "2"}, b"hi")


@pytest.fixture(scope="module")
def archive(large_spark, tmp_path_factory):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (1, "http://a.example/1", large_html),
        (2, None, large_html),
        (3, "http://b.example/\r\nX: y", large_html),
        (None, "http://a.example/n", large_html),
        (4, "u", small_html),
        (5, "u", small_html),
        (6, "u", None),
        (7, "u", ""),
        (8, "u", "\r\n\r\nWARC/1.1\0" + generate_random_text(200_000, 2)),
        (9, "u", "y" * 1_000),
        (9, "u", "y" * 1_000),
        (0, "u", "y" * 1_000),
    ]
    archive_dir = tmp_path_factory.mktemp("archive")
    write_warc(
        build_page_records(make_documents_df(large_spark, rows, PAGES_SCHEMA)),
        str(archive_dir),
        file_bytes=1_000,
    )
    (archive_dir / "lost-attempt.warc.gz.open").write_bytes(b"half a record")
    return rows, archive_dir


def test_pages_round_trip_with_deduplicated_payloads(large_spark, archive):
    rows, archive_dir = archive
    pages = read_pages(large_spark, str(archive_dir)).collect()
    assert Counter((row.page_id, row.html) for row in pages) == Counter(
        (page_id, html or "") for page_id, _, html in rows
    )
    revisits = {
        row.page_id: row.refers_to for row in pages if row.record_type == "revisit"
    }
    assert revisits == {1: 3, 2: 3, None: 3, 0: 9}
    urls = {row.page_id: row.url for row in pages}
    assert (urls[2], urls[3]) == ("about:blank", "http://b.example/%0D%0AX: y")
    stored_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    assert stored_bytes.count(rows[0][2].encode()) == 1


def test_filter_pushdown_preserves_results(large_spark, archive):
    load_records = partial(read_warc, large_spark, str(archive[1]), payloads=False)
    all_records_df = large_spark.createDataFrame(load_records().toArrow())
    conditions = [
        "record_type = 'revisit' and target_uri like 'http://a.%'",
        "refers_to != 'x' and target_uri not in ('u', 'v')",
        "content_length > 1000 and refers_to is null and offset >= 0",
        "record_type = 'revisit' or content_length < 100",
    ]
    for condition in conditions:
        assert (
            0
            < load_records(condition).count()
            == all_records_df.filter(condition).count()
        )
    shared_df = load_records()
    union_df = shared_df.filter("record_type = 'revisit'").union(
        shared_df.filter("record_type = 'response'")
    )
    assert union_df.count() == all_records_df.count()
    plan = load_records(conditions[0])._jdf.queryExecution().executedPlan().toString()
    assert "BatchScan warc" in plan and " Filter " not in plan


def test_files_are_packed_into_partitions(archive):
    files = sorted(map(str, archive[1].glob("*.warc.gz")))
    for options, num_partitions in [({}, 1), ({"partition_bytes": "1"}, len(files))]:
        reader = WarcReader({"path": str(archive[1]), **options})
        assert len(reader.partitions()) == num_partitions
        assert (
            sorted(
                path for partition in reader.partitions() for path in partition.value
            )
            == files
        )
    unsupported_filter = datasource.EqualTo(("http_headers",), "x")
    assert reader.pushFilters(
        [datasource.EqualTo(("record_type",), "x"), unsupported_filter]
    ) == [unsupported_filter]


def test_writes_empty_table_from_worker_thread(spark, tmp_path):
    records_df = build_page_records(make_documents_df(spark, [], PAGES_SCHEMA))
    with ThreadPoolExecutor() as pool:
        pool.submit(write_warc, records_df, str(tmp_path / "new")).result()
    assert read_pages(spark, str(tmp_path / "new")).count() == 0


def test_job_matches_sql(spark, sample_dir):
    expected = query(sample_dir, jobs_sql.ARCHIVED_PAGES)
    assert_same_table(jobs.archived_pages(spark, sample_dir), expected)
