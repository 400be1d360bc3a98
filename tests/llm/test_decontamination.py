"""Tests for greedy string tiling and benchmark contamination detection."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buyerscope.llm import jobs
from buyerscope.llm.decontamination import (
    partition_benchmark,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from buyerscope.llm.string_tiling import greedy_string_tiling
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_random_text,
    load_sample_texts,
    words,
)

BENCHMARK_SCHEMA = "item_id long, text string"
ITEM = words(30, "item")
OTHER = words(20, "other")


def reference_greedy_tiling(doc, item, min_length):
    """Repeatedly take the longest unmarked match until none reaches ``min_length``."""
    doc, item, tiles = list(doc), list(item), []

    def match_length(i, d):
        pairs = [*zip(item[i:], doc[d:]), (None, None)]
        return next(n for n, (a, b) in enumerate(pairs) if a is None or a != b)

    while True:
        matches = [
            (-match_length(i, d), i, d)
            for i in range(len(item))
            for d in range(len(doc))
        ]
        neg_length, i, d = min(matches, default=(0, 0, 0))
        if -neg_length < min_length:
            return tiles
        item[i : i - neg_length] = doc[d : d - neg_length] = [None] * -neg_length
        tiles.append((d, i, -neg_length))


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(0, 2), max_size=40)] * 2, st.integers(1, 4))
def test_tiles_match_brute_force(doc, item, min_length):
    actual = greedy_string_tiling(
        np.array(doc, np.uint64), np.array(item, np.uint64), min_length
    )
    assert actual == reference_greedy_tiling(doc, item, min_length)


@pytest.mark.parametrize("benchmark_bytes", [10**6, 300])
def test_detects_reordered_and_partial_items(large_spark, benchmark_bytes):
    def join_with_filler(*passages):
        return f" {generate_random_text(7, 1)}\n".join(
            " ".join(passage) for passage in passages
        )

    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, generate_random_text(50_000, 2) + " " + ", ".join(ITEM).upper()),
        (11, join_with_filler(ITEM[20:], ITEM[:10], ITEM[10:20])),
        (12, join_with_filler(ITEM[5:20])),
        (13, join_with_filler(ITEM[5:19], ITEM[5:19], ITEM[25:28])),
        (14, join_with_filler(*(ITEM[start : start + 4] for start in range(0, 15, 3)))),
        (15, join_with_filler(ITEM, OTHER)),
        (16, join_with_filler(ITEM[::-1])),
    ]
    items = [
        (1, " ".join(ITEM)),
        (2, " ".join(OTHER)),
        (3, None),
        (4, ""),
        (5, "ab ab ab"),
    ]
    docs = make_documents_df(large_spark, rows)
    benchmark = make_documents_df(large_spark, [*items, items[0]], BENCHMARK_SCHEMA)
    leaks = find_leaks(docs, benchmark, benchmark_bytes=benchmark_bytes)
    report = collect_by_id(contamination_report(docs, leaks))
    assert {doc_id: row[2:] for doc_id, row in report.items() if row.contaminated} == {
        10: (1, 1, 1.0, 1),
        11: (1, 1, 1.0, 3),
        12: (1, 1, 0.5, 1),
        15: (2, 1, 1.0, 1),
    }
    assert len(report) == len(rows) and report[0][1:] == (False, 0, None, 0.0, 0)


def test_detects_entire_benchmark_in_one_document(spark):
    items = [words(12, seed) for seed in range(2_000)]
    benchmark_dump = " ".join(
        word for item in items for word in [*item[5:], "Q", *item[:5]]
    )
    benchmark = make_documents_df(
        spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA
    )
    actual = collect_by_id(
        find_leaks(
            make_documents_df(spark, [(0, "before"), (1, benchmark_dump)]), benchmark
        ),
        "item_id",
    )
    expected = {n: [(13 * n, 5, 7), (13 * n + 8, 0, 5)] for n in range(len(items))}
    assert {item_id: row.tiles for item_id, row in actual.items()} == expected


def test_drop_contaminated_handles_null_and_duplicate_ids(large_spark):
    leaked_text = " ".join(ITEM)
    rows = [
        (None, leaked_text),
        (None, "clean"),
        (1, leaked_text),
        (1, leaked_text),
        (1, None),
        (2, "x " * 100_000),
    ]
    docs = make_documents_df(large_spark, rows)
    benchmark = make_documents_df(
        large_spark, [(None, leaked_text), (2, "x " * 40)], BENCHMARK_SCHEMA
    )
    clean_df = drop_contaminated(docs, find_leaks(docs, benchmark))
    assert clean_df.columns == docs.columns
    assert {(row.doc_id, row.text) for row in clean_df.collect()} == {
        (None, "clean"),
        (1, None),
    }


def test_duplicate_items_do_not_exceed_broadcast_size_limit(spark):
    rows = [(0, " ".join(ITEM))] * 60 + [
        (n, generate_random_text(20, n)) for n in range(1, 60)
    ]
    partitions = partition_benchmark(
        make_documents_df(spark, rows, BENCHMARK_SCHEMA).select("item_id", "text"),
        5_000,
    )
    partition_rows = [list(map(tuple, partition.collect())) for partition in partitions]
    assert sorted(row for partition in partition_rows for row in partition) == sorted(
        rows
    )
    for partition in partition_rows:
        assert sum(sorted(len(text) for _, text in partition)[:-1]) <= 5_000


def test_empty_tables(spark):
    rows = [(1, " ".join(ITEM))]
    assert (
        find_leaks(
            make_documents_df(spark, rows),
            make_documents_df(spark, [], BENCHMARK_SCHEMA),
        ).count()
        == 0
    )
    assert (
        find_leaks(
            make_documents_df(spark, []),
            make_documents_df(spark, rows, BENCHMARK_SCHEMA),
        ).count()
        == 0
    )


def test_job_flags_only_documents_containing_a_benchmark_item(spark, sample_dir):
    def normalise(texts):
        return {
            key: " ".join(re.findall(r"[^\W_]+", text.lower()))
            for key, text in texts.items()
        }

    items = normalise(load_sample_texts(sample_dir, "benchmark", "item_id")).values()
    texts = normalise(load_sample_texts(sample_dir))
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    actual = collect_by_id(jobs.benchmark_leaks(spark, sample_dir))
    assert any(expected.values())
    assert {doc_id: row.contaminated for doc_id, row in actual.items()} == expected
