"""Tests for suffix sorting and substring deduplication."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buyerscope.llm import jobs
from buyerscope.llm.substring_dedup import remove_repeated_substrings
from buyerscope.llm.suffix_sorting import SuffixArray
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_text,
    load_sample_texts,
)


def reference_substring_dedup(rows, length):
    """Yield each row's ID, size, removed spans and kept bytes by indexing every byte window."""
    docs = [
        (doc_id, (text or "").encode(), 2**63 if doc_id is None else doc_id)
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, text, rank in sorted(docs, key=lambda row: row[2]):
        for start in range(len(text) - length + 1):
            min_rank_by_window.setdefault(text[start : start + length], rank)
    for doc_id, text, rank in docs:
        removed_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if min_rank_by_window[text[start : start + length]] < rank:
                removed_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )


def assert_matches_reference(spark, rows, length=50, **options):
    actual = remove_repeated_substrings(
        make_documents_df(spark, rows), length, **options
    ).collect()
    actual = [
        (doc_id, size, tuple(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, size, spans, kept_bytes in actual
    ]
    assert Counter(actual) == Counter(reference_substring_dedup(rows, length))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"a", b"\xff", b"\0", b"ab" * 9, b"a" * 21]), min_size=30)
)
def test_suffixes_are_sorted_and_ties_marked(chunks):
    text, depth = b"".join(chunks), 29
    starts = np.arange(len(text) - depth + 1)
    suffix_array = SuffixArray(np.frombuffer(text, np.uint8), starts, starts % 2, depth)
    keys = [(start % 2, text[start : start + depth]) for start in suffix_array.order]
    assert sorted(suffix_array.order) == list(starts) and keys == sorted(keys)
    assert suffix_array.heads.tolist() == [a != b for a, b in zip([None, *keys], keys)]


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 1_500, "hot_segments": 3}])
def test_documents_with_shared_passages_match_brute_force(large_spark, options):
    rng = random.Random(0)
    passages = [
        generate_random_text(rng.randint(5, 40), seed, "abcé😀") for seed in range(12)
    ]
    passages += ["ab" * 70, "x" * 49, "x" * 120]

    def generate_document():
        sampled_passages = rng.choices(passages, k=rng.randint(1, 4))
        fragments = [
            passage[rng.choice([0, 0, 1, 9]) :] for passage in sampled_passages
        ]
        return generate_random_text(1, rng.random()).join(fragments)

    rows = [
        (doc_id, generate_document()) for doc_id in rng.sample(range(-200, 200), 300)
    ]
    assert_matches_reference(large_spark, rows, **options)


def test_match_requires_min_length_within_one_document(spark):
    text = generate_random_text(40, 1)
    rows = [
        (1, text[:30]),
        (2, text[30:60]),
        (3, text[:60]),
        (4, text[:49] + "!" + text[5:55]),
    ]
    actual = remove_repeated_substrings(make_documents_df(spark, rows)).collect()
    assert {row.doc_id: row.removed_spans for row in actual} == {
        1: [],
        2: [],
        3: [],
        4: [(50, 100)],
    }


def test_edge_case_rows(spark):
    duplicate_row = (20, generate_random_text(30, 2))
    null_id_text = generate_random_text(30, 3)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        duplicate_row,
        duplicate_row,
        (None, duplicate_row[1] + null_id_text),
        (None, null_id_text),
    ]
    assert_matches_reference(
        spark, [*rows, (21, None), (22, generate_random_text(20, 4) * 3)], length=17
    )
    assert_matches_reference(spark, [])


def test_job_matches_brute_force(spark, tiny_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_substring_dedup(
            load_sample_texts(tiny_dir).items(), 50
        )
    ]
    assert sorted(
        map(tuple, jobs.repeated_passages(spark, tiny_dir).collect())
    ) == sorted(expected)


def test_texts_are_shuffled_once(spark, tiny_dir):
    result_df = jobs.repeated_passages(spark, tiny_dir)
    result_df.collect()
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


def test_duplicate_rows_are_distributed_across_shards(large_spark):
    first_text = "A" + generate_random_text(12, 1) + "B"
    second_text = "C" + generate_random_text(12, 2) + "D"
    rows = [(1, first_text), *[(2, first_text + second_text)] * 300, (3, second_text)]
    deduped_df = remove_repeated_substrings(
        make_documents_df(large_spark, rows), shard_bytes=12_000
    )
    actual = deduped_df.selectExpr(
        "doc_id", "string(kept_bytes)", "spark_partition_id()"
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (1, first_text),
        *[(2, second_text)] * 300,
        (3, ""),
    ]
    assert len({partition_id for doc_id, _, partition_id in actual if doc_id == 2}) == 3
