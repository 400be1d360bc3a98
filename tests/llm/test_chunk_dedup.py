"""Tests for exact deduplication based on content-defined chunking."""

import hashlib
from collections import Counter, defaultdict

import pytest

from buyerscope.llm import jobs, jobs_sql
from buyerscope.llm.chunk_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparing import assert_same_table
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, query, words

LONG_TEXT = ". ".join(words(3_000, 1))
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (10, "one two"),
    (11, "on e\x0bt\x0cwo"),
    (12, "o\rn\ne\ttwo"),
    (13, "One two"),
    (14, "one\u00a0two"),
    (None, "o n e two"),
    (None, "alone"),
    (None, None),
    (20, "again"),
    (20, "again"),
    (20, "other"),
    (21, "again"),
    (30, LONG_TEXT),
    (31, LONG_TEXT.replace(" ", "\n\n")),
    (32, LONG_TEXT + "!"),
    (33, LONG_TEXT + LONG_TEXT),
    (34, ". ".join(reversed(words(3_000, 1)))),
    (35, "a" * 200_001),
]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append((doc_id, text))
    for content, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        digest = hashlib.sha256(content).hexdigest()
        for rank, (doc_id, text) in enumerate(members):
            yield (doc_id, members[0][0], len(members), rank == 0, digest), text


@pytest.mark.parametrize("digest_bits", [64, 1])
def test_groups_match_brute_force_even_when_digests_collide(large_spark, digest_bits):
    actual = find_exact_duplicates(
        make_documents_df(large_spark, ROWS), digest_bits
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        row for row, _ in reference_exact_dedup(ROWS)
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_group(large_spark):
    docs = make_documents_df(large_spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = Counter(
        (row[0], text) for row, text in reference_exact_dedup(ROWS) if row[3]
    )
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == expected


def test_edit_changes_only_nearby_chunks(spark):
    text = LONG_TEXT.replace(" ", "")
    edited = "New." + text[:9_000] + "inserted" + text[9_000:]
    docs = make_documents_df(spark, [(0, text), (1, edited)]).orderBy("doc_id")
    original_chunks, edited_chunks = (
        row[0] for row in docs.select(content_defined_chunks("text")).collect()
    )
    assert ("".join(original_chunks), "".join(edited_chunks)) == (text, edited)
    assert (
        len(original_chunks) > 100
        and len(set(original_chunks) - set(edited_chunks)) <= 3
    )


def test_empty_table(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_job_matches_sql(spark, sample_dir):
    expected = query(sample_dir, jobs_sql.EXACT_COPIES)
    assert_same_table(jobs.exact_copies(spark, sample_dir), expected)


def test_handles_more_duplicate_rows_than_fit_in_one_array(spark):
    docs = spark.range(140_000).selectExpr("7 as doc_id", "'the same' as text")
    counts = (
        find_exact_duplicates(docs)
        .groupBy("kept", "keep_id", "group_size")
        .count()
        .collect()
    )
    assert sorted(counts) == [(False, 7, 140_000, 139_999), (True, 7, 140_000, 1)]
