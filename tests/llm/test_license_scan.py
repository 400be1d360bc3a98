"""Tests for license scanning."""

import re

import pytest

from buyerscope.llm import jobs
from buyerscope.llm.license_scan import scan_licenses
from buyerscope.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_random_text,
    load_sample_texts,
)

LICENSE_NAME_TO_LABEL = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def reference_license_mentions(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    mentions = [
        (start, label)
        for name, label in LICENSE_NAME_TO_LABEL.items()
        for start in range(len(words))
        if words[start : start + name.count(" ") + 1] == name.split()
    ]
    starts = [start for start, _ in mentions]
    labels = sorted({label for _, label in mentions})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(words), len(mentions), *start_bounds, ",".join(labels)


def assert_job_matches_reference(spark, data_dir, texts):
    actual = collect_by_id(jobs.license_mentions(spark, data_dir))
    assert {doc_id: row[1:6] for doc_id, row in actual.items()} == {
        doc_id: reference_license_mentions(text) for doc_id, text in texts.items()
    }
    for row in actual.values():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0.7 <= row.score <= 1) if row.labels else row.score == 0


def test_job_matches_brute_force(spark, sample_dir):
    assert_job_matches_reference(spark, sample_dir, load_sample_texts(sample_dir))


def test_edge_case_texts_match_brute_force(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT_License",
        "mit\u00a0license",
        "MİT license",
        "submit license",
        "license mit",
        "by cc",
        "cc by cc-BY\n\ncc",
        "GNU general public",
        "gnu public general license apache license",
        "gnu gnu General\tPublic...LICENSE mit license",
        generate_random_text(100_000, 1) + " mit license",
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_job_matches_reference(spark, str(tmp_path), dict(enumerate(texts)))


def test_every_notice_matches_its_own_template(spark):
    rows = [
        (n, f"{generate_random_text(n, n)} {notice.text}")
        for n, notice in enumerate(LICENSE_NOTICES)
    ]
    actual = collect_by_id(
        scan_licenses(make_documents_df(spark, rows), LICENSE_NOTICES)
    )
    for template_index, row in actual.items():
        assert (template_index, 1.0) in [
            (match.template, match.score) for match in row.license_matches
        ]


def test_fuzzy_match_allows_rewording_but_requires_key_phrases(spark):
    notice = next(
        template.text for template in LICENSE_NOTICES if template.label == "bsd"
    )
    texts = [
        notice.replace("modification", "any modifications"),
        notice.replace("are permitted", "are not permitted"),
        "source and binary forms of words like these are permitted",
        "Licensed under the Apache License, Version 1.1",
    ]
    actual = collect_by_id(
        scan_licenses(make_documents_df(spark, enumerate(texts)), LICENSE_NOTICES)
    )
    [match] = actual[0].license_matches
    assert (match.label, match.start) == ("bsd", 4) and 0.7 < match.score < 1
    assert [actual[n].license_matches for n in (1, 2, 3)] == [[], [], []]


def test_edge_case_tables_and_invalid_template(spark):
    docs = make_documents_df(spark, [(None, "cc by")] * 2).selectExpr(
        "*", "'old' as n_words"
    )
    scanned_df = scan_licenses(docs)
    assert scanned_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_words",
        "license_matches",
    ]
    assert [
        (row.n_words, len(row.license_matches)) for row in scanned_df.collect()
    ] == [(2, 1)] * 2
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="not part of"):
        scan_licenses(docs, [LicenseTemplate("x", "some text", ("other",))])
