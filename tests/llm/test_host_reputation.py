"""Tests for URL rules and host reputation. All hostnames are fictional."""

import re

import numpy as np
import pytest

from buyerscope.llm import jobs
from buyerscope.llm.host_reputation import (
    ALLOW,
    BLOCK,
    UrlRule,
    compute_host_reputation,
    classify_urls,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_id,
    make_documents_df,
    query,
)

OUTCOMES_SCHEMA = "url string, bad boolean"
PAGES_SCHEMA = "page_id long, url string"


def reference_url_verdict(url):
    """Return the URL's host, path, longest matching rule and that rule's verdict."""
    _, separator, rest = (url or "").partition("://")
    host, path = re.match("([^/?#]*)([^?#]*)", rest).groups() if separator else ("", "")
    host = host.encode().lower().decode()
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in jobs.URL_RULES
        if (host == rule.host or host.endswith("." + rule.host))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, ALLOW)),
    )


def make_host_outcomes(host, n_bad, n_good):
    return [(f"http://{host}/{page}", page < n_bad) for page in range(n_bad + n_good)]


def make_homogeneous_outcomes():
    """Build outcomes where hosts in a domain have similar bad rates, plus some unlabelled hosts."""
    rows = [(None, None), ("junk", False)]
    for i in range(12):
        rows += make_host_outcomes(f"h{i}.farm.co.uk", 18 + i % 3, 2 - i % 3)
        rows += make_host_outcomes(f"www.shop{i}.co.uk", i % 3, 20)
        rows += make_host_outcomes(f"u{i}.blogs.example", i % 2, 40)
    unlabelled_hosts = ["new.farm.co.uk", "me@New.farm.co.uk.:80", "new.shop1.co.uk"]
    return rows + [(f"https://{host}", None) for host in unlabelled_hosts]


def test_verdict_uses_host_and_domain_reputation(large_spark):
    expected = {
        "h1.farm.co.uk": BLOCK,
        "new.farm.co.uk": BLOCK,
        "me@new.farm.co.uk.:80": BLOCK,
        "new.shop1.co.uk": ALLOW,
        "unrated.example": ALLOW,
        "h2.farm.co.uk": ALLOW,
    }
    reputation = compute_host_reputation(
        make_documents_df(large_spark, make_homogeneous_outcomes(), OUTCOMES_SCHEMA)
    )
    pages = make_documents_df(
        large_spark, [(0, f"http://{host}/") for host in expected], PAGES_SCHEMA
    )
    classified_df = classify_urls(pages, reputation, [UrlRule(ALLOW, "h2.farm.co.uk")])
    assert {row.host: row.verdict for row in classified_df.collect()} == expected


def test_shrinkage_decreases_with_host_page_count(spark):
    bad_host = "rogue.blogs.example"
    single_page_host = "unlucky.blogs.example"
    rows = (
        make_homogeneous_outcomes()
        + make_host_outcomes(bad_host, 60, 3)
        + make_host_outcomes(single_page_host, 1, 0)
    )
    reputation = collect_by_id(
        compute_host_reputation(make_documents_df(spark, rows, OUTCOMES_SCHEMA)), "host"
    )
    assert (
        reputation[single_page_host].bad_rate
        < 0.5
        < reputation[bad_host].bad_rate_bound
    )
    assert 0.9 < reputation[bad_host].bad_rate < 60 / 63
    assert all(0 < row.bad_rate_bound < row.bad_rate < 1 for row in reputation.values())


def test_bad_rate_bound_matches_posterior_quantile(spark):
    reputation = compute_host_reputation(
        make_documents_df(
            spark, make_host_outcomes("only.example", 30, 70), OUTCOMES_SCHEMA
        )
    ).head()
    samples = np.random.default_rng(0).beta(
        300 * reputation.bad_rate, 300 * (1 - reputation.bad_rate), 10**5
    )
    assert reputation.bad_rate == pytest.approx(0.3, abs=0.005)
    assert reputation.bad_rate_bound == pytest.approx(
        np.quantile(samples, 0.05), abs=0.003
    )


def test_rule_matching_on_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://org",
        "x://org/",
        "x://borg/",
        "x://org?/",
        "HTTP://A.EXAMPLE.ORG/es/1?x=/#y",
        "x://example.org/ES/",
        "x://example.org/en/12",
        "x://example.org/en/2",
        "x://notexample.org/es/",
        "x://example.org:80/es/",
        "x://É.com/de/",
        "x://a.com/fr/#z",
        "a://b://c.com/de/",
        "x://a\n.com/de/\n",
        "x://a.com/de/" + "y" * 10**5,
    ]
    rows = [*enumerate(urls), (None, urls[8]), (8, urls[8])]
    empty_reputation = compute_host_reputation(
        make_documents_df(spark, [], OUTCOMES_SCHEMA)
    )
    pages = make_documents_df(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "1 as HOST", "2 as spread"
    )
    classified_df = classify_urls(pages, empty_reputation, jobs.URL_RULES)
    assert classified_df.columns[: len(CONFLICTING_COLUMN_NAMES) + 4] == [
        "page_id",
        "url",
        *CONFLICTING_COLUMN_NAMES,
        "spread",
        "host",
    ]
    actual = classified_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.host, row.path, row.rule, row.verdict) == reference_url_verdict(
            row.url
        )
    assert (
        classify_urls(
            make_documents_df(spark, [], PAGES_SCHEMA), empty_reputation
        ).count()
        == 0
    )
    tied_rules = [UrlRule(ALLOW, "a.org", "/"), UrlRule(BLOCK, "org", "/ab")]
    page = make_documents_df(spark, [(1, "x://a.org/ab")], PAGES_SCHEMA)
    assert classify_urls(page, empty_reputation, tied_rules).head().verdict == BLOCK


def test_job_classifies_every_page(spark, sample_dir):
    actual = collect_by_id(jobs.url_verdicts(spark, sample_dir), "page_id")
    pages = query(sample_dir, "from pages").to_pylist()
    assert len(actual) == len(pages) and any(row.n_labelled for row in actual.values())
    for page in pages:
        row, (host, path, rule, verdict) = actual[
            page["page_id"]
        ], reference_url_verdict(page["url"])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (
            verdict if rule else BLOCK if row.bad_rate_bound > 0.5 else ALLOW
        )
