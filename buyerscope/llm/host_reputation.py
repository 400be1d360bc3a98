"""URL filtering based on explicit rules and empirical Bayes host reputation.

Each host's bad-page rate has a beta prior centred on the rate of its registered domain, whose prior
is in turn centred on the rate of its public suffix. Hosts with few labelled pages are therefore
shrunk towards their domain's rate, while hosts with many are scored mostly on their own labels.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from buyerscope.llm.documents import with_struct_fields
from buyerscope.operators.joins import join_lookup
from buyerscope.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"
# Common two-label public suffixes. For all other hosts, the suffix is the last label.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "org.uk",
)
# Bounds on prior strength, as page pseudo-counts. The minimum stops a single page from getting a
# host blocked; the maximum lets a host deviate from the prior even if all other hosts are alike.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 200.0


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Only ASCII letters are lowercased. Returns an empty string if there is no match.
    """
    host = coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if the URL has no ``://``."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def _with_domain_hierarchy(hosts_df: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``site`` (the host without userinfo, port or trailing dot), ``domain`` and ``suffix``."""

    def last_labels(count: int) -> Column:
        return substring_index("site", ".", -count)

    is_ip_address = col("site").rlike(r"^(\[.*|[0-9.]+)$")
    has_two_label_suffix = last_labels(2).isin(*suffixes)
    suffix = (
        when(is_ip_address, "")
        .when(has_two_label_suffix, last_labels(2))
        .otherwise(last_labels(1))
    )
    domain = when(is_ip_address, col("site")).when(has_two_label_suffix, last_labels(3))
    site = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?$", "")
    return hosts_df.withColumn("site", site).withColumns(
        {"domain": domain.otherwise(last_labels(2)), "suffix": suffix}
    )


def _estimate_prior_strength(groups_df: DataFrame) -> float:
    """Estimate the beta-binomial concentration from overdispersion, by the method of moments.

    Degrees of freedom are reduced by each group's share of its parent's pages, because a dominant
    group largely determines its own prior and so deviates less from it.
    """
    n, prior = col("n_labelled"), col("prior")
    dof = 1 - n / col("n_parent")
    chi_squared = (col("n_bad") - n * prior) ** 2 / (n * prior * (1 - prior))
    agg_exprs = F.sum(chi_squared - dof), F.sum((n - 1) * dof)
    excess_dispersion, max_excess = groups_df.filter(n > 0).agg(*agg_exprs).head()
    if not max_excess or excess_dispersion <= 0:
        return STRONGEST_PRIOR
    return min(max(max_excess / excess_dispersion - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)


def _apply_shrinkage(groups_df: DataFrame) -> DataFrame:
    """Add the posterior mean ``bad_rate`` and its effective sample size, ``weight``."""
    groups_df = materialize(groups_df)
    prior_strength = _estimate_prior_strength(groups_df)
    weight = col("n_labelled") + prior_strength
    posterior_mean = (col("n_bad") + prior_strength * col("prior")) / weight
    return groups_df.withColumns({"bad_rate": posterior_mean, "weight": weight})


def _wilson_lower_bound(rate: Column, weight: Column, confidence: float) -> Column:
    """Approximate a lower quantile of the beta posterior with the Wilson score bound.

    The bound is conservative when the effective sample size ``weight`` is small.
    """
    z2_over_n = NormalDist().inv_cdf(confidence) ** 2 / (weight + 1)
    return (
        rate + z2_over_n / 2 - sqrt(z2_over_n * (rate * (1 - rate) + z2_over_n / 4))
    ) / (1 + z2_over_n)


def compute_host_reputation(
    page_labels_df: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Estimate each host's bad-page rate from pages with a ``url`` and a boolean ``bad`` label.

    Returns one row per ``host`` with the labelled page count ``n_labelled``, the posterior mean
    ``bad_rate`` and ``bad_rate_bound``, a lower bound on the true rate at the given confidence.

    Null labels are not counted, but their hosts still inherit a rate from the domain and suffix.
    Duplicate rows are counted each time. If there are no labels at all, every rate is 0.5. The
    prior strength for each level of the hierarchy is estimated from all groups at that level.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("n_labelled", "n_bad")]
    host_counts_df = page_labels_df.groupBy(url_host("url").alias("host")).agg(
        F.count("bad").alias("n_labelled"), count_if("bad").alias("n_bad")
    )
    hosts_df = materialize(_with_domain_hierarchy(host_counts_df, suffixes))
    n_labelled, n_bad = (total or 0 for total in hosts_df.agg(*sum_exprs).head())
    global_prior = {
        "prior": lit((n_bad + 1) / (n_labelled + 2)),
        "n_parent": lit(n_labelled),
    }
    rates_df = _apply_shrinkage(
        hosts_df.groupBy("suffix").agg(*sum_exprs).withColumns(global_prior)
    )
    for parent, level in (("suffix", "domain"), ("domain", "site")):
        priors_df = rates_df.selectExpr(
            parent, "bad_rate as prior", "n_labelled as n_parent"
        )
        groups_df = hosts_df.groupBy(parent, level).agg(*sum_exprs)
        rates_df = _apply_shrinkage(
            join_lookup(groups_df, priors_df, [parent], [level])
        )
    lower_bound = _wilson_lower_bound(col("bad_rate"), col("weight"), confidence)
    return join_lookup(
        hosts_df.select("host", "site"), rates_df, ["site"], ["host"]
    ).select("host", "n_labelled", "bad_rate", lower_bound.alias("bad_rate_bound"))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule; ``block`` wins ties."""
    match_exprs = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    ):
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        match_exprs.append(
            when(host_matches & col("path").startswith(rule.path), rule_struct)
        )
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def classify_urls(
    pages_df: DataFrame,
    reputation_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host reputation columns to every row.

    The longest rule matching ``url`` sets the verdict, with ``block`` winning ties. If no rule
    matches, the verdict is ``block`` when the lower bound of the host's rate exceeds
    ``max_bad_rate`` and ``allow`` otherwise, including for hosts missing from ``reputation_df``.
    Null or malformed URLs get an empty host and path.

    Rows are classified independently, so null ids and duplicate rows need no special handling.
    Other columns are preserved unless an output column has the same name. Empty input produces
    empty output.
    """
    parsed_df = pages_df.select(
        struct("*").alias("row"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        xxhash64("url").alias("spread"),
    )
    matched_rule = _longest_matching_rule(rules)
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    result_struct = struct(
        "host",
        "path",
        matched_rule["rule"].alias("rule"),
        coalesce(matched_rule["verdict"], reputation_verdict).alias("verdict"),
        *reputation_df.columns[1:],
    )
    return with_struct_fields(
        join_lookup(parsed_df, reputation_df, ["host"], ["spread"]),
        result_struct,
        "row",
    )
