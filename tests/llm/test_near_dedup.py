"""Tests for HyperMinHash, candidate matching within buckets, and near-duplicate detection."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from buyerscope.llm import hyperminhash, jobs, jobs_sql
from buyerscope.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.comparing import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_text,
    query,
    words,
)


def reference_components(rows, width):
    """Return each row's id, shingle count, component id and keep flag by comparing all pairs."""
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
        shingles[doc_id] = {tuple(tokens[start : start + width]) for start in starts}
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([components[a], components[b]])
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in components.items()
    )


def make_sketch_pair(rng, union_size, similarity):
    """Build sketches of two sets with the given union size and Jaccard similarity."""
    hashes = rng.integers(2**64, size=union_size, dtype=np.uint64)
    n_unshared = round(union_size * (1 - similarity))
    left = hashes[n_unshared // 2 :]
    right = hashes[: union_size - n_unshared + n_unshared // 2]
    return hyperminhash.sketch_sets([np.sort(left), np.sort(right)])


@pytest.mark.parametrize("similarity", [0.0, 0.3, 0.8])
def test_estimates_are_unbiased(similarity):
    rng = np.random.default_rng(1)
    pairs = (make_sketch_pair(rng, 2_000, similarity) for _ in range(300))
    estimates = [hyperminhash.estimate_jaccard(pair)[0][0, 1] for pair in pairs]
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.005)


def test_estimate_corrects_for_random_collisions():
    hashes = np.random.default_rng(2).integers(
        2**64, size=(400, 3_000), dtype=np.uint64
    )
    sketches = hyperminhash.sketch_sets(np.sort(hashes))
    pairs = np.triu_indices(400, 1)
    collision_rate = (
        sketches["registers"][pairs[0]] == sketches["registers"][pairs[1]]
    ).mean()
    assert (
        abs(hyperminhash.estimate_jaccard(sketches)[0][pairs].mean())
        < collision_rate / 10
    )


@pytest.mark.parametrize("union", [5, 10, 40, 300, 5_000])
def test_pairs_at_threshold_are_candidates(union):
    rng = np.random.default_rng(union)
    for pair in (make_sketch_pair(rng, union, 0.8) for _ in range(200)):
        left_keys, right_keys = hyperminhash.band_keys(
            pair["registers"], hyperminhash.choose_band_width(0.8)
        )
        assert (left_keys == right_keys).any() and hyperminhash.may_be_similar(
            pair, 0.8
        ).all()


@pytest.mark.parametrize("block_members", [256, 4])
def test_clusters_transitive_chains_and_near_misses_match_brute_force(
    large_spark, block_members
):
    rng, texts = random.Random(0), []
    for cluster_id, size in enumerate([2, 3, 12, 60]):
        for _ in range(size):
            variant = words(120, cluster_id)
            for position in rng.sample(range(120), rng.choice([0, 1, 1, 2, 2, 3, 4])):
                variant[position] = generate_random_text(1, rng.random())
            texts.append(" ".join(variant))
    chain_words = words(300, "chain")
    texts += [
        " ".join(chain_words[start : start + 93])
        for start in [*range(0, 100, 10), 101, 112]
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "A  B",
        "a b",
        "É b",
        "é b",
        "a\u00a0b",
        "a b a",
    ]
    rows = list(
        zip(
            rng.sample(range(-500, 500), 200),
            [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS],
        )
    )
    actual_df = find_near_duplicates(
        make_documents_df(large_spark, rows), 4, 0.8, block_members
    )
    assert sorted(map(tuple, actual_df.collect())) == reference_components(rows, 4)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_random_text(200, 1)
    expected = [
        (3, text + " more"),
        (5, "twice"),
        (None, "alone"),
        (6, None),
        (7, None),
        (3, "other"),
    ]
    docs = make_documents_df(spark, [*expected, (None, text), (4, text), (5, "twice")])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        expected
    )


def test_job_matches_sql(spark, sample_dir):
    assert_same_table(
        jobs.near_copies(spark, sample_dir), query(sample_dir, jobs_sql.NEAR_COPIES)
    )


def test_empty_table(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0
