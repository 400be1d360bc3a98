"""Near-duplicate detection with HyperMinHash, verified by exact Jaccard similarity on shingles.

1. Documents with identical shingle sets are collapsed into a single node.
2. Nodes that share an LSH band and have an estimated similarity near or above the threshold form
   candidate clusters.
3. Each text is shuffled once to its candidate cluster, where exact similarities are computed.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    count,
    explode,
    expr,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from buyerscope.llm import hyperminhash
from buyerscope.llm.arrays import (
    to_list_array,
    owners,
    to_byte_buffer,
    run_start_mask,
    mix64,
    rolling_hashes,
)
from buyerscope.llm.documents import (
    SCALABLE_JOIN_HINT,
    ROW_KEY_TYPE,
    apply_dedup_decisions,
    row_key,
    short_lived_shuffles,
    materialize_compacted,
    sanitized_text,
)
from buyerscope.llm.group_links import MAX_BLOCK_MEMBERS, find_group_components
from buyerscope.llm.text_batches import map_text_blocks
from buyerscope.llm.words import hash_strings, tokenize_whitespace
from buyerscope.operators.batches import (
    Batches,
    map_batches,
    row_slices,
    group_indices_by_value,
)
from buyerscope.operators.joins import join_lookup, salted_join

# Number of shingles per matrix multiplication when computing set intersections.
SHINGLE_BATCH_SIZE = 4096


def _shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = tokenize_whitespace(texts)
    word_hashes = hash_strings(words.vocabulary)[words.ids]
    all_hashes = mix64(rolling_hashes(word_hashes, width))
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            doc_hashes = np.sort(all_hashes[start : end - width + 1])
        else:
            doc_hashes = mix64(
                rolling_hashes(word_hashes[start:end], max(end - start, 1))
            )
        shingle_sets.append(doc_hashes[run_start_mask(doc_hashes)])
    return shingle_sets


def _sketch_block(block: pa.RecordBatch, width: int) -> pa.RecordBatch:
    shingle_sets = _shingle_hashes(block["text"], width)
    return pa.record_batch(
        {
            "key": block["key"],
            "n_shingles": [len(hashes) for hashes in shingle_sets],
            "digest": [
                xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
            ],
            "payload": [
                sketch.tobytes() for sketch in hyperminhash.sketch_sets(shingle_sets)
            ],
        }
    )


def _add_bands(batches: Batches, width: int) -> Batches:
    for block in (
        b[rows]
        for b in batches
        for rows in row_slices(len(b), hyperminhash.NUM_BUCKETS)
    ):
        sketches = to_byte_buffer(block["payload"])[0].view(hyperminhash.SKETCH_DTYPE)
        keys = hyperminhash.band_keys(sketches["registers"], width)
        offsets = np.arange(len(block) + 1) * keys.shape[1]
        yield block.append_column("bands", to_list_array(offsets, keys.ravel()))


def _compare_sketches(payloads: list[bytes], threshold: float) -> np.ndarray:
    sketches = np.frombuffer(b"".join(payloads), hyperminhash.SKETCH_DTYPE)
    return hyperminhash.may_be_similar(sketches, threshold)


def _distinct_shingles(text: bytes, width: int) -> pa.Array:
    """Return the distinct, unhashed shingles. Lowercasing and splitting bytes is ASCII-only."""
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(width, len(words))))
    return pa.array(set(map(b" ".join, zip(*shifted))), pa.large_binary())


def _compare_texts(texts: list[bytes], width: int, threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix of the text pairs whose Jaccard similarity meets the threshold.

    The comparison is exact: it uses unhashed shingles and integer arithmetic.
    """
    shingle_sets = [_distinct_shingles(text, width) for text in texts]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingle_ids = np.asarray(pa.concat_arrays(shingle_sets).dictionary_encode().indices)
    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    text_idx = owners(sizes)[shared_mask]
    col_idx = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    intersections = np.zeros((len(texts), len(texts)), np.int64)
    for _, entries in group_indices_by_value(col_idx // SHINGLE_BATCH_SIZE):
        batch_cols = col_idx[entries] % SHINGLE_BATCH_SIZE
        incidence = np.zeros((len(texts), batch_cols.max() + 1), np.float32)
        incidence[text_idx[entries], batch_cols] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    unions = sizes[:, None] + sizes - intersections
    return intersections * threshold.denominator >= unions * threshold.numerator


def _min_row_key() -> Column:
    return F.min(struct(isnull("key.doc_id"), "key"))["key"]


def _deduplicate_shingle_sets(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return one ``node`` per shingle set with its ``digest``, sketch, ``bands`` and min ``key``."""
    shingle_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            _min_row_key().alias("key"),
            expr("count(*) rows"),
            expr("first(payload) payload"),
        )
    )
    banded = map_batches(
        shingle_sets,
        partial(_add_bands, width=hyperminhash.choose_band_width(threshold)),
        f"digest binary, key {ROW_KEY_TYPE}, rows long, payload binary, bands array<long>",
    )
    # Materialize to keep the generated node ids stable. Results do not depend on their values.
    return materialize_compacted(
        banded.withColumn("node", monotonically_increasing_id())
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Group nodes that share an LSH band. Bands with identical members map to one ``group``."""
    bands = nodes.select("node", explode("bands").alias("band"))
    shared_bands = (
        bands.groupBy("band")
        .agg(bit_xor(xxhash64("node")).alias("group"), count("*").alias("size"))
        .filter("size > 1")
    )
    shared_bands = materialize_compacted(shared_bands.drop("size"))
    members = salted_join(
        bands, shared_bands, ["band"], ["node"], "inner", SCALABLE_JOIN_HINT
    )
    return members.select("group", "node").distinct()


def _cluster_documents(
    docs: DataFrame, width: int, threshold: float, block_members: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and its component's canonical key (``keeper``)."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1."
        )
    texts = docs.select(row_key(), sanitized_text())
    schema = f"key {ROW_KEY_TYPE}, n_shingles long, digest binary, payload binary"
    sketches = materialize_compacted(
        map_text_blocks(texts, partial(_sketch_block, width=width), schema)
    )
    nodes = _deduplicate_shingle_sets(sketches, threshold)

    candidates = nodes.join(
        _build_candidate_groups(nodes).hint(SCALABLE_JOIN_HINT), "node"
    )
    compare_approx = partial(_compare_sketches, threshold=threshold)
    candidate_clusters = find_group_components(
        candidates, compare_approx, block_members
    ).join(nodes, "node")
    candidate_texts = (
        texts.join(
            candidate_clusters.select("component", "node", "key").hint(
                SCALABLE_JOIN_HINT
            ),
            "key",
        )
        .selectExpr("component as group", "node", "cast(text as binary) as payload")
        .dropDuplicates(["node"])
    )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    compare_exact = partial(_compare_texts, width=width, threshold=exact_threshold)
    components = find_group_components(candidate_texts, compare_exact, block_members)

    duplicates = materialize_compacted(
        nodes.join(components, "node", "left")
        .filter("component is not null or rows > 1")
        .selectExpr("digest", "key", "coalesce(component, node) as component")
    )
    canonical_keys = duplicates.groupBy("component").agg(_min_row_key().alias("keeper"))
    by_digest = join_lookup(
        duplicates.drop("key"),
        materialize_compacted(canonical_keys),
        ["component"],
        ["digest"],
    )
    return join_lookup(sketches.drop("payload"), by_digest, ["digest"], ["key"]).select(
        "key", "n_shingles", coalesce("keeper", "key").alias("keeper")
    )


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_members: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Cluster documents whose word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the connected component) and ``kept`` (whether the row is the component's canonical document).
    Text is split on ASCII whitespace and only A-Z is lowercased. A text with fewer than ``width``
    words is a single shingle. Null or blank text has no shingles and matches nothing. Null ids sort
    last, and duplicate rows get the same result.

    There are no false positives. The false negative rate for a pair exactly at the threshold is
    about 1 in 100,000. ``block_members`` limits how many documents a task compares at once and does
    not affect the result.

    Texts are never truncated, extra columns are ignored, and empty input produces empty output.
    """
    with short_lived_shuffles(docs.sparkSession):
        clusters = _cluster_documents(docs, width, threshold, block_members)
    return clusters.selectExpr(
        "key.doc_id",
        "n_shingles",
        "keeper.doc_id as component_id",
        "key = keeper as kept",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, deduplicated and with all their columns."""
    with short_lived_shuffles(docs.sparkSession):
        clusters = _cluster_documents(docs, width, threshold, MAX_BLOCK_MEMBERS)
    decisions = clusters.groupBy("key", expr("key = keeper as kept"))
    return apply_dedup_decisions(docs, decisions.agg(count("*").alias("rows")))
