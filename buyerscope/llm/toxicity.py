"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a linear model that takes the text features and the predicted probabilities of
the preceding categories. Training uses out-of-fold probabilities, so later models learn how
reliable those predictions are on unseen text.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exists,
    first,
    isnotnull,
    pmod,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from buyerscope.llm.arrays import to_list_array, flatten_lists, owners, to_byte_buffer
from buyerscope.llm.documents import doc_id, sanitized_text
from buyerscope.llm.logistic import LinearModel, SparseRows, fit_logistic
from buyerscope.llm.text_batches import with_text_fields, map_text_blocks
from buyerscope.llm.words import hash_strings, tokenize_unicode
from buyerscope.operators.batches import Batches, map_batches
from buyerscope.sources.storage import materialize

FEATURE_BITS = 22
NUM_FEATURES = 2**FEATURE_BITS
# Each word's prefix is also used as a feature, so that the model generalises to unseen inflections.
STEM_LENGTH = 5
# Character classes for the style features: uppercase letters, emphatic punctuation and symbols.
STYLE_BYTES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!?", b"#$%&*|~^")
# Bounds the training task's memory: non-zero feature entries in the sample, at 12 bytes each.
MAX_SAMPLE_ENTRIES = 10_000_000


def _character_ratio(
    characters: bytes, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    lookup_table = bytes(byte in characters for byte in range(256))
    positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(lookup_table), bool)
    )
    return np.diff(np.searchsorted(positions, offsets)) / np.maximum(
        np.diff(offsets), 1
    )


def extract_text_features(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return sparse and dense features for each text.

    The sparse features are square roots of the relative frequencies of hashed words and stems.
    The dense features are an intercept term and style metrics.
    """
    words = tokenize_unicode(texts)
    lengths = np.maximum(words.lengths(), 1)
    stems = pc.utf8_slice_codeunits(
        words.vocabulary, 0, STEM_LENGTH
    ).dictionary_encode()
    num_buckets = NUM_FEATURES // 2
    word_buckets = (hash_strings(words.vocabulary) % num_buckets).view(np.int64)
    stem_buckets = (hash_strings(stems.dictionary) % num_buckets + num_buckets).view(
        np.int64
    )[stems.indices]
    row_bits = words.owners() << FEATURE_BITS
    keys = np.concatenate(
        [row_bits | word_buckets[words.ids], row_bits | stem_buckets[words.ids]]
    )
    keys, counts = np.unique(keys, return_counts=True)
    row_ids = keys >> FEATURE_BITS
    feature_ids = (keys % NUM_FEATURES).astype(np.int32)
    term_freqs = counts / lengths[row_ids]
    repetition = np.bincount(row_ids, term_freqs**2 / 2, len(texts))
    style = [
        _character_ratio(characters, *to_byte_buffer(texts))
        for characters in STYLE_BYTES
    ]
    dense = np.sqrt(np.column_stack([np.ones(len(texts)), repetition, *style]))
    return (
        SparseRows(
            len(texts), row_ids, feature_ids, np.sqrt(term_freqs).astype(np.float32)
        ),
        dense,
    )


def _featurize(block: pa.RecordBatch) -> pa.RecordBatch:
    sparse, dense = extract_text_features(block["text"])
    offsets = np.searchsorted(sparse.row, np.arange(len(block) + 1))
    return pa.record_batch(
        {
            "draw": block["draw"],
            "fold": block["fold"],
            "labels": block["labels"],
            "features": to_list_array(offsets, sparse.feature),
            "values": to_list_array(offsets, sparse.value),
            "dense": list(dense),
        }
    )


def _take_entries(batches: Batches, limit: int) -> pa.Table | None:
    """Take rows up to and including the one that brings the total feature count to ``limit``."""
    selected = []
    for batch in batches:
        entry_counts = np.asarray(pc.list_value_length(batch["features"]), np.int64)
        if limit > 0:
            selected.append(
                batch[: np.searchsorted(np.cumsum(entry_counts), limit) + 1]
            )
        limit -= entry_counts.sum()
    return pa.Table.from_batches(selected) if selected else None


def fit_chain_models(
    sparse: SparseRows,
    dense: np.ndarray,
    labels: np.ndarray,
    fold_ids: np.ndarray,
    penalty: float,
) -> list[LinearModel]:
    """Fit one model per label column, with earlier out-of-fold probabilities as extra features."""
    models = []
    for target in labels.T:
        models.append(fit_logistic(sparse, dense, target, NUM_FEATURES, penalty))
        if len(models) < labels.shape[1]:
            oof_probs = np.empty(sparse.count)
            for held_out in (fold_ids == fold for fold in np.unique(fold_ids)):
                train_target = np.where(held_out, np.nan, target)
                fold_model = fit_logistic(
                    sparse, dense, train_target, NUM_FEATURES, penalty
                )
                oof_probs[held_out] = fold_model.probabilities(
                    sparse, dense, NUM_FEATURES
                )[held_out]
            dense = np.column_stack([dense, oof_probs])
    return models


def _fit_sample(
    batches: Batches, categories: list[str], penalty: float, limit: int
) -> Batches:
    sample = _take_entries(batches, limit)
    if sample is None:
        return
    row_ids = owners(pc.list_value_length(sample["features"])).astype(np.int32)
    sparse = SparseRows(
        len(sample),
        row_ids,
        flatten_lists(sample["features"]),
        flatten_lists(sample["values"]),
    )
    dense, labels = (
        flatten_lists(sample[name]).reshape(len(sample), -1)
        for name in ("dense", "labels")
    )
    models = fit_chain_models(sparse, dense, labels, sample["fold"].to_numpy(), penalty)
    model_columns = dict(zip(LinearModel._fields, map(list, zip(*models))))
    yield pa.record_batch(
        {"place": list(range(len(models))), "category": categories, **model_columns}
    )


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sample_rows: int = 20_000,
    sample_entries: int = MAX_SAMPLE_ENTRIES,
    num_folds: int = 3,
    penalty: float = 0.1,
) -> DataFrame:
    """Fit a classifier chain and return it as a DataFrame with one row per category.

    ``labels`` is joined to ``docs`` on ``doc_id``. ``categories`` lists the label columns (0, 1 or
    null) in chain order. Training uses the ``sample_rows`` labelled IDs with the lowest hash, or
    fewer if their full texts exceed ``sample_entries`` non-zero feature entries in total.

    A null label excludes the row from that category's model only, and null IDs are ignored. Rows
    are deduplicated by ID, keeping the maximum of each label and the text that sorts last.
    Identical texts are assigned to the same fold. The result is empty if no document is labelled.
    """
    categories = list(categories)
    label_array = array(
        *(F.max(col(name).cast("int")).cast("double") for name in categories)
    )
    sampled_labels = (
        labels.filter("doc_id is not null")
        .groupBy(doc_id())
        .agg(label_array.alias("labels"))
        .filter(exists("labels", isnotnull))
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(sample_rows)
    )
    # Deduplicate to one text per ID, so that copies of a single row cannot fill the whole sample.
    labelled_texts = (
        docs.select(doc_id(), sanitized_text())
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw")
        .agg(first("labels").alias("labels"), F.max("text").alias("text"))
    )
    features_df = map_text_blocks(
        labelled_texts.withColumn("fold", pmod(xxhash64("text"), num_folds)),
        _featurize,
        "draw long, fold long, labels array<double>, features array<int>, values array<float>, "
        "dense array<double>",
    )
    chain = map_batches(
        features_df.repartition(1).sortWithinPartitions("draw"),
        lambda batches: _fit_sample(batches, categories, penalty, sample_entries),
        "place long, category string, features array<long>, weights array<double>, "
        "dense_weights array<double>",
    )
    return materialize(chain)


def predict_categories(
    docs: DataFrame, chain: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Add a ``<category>_probability`` column per category, predicted from the full ``text``.

    The probability is 0 if the text is null or has no words, or if the category is missing from
    the chain or had no training labels.

    Rows are scored independently, so null IDs and duplicates need no special handling. Other
    columns pass through unless an output column replaces them. Empty input gives empty output.
    """
    models = {
        row.category: LinearModel(
            np.array(row.features, np.int64),
            np.array(row.weights),
            np.array(row.dense_weights),
        )
        for row in sorted(chain.collect(), key=lambda row: row.place)
    }
    categories = list(categories)

    def predict(texts: pa.Array) -> list[np.ndarray]:
        (sparse, dense), predictions = extract_text_features(texts), {}
        has_words = np.bincount(sparse.row, minlength=len(texts)) > 0
        for category, model in models.items():
            dense = np.column_stack(
                [dense, model.probabilities(sparse, dense, NUM_FEATURES)]
            )
            predictions[category] = dense[:, -1] * (
                has_words & model.dense_weights.any()
            )
        return [
            predictions.get(category, np.zeros(len(texts))) for category in categories
        ]

    fields = [
        StructField(f"{category}_probability", DoubleType()) for category in categories
    ]
    return with_text_fields(docs, predict, StructType(fields))
