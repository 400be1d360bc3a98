"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    log,
    posexplode,
    regexp_extract_all,
    struct,
)
from pyspark.sql.types import StructType

from buyerscope.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    owners,
    concat_ranges,
    to_byte_buffer,
)
from buyerscope.llm.documents import materialize_compacted, sanitized_text
from buyerscope.llm.text_batches import with_text_fields, map_text_blocks
from buyerscope.llm.words import tokenize_unicode
from buyerscope.operators.joins import join_lookup

UNDETERMINED = "und"
LETTERS_AND_MARKS = "LM"
# Sentinel ``size`` that distinguishes whole-word features from n-grams.
WORD_LEVEL = 0
# The model is broadcast to the executors and takes about 25 bytes per entry.
MAX_MODEL_ENTRIES = 20_000_000


def _count_words(block: pa.RecordBatch) -> pa.RecordBatch:
    words = tokenize_unicode(block["text"], LETTERS_AND_MARKS)
    languages = block["lang"].dictionary_encode()
    lang_ids = np.repeat(np.asarray(languages.indices, np.int64), words.lengths())
    lang_word_keys, counts = np.unique(lang_ids << 32 | words.ids, return_counts=True)
    return pa.record_batch(
        {
            "lang": languages.dictionary.take(lang_word_keys >> 32),
            "feature": words.vocabulary.take(lang_word_keys & 0xFFFFFFFF),
            "count": counts,
        }
    )


def _count_ngrams(word_counts_df: DataFrame, max_ngram_size: int) -> DataFrame:
    padded_word = concat(lit(" "), "feature", lit(" "))
    ngrams_by_size = [
        regexp_extract_all(padded_word, lit(f"(?=(.{{{size}}}))."), 1)
        for size in range(1, max_ngram_size + 1)
    ]
    return (
        word_counts_df.select("lang", "count", posexplode(array(*ngrams_by_size)))
        .selectExpr("lang", "count", "pos + 1 as size", "explode(col) as feature")
        .groupBy("lang", "size", "feature")
        .agg(F.sum("count").alias("count"))
    )


def train_language_model(
    docs_df: DataFrame,
    label_col: str = "lang",
    max_ngram_size: int = 4,
    min_frequency: float = 5e-6,
) -> DataFrame:
    """Train a model on labelled texts, as a table of ``lang``, ``size``, ``feature`` and ``gain``.

    Counts the words in all labelled rows, including duplicate rows, and the character n-grams of
    the space-padded words up to ``max_ngram_size``. Features whose relative frequency within their
    language and size is below ``min_frequency`` are pruned, which caps each language at
    ``1 / min_frequency`` features per size regardless of corpus size. ``gain`` is the log ratio of
    a feature's frequency to that of an unseen feature, assumed to be ``min_frequency / 10``.
    """
    training_df = docs_df.select(
        col(label_col).cast("string").alias("lang"), sanitized_text()
    )
    partial_counts_df = map_text_blocks(
        training_df.filter("lang is not null"),
        _count_words,
        "lang string, feature string, count long",
    )
    word_counts_df = materialize_compacted(
        partial_counts_df.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    )
    counts_df = materialize_compacted(
        _count_ngrams(word_counts_df, max_ngram_size)
    ).unionByName(word_counts_df.withColumn("size", lit(WORD_LEVEL)))
    totals_df = materialize_compacted(
        counts_df.groupBy("lang", "size").agg(F.sum("count").alias("total"))
    )
    frequency = col("count") / col("total")
    gain = log(frequency / (min_frequency / 10)).cast("float")
    return materialize_compacted(
        join_lookup(counts_df, totals_df, ["lang", "size"], ["feature"], "inner")
        .filter(frequency >= min_frequency)
        .select("lang", "size", "feature", gain.alias("gain"))
    )


def _ngrams(words: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return the character n-grams of the space-padded words and each n-gram's word index."""
    data, offsets = to_byte_buffer(pc.binary_join_element_wise(" ", words, " ", ""))
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_bounds = np.searchsorted(char_offsets, offsets)
    ngram_counts = np.maximum(np.diff(word_bounds) - size + 1, 0)
    starts = concat_ranges(word_bounds[:-1], ngram_counts)
    byte_lengths = char_offsets[starts + size] - char_offsets[starts]
    ngram_bytes = data[concat_ranges(char_offsets[starts], byte_lengths)]
    ngrams = from_bytes(
        ngram_bytes, lengths_to_offsets(byte_lengths), pa.large_string()
    )
    return ngrams.cast(pa.string()), owners(ngram_counts)


class _FeatureIndex(NamedTuple):
    """An inverted index in CSR layout from features of one size to their languages and gains."""

    known: pa.Array
    offsets: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(cls, model: pa.Table, size: int, languages: pa.Array) -> _FeatureIndex:
        entries = model.filter(pc.field("size") == size).sort_by("feature")
        features = entries["feature"].combine_chunks().dictionary_encode()
        lang_ids = np.asarray(pc.index_in(entries["lang"], languages))
        offsets = lengths_to_offsets(np.bincount(features.indices))
        return cls(features.dictionary, offsets, lang_ids, np.asarray(entries["gain"]))

    def look_up(
        self, features: pa.Array, word_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the word ids, language ids and gains of the matching index entries.

        Gains are scaled so that summing by word and language gives the mean over the word's known
        features.
        """
        feature_ids = np.asarray(pc.index_in(features, self.known).fill_null(-1))
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        counts = self.offsets[feature_ids + 1] - self.offsets[feature_ids]
        entries = concat_ranges(self.offsets[feature_ids], counts)
        entry_word_ids = np.repeat(word_ids, counts)
        return (
            entry_word_ids,
            self.language[entries],
            self.gain[entries] / np.bincount(word_ids)[entry_word_ids],
        )


def _score_words(
    vocabulary: pa.Array, indexes_by_size: dict[int, _FeatureIndex]
) -> list[np.ndarray]:
    """Score each word at the first backoff level where it matches a feature in any language."""
    matches = []
    is_unscored = np.ones(len(vocabulary), bool)
    for size, index in indexes_by_size.items():
        pending_ids = np.flatnonzero(is_unscored)
        if size == WORD_LEVEL:
            matches.append(index.look_up(vocabulary, pending_ids))
        elif len(pending_ids):
            ngrams, word_indices = _ngrams(vocabulary.take(pending_ids), size)
            matches.append(index.look_up(ngrams, pending_ids[word_indices]))
        is_unscored[matches[-1][0]] = False
    return [np.concatenate(parts) for parts in zip(*matches)]


def _predict(
    texts: pa.Array, languages: list[str], indexes_by_size: dict[int, _FeatureIndex]
) -> list:
    words = tokenize_unicode(texts, LETTERS_AND_MARKS)
    word_ids, lang_ids, gains = _score_words(words.vocabulary, indexes_by_size)
    text_indices = words.owners()
    scores = np.zeros((len(texts), max(len(languages), 1)))
    for lang_id in np.unique(lang_ids):
        lang_mask = lang_ids == lang_id
        word_scores = np.bincount(
            word_ids[lang_mask], gains[lang_mask], len(words.vocabulary)
        )
        scores[:, lang_id] = np.bincount(
            text_indices, word_scores[words.ids], len(texts)
        )
    scores /= np.maximum(words.lengths(), 1)[:, None]
    max_scores = scores.max(axis=1)
    is_identified = (max_scores > 0) & np.asarray(
        pc.match_substring_regex(texts, r"\pL")
    )
    labels = pa.array([*languages, UNDETERMINED])
    return [
        labels.take(np.where(is_identified, scores.argmax(axis=1), len(languages))),
        np.where(
            is_identified, 1 / np.exp(scores - max_scores[:, None]).sum(axis=1), 0.0
        ),
    ]


def identify_languages(docs_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` to every row, based only on the full ``text``.

    In-vocabulary words are scored by their log frequency in each language. Out-of-vocabulary words
    back off to the mean over their known n-grams, at the largest size that has a match. The
    language with the highest mean word score is predicted, with ties broken alphabetically.
    ``score`` is the softmax of those means, so mixed-language text and unknown scripts score low.
    Null text and text without letters get ``und`` with score 0, as does all text if the model is
    empty.

    Rows are classified independently, so null ids and duplicate rows need no special handling.
    Other columns are preserved unless an output column has the same name. Empty input produces
    empty output.
    """
    if model_df.count() > MAX_MODEL_ENTRIES:
        raise ValueError("The model is too large to broadcast; raise min_frequency.")
    model_table = model_df.toArrow()
    languages = sorted(model_table["lang"].unique().to_pylist())
    sizes = [
        WORD_LEVEL,
        *sorted(
            set(model_table["size"].unique().to_pylist()) - {WORD_LEVEL}, reverse=True
        ),
    ]
    language_array = pa.array(languages, pa.string())
    # Broadcast plain tuples: classes are pickled by reference and may be missing on the executors.
    broadcast_indexes = docs_df.sparkSession.sparkContext.broadcast(
        {
            size: tuple(_FeatureIndex.of(model_table, size, language_array))
            for size in sizes
        }
    )

    def predict_batch(texts: pa.Array) -> list:
        indexes_by_size = {
            size: _FeatureIndex(*fields)
            for size, fields in broadcast_indexes.value.items()
        }
        return _predict(texts, languages, indexes_by_size)

    return with_text_fields(
        docs_df, predict_batch, StructType.fromDDL("lang_pred string, score double")
    )


def filter_by_language_score(
    docs_df: DataFrame, model_df: DataFrame, min_score: float = 0.4
) -> DataFrame:
    """Return the rows whose language is identified with at least ``min_score``, unchanged.

    The default threshold keeps text that is an even mix of two known languages.
    """
    predictions_df = identify_languages(
        docs_df.select(struct("*").alias("row"), "text"), model_df
    )
    is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions_df.filter(is_identified).select("row.*")
