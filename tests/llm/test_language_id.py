"""Tests for language identification."""

import math
import zlib
from collections import Counter

import pytest
import regex

from buyerscope.llm import jobs
from buyerscope.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_random_text,
    query,
)

SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"aa": "abcdeé", "bb": "defghß", "cc": "hijk𐐨"}
TRAINING_ROWS = [
    (n, generate_random_text(60, n, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for n in range(5)
]


def features(word, size):
    padded = f" {word} "
    return (
        [padded[i : i + size] for i in range(len(padded) - size + 1)]
        if size
        else [word]
    )


def reference_prediction(text):
    """Return the predicted language and score, computed word by word from unpruned counts."""
    counts = {(lang, size): Counter() for lang in ALPHABETS for size in range(5)}
    for _, training_text, lang in TRAINING_ROWS:
        for size in range(5):
            counts[lang, size].update(
                f for word in training_text.split() for f in features(word, size)
            )
    tokens = regex.findall(r"[\p{L}\p{M}]+", text.lower())
    log_scores = dict.fromkeys(ALPHABETS, 0.0)
    for word in tokens:
        for size in (0, 4, 3, 2, 1):
            known_features = [
                f
                for f in features(word, size)
                if any(f in counts[x, size] for x in log_scores)
            ]
            if known_features:
                break
        for lang in log_scores:
            lang_counts = counts[lang, size]
            log_ratios = [
                math.log(lang_counts[f] / lang_counts.total() / 5e-7)
                for f in known_features
                if f in lang_counts
            ]
            log_scores[lang] += sum(log_ratios) / len(known_features) / len(tokens)
    best_lang = max(log_scores, key=log_scores.get)
    return best_lang, 1 / sum(
        math.exp(log_score - log_scores[best_lang]) for log_score in log_scores.values()
    )


@pytest.fixture(scope="module")
def model(large_spark):
    ignored_rows = [(None, "zzz zzz", None), (7, None, "aa")]
    return train_language_model(
        make_documents_df(large_spark, TRAINING_ROWS + ignored_rows, SCHEMA)
    )


def test_predictions_match_reference(large_spark, model):
    texts = [
        generate_random_text(9, 100 + n, alphabet)
        for n, alphabet in enumerate(ALPHABETS.values())
    ]
    texts += [TRAINING_ROWS[0][1].upper(), f"{texts[0]}, 12 {texts[1]} xyz!", "qaq"]
    predictions = collect_by_id(
        identify_languages(make_documents_df(large_spark, enumerate(texts)), model)
    )
    for doc_id, text in enumerate(texts):
        language, score = reference_prediction(text)
        assert predictions[doc_id][-2:] == (language, pytest.approx(score, 1e-4))
    assert [predictions[n].lang_pred for n in range(3)] == list(ALPHABETS)


def test_long_text_is_not_truncated(large_spark, model):
    text = (
        generate_random_text(3_000, 1, ALPHABETS["aa"])
        + " "
        + generate_random_text(30_000, 2, ALPHABETS["bb"])
    )
    assert (
        identify_languages(make_documents_df(large_spark, [(1, text)]), model)
        .head()
        .lang_pred
        == "bb"
    )


def test_edge_case_rows(large_spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "\u0301"), (4, "é")]
    docs = make_documents_df(large_spark, rows).selectExpr("*", "'old' as Score")
    predictions_df = identify_languages(docs, model)
    assert predictions_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "lang_pred",
        "score",
    ]
    predictions = predictions_df.collect()
    assert len(predictions) == len(rows)
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        0,
        1,
        2,
        3,
        None,
    }
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in predictions
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [4, 4, 6, 7]


def test_ties_are_broken_alphabetically(spark):
    docs = make_documents_df(
        spark, [(1, "same words", "zz"), (2, "same words", "mm")], SCHEMA
    )
    predictions = identify_languages(docs, train_language_model(docs)).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("mm", 0.5)}


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [], SCHEMA)
    empty_model = train_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).count() == 0
    assert (
        identify_languages(make_documents_df(spark, [(1, "text")]), empty_model)
        .head()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, sample_dir):
    predictions = collect_by_id(jobs.document_languages(spark, sample_dir))
    ground_truth = query(sample_dir, "select doc_id, lang from documents").to_pylist()
    assert len(predictions) == len(ground_truth)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    held_out_rows = [row for row in ground_truth if predictions[row["doc_id"]].held_out]
    is_correct = [
        predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out_rows
    ]
    assert sum(is_correct) / len(is_correct) > 0.97
