"""Tests for the toxicity classifier chain. The "abusive" words are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from buyerscope.llm import jobs
from buyerscope.llm.logistic import SparseRows, fit_logistic
from buyerscope.llm.toxicity import (
    NUM_FEATURES,
    fit_classifier_chain,
    fit_chain_models,
    predict_categories,
    extract_text_features,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_random_text,
    query,
)

CATEGORIES = ["insult", "threat"]
LABELS_SCHEMA = "doc_id long, insult int, threat int"


def example(number):
    is_insult = number % 3 == 0
    is_threat = number % 6 == 0
    text = (
        generate_random_text(25, number, "abcd")
        + f" grumbo{'xyz'[number % 9 // 3]}" * is_insult
    )
    return (number, text + " zapyou" * (number % 2 == 0)), (
        number,
        int(is_insult),
        int(is_threat),
    )


@pytest.fixture(scope="module")
def chain(large_spark):
    texts, labels = map(list, zip(*map(example, range(300))))
    texts += [(300, None), (None, "text"), texts[0], (301, "unlabelled")]
    labels += [(300, 0, None), (None, 1, 1), labels[0], (301, None, None), (999, 1, 1)]
    labels = make_documents_df(large_spark, labels, LABELS_SCHEMA)
    return fit_classifier_chain(
        make_documents_df(large_spark, texts), labels, CATEGORIES
    )


def test_logistic_fit_converges_to_optimum():
    rng = np.random.default_rng(0)
    dense = np.column_stack([np.ones(500), rng.normal(size=(500, 3))])
    labels = (rng.random(500) < 1 / (1 + np.exp(-dense @ [0.5, 2, -1, 0]))).astype(
        float
    )
    empty_sparse = SparseRows(500, *np.empty((2, 0), int), np.empty(0))
    model = fit_logistic(empty_sparse, dense, labels, 8, 1.0)
    gradient = (
        model.probabilities(empty_sparse, dense, 8) - labels
    ) @ dense + model.dense_weights
    assert np.abs(gradient).max() < 1e-4


def test_downstream_models_train_on_out_of_fold_probabilities():
    texts, labels = zip(*map(example, range(120)))
    sparse, dense = extract_text_features(pa.array([text for _, text in texts]))
    labels = np.array(labels, float)[:, 1:]
    fold_ids = np.arange(120) // 60
    oof_probabilities = np.empty(120)
    for fold in (0, 1):
        train_labels = np.where(fold_ids == fold, np.nan, labels[:, 0])
        fold_model = fit_logistic(sparse, dense, train_labels, NUM_FEATURES, 1)
        oof_probabilities[fold_ids == fold] = fold_model.probabilities(
            sparse, dense, NUM_FEATURES
        )[fold_ids == fold]
    expected = fit_logistic(
        sparse,
        np.column_stack([dense, oof_probabilities]),
        labels[:, 1],
        NUM_FEATURES,
        1,
    )
    second_model = fit_chain_models(sparse, dense, labels, fold_ids, 1)[1]
    assert second_model.dense_weights == pytest.approx(expected.dense_weights)
    assert second_model.dense_weights[-1] > 0.5


def test_generalises_to_unseen_texts_and_inflections(large_spark, chain):
    texts, labels = map(list, zip(*map(example, range(1_000, 1_120))))
    texts.append((0, generate_random_text(25, "new", "abcd") + " Grumbos, grumbo!"))
    predictions = collect_by_id(
        predict_categories(make_documents_df(large_spark, texts), chain, CATEGORIES)
    )
    assert predictions[0].insult_probability > 0.5
    for doc_id, *expected in labels:
        assert [
            predictions[doc_id].insult_probability > 0.5,
            predictions[doc_id].threat_probability > 0.5,
        ] == expected


def test_edge_case_rows(large_spark, chain):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "grumbox"), (None, "grumbox")]
    docs_df = make_documents_df(large_spark, rows).selectExpr(
        "*", "'old' as threat_probability"
    )
    predictions_df = predict_categories(docs_df, chain, CATEGORIES)
    assert predictions_df.columns[2:] == [
        *CONFLICTING_COLUMN_NAMES,
        "insult_probability",
        "threat_probability",
    ]
    predictions = predictions_df.collect()
    assert len(predictions) == len(rows)
    assert {row.doc_id for row in predictions if row.insult_probability == 0} == {
        0,
        1,
        2,
    }
    assert [row.doc_id for row in predictions if row.insult_probability > 0.5] == [
        None,
        None,
    ]


def test_nothing_is_flagged_without_positive_examples(spark):
    docs_df = make_documents_df(spark, [(1, "grumbox"), (2, "plain")])
    for labels in ([], [(1, 0, None), (2, 0, None)]):
        chain = fit_classifier_chain(
            docs_df,
            make_documents_df(spark, labels, LABELS_SCHEMA),
            CATEGORIES,
            sample_entries=1,
        )
        for row in predict_categories(docs_df, chain, CATEGORIES).collect():
            assert row.insult_probability < 0.5 and row.threat_probability == 0
    assert (
        predict_categories(make_documents_df(spark, []), chain, CATEGORIES).count() == 0
    )


def test_duplicate_rows_do_not_skew_training_sample(spark):
    texts, labels = map(list, zip(*map(example, range(60))))
    labels = make_documents_df(spark, labels, LABELS_SCHEMA)
    baseline, with_duplicates = (
        sorted(
            fit_classifier_chain(
                make_documents_df(spark, rows), labels, CATEGORIES, 60, 4_000
            ).collect()
        )
        for rows in (texts, texts + texts[:2] * 500)
    )
    assert with_duplicates == baseline


def test_held_out_accuracy(spark, sample_dir):
    input_dir = sample_dir.replace("sf0.01", "sf0.1")
    docs_df = jobs.read_table(spark, input_dir, "documents")
    labels_df = jobs.read_table(spark, input_dir, "labels").selectExpr(
        "*", "1 - quality as spam"
    )
    chain = fit_classifier_chain(
        docs_df, labels_df.where("doc_id % 4 > 0"), jobs.CATEGORIES
    )
    holdout_df = docs_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id")
    predictions = (
        predict_categories(holdout_df, chain, jobs.CATEGORIES).drop("text").toPandas()
    )
    is_flagged = predictions.toxic_probability > 0.5
    is_toxic = predictions.toxic == 1
    assert is_flagged[is_toxic].mean() > 0.9 and is_flagged[~is_toxic].mean() < 0.01


def test_job_classifies_every_document(spark, sample_dir):
    predictions = collect_by_id(jobs.toxic_documents(spark, sample_dir))
    assert len(predictions) == len(query(sample_dir, "from documents"))
    labels = query(sample_dir, "from labels").to_pylist()
    assert (
        np.mean([predictions[row["doc_id"]].toxic == row["toxic"] for row in labels])
        > 0.95
    )
