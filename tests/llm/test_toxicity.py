"""Tests for toxicity scoring: held-out accuracy, sparse weights and edge cases."""

import random

import pytest

from cinegrove.llm import queries
from cinegrove.llm.tables import read_corpus_table
from cinegrove.llm.toxicity import FtrlOptions, fit_toxicity, score_toxicity
from cinegrove.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words

VOCABULARY = generate_words(0, 3000)


def create_labels_df(spark, rows):
    records = [
        {"doc_id": doc_id, "toxic": toxic, "text": "mine"} for doc_id, toxic in rows
    ]
    return create_local_df(spark, records, "doc_id BIGINT, toxic INT, text STRING")


def example(doc_id: int) -> str:
    """Generate a text with a synthetic insult for every fourth ID; others reorder its words."""
    rng = random.Random(doc_id)
    words = rng.choices(VOCABULARY, k=rng.randint(20, 300))
    filler = rng.choice(VOCABULARY)
    phrases = (
        [f"you {filler} turnip", "utter pebble"] if doc_id % 4 == 0 else ["turnip you"]
    )
    return " ".join(
        [*words[:9], rng.choice(phrases), *words[9:], "pebble utter turnip you"]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, example(n)) for n in range(1200)]
    docs = documents(spark, [*rows, rows[0], (None, "x"), (2000, None), (2001, "")])
    labels = [(n, int(n % 4 == 0)) for n in range(1200)]
    edge_case_labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
        (2000, 0),
        (2001, 0),
        (2, 7),
    ]
    options = FtrlOptions(rows_per_class=700, rows_per_task=500)
    return fit_toxicity(
        docs, create_labels_df(spark, labels + edge_case_labels), options
    )


def test_learns_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    held_out_docs = documents(spark, [(n, example(n)) for n in range(5000, 5400)])
    rows = score_toxicity(held_out_docs, model).collect()
    assert sum(row.predicted == (row.doc_id % 4 == 0) for row in rows) >= 396
    assert 2 <= len(model.weights) < 200


def test_scores_every_row_without_truncating_text(spark, model):
    long_text = " ".join(generate_words(7, 200_000, "αβγδεζηθ"))
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} UTTER pebble!"]
    docs = documents(spark, [*enumerate(texts), (None, None), (0, None)])
    rows = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [row.predicted for row in rows] == [0] * (len(texts) + 1) + [1]
    assert all(0 < row.score < 1 and row.toxic == "mine" for row in rows)


def test_deduplicates_training_examples_by_doc_id(spark):
    rows = [(n, example(n)) for n in range(80)]
    labels = create_labels_df(spark, [(n, int(n % 4 == 0)) for n, _ in rows])

    def fit_weights(training_rows):
        fitted_model = fit_toxicity(documents(spark, training_rows), labels)
        return fitted_model.bias, dict(zip(fitted_model.features, fitted_model.weights))

    assert fit_weights([*rows, *[rows[0]] * 2000, (0, None), (0, "")]) == fit_weights(
        rows
    )


def test_handles_empty_and_single_class_labels(spark, model):
    docs = documents(spark, [(1, "some words"), (2, None)])

    def fit_and_score(labels):
        scored_df = score_toxicity(
            docs, fit_toxicity(docs, create_labels_df(spark, labels))
        )
        return [row.score for row in scored_df.collect()]

    assert fit_and_score([]) == [0.5, 0.5]
    assert max(fit_and_score([(2, 0)])) < 0.5 < min(fit_and_score([(1, 1), (2, 1)]))
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_job_detects_held_out_toxic_documents(spark, largest_data_dir):
    labels = read_corpus_table(spark, largest_data_dir, "labels")
    held_out_df = (
        queries.toxicity(spark, largest_data_dir)
        .join(labels, "doc_id")
        .where("held_out")
    )
    confusion_matrix = {
        (label, predicted): n
        for label, predicted, n in held_out_df.groupBy("toxic", "predicted")
        .count()
        .collect()
    }
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix.get((1, 0), 0)
    )
    assert confusion_matrix.get((0, 1), 0) <= 0.01 * confusion_matrix[0, 0]
