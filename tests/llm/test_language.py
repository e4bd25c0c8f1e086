"""Tests for language identification: held-out accuracy, false positive correction, edge cases."""

import pyarrow as pa
import pytest

from cinegrove.llm import queries
from cinegrove.llm.language import (
    fit_language_filters,
    identify_languages,
    filter_known_languages,
)
from cinegrove.llm.tables import read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words

# Ten synthetic languages, so the language bitmask needs more than one byte.
ALPHABETS = {
    f"l{n}": "".join(chr(0x430 + 3 * n + k) for k in range(3)) for n in range(10)
}


def generate_language_text(language: str, seed: int, num_words: int = 200) -> str:
    return " ".join(generate_words(seed, num_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (n, generate_language_text(language, n), language)
        for language in ALPHABETS
        for n in range(3)
    ]
    edge_case_rows = [
        (None, None, "l0"),
        (1, "", "l1"),
        (2, "latin words", None),
        rows[0],
    ]
    return fit_language_filters(documents(spark, rows + edge_case_rows))


def test_identifies_language_of_held_out_documents(spark, larger_data_dir):
    labeled_docs = read_corpus_table(spark, larger_data_dir, "documents")
    rows = (
        queries.language_id(spark, larger_data_dir)
        .join(labeled_docs, "doc_id")
        .collect()
    )
    held_out_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert len(rows) == labeled_docs.count() and all(0 < row.score <= 1 for row in rows)
    assert sum(held_out_correct) >= 0.99 * len(held_out_correct) > 100


def test_predicts_and_filters_edge_case_rows(spark, filters):
    mixed_language_text = (
        generate_language_text("l2", 1, 20_000)
        + " "
        + generate_language_text("l9", 2, 200_000)
    )
    texts = [
        *EDGE_CASE_TEXTS[:3],
        "12 34 ! 🙂",
        generate_language_text("l8", 77).upper(),
        mixed_language_text,
        "qqq",
    ]
    docs = documents(
        spark,
        [*enumerate(texts), (None, generate_language_text("l3", 5)), (4, texts[4])],
    )
    rows = identify_languages(docs, filters).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows] == [
        "l3",
        *["und"] * 4,
        "l8",
        "l8",
        "l9",
        "l0",
    ]
    assert {row.score for row in [*rows[1:5], rows[-1]]} == {0.0}
    assert {row.kept for row in rows} == {"mine"}

    filtered_docs = filter_known_languages(docs, filters)
    assert filtered_docs.columns == docs.columns
    assert [row.doc_id for row in filtered_docs.orderBy("doc_id").collect()] == [
        None,
        4,
        4,
        5,
    ]


def test_score_is_independent_of_other_texts_in_batch(filters):
    texts = [
        generate_language_text("l1", 9, 3),
        " ",
        generate_language_text("l4", 9, 2) + "  ",
        "",
        generate_language_text("l1", 8, 30_000),
    ]
    unbatched_scores = [
        filters.coverage(pa.array([text]))[0].tolist() for text in texts
    ]
    assert filters.coverage(pa.array(texts)).tolist() == unbatched_scores


def test_corrects_for_false_positives_of_saturated_filter(spark):
    rows = [
        (0, " ".join(generate_words(0, 1500)), "large"),
        (1, generate_language_text("l0", 1), "small"),
    ]
    saturated_filters = fit_language_filters(documents(spark, rows), slot_bits=13)
    unknown_text = " ".join(generate_words(3, 2000, "αβγδεζηθικλμ"))
    large_score, small_score = saturated_filters.coverage(
        pa.array([unknown_text + generate_language_text("l0", 2, 1500)])
    )[0]
    assert saturated_filters.false_positive_rates[0] > 0.7
    assert large_score < 0.3 < small_score


def test_fit_ignores_foreign_language_quotations(spark):
    text_with_quote = (
        generate_language_text("l0", 1, 2000)
        + " "
        + generate_language_text("l5", 2, 50)
    )
    fitted_filters = fit_language_filters(
        documents(
            spark,
            [(0, text_with_quote, "a"), (1, generate_language_text("l5", 3), "b")],
        )
    )
    assert fitted_filters.coverage(pa.array([generate_language_text("l5", 4)]))[
        0
    ].round().tolist() == [0, 1]


def test_handles_empty_training_and_prediction_input(spark, filters):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "some words")])
    empty_filters = fit_language_filters(empty_df)
    assert identify_languages(docs, empty_filters).select(
        "lang_pred", "score"
    ).first() == ("und", 0)
    assert filter_known_languages(docs, empty_filters).count() == 1
    assert identify_languages(empty_df, filters).collect() == []
