"""Tests that duplicate passages are kept only in the first document and other text is unchanged."""

import random

import pytest

from cinegrove.llm import queries
from cinegrove.llm.passages import find_duplicate_passages, remove_passages, tune_bands
from cinegrove.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    cluster_by_all_pairs,
    documents,
    apply_random_edits,
    generate_words,
    build_shingle_set,
)


def find_docs_with_duplicate_ngrams(texts: dict, ngram_size: int) -> set[int]:
    """Return the IDs of documents that share a word n-gram with an earlier document."""
    seen_ngrams, duplicate_ids = set(), set()
    for doc_id in sorted(texts):
        ngrams = {
            ngram
            for ngram in build_shingle_set(texts[doc_id], ngram_size)
            if len(ngram) == ngram_size
        }
        duplicate_ids |= {doc_id} if ngrams & seen_ngrams else set()
        seen_ngrams |= ngrams
    return duplicate_ids


def find_duplicate_word_positions(
    texts: dict[int, list[str]], ngram_size: int
) -> set[tuple[int, int]]:
    """Return ``(doc_id, position)`` for each word in an n-gram shared with an earlier document."""
    first_doc_ids, duplicate_positions = {}, set()
    for doc_id, words in sorted(texts.items()):
        for start in range(len(words) - ngram_size + 1):
            if (
                first_doc_ids.setdefault(
                    tuple(words[start : start + ngram_size]), doc_id
                )
                < doc_id
            ):
                duplicate_positions |= {
                    (doc_id, position) for position in range(start, start + ngram_size)
                }
    return duplicate_positions


@pytest.mark.parametrize(
    ("threshold", "expected"), [(0.8, (14, 4)), (0.5, (25, 2)), (1, (1, 64))]
)
def test_tune_bands_maximizes_rows_per_band_at_target_recall(threshold, expected):
    bands, rows = tune_bands(threshold, 0.999)
    assert (bands, rows) == expected and 1 - (1 - threshold**rows) ** bands >= 0.999


def test_near_duplicate_paragraphs_match_brute_force(spark):
    large_cluster = [
        apply_random_edits(generate_words(1, 120), seed, seed % 6)
        for seed in range(150)
    ]
    small_clusters = [
        apply_random_edits(generate_words(seed % 20 + 10, 90), seed, seed % 3)
        for seed in range(60)
    ]
    lines = [" ".join(words) for words in large_cluster + small_clusters]
    texts = {
        n: "\n".join([lines[n], "a short heading", lines[-1 - n]]) for n in range(105)
    }
    lines_by_position = {(n, 0): lines[n] for n in texts}
    lines_by_position |= {
        (n, text.rindex("\n") + 1): lines[-1 - n] for n, text in texts.items()
    }
    first_occurrences = cluster_by_all_pairs(
        {key: build_shingle_set(line, 5) for key, line in lines_by_position.items()}, 80
    )
    expected = [
        (n, start, start + len(line), first_occurrences[n, start][0])
        for (n, start), line in lines_by_position.items()
        if first_occurrences[n, start][0] < n
    ]
    spans = find_duplicate_passages(documents(spark, texts.items()), sure_words=1000)
    assert sorted(spans.drop("version").collect()) == sorted(expected) != []


def test_removes_duplicate_passages_at_any_offset(spark):
    passage = generate_words(1, 50, "abcdé漢")
    long_prefix = generate_words(2, 200_000)
    words_by_doc = {
        n: [*generate_words(n, 7 * n), *passage, *generate_words(100 + n, 90)]
        for n in range(10, 30)
    }
    texts = {n: " ".join(words) for n, words in words_by_doc.items()}
    texts |= {30: "\n".join(passage), 31: " ".join([*long_prefix, *passage])}
    expected_unchanged = {
        **dict(enumerate(EDGE_CASE_TEXTS)),
        40: " ".join(generate_words(3, 40) + passage[:31]),
        41: "\n".join([" ".join(generate_words(4, 80))] * 3),
        None: texts[11],
    }
    docs = documents(
        spark,
        [*texts.items(), *expected_unchanged.items(), (10, texts[10]), (12, "other")],
    )
    cleaned_docs = remove_passages(docs, find_duplicate_passages(docs))
    rows = cleaned_docs.collect()

    assert len(rows) == docs.count() and {row.spans for row in rows} == {"mine"}
    unchanged = {(row.doc_id, row.text) for row in rows if not row.removed_spans}
    assert unchanged == {*expected_unchanged.items(), (10, texts[10]), (12, "other")}
    for row in (row for row in rows if row.removed_spans):
        [(start, end, first_id)], original = (
            row.removed_spans,
            texts[row.doc_id].encode(),
        )
        assert row.text.encode() == original[:start] + original[end:] and first_id == 10
        removed_text = original[start:end].decode()
        assert removed_text.split() == passage and row.removed_chars == len(
            removed_text
        )


@pytest.mark.parametrize(("min_words", "sure_words"), [(32, 50), (6, 30)])
def test_spans_fully_cover_overlapping_excerpts(spark, min_words, sure_words):
    rng = random.Random(1)
    source_words = generate_words(1, 3000, "abcdefgé")

    def sample_excerpt(seed: int) -> list[str]:
        start = rng.randrange(len(source_words))
        return source_words[start : start + rng.randint(20, 130)] + generate_words(
            seed, rng.randrange(25)
        )

    texts = {
        n: [word for part in range(3) for word in sample_excerpt(9 * n + part)]
        for n in range(1, 90)
    }
    docs = documents(spark, [(n, "\n".join(words)) for n, words in texts.items()])
    spans = find_duplicate_passages(docs, min_words=min_words, sure_words=sure_words)
    removed_positions = set()
    for span in spans.collect():
        text_bytes = "\n".join(texts[span.doc_id]).encode()
        positions = range(
            len(text_bytes[: span.start_byte].split()),
            len(text_bytes[: span.end_byte].split()),
        )
        removed_positions |= {(span.doc_id, position) for position in positions}
    assert (
        set()
        < find_duplicate_word_positions(texts, sure_words)
        <= removed_positions
        <= find_duplicate_word_positions(texts, min_words)
    )


def test_job_removes_long_duplicates_and_preserves_clean_documents(
    spark, larger_data_dir
):
    docs = read_corpus_table(spark, larger_data_dir, "documents").select(
        "doc_id", "text"
    )
    original_texts = dict(docs.collect())
    rows = queries.passage_dedup(spark, larger_data_dir).collect()
    changed_ids = {row.doc_id for row in rows if row.text != original_texts[row.doc_id]}
    assert changed_ids == {row.doc_id for row in rows if row.has_repeats}
    assert (
        set()
        < find_docs_with_duplicate_ngrams(original_texts, 50)
        <= changed_ids
        <= find_docs_with_duplicate_ngrams(original_texts, 16)
    )
    assert not find_docs_with_duplicate_ngrams(
        {row.doc_id: row.text for row in rows}, 50
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert remove_passages(empty_df, find_duplicate_passages(empty_df)).collect() == []
