"""Tests that radix partitioning groups texts if and only if they are equal."""

import pytest
from pyspark.sql import functions as F

from cinegrove.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark):
    rows = [(1, "a b"), (2, "a\t\n b"), (3, "ab \v\f"), (4, "A b")]
    rows += [(5, None), (6, ""), (7, "a\xa0b")]
    duplicate_and_null_id_rows = [(8, "z"), (8, "z"), (None, "z"), (None, "alone")]
    result = find_exact_duplicates(documents(spark, rows + duplicate_and_null_id_rows))
    assert result.orderBy("doc_id", "keep_id").collect() == [
        (None, None, 1, True),
        (None, 8, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
        (7, 7, 1, True),
        (8, 8, 3, True),
        (8, 8, 3, True),
    ]


@pytest.mark.parametrize("first_digit_bytes", [1, 96])
def test_distinguishes_texts_at_any_byte_offset_and_length(spark, first_digit_bytes):
    lengths = [0, 1, 2, 16, 17, 18, 95, 96, 97, 273, 1631, 1632, 1633, 1_500_000]
    texts = [
        "é" * (n // 2) + "x" * (n % 2) + suffix
        for n in lengths
        for suffix in ("", "", "ü", "ö")
    ]
    result = find_exact_duplicates(
        documents(spark, enumerate(texts)), None, (), first_digit_bytes
    )
    expected = [
        (n, texts.index(text), texts.count(text)) for n, text in enumerate(texts)
    ]
    assert sorted(result.drop("kept").collect()) == expected


def test_supports_custom_content_expression_and_passthrough_columns(spark):
    docs = documents(spark, enumerate(["Ab", "aB", "a b", *EDGE_CASE_TEXTS[:2]]))
    result = find_exact_duplicates(docs, F.lower("text"), carry=["group"])
    assert [(row.keep_id, row.group) for row in sorted(result.collect())] == [
        (keep_id, "mine") for keep_id in (0, 0, 2, 3, 3)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
