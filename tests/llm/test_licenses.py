"""Tests that the filtered join matches a brute-force comparison of all blocks and templates."""

import random
from itertools import pairwise

import pytest

from cinegrove.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words


@pytest.mark.parametrize("percent", [50, 85, 100])
def test_filtered_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    templates = [
        (f"t{n}", rng.choices("abcdefgh", k=rng.randint(2, 12))) for n in range(25)
    ]
    texts = [rng.choices("aaabbcdefghxyz", k=rng.randint(0, 150)) for _ in range(80)]
    stride = 2 * max(len(words) for _, words in templates)

    def brute_force_matches(words):
        bigrams = list(pairwise(words))
        for start in range(0, len(bigrams), stride):
            for label, template_words in templates:
                template_bigrams = set(pairwise(template_words))
                overlap = len(
                    template_bigrams & set(bigrams[start : start + 2 * stride])
                )
                if 100 * overlap >= percent * len(template_bigrams):
                    yield start, label, overlap / len(template_bigrams)

    docs = documents(spark, enumerate(map(" ".join, texts)))
    template_texts = [(label, " ".join(words)) for label, words in templates]
    rows = (
        scan_licenses(docs, template_texts, (), percent / 100)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.matches for row in rows] == [
        sorted(brute_force_matches(words)) for words in texts
    ]
    assert any(row.matches for row in rows)


def test_labels_phrases_and_reworded_notices(spark):
    notice = (
        "# Permission is hereby granted, free of charge, to any person obtaining\n"
        "# a copy of this program and associated documentation files (the 'Software'),\n"
        "# to deal in the Software without restriction"
    )
    texts = [
        "Under the MIT-License; or CC BY-NC. Twice: under\nthe mit license",
        notice,
        " ".join([*generate_words(1, 200_000), "Apache License, Version 2.0"]),
        "under the mit licenseé and cc by",
        "nc 4.0. All rights reserved.",
        "Licensed under the GNU Lesser General Public License",
    ]
    result = scan_licenses(documents(spark, enumerate(texts), tasks=1)).drop("matches")
    assert sorted(result.collect()) == [
        (0, 13, 3, 0, 9, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (1, 29, 0, None, None, "", "mit", 25 / 27),
        (2, 200_005, 1, 200_000, 200_000, "apache-2", "apache-2", 1.0),
        (3, 7, 0, None, None, "", "", 0.0),
        (4, 6, 0, None, None, "", "all-rights-reserved", 1.0),
        (5, 8, 0, None, None, "", "lgpl", 1.0),
    ]


def test_returns_one_result_per_edge_case_row(spark):
    duplicate_and_null_id_rows = [
        (20, "CC BY-SA"),
        (20, "CC BY-SA"),
        (20, "nothing"),
        (None, "CC BY 4.0"),
    ]
    result = scan_licenses(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), *duplicate_and_null_id_rows])
    )
    rows = result.orderBy("doc_id", "labels").collect()
    assert [row.n_words for row in rows] == [4, 0, 0, 0, 1, 2, 2, 4, 1, 1, 3, 3]
    assert [row.labels for row in rows] == ["cc-by", *[""] * 9, "cc-by-sa", "cc-by-sa"]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_templates_and_phrases_with_too_few_words(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), templates=[("short", "MIT")])
    with pytest.raises(ValueError, match="phrase"):
        scan_licenses(documents(spark, []), phrases=[("blank", "...")])
