"""Tests for benchmark leak detection at any offset and for exact Hamming index search."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark import Broadcast, SparkContext

from cinegrove.llm import queries
from cinegrove.llm.decontamination import LeakOptions, find_leaks, flag_contaminated
from cinegrove.llm.simhash import HammingIndex, WindowHasher
from cinegrove.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
)


def create_benchmark_df(spark, rows):
    return documents(spark, rows).drop("item_id").withColumnRenamed("doc_id", "item_id")


def to_document_rows(word_lists):
    return [(n, " ".join(words)) for n, words in enumerate(word_lists)]


def count_shingles(words):
    return Counter(tuple(words[n : n + 5]) for n in range(len(words) - 4))


def max_cosine_similarity(item, doc, item_frequencies):
    """Return the highest cosine similarity between an item and any sliding window of a document."""

    def to_unit_vector(words):
        counts = count_shingles(words)
        weights = {
            key: n / (1 + math.log(item_frequencies.get(key, 1)))
            for key, n in counts.items()
        }
        norm = math.hypot(*weights.values())
        return {key: weight / norm for key, weight in weights.items()}

    item_vector = to_unit_vector(item)
    window_vectors = (
        to_unit_vector(doc[n : n + len(item)])
        for n in range(max(len(doc) - len(item), 0) + 1)
    )
    return round(
        max(
            sum(w * item_vector.get(key, 0) for key, w in vector.items())
            for vector in window_vectors
        ),
        12,
    )


def assert_matches_brute_force(spark, docs, items, pairs, options=LeakOptions()):
    item_frequencies = Counter(key for item in items for key in count_shingles(item))
    cosines = {
        (doc, item): max_cosine_similarity(items[item], docs[doc], item_frequencies)
        for doc, item in pairs
    }
    expected = {
        pair: cosine for pair, cosine in cosines.items() if cosine >= options.threshold
    }
    assert 20 < len(expected) < len(cosines)
    leaks = find_leaks(
        documents(spark, to_document_rows(docs)),
        create_benchmark_df(spark, to_document_rows(items)),
        options,
    )
    best_matches = leaks.groupBy("doc_id", "item_id").max("similarity").collect()
    assert {(doc, item): cosine for doc, item, cosine in best_matches} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 1 << 64, 300, np.uint64)
    bit_flips = np.packbits(rng.random((6000, 64)) < (radius + 0.5) / 64).view(
        np.uint64
    )
    probes = np.tile(indexed, 20) ^ bit_flips
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert set(zip(*HammingIndex(indexed, radius).search(probes))) == set(
        map(tuple, expected)
    )


@pytest.mark.parametrize("width", [1, 20, 255, 700])
def test_fingerprint_is_bitwise_majority_of_window(width):
    hashes = np.random.default_rng(1).integers(0, 1 << 64, 3000, np.uint64)
    hashes[1000:2000] = 7
    unit_fingerprints = WindowHasher(hashes, 1).fingerprints(np.arange(2999), 1)
    bits = np.unpackbits(unit_fingerprints.view(np.uint8)).reshape(-1, 64)
    starts = np.arange(0, 2999 - width, 37)
    majority_bits = [
        2 * bits[start : start + width].sum(axis=0) > width for start in starts
    ]
    actual = WindowHasher(hashes, width).fingerprints(starts, width)
    assert actual.tolist() == np.packbits(majority_bits).view(np.uint64).tolist()


def test_finds_all_edited_copies_that_meet_threshold(spark):
    # Synthetic items, deliberately corrupted so their cosine similarities fall near the threshold.
    rng = random.Random(1)
    items = [generate_words(n, 15 + n) for n in range(60)]
    docs = []
    for n in range(900):
        edited = list(items[n % 60])
        span_length = rng.randint(2, 6)
        start = rng.randrange(len(edited) - span_length + 1)
        edited[start : start + span_length] = generate_words(
            1000 + n, rng.choice([span_length, span_length, 0, span_length + 2])
        )
        docs.append(
            generate_words(2000 + n, n % 13)
            + apply_random_edits(edited, n, n % 7 == 0)
            + generate_words(3000 + n, n % 11)
        )
    assert_matches_brute_force(spark, docs, items, [(n, n % 60) for n in range(900)])


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_similarity_matches_brute_force_with_repeated_and_shared_shingles(
    spark, threshold
):
    rng = random.Random(2)
    items = [rng.choices("ab", [3, 1], k=rng.randint(5, 30)) for _ in range(20)]
    docs = [rng.choices("ab", [3, 1], k=rng.randint(0, 90)) for _ in range(40)]
    pairs = [(doc, item) for doc in range(40) for item in range(20)]
    assert_matches_brute_force(
        spark, docs, items, pairs, LeakOptions(threshold=threshold)
    )


def test_reports_closely_spaced_copies_once_each(spark):
    item = generate_words(1, 60)
    docs = documents(
        spark, to_document_rows((item + generate_words(2, gap)) * 3 for gap in range(6))
    )
    leaks = find_leaks(
        docs, create_benchmark_df(spark, to_document_rows([item]))
    ).select("doc_id", "similarity")
    assert sorted(leaks.collect()) == [(gap, 1.0) for gap in range(6) for _ in range(3)]


@pytest.mark.parametrize("index_bytes", [LeakOptions.index_bytes, 1 << 20, 1 << 18])
def test_locates_verbatim_items_at_any_length_and_offset(spark, index_bytes):
    items = {n: " ".join(generate_words(n, n)) for n in [*range(5, 75), 300, 1000]}
    offsets = {n: 32_750 if n % 9 == 0 else n % 11 for n in items}
    prefixes = {
        n: " ".join(["é", *generate_words(2000 + n, offset), ""])
        for n, offset in offsets.items()
    }
    rows = [(n, f"{prefixes[n]}{item.upper()}, and so on") for n, item in items.items()]
    options = LeakOptions(index_bytes=index_bytes)
    leaks = find_leaks(
        documents(spark, rows), create_benchmark_df(spark, items.items()), options
    )
    starts = {n: len(prefix.encode()) for n, prefix in prefixes.items()}
    expected = [
        (n, n, starts[n], starts[n] + len(item), 1.0) for n, item in items.items()
    ]
    assert sorted(leaks.collect()) == expected


def test_item_shorter_than_shingle_requires_full_match(spark):
    items = {n: " ".join(generate_words(n, n)) for n in range(1, 6)}
    rows = [(n, f"Well: {item.upper()}, and so on") for n, item in items.items()]
    rows += [(10 + n, item) for n, item in items.items()]
    rows += [(20 + n, f"Well: {item}s, and so on") for n, item in items.items()]
    leaks = find_leaks(
        documents(spark, rows), create_benchmark_df(spark, [*items.items(), (9, "?!")])
    )
    expected = [(n, n, 6, 6 + len(item), 1.0) for n, item in items.items()]
    expected += [(10 + n, n, 0, len(item), 1.0) for n, item in items.items()]
    assert sorted(leaks.collect()) == expected


def test_finds_items_without_whitespace_delimiters(spark):
    # Synthetic questions. The last document deliberately changes one character of the first item.
    items = [
        "小明有三个苹果又买了五个现在一共有几个",
        "ねこはどこにいますか",
        "แมวอยู่ที่ไหน",
        "𠮷野",
        "où donc",
    ]
    contexts = [
        ("题目是", "呢。"),
        ("それで", "ときいた"),
        ("ถามว่า", "นะ"),
        ("𠮷", "家"),
        ("«", "”"),
    ]
    rows = [
        (n, prefix + items[n] + suffix) for n, (prefix, suffix) in enumerate(contexts)
    ]
    docs = documents(spark, [*rows, (9, "大" + items[0][1:])])
    leaks = sorted(
        find_leaks(docs, create_benchmark_df(spark, enumerate(items))).collect()
    )
    starts = [len(prefix.encode()) for prefix, _ in contexts]
    expected = [
        (n, n, start, start + len(items[n].encode()), 1.0)
        for n, start in enumerate(starts)
    ]
    assert leaks == [*expected, (9, 0, 0, 57, pytest.approx(14 / 15))]


def test_finds_lightly_edited_items_but_not_half_items(spark):
    items = {n: generate_words(n, 40 + n % 40) for n in range(200)}
    rows = [
        (n, [*generate_words(900 + n, n), *apply_random_edits(item, n, 1), "end"])
        for n, item in items.items()
    ]
    rows += [
        (200 + n, item[: len(item) // 2] + generate_words(1500 + n, 60))
        for n, item in items.items()
    ]
    docs = documents(spark, [(n, " ".join(words)) for n, words in rows])
    benchmark = create_benchmark_df(
        spark, [(n, " ".join(words)) for n, words in items.items()]
    )
    leaks = find_leaks(docs, benchmark).collect()
    assert all(leak.doc_id == leak.item_id and leak.similarity >= 0.8 for leak in leaks)
    assert len({leak.doc_id for leak in leaks}) == len(leaks) >= 190


def test_downweights_instruction_shared_by_many_items(spark):
    instruction = generate_words(1, 54)
    items = [(n, " ".join(instruction + generate_words(10 + n, 3))) for n in range(20)]
    docs = documents(spark, [(1, " ".join(instruction + generate_words(99, 3)))])
    dot_product = 50 / (1 + math.log(20)) ** 2
    leaks = find_leaks(
        docs, create_benchmark_df(spark, items), LeakOptions(threshold=0.1)
    ).collect()
    assert [leak.similarity for leak in leaks] == pytest.approx(
        [dot_product / (dot_product + 3)] * 20
    )


def test_broadcasts_one_index_block_at_a_time_without_changing_similarity(
    spark, monkeypatch
):
    calls = []

    def spy_on(cls, name):
        original = getattr(cls, name)
        monkeypatch.setattr(
            cls, name, lambda *args: calls.append(name) or original(*args)
        )

    spy_on(SparkContext, "broadcast")
    spy_on(Broadcast, "destroy")
    rng = random.Random(3)
    items = [rng.choices("abc", [5, 1, 1], k=20) for _ in range(24)]
    docs = [rng.choices("abc", [5, 1, 1], k=60) for _ in range(20)]
    pairs = [(doc, item) for doc in range(20) for item in range(24)]
    options = LeakOptions(threshold=0.5, index_bytes=10_000)
    assert_matches_brute_force(spark, docs, items, pairs, options)
    assert calls == ["broadcast", "destroy"] * 3


def test_items_without_words_match_nothing(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    assert (
        find_leaks(docs, create_benchmark_df(spark, [(1, ""), (2, " !")])).collect()
        == []
    )


def test_handles_edge_case_rows_and_empty_inputs(spark):
    item = " ".join(generate_words(1, 30))
    first_half = item[: item.index(" ", 70)]
    second_half = item[item.index(" ", 70) :]
    benchmark = create_benchmark_df(
        spark, [(None, item), (None, item), *enumerate(EDGE_CASE_TEXTS)]
    )
    rows = [(None, item), (20, f"{item}\n{item}"), (21, first_half), (22, second_half)]
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), *rows, rows[1]], tasks=1)
    flags = flag_contaminated(docs, benchmark).orderBy("doc_id").collect()
    assert len(flags) == docs.count()
    contaminated = [
        (row.doc_id, len(row.leaks), row.similarity)
        for row in flags
        if row.contaminated
    ]
    edge_cases_with_words = [(n, 1, 1.0) for n in range(3, len(EDGE_CASE_TEXTS))]
    assert contaminated == [
        (None, 1, 1.0),
        *edge_cases_with_words,
        (20, 2, 1.0),
        (20, 2, 1.0),
    ]
    assert find_leaks(docs, create_benchmark_df(spark, [])).collect() == []
    assert flag_contaminated(documents(spark, []), benchmark).collect() == []


def test_query_flags_documents_containing_benchmark_items(spark, larger_data_dir):
    docs = read_corpus_table(spark, larger_data_dir, "documents")
    items = read_corpus_table(spark, larger_data_dir, "benchmark")
    item_texts = [item.text for item in items.collect()]
    expected = {
        doc.doc_id: any(text in doc.text for text in item_texts)
        for doc in docs.collect()
    }
    flags = queries.decontamination(spark, larger_data_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(flags.collect()) == expected and any(expected.values())
