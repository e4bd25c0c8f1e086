"""Tests that near-dedup finds the same components as brute force with far fewer comparisons."""

import random

import pytest

from cinegrove.llm import jaccard
from cinegrove.llm.components import connected_components
from cinegrove.llm.jaccard import SimilarityOptions
from cinegrove.llm.near_dedup import find_near_duplicates, min_sketch_overlap
from cinegrove.llm.scratch import Scratch
from cinegrove.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    cluster_by_all_pairs,
    documents,
    apply_random_edits,
    generate_words,
    build_shingle_set,
    find_connected_components,
)


def brute_force_near_dedup(
    texts: dict, shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = {
        doc_id: build_shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    component_ids = cluster_by_all_pairs(shingle_sets, threshold_percent)
    return sorted(
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in texts
    )


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_matches_brute_force_on_clusters_chains_and_boilerplate(spark, size, percent):
    base = generate_words(1, 150)
    footer = generate_words(2, 80)
    chain = [generate_words(3, 120)]
    variants = [apply_random_edits(base, seed, seed % 9) for seed in range(25)]
    cluster = [
        apply_random_edits(variants[seed % 25], seed, seed % 4)
        for seed in range(100, 400)
    ]
    for seed in range(40):
        chain.append(apply_random_edits(chain[-1], seed, 2))
    with_footer = [generate_words(seed, seed % 30) + footer for seed in range(500, 620)]
    long_doc = generate_words(4, 150_000)
    word_lists = [
        *cluster,
        *chain,
        *with_footer,
        long_doc,
        apply_random_edits(long_doc, 1, 50),
        ["a", "b"],
        ["A", "b"],
    ]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    random.Random(0).shuffle(texts)
    result = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityOptions(size, percent / 100)
    )
    assert sorted(result.collect()) == brute_force_near_dedup(
        dict(enumerate(texts)), size, percent
    )


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_handled(spark):
    base_words = generate_words(1, 20)
    other_words = generate_words(2, 20)
    rows = [
        (5, base_words),
        (7, base_words[:17]),
        (7, base_words[:17]),
        (None, base_words),
        (1, other_words),
    ]
    rows += [(2, other_words[:16]), (2, generate_words(3, 9))]
    docs = documents(spark, [(doc_id, " ".join(words)) for doc_id, words in rows])
    result = find_near_duplicates(docs, SimilarityOptions(1, 0.85))
    assert result.orderBy("doc_id", "n_shingles").collect() == [
        (None, 20, None, True),
        (1, 20, 1, True),
        (2, 9, 2, True),
        (2, 16, 2, True),
        (5, 20, 5, True),
        (7, 17, 5, False),
        (7, 17, 5, False),
    ]


def test_large_cluster_verifies_linear_number_of_pairs(spark, monkeypatch):
    original_verify = jaccard._verified
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    cluster = [
        " ".join(apply_random_edits(generate_words(1, 200), seed, seed % 8))
        for seed in range(3000)
    ]
    result = find_near_duplicates(documents(spark, enumerate(cluster)))
    assert 1000 < result.where("component_id = 0").count() < 3000
    assert sum(pair_counts) < 3 * len(cluster)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_min_sketch_overlap_allows_for_sampling_error():
    assert (
        0.5 * 64
        < min_sketch_overlap(64, 0.85, 1e-9)
        < min_sketch_overlap(64, 0.85, 1e-3)
        < 50
    )
    assert min_sketch_overlap(64, 1.0, 1e-9) == 64
    with pytest.raises(ValueError, match="too few"):
        min_sketch_overlap(8, 0.5, 1e-9)


def test_finds_connected_components_across_tasks(spark):
    rng = random.Random(1)
    path = list(range(1000, 1080))
    rng.shuffle(path)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [*zip(path, path[1:]), *((2999, leaf) for leaf in range(2000, 2100))]
    edges_df = create_local_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a BIGINT, b BIGINT"
    )
    with Scratch(spark) as scratch:
        actual = connected_components(scratch, edges_df, links_per_task=90).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(actual) == sorted(find_connected_components(nodes, edges).items())
