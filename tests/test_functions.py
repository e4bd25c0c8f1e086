"""Tests for column expressions against plain Python reference results."""

import re
import struct
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinegrove.functions.dates import day_key, epoch_day
from cinegrove.functions.hashing import murmur3, signed_bucket
from cinegrove.functions.numbers import clip, fill_missing, first_highest
from cinegrove.functions.text import genre_terms, normalize_tag, tag_terms
from cinegrove.functions.trees import graphviz_source, node_paths
from cinegrove.queries.saved_trees import saved_tree_drawings
from cinegrove.session import create_local_df
from cinegrove.sources.tables import TREE_NODES_TYPE
from tests import awkward

TEXT_LIST_STRATEGY = st.lists(
    st.text("aZ09_ -|'(.\t\n\u00a0éÉß\u0301ΣσЖ½泣👍"), min_size=30, max_size=60
)


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(column_fn, values, data_type):
        df = create_local_df(
            spark, [{"x": value} for value in values], f"x {data_type}"
        )
        return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]

    return evaluate_expression


def reference_murmur3(text: str) -> int:
    def rotate_left(word, bits):
        word &= 0xFFFFFFFF
        return (word << bits | word >> (32 - bits)) & 0xFFFFFFFF

    data, state = text.encode(), 0
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15) * 0x1B873593
        )
        state = (
            rotate_left(state, 13) * 5 + 0xE6546B64 if len(block) == 4 else state
        ) & 0xFFFFFFFF
    state ^= len(data)
    for shift, factor in [(16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)]:
        state = (state ^ state >> shift) * factor & 0xFFFFFFFF
    return struct.unpack("i", struct.pack("I", state))[0]


def test_normalize_tag_standardizes_case_and_separators(evaluate):
    tags = ["sci-fi", "Sci Fi", " sci-fi", "Straße", "", "nan", None]
    normalized = ["SCI_FI", "SCI_FI", "_SCI_FI", "STRASSE", "", "NAN", "nan"]
    assert evaluate(normalize_tag, tags, "STRING") == [
        f"__tag__{tag}" for tag in normalized
    ]


def test_tag_terms_prefixes_only_first_term(evaluate):
    tags = ["Prize (Best Film)", None]
    terms = evaluate(lambda tag: tag_terms(normalize_tag(tag)), tags, "STRING")
    assert terms == [["__tag____tag__prize_", "best_film"], ["__tag____tag__nan"]]


@settings(max_examples=10, deadline=None, derandomize=True)
@given(texts=TEXT_LIST_STRATEGY)
def test_genre_terms_follow_python_unicode_rules(evaluate, texts):
    lowercased = (re.sub("[ -]", "_", text).upper().lower() for text in texts)
    expected = [sorted(re.findall(r"\w\w+", text)) for text in lowercased]
    assert evaluate(genre_terms, texts, "STRING") == expected


def test_murmur3_matches_published_test_vectors(evaluate):
    texts = ["", "foo", "hello", "The quick brown fox jumps over the lazy dog"]
    assert evaluate(murmur3, texts, "STRING") == [0, -156908512, 613153351, 776992547]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(texts=TEXT_LIST_STRATEGY)
def test_murmur3_matches_reference_on_unicode_strings(evaluate, texts):
    assert evaluate(murmur3, texts, "STRING") == [
        reference_murmur3(text) for text in texts
    ]


def test_signed_bucket_handles_min_int32_hash(evaluate):
    buckets = evaluate(
        lambda hash_value: signed_bucket(hash_value, 1024),
        [-(2**31), -1025, 0],
        "BIGINT",
    )
    assert buckets == [(0, -1), (1, -1), (0, 1)]


def test_day_key_uses_utc_regardless_of_session_time_zone(evaluate):
    # The session time zone skipped 2011-12-30, which is epoch day 15338.
    timestamps = [
        -86_401,
        -1,
        0,
        86_399,
        86_400,
        15_338 * 86_400,
        -30_000_000_000,
        253_402_300_799,
    ]
    expected = [
        f"{datetime(1970, 1, 1) + timedelta(seconds=ts):%Y_%m_%d}" for ts in timestamps
    ]
    assert evaluate(lambda ts: day_key(epoch_day(ts)), timestamps, "BIGINT") == expected


def test_features_are_filled_and_clipped(evaluate):
    values = [None, float("nan"), float("inf"), -2e11, 2.5]
    cleaned = evaluate(lambda value: clip(fill_missing(value)), values, "DOUBLE")
    assert cleaned == [0, 0, 1e11, -1e11, 2.5]
    assert evaluate(clip, [None], "DOUBLE") == [None]


def test_first_highest_breaks_ties_by_lowest_index(evaluate):
    arrays = [[0.6, 0.8, 0.8], [0.0, 0.0], [], None]
    assert evaluate(first_highest, arrays, "ARRAY<DOUBLE>") == [1, 0, None, None]


def test_node_paths_reach_root_in_deep_tree(evaluate):
    depth = 40
    internal_nodes = [(n, "x", 0.0, depth + 1 + n, n + 1, 1, 1) for n in range(depth)]
    leaves = [(n, None, None, None, None, 1, 1) for n in range(depth, 2 * depth + 1)]
    rightmost_paths = ["T" + "R" * n for n in range(depth + 1)]
    assert evaluate(node_paths, [internal_nodes + leaves], TREE_NODES_TYPE) == [
        rightmost_paths + [path + "L" for path in rightmost_paths[:-1]]
    ]


def test_graphviz_source_includes_all_nodes_and_edges(evaluate):
    leaves = [(1, None, None, None, None, 3, 0), (2, None, None, None, None, 1, 4)]
    (dot_source,) = evaluate(
        graphviz_source, [[(0, 'a"b', 0.5, 1, 2, 4, 4), *leaves]], TREE_NODES_TYPE
    )
    assert dot_source.splitlines() == [
        "digraph tree {",
        "node [shape=box, style=filled];",
        r'0 [label="a\"b <= 0.5\ngini 0.500\n4 bad, 4 good", fillcolor="0.08 0.00 1.00"];',
        r'1 [label="gini 0.000\n3 bad, 0 good", fillcolor="0.08 0.50 1.00"];',
        r'2 [label="gini 0.320\n1 bad, 4 good", fillcolor="0.57 0.30 1.00"];',
        '0 -> 1 [label="yes"]; 0 -> 2 [label="no"];',
        "}",
    ]


def test_saved_tree_drawings_match_tree_structure(spark, awkward_dir):
    dot_sources = dict(
        saved_tree_drawings(spark, awkward_dir).select("tree_id", "drawing").collect()
    )
    for tree_id, _, _, nodes in awkward.SAVED_TREES:
        edges = [
            f"{node[0]} -> {child}" for node in nodes if node[1] for child in node[3:5]
        ]
        assert re.findall(r"\d+ -> \d+", dot_sources[tree_id]) == edges
        assert dot_sources[tree_id].count("gini") == len(nodes)
