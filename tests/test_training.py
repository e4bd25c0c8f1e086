"""Tests that trained trees and split thresholds match a brute-force reference."""

import random

import pytest

from cinegrove.operators import lookup, split_search
from cinegrove.operators.feature_ranking import find_best_split_per_feature
from cinegrove.operators.forest import Forest, feature_importances, node_table
from cinegrove.operators.training import grow_trees, prepare_examples
from cinegrove.options import TreeOptions
from cinegrove.queries import features_sql, training
from cinegrove.session import create_local_df
from cinegrove.sources.store import Store
from tests import brute_force
from tests.brute_force import Movie
from tests.compare import assert_same_rows, collect_rows, run_sql


def expand_movie_groups(*groups):
    return [
        Movie(label, features)
        for count, label, features in groups
        for _ in range(count)
    ]


def make_single_feature_movies(labels):
    return [Movie(label, {"x": float(x)}) for x, label in enumerate(labels, start=1)]


def noisy(seed, count):
    """Generate movies with dense, sparse, signed and constant features, some of them predictive."""
    rng = random.Random(seed)

    def generate_movie():
        features = {
            "dense": rng.gauss(0, 1),
            "steps": float(rng.randrange(4)),
            "constant": 2.0,
        }
        features["narrow"] = 1 + rng.random() / 100
        if rng.random() < 0.4:
            features["signed"] = rng.choice([-1.0, -0.5, 0.25, 1.0])
        signal = (
            features["dense"]
            + 2 * features.get("signed", 0)
            + (features["narrow"] > 1.007)
        )
        return Movie(int(signal + rng.gauss(0, 1) > 0.5), features)

    return [generate_movie() for _ in range(count)]


def generate_movies_with_tied_splits(seed):
    """Generate a few movies with low-cardinality features so that many candidate splits tie."""
    rng = random.Random(seed)
    values_by_feature = {
        name: rng.sample([-2.0, -0.5, 0.0, 1e-8, 1.0, 3.0], 3) for name in "abc"
    }
    return [
        Movie(
            rng.randrange(2),
            {name: rng.choice(values) for name, values in values_by_feature.items()},
        )
        for _ in range(rng.randrange(4, 25))
    ]


CASES = {
    "step": (make_single_feature_movies([0] * 6 + [1] * 6), TreeOptions()),
    "leaf size moves the cut": (
        make_single_feature_movies([0] * 11 + [1]),
        TreeOptions(max_depth=1),
    ),
    "tied thresholds": (
        make_single_feature_movies([0] * 3 + [1] * 6 + [0] * 3),
        TreeOptions(max_depth=1),
    ),
    "tied features": (
        expand_movie_groups((3, 0, {}), (3, 1, {"é": 1.0, "z": 1.0, "Z": 5.0})),
        TreeOptions(),
    ),
    "leaves of one class": (
        expand_movie_groups((6, 0, {}), (4, 0, {"x": 1.0}), (2, 1, {"x": 1.0})),
        TreeOptions(),
    ),
    "no gain at the root": (
        expand_movie_groups(
            (3, 0, {}),
            (3, 1, {"a": 1.0}),
            (3, 1, {"b": 1.0}),
            (3, 0, {"a": 1.0, "b": 1.0}),
        ),
        TreeOptions(),
    ),
    "values too close": (
        expand_movie_groups((3, 0, {"x": 1.0}), (3, 1, {"x": 1 + 1e-8})),
        TreeOptions(),
    ),
    "no zero between the signs": (
        expand_movie_groups((3, 0, {"x": -1.0}), (3, 1, {"x": 3.0})),
        TreeOptions(),
    ),
    "pure": (make_single_feature_movies([1] * 8), TreeOptions()),
    "too few": (make_single_feature_movies([0, 1, 0, 1, 1]), TreeOptions()),
    "no movies": ([], TreeOptions()),
    "no depth": (noisy(1, 30), TreeOptions(max_depth=0)),
    "noisy": (noisy(2, 300), TreeOptions(max_depth=4, min_leaf=1)),
    "large leaves": (noisy(3, 300), TreeOptions(max_depth=4, min_leaf=40)),
    **{
        f"ties {seed}": (
            generate_movies_with_tied_splits(seed),
            TreeOptions(4, 1 + seed % 3),
        )
        for seed in range(200)
    },
}


def create_training_df(spark, movies_per_tree):
    records = [
        {"movie_id": movie_id, **movie._asdict(), "tree_ids": [tree_id]}
        for tree_id, movies in enumerate(movies_per_tree)
        for movie_id, movie in enumerate(movies)
    ]
    schema = "movie_id BIGINT, label INT, features MAP<STRING, DOUBLE>, tree_ids ARRAY<BIGINT>"
    return create_local_df(spark, records, schema)


@pytest.fixture(params=["small", "large"])
def either_size(request, monkeypatch):
    """Run a test twice: with defaults, then with single-task windows and broadcasts disabled."""
    if request.param == "large":
        monkeypatch.setattr(split_search, "ROWS_PER_WINDOW", 0)
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)


def test_batch_trained_trees_match_brute_force(spark, either_size):
    examples = prepare_examples(
        create_training_df(spark, [movies for movies, _ in CASES.values()])
    )
    options_by_tree = dict(enumerate(options for _, options in CASES.values()))
    trees_df = grow_trees(examples, options_by_tree).trees.table
    nodes = collect_rows(node_table(trees_df).drop("node_no", "node_depth"))
    importance_rows = feature_importances(trees_df).collect()
    for tree_id, (name, (movies, options)) in enumerate(CASES.items()):
        expected = brute_force.fit_tree(movies, options.max_depth, options.min_leaf)
        actual_nodes = [
            {**node, "tree_id": name} for node in nodes if node["tree_id"] == tree_id
        ]
        assert_same_rows(
            actual_nodes, [{**node, "tree_id": name} for node in expected.values()]
        )
        importances = {
            row.feature: row.importance
            for row in importance_rows
            if row.tree_id == tree_id
        }
        assert importances == pytest.approx(
            brute_force.compute_importances(expected)
        ), name


@pytest.mark.parametrize(
    ("case", "nodes", "root"),
    [
        ("step", 3, ("x", 6.5)),
        ("leaf size moves the cut", 3, ("x", 9.5)),
        ("tied thresholds", 3, ("x", 3.5)),
        ("tied features", 3, ("Z", 2.5)),
        ("leaves of one class", 3, ("x", 0.5)),
        ("no gain at the root", 7, ("a", 0.5)),
        ("values too close", 1, (None, None)),
        ("no zero between the signs", 3, ("x", 1.0)),
    ],
)
def test_brute_force_matches_hand_computed_trees(case, nodes, root):
    movies, options = CASES[case]
    tree = brute_force.fit_tree(movies, options.max_depth, options.min_leaf)
    assert (len(tree), (tree["T"]["feature"], tree["T"]["threshold"])) == (nodes, root)


def assert_best_splits(rows, movies, tolerance=0.0):
    best_splits = brute_force.best_cut_of_each_feature(movies, 3)
    assert sorted(row.feature for row in rows) == sorted(best_splits)
    for row in rows:
        candidates = {
            split.left_rows: split
            for split in brute_force.list_candidate_splits(movies, row.feature, 3)
        }
        expected = candidates[row.left_rows] if tolerance else best_splits[row.feature]
        assert (row.threshold, row.split_gini) == pytest.approx(
            (expected.threshold, expected.split_gini)
        )
        assert row.split_gini <= best_splits[row.feature].split_gini + tolerance + 1e-12
        assert (row.left_rows, row.left_good) == (
            expected.left_rows,
            expected.left_good,
        )
        assert row.left_rows + row.right_rows == len(movies)
        assert row.left_good + row.right_good == sum(movie.label for movie in movies)


@pytest.mark.parametrize("tolerance", [0.0, 0.001])
def test_best_split_per_feature_is_within_tolerance(spark, either_size, tolerance):
    movies = noisy(4, 3000)
    rows = find_best_split_per_feature(
        create_training_df(spark, [movies]), 3, tolerance
    ).collect()
    assert_best_splits(rows, movies, tolerance)


def load_movies_with_tag_counts(data_dir, top_n):
    feature_rows = run_sql(features_sql.build_counted_tag_values_query(top_n), data_dir)
    return list(brute_force.build_movies(feature_rows).values())


@pytest.mark.parametrize("folder", ["larger_data_dir", "awkward_dir"])
def test_best_split_per_feature(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = training.best_split_per_feature(spark, data_dir).collect()
    assert_best_splits(rows, load_movies_with_tag_counts(data_dir, 10))


@pytest.mark.parametrize("folder", ["larger_data_dir", "planted_dir"])
def test_approx_best_splits(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = training.approx_best_splits(spark, data_dir).collect()
    assert_best_splits(
        rows, load_movies_with_tag_counts(data_dir, 1000), tolerance=0.001
    )


@pytest.mark.parametrize("folder", ["larger_data_dir", "awkward_dir"])
def test_tree_fit_exact(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    movies = brute_force.build_movies(run_sql(features_sql.FEATURE_MATRIX, data_dir))
    expected = brute_force.fit_tree(list(movies.values()))
    assert_same_rows(
        training.tree_fit_exact(spark, data_dir, str(tmp_path)), [*expected.values()]
    )
    saved_tree_df = Store(spark, str(tmp_path)).read(training.TREE)
    predictions_df = (
        Forest.of(saved_tree_df)
        .predict(create_training_df(spark, [movies.values()]))
        .orderBy("movie_id")
    )
    assert [row.predicted for row in predictions_df.collect()] == [
        brute_force.find_leaf(expected, movie)["predicted"] for movie in movies.values()
    ]


def test_tree_fit_wide_tags(spark, planted_dir):
    expected = brute_force.fit_tree(
        load_movies_with_tag_counts(planted_dir, 1000), max_depth=8
    )
    assert_same_rows(
        training.tree_fit_wide_tags(spark, planted_dir), [*expected.values()]
    )
