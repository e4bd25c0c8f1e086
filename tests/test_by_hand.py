"""Tests for audits, reports and scoring jobs against hand-computed results on synthetic data."""

import json
from datetime import datetime, timezone

import pytest

from cinegrove.operators.activity import tag_measures
from cinegrove.operators.audits import row_counts
from cinegrove.operators.labels import rated_movies
from cinegrove.operators.tags import coverage_by_cutoff
from cinegrove.queries import (
    deliveries,
    features,
    labels,
    predictions,
    run_logs,
    saved_trees,
    tags,
)
from cinegrove.sources.tables import read_movie_data
from tests.awkward import SECONDS_PER_DAY
from tests.folders import write_tables


def make_stump_nodes(feature, threshold, left_counts, right_counts):
    split = dict(feature=feature, threshold=threshold, left_no=1, right_no=2)
    counts = [
        (left_counts[0] + right_counts[0], left_counts[1] + right_counts[1]),
        left_counts,
        right_counts,
    ]
    nodes = [
        dict(node_no=n, bad_rows=bad, good_rows=good)
        for n, (bad, good) in enumerate(counts)
    ]
    return [nodes[0] | split, *nodes[1:]]


def make_experiment_row(experiment_id, with_tags, tag_nums, *rounds):
    options = dict(
        data_folder="d", depth=3, min_leaf_samples=2, hash_tags=True, kbeans=False
    )
    options |= dict(with_tags=with_tags, tag_nums=tag_nums)
    started_at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    return experiment_id, "out", started_at, json.dumps(options), json.dumps(rounds)


# Mean ratings for movies 1-4 are 4.5, 2, null and 4, plus 1.5 for an ID missing from the catalog.
# The threshold is therefore 3, and movies 1 and 4 are above it.
TABLES = {
    "movies": [
        (1, "", "Drama|War"),
        (2, "", "Drama"),
        (3, "", None),
        (4, "", "War|War"),
    ]
    + [(5, None, "War"), (6, "", "Drama")],
    "ratings": [
        (1, 1, 5.0, 0),
        (1, 1, 4.0, SECONDS_PER_DAY),
        (None, 2, 2.0, 0),
        (1, 3, float("nan"), None),
    ]
    + [(1, 4, 4.0, 0), (1, 99, 1.5, 0), (1, None, None, 0)],
    "movie_tags": [
        (1, 1, "so-so", 0),
        (1, 2, "So So", 0),
        (1, 5, "so so", 0),
        (1, 1, "fun", None),
    ]
    + [(1, 98, "fun", 0), (1, None, "fun", 0), (1, 4, None, 0), (1, None, "lost", 0)],
    "saved_trees": [
        (1, "m", 0, make_stump_nodes("genre:war", 0.5, (3, 1), (0, 4))),
        (2, "m", 1, make_stump_nodes("total_interacts", 2.0, (2, 2), (1, 3))),
        (3, "m", 2, make_stump_nodes("genre:gone", 0.5, (1, 2), (1, 0))),
    ],
    "prediction_log": [
        ("t", 0, *row)
        for row in [
            (0, 5, "validation", 1, 1),
            (0, 6, "validation", 1, 0),
            (0, 1, "test", 1, 1),
        ]
        + [
            (1, 3, "validation", 0, 0),
            (1, 7, "validation", 0, None),
            (1, 99, "test", 0, 0),
        ]
        + [
            (1, 1, "test", 1, 0),
            (1, 1, "test", 1, 0),
            (1, 2, "test", 0, 1),
            (1, 4, "test", 1, 1),
        ]
    ],
    "run_logs": [
        make_experiment_row(
            1, False, 10, dict(best_model_index=1, train_acc=[0.9, 0.8], test_acc=0.5)
        ),
        make_experiment_row(
            2,
            False,
            99,
            dict(test_acc=0.6),
            dict(test_acc=1.0, feature_importance={"a": 1}),
        ),
        make_experiment_row(
            3, True, 99, dict(test_acc=0.7, feature_importance={"a": 0.0, "b": 0.25})
        ),
    ],
    "csv_lines": [
        (n, 1, "ratings.csv", n, text)
        for n, text in enumerate(
            ["userId,movieId,rating,timestamp", "1,NA,3,1e5", '2,"5",.5'], 1
        )
    ]
    + [(4, 1, "ratings.csv", 4, "x,x,x,x,x")],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by_hand"), TABLES)


def assert_rows_approx_equal(df, expected):
    assert sorted(df.collect()) == [pytest.approx(row) for row in expected]


def test_label_threshold_includes_uncatalogued_ids(spark, folder):
    assert_rows_approx_equal(
        labels.label_threshold(spark, folder), [(3.0, 4, 2, 2, 0.5)]
    )


def test_unmatched_movies_lists_unrated_and_uncatalogued_ids(spark, folder):
    unrated = [(5, "unrated", None, 0, 1), (6, "unrated", "", 0, 0)]
    uncatalogued = [(98, "uncatalogued", None, 0, 1), (99, "uncatalogued", None, 1, 0)]
    assert_rows_approx_equal(
        labels.unmatched_movies(spark, folder), unrated + uncatalogued
    )


def test_missing_value_audit_covers_inputs_and_features(spark, folder):
    audit_df = labels.missing_value_audit(spark, folder)
    assert_rows_approx_equal(
        audit_df.where("missing_count > 0"),
        [
            ("features", "max_day_interacts", 4, 1),
            ("features", "mean_day_interacts", 4, 1),
            ("features", "mean_rating", 4, 1),
            ("features", "total_interacts", 4, 1),
            ("features", "var_day_interacts", 4, 3),
            ("movie_tags", "epoch_s", 8, 1),
            ("movie_tags", "movie_id", 8, 2),
            ("movie_tags", "tag", 8, 1),
            ("movies", "genres", 6, 1),
            ("movies", "title", 6, 1),
            ("ratings", "epoch_s", 7, 1),
            ("ratings", "movie_id", 7, 1),
            ("ratings", "rating", 7, 2),
            ("ratings", "user_id", 7, 1),
        ],
    )


def test_row_counts_and_coverage_at_tag_cutoff(spark, folder):
    data = read_movie_data(spark, folder)
    assert_rows_approx_equal(
        labels.dataset_counts(spark, folder), [(6, 7, 8, 4, 4, 8, 4, 3)]
    )
    assert_rows_approx_equal(row_counts(data, top_n=2), [(6, 7, 8, 4, 2, 6, 4, 2)])
    coverage_df = coverage_by_cutoff(
        tag_measures(data.tags), rated_movies(data.movies, data.ratings), [1, 9]
    )
    assert_rows_approx_equal(
        coverage_df, [(1, 1, 3, 37.5, 2, 50), (9, 4, 6, 75, 3, 75)]
    )


def test_cumulative_share_is_relative_to_all_tag_rows(spark, folder):
    assert_rows_approx_equal(
        tags.tag_cumulative_share(spark, folder),
        [
            ("__tag__FUN", 2, 2, 5, 62.5),
            ("__tag__LOST", 4, 0, 6, 75),
            ("__tag__SO_SO", 1, 3, 3, 37.5),
            ("__tag__nan", 3, 1, 6, 75),
        ],
    )


def test_hash_collisions_list_terms_in_same_bucket(spark, tmp_path):
    # "afk" and "ffm" hash to -345747456 and 1187073024, both multiples of 1024.
    folder = write_tables(tmp_path, {"movie_tags": [(1, 1, "/afk/AFK/ffm", 0)] * 2})
    collisions_df = tags.tag_hash_collisions(spark, folder).where("bucket_no = 0")
    assert_rows_approx_equal(collisions_df, [("afk", 0, -1, 4, 2), ("ffm", 0, 1, 2, 2)])


def test_label_rates_count_each_movie_once_per_term(spark, folder):
    assert_rows_approx_equal(
        features.label_rate_by_term(spark, folder),
        [
            ("genre:drama", 2, 1, 0.5, 0.5),
            ("genre:nan", 1, 0, 0, 2 / 3),
            ("genre:war", 2, 2, 1, 0),
            ("tag:__tag____tag__fun", 1, 1, 1, 1 / 3),
            ("tag:__tag____tag__nan", 1, 1, 1, 1 / 3),
            ("tag:__tag____tag__so_so", 2, 1, 0.5, 0.5),
        ],
    )


def test_feature_matrix_indexes_genres_first(spark, folder):
    assert_rows_approx_equal(
        features.feature_matrix(spark, folder)
        .where("movie_id = 1")
        .drop("movie_id", "label"),
        [
            (0, "genre:drama", 1),
            (2, "genre:war", 1),
            (3, "max_day_interacts", 2),
            (4, "mean_day_interacts", 1.5),
            (5, "var_day_interacts", 0.5),
            (6, "total_interacts", 3),
        ],
    )


def test_saved_trees_score_current_movies(spark, folder):
    assert_rows_approx_equal(
        saved_trees.saved_tree_evaluation(spark, folder).drop("model_name", "fold_no"),
        [
            (1, 2, 0, 0, 2, 1, 1, 1, True),
            (2, 1, 0, 1, 2, 0.75, 1, 0.5, False),
            (3, 2, 2, 0, 0, 0.5, 0.5, 1, False),
        ],
    )
    assert_rows_approx_equal(
        saved_trees.saved_tree_nodes(spark, folder)
        .where("tree_id = 2")
        .drop("tree_id"),
        [
            (0, "T", 0, "total_interacts", 2, 8, 15 / 32, 1, 4, 2),
            (1, "TL", 1, None, None, 4, 0.5, 0, 3, 1),
            (2, "TR", 1, None, None, 4, 0.375, 1, 1, 1),
        ],
    )
    votes_df = saved_trees.unrated_movie_predictions(spark, folder)
    assert_rows_approx_equal(votes_df, [("m", 5, 2, 1), ("m", 6, 1, 0)])


def test_best_fold_selection_and_holdout_errors(spark, folder):
    assert_rows_approx_equal(
        predictions.best_fold_selection(spark, folder),
        [("t", 0, 1, 1, 0.5, 0.75, 0.75)],
    )
    errors_df = predictions.holdout_errors_by_genre(spark, folder)
    assert_rows_approx_equal(
        errors_df, [("t", "drama", 2, 1, 1, 0), ("t", "war", 2, 0, 1, 0.5)]
    )


def test_run_log_reports(spark, folder):
    folds_df = run_logs.run_log_scan(spark, folder).where(
        "experiment_id = 1 and fold_no < 3"
    )
    expected = [(0, False, 0.9), (1, True, 0.8), (2, False, None)]
    assert_rows_approx_equal(
        folds_df.select("fold_no", "is_best", "train_acc"), expected
    )
    assert_rows_approx_equal(
        run_logs.accuracy_by_split(spark, folder).where("experiment_id = 1"),
        [
            (1, "R1", "test", 0.5),
            (1, "R1", "train", 0.8),
            (1, "R1", "validation", None),
        ],
    )
    assert_rows_approx_equal(
        run_logs.options_leaderboard(spark, folder),
        [
            ("d", 3, 2, "hashed", 99, False, 1, 1, 0.7, 0.7, 0.7),
            ("d", 3, 2, "none", 0, False, 2, 3, 0.7, 0.5, 1),
        ],
    )
    stability_df = run_logs.logged_importance_stability(spark, folder)
    assert_rows_approx_equal(
        stability_df, [(2, "a", 2, 1, 0.5, 1), (3, "b", 1, 1, 0.25, 0.25)]
    )


def test_delivery_type_inference_uses_strict_numeric_formats(spark, folder):
    assert_rows_approx_equal(
        deliveries.csv_column_types(spark, folder).drop("delivery_id", "file_name"),
        [
            ("movieId", "double", 2, 1),
            ("rating", "string", 2, 0),
            ("timestamp", "string", 2, 1),
            ("userId", "bigint", 2, 0),
        ],
    )
