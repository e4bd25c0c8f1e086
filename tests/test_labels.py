"""Tests that a mean rating at the threshold is labeled 0 for any row order or partitioning."""

import random
from itertools import permutations

import pytest

from cinegrove.operators.labels import label_movies, rating_totals
from cinegrove.queries import features, streams
from cinegrove.session import create_local_df
from cinegrove.sources.tables import SCHEMAS
from tests.folders import write_tables

# The means are 1.9, 2.1 and 2.3, whose floating-point sum depends on the summation order.
RATINGS = {1: [2, 2, 2, 2, 1.5], 2: [2, 2, 2, 2, 2.5], 3: [2, 2, 2.5, 2.5, 2.5]}
MOVIES = [(movie_id, "", "") for movie_id in RATINGS]


def compute_movie_labels(spark, movie_ratings, num_partitions=1):
    records = [
        {"movie_id": movie_id, "rating": float(rating)}
        for movie_id, rating in movie_ratings
    ]
    ratings_df = create_local_df(spark, records, SCHEMAS["ratings"]).repartition(
        num_partitions
    )
    movies_df = ratings_df.select("movie_id").distinct()
    return sorted(label_movies(movies_df, rating_totals(ratings_df)).collect())


def collect_labels(df):
    return [row.label for row in df.orderBy("movie_id").collect()]


@pytest.mark.parametrize("tasks", [1, 4])
def test_mean_at_threshold_is_labeled_zero_in_full_build(spark, tasks):
    for order in permutations(RATINGS):
        rows = compute_movie_labels(
            spark, [(n, rating) for n in order for rating in RATINGS[n]], tasks
        )
        assert [(row.label, row.threshold) for row in rows] == [
            (0, 2.1),
            (0, 2.1),
            (1, 2.1),
        ]


@pytest.mark.parametrize("order", [(1, 3, 2), (2, 1, 3)])
def test_mean_at_threshold_is_labeled_zero_in_stream(spark, tmp_path, order):
    data_dir = write_tables(tmp_path / "data", {"movies": MOVIES})
    for n in order:
        write_tables(
            tmp_path / "data", {"ratings": [(1, n, rating, 0) for rating in RATINGS[n]]}
        )
        labels_df = streams.stream_movie_labels(
            spark, data_dir, str(tmp_path / "output")
        )
    assert collect_labels(labels_df) == [0, 0, 1] and labels_df.first().threshold == 2.1


def test_mean_at_threshold_is_labeled_zero_in_incremental_merge(spark, tmp_path):
    ratings = [(1, n, rating, 0) for n in (1, 3) for rating in RATINGS[n]]
    lines = [
        (n, 1, "ratings.csv", n, f"1,2,{rating},0")
        for n, rating in enumerate(RATINGS[2], 2)
    ]
    tables = {
        "movies": MOVIES,
        "ratings": ratings,
        "movie_tags": [],
        "csv_lines": lines,
    }
    features_df = features.feature_table_incremental(
        spark, write_tables(tmp_path, tables)
    )
    assert collect_labels(features_df) == [0, 0, 1]


def test_mean_of_arbitrary_float_ratings_is_order_independent(spark):
    rng = random.Random(1)
    values = [rng.uniform(0.1, 5) for _ in range(200)]
    rows = compute_movie_labels(
        spark, [(n, value) for n in range(20) for value in rng.sample(values, 200)]
    )
    assert {(row.mean_rating, row.label) for row in rows} == {(rows[0].threshold, 0)}


@pytest.mark.parametrize("unit", [1e-30, 1e12, 1e300])
def test_labels_handle_extreme_rating_magnitudes(spark, unit):
    rows = compute_movie_labels(spark, [(1, unit), (2, 8 * unit), (3, 0)])
    assert [row.label for row in rows] == [0, 1, 0]
    assert rows[0].threshold == pytest.approx(3 * unit, rel=1e-12, abs=0)


def test_transient_large_mean_leaves_no_rounding_error(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", {"movies": MOVIES})
    labels_by_batch = []
    for batch in ([(1, 1.0), (2, 3.0), (3, 6.0)], [(3, 3e12)], [(3, -3e12)]):
        write_tables(
            tmp_path / "data", {"ratings": [(1, n, rating, 0) for n, rating in batch]}
        )
        labels_df = streams.stream_movie_labels(
            spark, data_dir, str(tmp_path / "output")
        )
        labels_by_batch.append(collect_labels(labels_df))
    assert (
        labels_by_batch == [[0, 0, 1], [0, 0, 1], [0, 1, 0]]
        and labels_df.first().threshold == 2
    )
