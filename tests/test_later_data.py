"""Tests for backtests, saved models and experiment reports against a brute-force reference."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from cinegrove.options import FeatureOptions
from cinegrove.plans.model import Model
from cinegrove.queries import experiments, features_sql, training
from cinegrove.sources.store import Store
from tests import awkward, brute_force, planted
from tests.compare import assert_same_rows, run_sql
from tests.folders import read_rows, write_tables

EVENT_TABLES = ("ratings", "movie_tags")
SCALAR_FEATURES = ("tag_count", "max_day_interacts", "total_interacts")


def get_event_year(event: tuple) -> int | None:
    return (
        None
        if event[3] is None
        else (datetime(1970, 1, 1) + timedelta(seconds=event[3])).year
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir", "empty_dir"])
def test_backtest_evaluates_each_year_on_point_in_time_snapshot(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    dated_events = {
        name: [row for row in read_rows(data_dir, name) if get_event_year(row)]
        for name in EVENT_TABLES
    }
    expected, prev_snapshot = [], {}
    for year in sorted(
        {get_event_year(row) for rows in dated_events.values() for row in rows}
    ):
        tables = {
            name: [row for row in dated_events[name] if get_event_year(row) <= year]
            for name in EVENT_TABLES
        }
        tables["movies"] = read_rows(data_dir, "movies")
        snapshot_dir = write_tables(tmp_path / str(year), tables)
        snapshot = brute_force.build_movies(
            run_sql(features_sql.FEATURE_MATRIX, snapshot_dir)
        )
        train_set = list(prev_snapshot.values())
        test_set = [snapshot[n] for n in snapshot.keys() - prev_snapshot.keys()]
        if train_set and test_set:
            tree = brute_force.fit_tree(train_set)
            train_metrics, test_metrics = brute_force.score(
                tree, train_set
            ), brute_force.score(tree, test_set)
            row = {
                "test_year": year,
                "train_rows": len(train_set),
                "test_rows": len(test_set),
            }
            row |= {
                f"test_{name}": test_metrics[name]
                for name in ("acc", "precision", "recall")
            }
            expected.append(row | {"train_acc": train_metrics["acc"]})
        prev_snapshot = snapshot
    assert expected or folder != "data_dir"
    assert_same_rows(training.yearly_backtest(spark, data_dir), expected)


def test_deliveries_are_scored_with_fitted_tags_and_bin_edges(spark, tmp_path):
    # Refitting would rank the new tag first, and the new maximum would shift every bin edge.
    raw_lines = [("tags.csv", "1,5000,brand new,0")] * 300 + [
        ("ratings.csv", "1,5001,5,0")
    ] * 300
    raw_lines += [("movies.csv", f"{n},New,Drama") for n in (5000, 5001, 5002)]
    raw_lines += [
        ("tags.csv", "1,5002,Tag-0,"),
        ("movies.csv", "1000,Other,Drama"),
        ("tags.csv", "x"),
    ]
    lines = [(n, 1, name, n, text) for n, (name, text) in enumerate(raw_lines, 2)]
    data_dir = write_tables(tmp_path / "data", planted.tables() | {"csv_lines": lines})
    scored_df = training.train_and_score_deliveries(
        spark, data_dir, str(tmp_path / "output")
    )
    rows_by_id = {row.movie_id: row for row in scored_df.collect()}

    feature_rows = run_sql(features_sql.FEATURE_TABLE_HASHED_TAGS_BINNED, data_dir)
    movies = brute_force.build_movies(feature_rows)
    tree = brute_force.fit_tree(list(movies.values()))
    fitted_features = Model.load(Store(spark, str(tmp_path / "output"))).features
    max_bin = max(movie.features["total_interacts"] for movie in movies.values())
    non_genre_features = {
        name: x
        for name, x in movies[1000].features.items()
        if not name.startswith("genre:")
    }
    for movie_id, base_features in {
        1000: non_genre_features,
        5000: {},
        5001: {"max_day_interacts": 2},
    }.items():
        movies[movie_id] = brute_force.Movie(0, base_features | {"genre:drama": 1})
    movies[5001].features["total_interacts"] = max_bin

    assert fitted_features.options == FeatureOptions("hashed", binned=True)
    assert len(rows_by_id) == len(planted.tables()["movies"]) + 3 and rows_by_id[5002][
        1:4
    ] == (1, 0, 0)
    for movie_id, movie in movies.items():
        leaf = brute_force.find_leaf(tree, movie)
        scalars = (movie.features.get(name, 0) for name in SCALAR_FEATURES)
        prediction = (
            leaf["node_path"],
            leaf["good_rows"] / leaf["row_count"],
            leaf["predicted"],
        )
        assert rows_by_id[movie_id] == (movie_id, *scalars, *prediction)


def test_experiment_reports_are_built_from_result_folders(spark, planted_dir, tmp_path):
    splits = brute_force.group_folds_by_round(read_rows(planted_dir, "saved_splits"))
    expected = []
    sql_by_top_n = {
        0: features_sql.FEATURE_MATRIX,
        10: features_sql.FEATURE_TABLE_COUNTED_TAGS,
    }
    for top_n, sql in sql_by_top_n.items():
        movies = brute_force.build_movies(run_sql(sql, planted_dir))
        accuracies, importance_sums = [], Counter()
        for fold_assignments in splits.values():
            folds = brute_force.cross_validate(movies, fold_assignments)
            best_fold = folds[brute_force.best_fold(folds)]
            accuracies.append(best_fold.test["acc"])
            importance_sums.update(brute_force.compute_importances(best_fold.tree))
        row = dict(
            tag_mode="counted" if top_n else "none",
            top_n=top_n,
            max_depth=3,
            min_leaf=3,
        )
        row |= dict(log_status="complete", logged_rounds=3, wrong_best_rounds=0)
        row |= dict(min_test_acc=min(accuracies), max_test_acc=max(accuracies))
        row |= dict(
            mean_test_acc=sum(accuracies) / 3, used_features=sorted(importance_sums)
        )
        expected.append(
            row
            | {
                "mean_importances": [
                    importance_sums[name] / 3 for name in sorted(importance_sums)
                ]
            }
        )
    for _ in range(2):
        report_df = experiments.experiments_to_reports(
            spark, planted_dir, str(tmp_path / "my results")
        )
        assert_same_rows(report_df, expected)


def test_experiments_without_splits_are_complete_and_have_no_scores(spark, tmp_path):
    data_dir = write_tables(tmp_path, awkward.TABLES | {"saved_splits": []})
    rows = experiments.experiments_to_reports(spark, data_dir).collect()
    assert [row[4:] for row in rows] == [
        ("complete", 0, 0, None, None, None, [], [])
    ] * 2
