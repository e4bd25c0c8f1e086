"""Tests for rerunning jobs on the same output directory with unchanged or incremental input."""

from functools import cache
from pathlib import Path

import pytest

from cinegrove.plans import incremental
from cinegrove.plans.deliveries import QUARANTINE
from cinegrove.plans.log_archive import EXPERIMENT_REPORTS, FOLDER_LOGS, UNREADABLE_LOGS
from cinegrove.queries import (
    deliveries,
    deliveries_sql,
    features,
    features_sql,
    predictions,
    predictions_sql,
    run_logs,
    run_logs_sql,
)
from cinegrove.sources.store import Store
from cinegrove.sources.tables import get_table_path
from tests import awkward
from tests.compare import assert_same_rows, run_sql
from tests.folders import write_tables


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture
def run(spark, store, tmp_path_factory):
    """Run a job against the shared store, using the edge-case tables with optional overrides.

    A table's files are reused across runs as long as its rows are unchanged.
    """
    data_dir = tmp_path_factory.mktemp("data")

    @cache
    def write_table_once(name, rows):
        return get_table_path(
            write_tables(tmp_path_factory.mktemp(name), {name: rows}), name
        )

    def run_job(job, **table_overrides):
        for name, rows in (
            awkward.TABLES | table_overrides | {"saved_trees": ()}
        ).items():
            link = Path(get_table_path(data_dir, name))
            link.unlink(missing_ok=True)
            link.symlink_to(write_table_once(name, tuple(rows)))
        return job(spark, str(data_dir), store.folder.path)

    return run_job


def delivery(delivery_id):
    return [line for line in awkward.CSV_LINES if line[1] == delivery_id]


def test_features_are_rebuilt_only_when_sources_or_options_change(
    spark, store, tmp_path
):
    data_dir = write_tables(tmp_path / "data", awkward.TABLES)

    def run_and_get_version(job, sql):
        assert_same_rows(
            job(spark, data_dir, store.folder.path), run_sql(sql, data_dir)
        )
        return store.snapshot().version

    default_args = features.feature_table_default, features_sql.FEATURE_TABLE_DEFAULT
    assert run_and_get_version(*default_args) == run_and_get_version(*default_args) == 1
    write_tables(tmp_path / "data", {"ratings": [(1, 11, 5.0, 0)]})
    assert run_and_get_version(*default_args) == 2
    assert (
        run_and_get_version(
            features.feature_table_binned, features_sql.FEATURE_TABLE_BINNED
        )
        == 3
    )


def test_deliveries_are_applied_exactly_once_despite_reordering_and_failure(
    run, store, awkward_dir, monkeypatch
):
    run(features.feature_table_incremental, csv_lines=delivery(200))

    def crash(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(incremental, "refresh_labelled", crash)
        run(features.feature_table_incremental)
    run(features.feature_table_incremental)
    version = store.snapshot().version

    expected = run_sql(features_sql.FEATURE_TABLE_INCREMENTAL, awkward_dir)
    assert_same_rows(run(features.feature_table_incremental), expected)
    assert_same_rows(
        store.read(QUARANTINE), run_sql(deliveries_sql.CSV_QUARANTINE, awkward_dir)
    )
    with pytest.raises(ValueError, match="delivery 200"):
        run(features.feature_table_incremental, csv_lines=delivery(200)[:-1])
    assert store.snapshot().version == version


def test_incremental_rerun_detects_base_table_changes(spark, store, tmp_path):
    for tables in (awkward.TABLES, {"ratings": [(1, 1, 5.0, 0)]}):
        data_dir = write_tables(tmp_path / "data", tables)
        features_df = features.feature_table_incremental(
            spark, data_dir, store.folder.path
        )
    assert_same_rows(
        features_df, run_sql(features_sql.FEATURE_TABLE_INCREMENTAL, data_dir)
    )


def test_previous_upserts_take_precedence_over_new_base_catalog(run, tmp_path):
    movies = [
        (movie[0], "Retitled", "Drama") for movie in awkward.TABLES["movies"][:-1]
    ]
    run(deliveries.catalog_upsert)
    catalog_df = run(deliveries.catalog_upsert, movies=movies, csv_lines=[])
    data_dir = write_tables(tmp_path / "data", awkward.TABLES | {"movies": movies})
    assert_same_rows(catalog_df, run_sql(deliveries_sql.CATALOG_UPSERT, data_dir))


def test_threshold_change_relabels_unchanged_movies(run):
    features_df = run(
        features.feature_table_incremental,
        ratings=[(1, 1, 2.0, 0), (1, 2, 3.0, 0)],
        csv_lines=[(1, 1, "ratings.csv", 2, "1,99,5.0,0")],
    )
    assert sorted(
        features_df.select("movie_id", "previous_label", "label").collect()
    ) == [
        (1, 0, 0),
        (2, 1, 0),
    ]


def test_older_delivery_does_not_overwrite_newer_catalog_entry(run, awkward_dir):
    for delivery_id in (200, 100, 100):
        catalog_df = run(deliveries.catalog_upsert, csv_lines=delivery(delivery_id))
    assert_same_rows(catalog_df, run_sql(deliveries_sql.CATALOG_UPSERT, awkward_dir))


def test_csv_loads_share_quarantine_table(run, store, awkward_dir):
    load_jobs = [
        deliveries.load_movies_csv,
        deliveries.load_ratings_csv,
        deliveries.load_tags_csv,
    ]
    for job in [*load_jobs, load_jobs[0]]:
        run(job)
    assert_same_rows(
        store.read(QUARANTINE), run_sql(deliveries_sql.CSV_QUARANTINE, awkward_dir)
    )


@pytest.mark.parametrize("days", [(1, 2, 2), (2, 1)])
def test_keeps_latest_experiment_per_folder_regardless_of_load_order(
    run, store, awkward_dir, days
):
    for day in days:
        logs = [log for log in awkward.RUN_LOGS if log[2].day == day]
        latest_df = run(run_logs.run_log_replace, run_logs=logs)
    assert_same_rows(latest_df, run_sql(run_logs_sql.RUN_LOG_REPLACE, awkward_dir))
    folder_log = store.read(FOLDER_LOGS).where("output_folder = 'shrinks'").first()
    assert (
        folder_log.options.tag_nums,
        folder_log.rounds[1].feature_importance["007"],
    ) == (99, 0.25)


def test_trial_rerun_overwrites_only_its_own_log(run, awkward_dir):
    run(predictions.round_summary_log, prediction_log=[("tied", 9, 0, 1, "test", 1, 1)])
    run(predictions.round_summary_log)
    rerun_rows = [row for row in awkward.PREDICTION_LOG if row[0] == "tied"]
    log_df = run(predictions.round_summary_log, prediction_log=rerun_rows)
    assert_same_rows(log_df, run_sql(predictions_sql.ROUND_SUMMARY_LOG, awkward_dir))


def test_unreadable_logs_are_quarantined_and_reports_retain_options(run, store):
    run(run_logs.experiment_report)
    summary_json_by_id = {log[0]: log[4] for log in awkward.RUN_LOGS}
    quarantined_df = store.read(UNREADABLE_LOGS).select(
        "experiment_id", "reason", "summary_json"
    )
    assert sorted(quarantined_df.collect()) == [
        (n, "missing" if n == 8 else "unreadable", summary_json_by_id[n])
        for n in (3, 8, 9, 11, 12)
    ]
    assert (
        store.read(EXPERIMENT_REPORTS)
        .where("experiment_id = 2")
        .first()
        .options.tag_nums
        == 99
    )
