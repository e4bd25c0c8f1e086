"""Tests that streams match the batch result despite out-of-order data, restarts and replays."""

import random
import shutil
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cinegrove.operators.sampling import assign_splits
from cinegrove.options import SplitOptions, TreeOptions
from cinegrove.queries import deliveries_sql, features_sql, labels, streams, streams_sql
from cinegrove.sources.store import Transaction
from cinegrove.sources.tables import read_table, stream_table
from cinegrove.streaming.aggregates import DailyActivityStream, TopTagsStream
from cinegrove.streaming.ingest import CsvIngest
from cinegrove.streaming.models import RescoringStream, RetrainingStream
from tests import awkward, brute_force
from tests.compare import assert_same_rows, run_sql
from tests.folders import read_rows, write_tables

EVENT_TABLES = ["ratings", "movie_tags"]


def write_incremental_batches(
    target_dir: Path, source_dir: str, streamed_tables: list[str], parts: int
):
    """Write the streamed tables in randomized batches, yielding the data directory after each."""
    write_tables(
        target_dir,
        {name: read_rows(source_dir, name) for name in ("movies", "saved_trees")},
    )
    tables = {name: read_rows(source_dir, name) for name in streamed_tables}
    for rows in tables.values():
        random.Random(5).shuffle(rows)
    for batch_id in range(parts):
        yield write_tables(
            target_dir, {name: rows[batch_id::parts] for name, rows in tables.items()}
        )


def run_with_injected_failure(monkeypatch, run_stream, after_commit: bool) -> None:
    """Run a stream, injecting a failure just before or just after it commits a batch."""
    original_commit = Transaction.commit

    def failing_commit(txn):
        if after_commit:
            original_commit(txn)
        raise ConnectionError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(Transaction, "commit", failing_commit)
        run_stream()


@pytest.mark.parametrize(
    ("name", "streamed", "after_commit"),
    [
        ("stream_daily_interactions", EVENT_TABLES, False),
        ("stream_daily_interactions", EVENT_TABLES, True),
        ("stream_movie_labels", ["ratings"], True),
        ("stream_top_tags", ["movie_tags"], False),
        ("stream_top_tags", ["movie_tags"], True),
        ("stream_classification_metrics", ["prediction_log"], True),
        ("stream_rescoring", EVENT_TABLES, True),
        ("stream_tag_features", EVENT_TABLES, True),
    ],
)
def test_events_are_processed_exactly_once_after_failure(
    spark, data_dir, tmp_path, monkeypatch, name, streamed, after_commit
):
    def run_stream():
        return getattr(streams, name)(
            spark, str(tmp_path / "data"), str(tmp_path / "output")
        )

    batches = write_incremental_batches(tmp_path / "data", data_dir, streamed, parts=3)
    next(batches)
    run_stream()
    next(batches)
    run_with_injected_failure(monkeypatch, run_stream, after_commit)
    next(batches)
    assert_same_rows(
        run_stream(), run_sql(getattr(streams_sql, name.upper()), data_dir)
    )


def test_csv_lines_are_ingested_exactly_once(spark, awkward_dir, tmp_path):
    for input_dir in write_incremental_batches(
        tmp_path / "data", awkward_dir, ["csv_lines"], parts=2
    ):
        counts_df = streams.stream_csv_ingest(
            spark, input_dir, str(tmp_path / "output")
        )
        assert_same_rows(counts_df, run_sql(streams_sql.STREAM_CSV_INGEST, input_dir))


@pytest.mark.parametrize(
    "lost", [["_stream/commits"], ["_stream/commits", "tables/_spark_metadata"]]
)
def test_csv_lines_are_ingested_exactly_once_after_mid_batch_failure(
    spark, awkward_dir, tmp_path, lost
):
    output_dir = tmp_path / "output"
    for batch_id, input_dir in enumerate(
        write_incremental_batches(tmp_path / "data", awkward_dir, ["csv_lines"], 3)
    ):
        counts_df = streams.stream_csv_ingest(spark, input_dir, str(output_dir))
        # Delete these log entries to simulate a crash after the data files were written.
        for log_dir in lost if batch_id == 1 else ():
            (output_dir / log_dir / "1").unlink()
            (output_dir / log_dir / ".1.crc").unlink(missing_ok=True)
    assert_same_rows(counts_df, run_sql(streams_sql.STREAM_CSV_INGEST, input_dir))
    job = CsvIngest(spark, str(output_dir))
    assert_same_rows(
        job.table("ratings"), run_sql(deliveries_sql.LOAD_RATINGS_CSV, input_dir)
    )
    assert_same_rows(
        job.table("quarantine"), run_sql(deliveries_sql.CSV_QUARANTINE, input_dir)
    )


def test_tag_features_backfill_new_top_tags_and_drop_evicted_tags(spark, tmp_path):
    steady_events = [(1, 1, f"steady {n}", 0) for n in range(9)] * 5
    first_batch = [
        (1, 2, "falling", 0),
        (1, 2, "falling", 0),
        (1, 3, "rising", 0),
        *steady_events,
    ]
    second_batch = [(1, 4, "rising", 0)] * 2
    tags_by_batch = []
    for tables in (
        awkward.TABLES | {"movie_tags": first_batch},
        {"movie_tags": second_batch},
    ):
        input_dir = write_tables(tmp_path / "data", tables)
        features_df = streams.stream_tag_features(
            spark, input_dir, str(tmp_path / "output")
        )
        expected = run_sql(streams_sql.STREAM_TAG_FEATURES, input_dir)
        assert_same_rows(features_df, expected)
        tags_by_batch.append(
            {(row["movie_id"], row["feature"].rpartition("_")[2]) for row in expected}
        )
    assert tags_by_batch[0] - tags_by_batch[1] == {(2, "falling")}
    assert tags_by_batch[1] - tags_by_batch[0] == {(3, "rising"), (4, "rising")}


def test_tag_features_count_duplicate_edge_case_events(spark, tmp_path):
    duplicate_events = {name: list(awkward.TABLES[name]) * 2 for name in EVENT_TABLES}
    for tables in (awkward.TABLES, duplicate_events):
        input_dir = write_tables(tmp_path / "data", tables)
        features_df = streams.stream_tag_features(
            spark, input_dir, str(tmp_path / "output")
        )
        assert_same_rows(
            features_df, run_sql(streams_sql.STREAM_TAG_FEATURES, input_dir)
        )


def test_running_stream_publishes_as_files_arrive(spark, awkward_dir, tmp_path):
    input_dir = write_tables(tmp_path / "data", dict.fromkeys(EVENT_TABLES, ()))
    job = DailyActivityStream(spark, str(tmp_path / "output"), every="100 milliseconds")
    query = job.start(*(stream_table(spark, input_dir, name) for name in EVENT_TABLES))
    try:
        for _ in write_incremental_batches(
            tmp_path / "data", awkward_dir, EVENT_TABLES, parts=2
        ):
            query.processAllAvailable()
            assert_same_rows(
                job.current(), run_sql(streams_sql.STREAM_DAILY_INTERACTIONS, input_dir)
            )
    finally:
        query.stop()


def test_restart_requires_same_options_and_checkpoint(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "output")
    copy_dir = str(tmp_path / "copy")
    streams.stream_top_tags(spark, awkward_dir, output_dir)
    tags_stream = stream_table(spark, awkward_dir, "movie_tags")
    with pytest.raises(ValueError, match="'top_n': 10"):
        TopTagsStream(spark, output_dir).start(tags_stream, top_n=20)
    shutil.copytree(output_dir, copy_dir, ignore=shutil.ignore_patterns("_stream"))
    with pytest.raises(ValueError, match="not the checkpoint"):
        TopTagsStream(spark, copy_dir).start(tags_stream, top_n=10)


def test_model_streams_reject_restart_with_different_trees_or_options(
    spark, awkward_dir, tmp_path
):
    movies_df, trees_df = (
        read_table(spark, awkward_dir, name) for name in ("movies", "saved_trees")
    )
    event_streams = [stream_table(spark, awkward_dir, name) for name in EVENT_TABLES]
    streams.stream_rescoring(spark, awkward_dir, votes_dir := str(tmp_path / "votes"))
    with pytest.raises(ValueError, match="was started with"):
        RescoringStream(spark, votes_dir).start(
            movies_df, trees_df.where("fold_no > 0"), *event_streams
        )
    streams.stream_retraining(
        spark, awkward_dir, models_dir := str(tmp_path / "models")
    )
    for overrides in (
        {"limits": TreeOptions(max_depth=1)},
        {"split": SplitOptions(folds=3)},
    ):
        with pytest.raises(ValueError, match="was started with"):
            RetrainingStream(spark, models_dir).start(
                movies_df, *event_streams, **overrides
            )


def test_retraining_uses_full_event_history(spark, planted_dir, tmp_path, monkeypatch):
    output_dir = str(tmp_path / "output")
    for round_no, input_dir in enumerate(
        write_incremental_batches(tmp_path / "data", planted_dir, EVENT_TABLES, parts=2)
    ):
        run_stream = partial(streams.stream_retraining, spark, input_dir, output_dir)
        run_with_injected_failure(monkeypatch, run_stream, after_commit=round_no == 0)
        training_log = sorted(run_stream().collect())
        trees = sorted(RetrainingStream(spark, output_dir).trees().collect())
        assert len(training_log) == len(trees) == round_no + 1

        splits = assign_splits(
            labels.movie_labels(spark, input_dir), [round_no]
        ).collect()
        movies = brute_force.build_movies(
            run_sql(features_sql.FEATURE_MATRIX, input_dir)
        )
        folds = brute_force.cross_validate(
            movies, brute_force.group_folds_by_round(splits)[round_no]
        )
        best_fold = folds[brute_force.best_fold(folds)]
        assert training_log[-1].best_fold == trees[-1].fold_no == folds.index(best_fold)
        assert training_log[-1].test_acc == pytest.approx(best_fold.test["acc"])
        assert trees[-1].nodes[0].feature == best_fold.tree["T"]["feature"]
