"""Tests that refreshing with a small batch scans few stored rows and matches a full rebuild."""

import json
import random
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinegrove.plans import refresh
from cinegrove.queries import features, features_sql, streams, streams_sql
from cinegrove.sources.store import SORTED_PAGE_ROWS, Store
from tests.compare import assert_same_rows, run_sql
from tests.folders import write_tables

MOVIES, DAYS = 30_000, 10


@contextmanager
def rows_scanned(spark, folder):
    """Count the rows read by file scans inside the block, using a dedicated Spark event log."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    scan_counts = []
    try:
        yield scan_counts
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "log").open():
        stage = (
            json.loads(line)["Stage Info"]
            if '"SparkListenerStageCompleted"' in line
            else {}
        )
        if any(rdd["Name"] == "FileScanRDD" for rdd in stage.get("RDD Info", ())):
            metrics = {
                metric["Name"]: metric["Value"] for metric in stage["Accumulables"]
            }
            scan_counts.append(metrics.get("internal.metrics.input.recordsRead", 0))


@pytest.fixture
def data_folder(tmp_path):
    rng, folder = random.Random(1), tmp_path / "data"
    tables = {
        "movies": [(n, "", "Drama") for n in range(MOVIES)],
        "ratings": [
            (1, n, rng.uniform(1, 5), 86_400 * day)
            for n in range(MOVIES)
            for day in range(DAYS)
        ],
        "movie_tags": [
            (1, n, f"tag {int(rng.expovariate(0.2))}", 0) for n in range(MOVIES)
        ],
        "saved_trees": [(1, "leaf", 0, [dict(node_no=0, bad_rows=1, good_rows=2)])],
        "csv_lines": [],
    }
    write_tables(folder, tables)
    [catalog_path] = (folder / "movies.parquet").iterdir()
    pq.write_table(pq.read_table(catalog_path), catalog_path, row_group_size=1000)
    return folder


@pytest.mark.parametrize(
    ("job", "sql", "rows_per_movie"),
    [
        (
            features.feature_table_incremental,
            features_sql.FEATURE_TABLE_INCREMENTAL,
            0.75,
        ),
        (streams.stream_tag_features, streams_sql.STREAM_TAG_FEATURES, 0.75),
        (streams.stream_rescoring, streams_sql.STREAM_RESCORING, 0.2),
        (streams.stream_movie_labels, streams_sql.STREAM_MOVIE_LABELS, 0.5),
        # Retraining scans every movie's totals (for the threshold and for its feature row)
        # as well as its catalog entry.
        (streams.stream_retraining, None, 3.5),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_single_late_event_scans_few_rows(
    spark, data_folder, tmp_path, job, sql, rows_per_movie
):
    output_dir = str(tmp_path / "output")
    job(spark, str(data_folder), output_dir)
    if job is features.feature_table_incremental:
        write_tables(
            data_folder, {"csv_lines": [(1, 1, "ratings.csv", 2, "1,777,10,86400")]}
        )
    else:
        write_tables(data_folder, {"ratings": [(1, 777, 10.0, 86_400)]})
    with rows_scanned(spark, tmp_path) as scan_counts:
        result_df = job(spark, str(data_folder), output_dir)
    assert 0 < sum(scan_counts) < rows_per_movie * MOVIES
    if sql:
        id_range_filter = "movie_id BETWEEN 700 AND 3000"
        expected = run_sql(
            f"SELECT * FROM ({sql}) WHERE {id_range_filter}", str(data_folder)
        )
        assert_same_rows(result_df.where(id_range_filter), expected)


def test_daily_totals_are_clustered_by_movie_for_data_skipping(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    daily_df = session.range(200_000).selectExpr(
        "id % 2000 AS movie_id", "id DIV 2000 AS day", "id"
    )
    stored_df = Store(session, str(tmp_path / "output")).publish(
        refresh.DAILY_TOTALS, daily_df
    )
    assert len(stored_df.inputFiles()) > 4
    assert stored_df.select("movie_id", F.input_file_name()).distinct().count() == 2000
    with rows_scanned(spark, tmp_path) as scan_counts:
        assert stored_df.where("movie_id = 777 AND day = 50").collect() == [
            (777, 50, 100_777)
        ]
    assert 0 < sum(scan_counts) <= SORTED_PAGE_ROWS


def test_batch_exceeding_max_listed_keys_matches_full_rebuild(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(refresh, "MAX_LISTED_KEYS", 2)
    expected = run_sql(features_sql.FEATURE_TABLE_INCREMENTAL, data_dir)
    assert_same_rows(features.feature_table_incremental(spark, data_dir), expected)
