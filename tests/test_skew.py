"""Tests that a skewed key does not concentrate rows in a single task."""

import pytest
from pyspark.sql import functions as F

from cinegrove.operators import lookup
from cinegrove.operators.activity import event_totals, tag_measures
from cinegrove.operators.lookup import Lookup
from cinegrove.operators.ranking import SLICE_COLUMN, with_range_slices
from cinegrove.operators.sampling import assign_holdouts
from cinegrove.operators.tags import tag_frequency_order, build_tag_documents
from cinegrove.plans.deliveries import get_latest_catalog_entries
from cinegrove.queries.tags import genre_vectors
from cinegrove.queries.tags_sql import GENRE_VECTORS
from tests.compare import assert_same_rows, run_sql

ROWS, TASKS, DAYS = 60_000, 32, 3


@pytest.fixture(scope="module")
def events(spark):
    """Return events for one movie and tag, with AQE disabled to prevent partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session.range(ROWS, numPartitions=TASKS).selectExpr(
        "id",
        "7L AS movie_id",
        "4D AS rating",
        "'hot' AS tag",
        f"id % {DAYS} * 86400 AS epoch_s",
    )


def max_shuffle_rows(df) -> int:
    """Execute the query and return the number of records written by its largest shuffle."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    df.collect()
    return max(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


def max_group_fraction(df, group_by) -> float:
    return df.groupBy(group_by).count().agg(F.max("count")).first()[0] / ROWS


def test_hot_movie_events_are_preaggregated_by_day(events):
    assert max_shuffle_rows(event_totals(events, events)) <= 2 * TASKS * DAYS


def test_hot_movie_tags_are_shuffled_as_counts(events):
    documents_df = build_tag_documents(tag_measures(events))
    assert max_shuffle_rows(documents_df) <= TASKS
    assert documents_df.first().tag_document.split(" ") == ["__tag____TAG__HOT"] * ROWS


def test_catalog_updates_are_deduplicated_before_shuffle(events):
    entries_df = events.selectExpr(
        "id AS line_id", "movie_id", "tag AS title", "tag AS genres"
    )
    assert max_shuffle_rows(get_latest_catalog_entries(entries_df)) <= TASKS


def test_hot_key_is_spread_across_partitions_without_broadcast(events):
    tags_df = events.withColumn("tag", F.when(F.col("id") > 0, "hot").otherwise("cold"))
    joined_df = Lookup(tags_df.select("tag").distinct(), is_small=False).join(
        tags_df, "tag"
    )
    assert max_group_fraction(joined_df, F.spark_partition_id()) < 1 / 3


def test_large_lookup_is_shuffled_with_minimal_replication(events):
    lookup_df = events.selectExpr("id AS key", "-id AS value")
    skewed_df = events.where("id < 9000").selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    joined_df = Lookup(lookup_df, is_small=False).join(
        skewed_df.repartition("key"), "key"
    )
    assert max_shuffle_rows(joined_df) < 1.01 * ROWS
    assert max_group_fraction(joined_df, F.spark_partition_id()) * ROWS < 9000 / 3
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key").collect()
    )


def test_genre_vectors_match_sql_without_vocabulary_broadcast(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    assert_same_rows(genre_vectors(spark, data_dir), run_sql(GENRE_VECTORS, data_dir))


def test_single_holdout_round_is_spread_across_partitions(events):
    holdouts_df = assign_holdouts(events.selectExpr("id AS movie_id"), [0])
    with_partition_id_df = holdouts_df.withColumn("task", F.spark_partition_id())
    assert max_group_fraction(with_partition_id_df, ["task", "split_name"]) < 0.7 / 3


def test_long_tail_of_tied_tags_is_sliced_evenly(events):
    counts_df = events.selectExpr(
        "string(id) AS tag", "if(id < 10, 1000, 1) AS tag_events"
    )
    assert (
        max_group_fraction(
            with_range_slices(counts_df, tag_frequency_order()), SLICE_COLUMN
        )
        < 1 / 3
    )
