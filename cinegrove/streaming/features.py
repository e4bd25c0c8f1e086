"""Incremental maintenance of a feature table with tag features as the set of top tags changes."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinegrove.operators.activity import event_measures
from cinegrove.operators.combine import union_all
from cinegrove.operators.features import feature_rows, tag_features
from cinegrove.operators.lookup import Lookup
from cinegrove.operators.tags import select_top_tags, filter_to_top_tags, tag_counts
from cinegrove.options import FeatureOptions
from cinegrove.plans.feature_store import FEATURES
from cinegrove.plans.refresh import (
    add_events,
    build_key_filter,
    recount_events,
    refresh_labelled,
)
from cinegrove.session import checkpoint
from cinegrove.sizing import smaller_tasks
from cinegrove.sources.store import Transaction, Table, Transform, sum_by_key
from cinegrove.streaming.job import StreamJob

# Any tag can enter the top N, so daily counts are stored for all tags.
# They are read only when the top N changes.
DAILY_TAG_COUNTS = Table(
    "tag_days",
    sum_by_key("movie_id", "day", "tag"),
    sorted_by=("tag",),
    seldom_searched=True,
)
TAG_COUNTS = Table("tag_counts", sum_by_key("tag"), sorted_by=("tag",))
KEPT_TAGS = Table("kept_tags")
KEPT_TAG_COUNTS = Table(
    "kept_uses", sum_by_key("movie_id", "tag"), sorted_by=("movie_id",)
)


class TagFeatureStream(StreamJob):
    """Maintains a feature table that matches a full rebuild over all events processed so far.

    When a tag enters the top N, its earlier events are backfilled. A movie's tag features are
    stored in one map, so rewriting its row also removes the features of tags that left the top N.
    """

    def start(
        self,
        movies: DataFrame,
        ratings: DataFrame,
        tags: DataFrame,
        options: FeatureOptions = FeatureOptions("counted"),
    ) -> StreamingQuery:
        """Start the query on a static catalog and streams of ratings and tags."""
        if options.binned or not options.with_tags:
            raise ValueError("this stream keeps tag features, and no bins")

        def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
            # Rereading the batch for its ratings is cheaper than shuffling and checkpointing them.
            tag_events = batch_df.dropna(subset="tag").select(
                "movie_id", "day", "tag", "tag_rows"
            )
            batch_counts = checkpoint(DAILY_TAG_COUNTS.merge(tag_events))
            top_tags = _update_top_tags(txn, batch_counts, options.top_tags)
            history_deltas = _compute_history_deltas(txn, top_tags)
            tag_deltas = union_all(
                [filter_to_top_tags(batch_counts, top_tags), *history_deltas]
            ).dropna(subset="movie_id")
            txn.upsert(KEPT_TAG_COUNTS, KEPT_TAG_COUNTS.merge(tag_deltas.drop("day")))
            txn.upsert(DAILY_TAG_COUNTS, batch_counts)
            txn.replace(KEPT_TAGS, top_tags.table)

            def build_features(
                totals: DataFrame, threshold: Column, filter_stale: Transform
            ) -> DataFrame:
                movie_tag_counts = txn.read(KEPT_TAG_COUNTS, only=filter_stale).where(
                    F.col("tag_rows") > 0
                )
                tag_features_df = tag_features(movie_tag_counts, top_tags, options)
                return feature_rows(
                    filter_stale(movies), totals, tag_features_df, threshold
                )

            events = union_all([batch_df.where(F.isnull("tag")), tag_deltas])
            # These rows compress well in arrival order, so a normal-sized task would hold more
            # daily rows than usual.
            with smaller_tasks(events.sparkSession, 3 / 4):
                totals = (
                    recount_events(txn, events)
                    if history_deltas
                    else add_events(txn, events)
                )
            refresh_labelled(txn, FEATURES, totals, build_features)

        return self._start(
            event_measures(ratings, tags), process_batch, **asdict(options)
        )

    def current(self) -> DataFrame:
        """Return the feature table."""
        return self.store.read(FEATURES)


def _update_top_tags(txn: Transaction, batch_counts: DataFrame, top_n: int) -> Lookup:
    """Upsert the batch's tag counts and return the new top N tags.

    Counts never decrease, so only tags in this batch can displace the previous top N.
    """
    candidates = txn.upsert(TAG_COUNTS, tag_counts(batch_counts))
    if txn.has(KEPT_TAGS):
        candidates = txn.read(
            TAG_COUNTS, only=build_key_filter("tag", candidates, txn.read(KEPT_TAGS))
        )
    return Lookup.of(select_top_tags(candidates, top_n).select("tag"))


def _compute_history_deltas(txn: Transaction, top_tags: Lookup) -> list[DataFrame]:
    """Return past daily counts: positive for tags entering the top N, negative for tags leaving."""
    if not txn.has(KEPT_TAGS):
        return []
    current_tags = top_tags.table.select("tag", F.lit(1).alias("sign"))
    signed_tags = current_tags.union(txn.read(KEPT_TAGS).select("tag", F.lit(-1)))
    changed_tags = Lookup.of(
        signed_tags.groupBy("tag").agg(F.sum("sign").alias("sign")).where("sign != 0")
    )
    if changed_tags.table.isEmpty():
        return []
    history = changed_tags.join(
        txn.read(DAILY_TAG_COUNTS, only=build_key_filter("tag", changed_tags.table)),
        "tag",
    )
    return [
        history.withColumn("tag_rows", F.col("tag_rows") * F.col("sign")).drop("sign")
    ]
