"""Streaming jobs that incrementally maintain counts, labels and metrics.

Late and duplicate rows must be handled regardless of delay, so no job uses a watermark. State per
movie, tag or prediction lives in Spark's state store. The much larger totals per movie and day
are upserted directly into their output table to avoid storing them twice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinegrove.functions.text import normalize_tag
from cinegrove.operators.activity import (
    daily_counts,
    daily_totals,
    dated_event_measures,
)
from cinegrove.operators.labels import LABEL_COLUMNS, label_movies, rating_totals
from cinegrove.operators.metrics import SCORE_COLUMNS, confusion_counts, with_scores
from cinegrove.operators.tags import tag_frequency_order
from cinegrove.plans.refresh import refresh_labelled, get_stored_threshold
from cinegrove.session import checkpoint
from cinegrove.sources.store import (
    Transaction,
    Table,
    Transform,
    keep_latest,
    sum_by_key,
)
from cinegrove.streaming.job import StreamJob

DAILY_COUNTS = Table("daily_totals", sum_by_key("movie_id", "day"))
LABELS = Table("labels", keep_latest("movie_id"))
TOP_TAGS = Table("top_tags")
METRICS = Table("metrics", keep_latest("trial", "split_name"))


class DailyActivityStream(StreamJob):
    """Maintains event counts per movie and day."""

    def start(self, ratings: DataFrame, tags: DataFrame) -> StreamingQuery:
        """Start the query on rating and tag streams. Each batch increments the daily counts."""

        def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
            txn.upsert(DAILY_COUNTS, daily_totals(batch_df))

        events = dated_event_measures(ratings, tags).select(
            "movie_id", "day", "rating_rows", "tag_rows"
        )
        return self._start(events, process_batch)

    def current(self) -> DataFrame:
        """Return the rating and tag event counts per movie and day."""
        return daily_counts(self.store.read(DAILY_COUNTS))


class LabelStream(StreamJob):
    """Maintains the mean rating and label of every rated catalog movie."""

    def start(self, movies: DataFrame, ratings: DataFrame) -> StreamingQuery:
        """Start the query on a static catalog and a stream of ratings.

        Each batch upserts movies that have new ratings or are relabelled by a threshold change.
        """

        def build_labels(
            totals: DataFrame, threshold: Column, filter_stale: Transform
        ) -> DataFrame:
            labelled = label_movies(filter_stale(movies), totals, threshold)
            return labelled.select(*LABEL_COLUMNS).drop("threshold")

        def process_batch(txn: Transaction, changed_totals: DataFrame) -> None:
            # Sorting samples its input first, so checkpoint to update the state store only once.
            refresh_labelled(txn, LABELS, checkpoint(changed_totals), build_labels)

        return self._start(rating_totals(ratings), process_batch)

    def current(self) -> DataFrame:
        """Return the labels with the current threshold."""
        snapshot = self.store.snapshot()
        labels = snapshot.read(LABELS).withColumn(
            "threshold", get_stored_threshold(snapshot.notes)
        )
        return labels.select(*LABEL_COLUMNS)


class TopTagsStream(StreamJob):
    """Maintains the most frequent tags with their cumulative percentage of all tag rows."""

    def start(self, tags: DataFrame, top_n: int) -> StreamingQuery:
        """Start the query on a stream of tags.

        Counts never decrease, so each batch only ranks its changed tags and the previous top N.
        """

        def process_batch(txn: Transaction, candidates: DataFrame) -> None:
            if txn.has(TOP_TAGS):
                combined = candidates.union(
                    txn.read(TOP_TAGS).select(*candidates.columns)
                )
                latest_counts = (
                    F.max(name).alias(name) for name in ("tag_events", "rows_read")
                )
                candidates = combined.groupBy("tag").agg(*latest_counts)
            txn.replace(TOP_TAGS, _rank_top_tags(candidates, top_n))

        by_tag = tags.select("movie_id", normalize_tag("tag").alias("tag")).rollup(
            "tag"
        )
        count_exprs = [
            F.count("movie_id").alias("tag_events"),
            F.count("*").alias("rows_read"),
        ]
        return self._start(by_tag.agg(*count_exprs), process_batch, top_n=top_n)

    def current(self) -> DataFrame:
        """Return the top tags."""
        return self.store.read(TOP_TAGS).select(
            "tag", "tag_rank", "tag_events", "running_percent"
        )


def _rank_top_tags(counts: DataFrame, top_n: int) -> DataFrame:
    """Rank the top N tags of a rollup in which the null-tag row holds the grand total."""
    rank_window = Window.orderBy(*tag_frequency_order())
    running_percent = 100.0 * F.sum("tag_events").over(rank_window) / F.col("rows_read")
    return (
        counts.orderBy(F.isnotnull("tag"), *tag_frequency_order())
        .limit(top_n + 1)
        .withColumn("rows_read", F.max("rows_read").over(Window.partitionBy()))
        .where(F.isnotnull("tag"))
        .withColumns(
            {
                "tag_rank": F.row_number().over(rank_window),
                "running_percent": running_percent,
            }
        )
    )


class MetricsStream(StreamJob):
    """Maintains accuracy, precision and recall per trial and split, deduplicating retried rows."""

    def start(self, predictions: DataFrame) -> StreamingQuery:
        """Start the query on a stream of logged predictions. Each batch upserts changed metrics."""

        def process_batch(txn: Transaction, confusion_df: DataFrame) -> None:
            scored_rows = F.col("row_count").alias("scored_rows")
            columns = [
                "trial",
                "split_name",
                scored_rows,
                "unscored_rows",
                *SCORE_COLUMNS,
            ]
            txn.upsert(METRICS, with_scores(confusion_df).select(*columns))

        deduplicated = predictions.dropDuplicates(
            ["trial", "round_no", "fold_no", "movie_id"]
        )
        return self._start(
            confusion_counts(deduplicated, ["trial", "split_name"], "actual"),
            process_batch,
        )

    def current(self) -> DataFrame:
        """Return the metrics."""
        return self.store.read(METRICS)
