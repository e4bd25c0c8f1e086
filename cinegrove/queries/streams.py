"""Streaming jobs that process all available files in a data directory and then stop.

When rerun with the same ``output_dir``, each job processes only files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from cinegrove.operators.vectors import feature_values
from cinegrove.options import FeatureOptions
from cinegrove.sources.tables import read_table, stream_table
from cinegrove.streaming.aggregates import (
    DailyActivityStream,
    LabelStream,
    MetricsStream,
    TopTagsStream,
)
from cinegrove.streaming.features import TagFeatureStream
from cinegrove.streaming.ingest import CsvIngest
from cinegrove.streaming.models import RescoringStream, RetrainingStream


def _read_event_streams(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, data_dir, "ratings"), stream_table(
        spark, data_dir, "movie_tags"
    )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV lines into typed tables, quarantine invalid ones and return counts per file."""
    job = CsvIngest(spark, output_dir)
    job.start(stream_table(spark, data_dir, "csv_lines")).awaitTermination()
    return job.current()


def stream_daily_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update event counts per movie and day, including arbitrarily late events."""
    job = DailyActivityStream(spark, output_dir)
    job.start(*_read_event_streams(spark, data_dir)).awaitTermination()
    return job.current()


def stream_movie_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each rated movie's mean rating and label."""
    job = LabelStream(spark, output_dir)
    movies = read_table(spark, data_dir, "movies")
    job.start(movies, stream_table(spark, data_dir, "ratings")).awaitTermination()
    return job.current()


def stream_top_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the top 10 tags and their cumulative share of tag events."""
    job = TopTagsStream(spark, output_dir)
    tags = stream_table(spark, data_dir, "movie_tags")
    job.start(tags, FeatureOptions.top_tags).awaitTermination()
    return job.current()


def stream_tag_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the feature table with tag count features and return its values."""
    job = TagFeatureStream(spark, output_dir)
    movies = read_table(spark, data_dir, "movies")
    job.start(movies, *_read_event_streams(spark, data_dir)).awaitTermination()
    return feature_values(job.current())


def stream_rescoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore movies with the saved trees whenever new events change their activity features."""
    job = RescoringStream(spark, output_dir)
    movies, trees = (
        read_table(spark, data_dir, name) for name in ("movies", "saved_trees")
    )
    job.start(movies, trees, *_read_event_streams(spark, data_dir)).awaitTermination()
    return job.current()


def stream_classification_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each trial's classification metrics, deduplicating predictions."""
    job = MetricsStream(spark, output_dir)
    job.start(stream_table(spark, data_dir, "prediction_log")).awaitTermination()
    return job.current()


def stream_retraining(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain as events arrive, publish each run's best tree and return metrics for all runs."""
    job = RetrainingStream(spark, output_dir)
    movies = read_table(spark, data_dir, "movies")
    job.start(movies, *_read_event_streams(spark, data_dir)).awaitTermination()
    return job.current()
