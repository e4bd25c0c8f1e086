"""Jobs that generate labels and run data quality checks on their source data."""

from pyspark.sql import DataFrame, SparkSession

from cinegrove.operators import audits
from cinegrove.operators.labels import (
    LABEL_COLUMNS,
    class_balance,
    label_movies,
    rating_totals,
)
from cinegrove.options import FeatureOptions
from cinegrove.sources.tables import read_movie_data, read_table


def movie_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rated catalog movie 1 if its mean rating exceeds the mean of per-movie means."""
    rating_totals_df = rating_totals(read_table(spark, data_dir, "ratings"))
    return label_movies(read_table(spark, data_dir, "movies"), rating_totals_df).select(
        *LABEL_COLUMNS
    )


def label_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label threshold, class counts and majority-class baseline accuracy."""
    rating_totals_df = rating_totals(read_table(spark, data_dir, "ratings"))
    return class_balance(read_table(spark, data_dir, "movies"), rating_totals_df)


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per input column and imputed values per feature."""
    return audits.count_missing_values(read_movie_data(spark, data_dir))


def unmatched_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unrated movies and IDs missing from the catalog, with their dropped event counts."""
    return audits.find_unmatched_ids(read_movie_data(spark, data_dir))


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and tags before and after the top-N tag filter to show that it drops no movies."""
    return audits.row_counts(read_movie_data(spark, data_dir), FeatureOptions.top_tags)
