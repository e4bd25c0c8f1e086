"""Jobs that build the feature table variants. Stored tables are reused until sources change."""

from pyspark.sql import DataFrame, SparkSession

from cinegrove.operators.features import build_feature_table
from cinegrove.operators.vectors import feature_values, label_rates
from cinegrove.options import FeatureOptions
from cinegrove.plans import incremental
from cinegrove.plans.deliveries import create_delivery_source
from cinegrove.plans.feature_store import get_or_build_features, write_feature_matrix
from cinegrove.sources.store import Store
from cinegrove.sources.tables import (
    read_movie_data,
    get_table_path,
    create_table_source,
)


def _load_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, options: FeatureOptions
) -> DataFrame:
    return get_or_build_features(
        Store(spark, output_dir), create_table_source(spark, data_dir), options
    )


def feature_table_default(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each rated movie's label, genre terms and daily activity statistics."""
    return _load_feature_table(spark, data_dir, output_dir, FeatureOptions())


def feature_table_binned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table with activity discretized into two ordinal features."""
    return _load_feature_table(
        spark, data_dir, output_dir, FeatureOptions(binned=True)
    ).drop("title", "genres")


def feature_table_counted_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table with term counts of the top tags and return it in long format."""
    return feature_values(
        _load_feature_table(spark, data_dir, output_dir, FeatureOptions("counted"))
    )


def feature_table_counted_tags_binned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table with tag counts and binned activity and return it in long format."""
    options = FeatureOptions("counted", binned=True)
    return feature_values(_load_feature_table(spark, data_dir, output_dir, options))


def feature_table_hashed_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table with hashed terms of the top tags and return it in long format."""
    return feature_values(
        _load_feature_table(spark, data_dir, output_dir, FeatureOptions("hashed"))
    )


def feature_table_hashed_tags_binned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table with hashed tags and binned activity and return it in long format."""
    options = FeatureOptions("hashed", binned=True)
    return feature_values(_load_feature_table(spark, data_dir, output_dir, options))


def feature_table_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the default feature table, using only the CSV deliveries as input."""
    store = Store(spark, output_dir)
    return get_or_build_features(store, create_delivery_source(store, data_dir))


def feature_table_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new deliveries into the stored feature table and return it with the previous labels."""
    store = Store(spark, output_dir)
    incremental.initialize_feature_table(store, create_table_source(spark, data_dir))
    incremental.merge_deliveries(store, get_table_path(data_dir, "csv_lines"))
    return incremental.with_previous_labels(store)


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one sparse vector per movie plus the feature index, and return the matrix entries."""
    store = Store(spark, output_dir)
    return write_feature_matrix(
        store, get_or_build_features(store, create_table_source(spark, data_dir))
    )


def label_rate_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive label rate for each genre term and top tag term."""
    movie_data = read_movie_data(spark, data_dir)
    return label_rates(build_feature_table(movie_data, FeatureOptions("counted")))
