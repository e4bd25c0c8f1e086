"""Parquet input tables, each stored in the data folder as a ``NAME.parquet`` file or folder."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TREE_NODES_TYPE = (
    "ARRAY<STRUCT<node_no INT, feature STRING, threshold DOUBLE, left_no INT, right_no INT,"
    " bad_rows BIGINT, good_rows BIGINT>>"
)

SCHEMAS = {
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, epoch_s BIGINT",
    "movie_tags": "user_id BIGINT, movie_id BIGINT, tag STRING, epoch_s BIGINT",
    "csv_lines": (
        "line_id BIGINT, delivery_id BIGINT, file_name STRING, line_no BIGINT, line_text STRING"
    ),
    "run_logs": (
        "experiment_id BIGINT, output_folder STRING, started_at TIMESTAMP,"
        " arguments_json STRING, summary_json STRING"
    ),
    "saved_splits": "movie_id BIGINT, round_no INT, fold_no INT",
    "saved_trees": f"tree_id BIGINT, model_name STRING, fold_no INT, nodes {TREE_NODES_TYPE}",
    "prediction_log": (
        "trial STRING, round_no INT, fold_no INT, movie_id BIGINT, split_name STRING,"
        " actual INT, predicted INT"
    ),
}

_MOVIE_TABLES = ("movies", "ratings", "movie_tags")


@dataclass(frozen=True)
class MovieData:
    """A catalog with one row per ``movie_id``, and its rating and tag logs."""

    movies: DataFrame
    ratings: DataFrame
    tags: DataFrame


@dataclass(frozen=True)
class Source:
    """A lazy movie data source, reloaded only when its files or parsing ``dialect`` change."""

    folder: str
    paths: tuple[str, ...]
    load: Callable[[], MovieData]
    dialect: str = "default"


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    # The streaming file source treats a plain path as a folder. A glob also matches a single file.
    glob_pattern = get_table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(glob_pattern)


def read_movie_data(spark: SparkSession, data_dir: str) -> MovieData:
    """Read the catalog and both event logs."""
    return MovieData(*(read_table(spark, data_dir, name) for name in _MOVIE_TABLES))


def create_table_source(spark: SparkSession, data_dir: str) -> Source:
    """Create a ``Source`` over the catalog and both event logs for jobs that persist results."""
    paths = tuple(get_table_path(data_dir, name) for name in _MOVIE_TABLES)
    return Source(str(data_dir), paths, lambda: read_movie_data(spark, data_dir))
