"""Jobs that ingest and validate the CSV deliveries in the ``csv_lines`` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cinegrove.plans.deliveries import (
    QUARANTINE,
    load_files,
    upsert_catalog,
    with_change_type,
)
from cinegrove.sources.csv_format import MOVIES_CSV, RATINGS_CSV, TAGS_CSV
from cinegrove.sources.csv_lines import (
    parse_valid_lines,
    column_types,
    get_rejected_lines,
)
from cinegrove.sources.files import fingerprint_files
from cinegrove.sources.store import Store
from cinegrove.sources.tables import read_table, get_table_path


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines")


def load_movies_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the movie catalog CSV files into a typed table and quarantine invalid lines."""
    return load_files(
        Store(spark, output_dir), _read_csv_lines(spark, data_dir), MOVIES_CSV
    )


def load_ratings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ratings CSV files into a typed table and quarantine invalid lines."""
    return load_files(
        Store(spark, output_dir), _read_csv_lines(spark, data_dir), RATINGS_CSV
    )


def load_tags_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the tags CSV files into a typed table and quarantine invalid lines."""
    return load_files(
        Store(spark, output_dir), _read_csv_lines(spark, data_dir), TAGS_CSV
    )


def load_csv_drop_columns(
    spark: SparkSession, data_dir: str, drop: Sequence[str] = ("userId", "timestamp")
) -> DataFrame:
    """Load the ratings CSV files without the ``drop`` columns (default: those unused by labels)."""
    return parse_valid_lines(_read_csv_lines(spark, data_dir), RATINGS_CSV, drop).drop(
        "line_id", "delivery_id"
    )


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all CSV lines and quarantine the invalid ones with their rejection reason."""
    return Store(spark, output_dir).publish(
        QUARANTINE, get_rejected_lines(_read_csv_lines(spark, data_dir))
    )


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file to detect schema drift."""
    return column_types(_read_csv_lines(spark, data_dir))


def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each movie's latest delivered record into the catalog and add its change type."""
    movies_df = read_table(spark, data_dir, "movies")
    fingerprint = fingerprint_files(spark, [get_table_path(data_dir, "movies")])
    catalog_df = upsert_catalog(
        Store(spark, output_dir),
        movies_df,
        fingerprint,
        _read_csv_lines(spark, data_dir),
    )
    return with_change_type(catalog_df, movies_df)
