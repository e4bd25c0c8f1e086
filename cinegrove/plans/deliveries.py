"""Load CSV deliveries into typed tables and quarantine invalid lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinegrove.sources.csv_format import LAYOUTS, MOVIES_CSV, CsvLayout
from cinegrove.sources.csv_lines import validate_and_parse_lines, filter_lines_by_layout
from cinegrove.sources.store import TABLE_COLUMN, Transaction, Store, Table, keep_latest
from cinegrove.sources.tables import (
    SCHEMAS,
    MovieData,
    Source,
    read_table,
    get_table_path,
)

QUARANTINE = Table("quarantine", keep_latest("line_id"))

# Keeping the latest delivered line per movie makes merges idempotent and order-independent.
CATALOG = Table(
    "catalog", keep_latest("movie_id", by=["source_line_id"]), sorted_by=("movie_id",)
)


def route_lines(lines: DataFrame, layouts: Sequence[CsvLayout] = LAYOUTS) -> DataFrame:
    """Validate and parse each line once, and add its target table from ``get_target_columns``."""
    target_table = F.when(F.col("reason").isNotNull(), QUARANTINE.name)
    for layout in layouts:
        target_table = target_table.when(
            F.col("file_name") == layout.file_name, layout.table_name
        )
    return validate_and_parse_lines(lines, layouts).withColumn(
        TABLE_COLUMN, target_table
    )


def get_target_columns(
    layouts: Sequence[CsvLayout] = LAYOUTS,
) -> dict[Table, list[str]]:
    """Map each layout's typed table to its columns, with the quarantine table last."""
    key_columns = ["line_id", "delivery_id"]
    columns_by_table = {
        Table(layout.table_name): [
            *key_columns,
            *(column.name for column in layout.columns),
        ]
        for layout in layouts
    }
    return columns_by_table | {
        QUARANTINE: [*StructType.fromDDL(SCHEMAS["csv_lines"]).names, "reason"]
    }


def load_lines(
    txn: Transaction, lines: DataFrame, layouts: Sequence[CsvLayout] = LAYOUTS
) -> list[DataFrame]:
    """Quarantine invalid lines, then return each layout's table overwritten with the valid ones."""
    for layout in layouts:
        txn.clear(Table(layout.table_name))
    return txn.distribute(route_lines(lines, layouts), get_target_columns(layouts))[:-1]


def load_files(store: Store, lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Write and return the typed table for one CSV layout, quarantining invalid lines."""
    with store.transaction() as txn:
        return load_lines(txn, filter_lines_by_layout(lines, layout), [layout])[0]


def load_deliveries(txn: Transaction, lines: DataFrame) -> MovieData:
    """Load movies, ratings and tags, keeping the latest catalog entry for each movie."""
    entries, ratings, tags = load_lines(txn, lines)
    return MovieData(get_latest_catalog_entries(entries), ratings, tags)


def apply_deliveries(data: MovieData, delivered: MovieData) -> MovieData:
    """Append the delivered ratings and tags, and upsert the delivered catalog entries."""
    unchanged_movies = data.movies.join(delivered.movies, "movie_id", "left_anti")
    existing_dfs = unchanged_movies, data.ratings, data.tags
    new_dfs = delivered.movies, delivered.ratings, delivered.tags
    return MovieData(
        *(
            old.union(new.select(*old.columns))
            for old, new in zip(existing_dfs, new_dfs)
        )
    )


def get_latest_catalog_entries(entries: DataFrame) -> DataFrame:
    """Return the latest catalog entry for each movie, with its line ID as ``source_line_id``."""
    entry = F.struct(F.col("line_id").alias("source_line_id"), "title", "genres")
    latest = (
        entries.dropna(subset="movie_id")
        .groupBy("movie_id")
        .agg(F.max(entry).alias("entry"))
    )
    return latest.select(
        "movie_id", "entry.title", "entry.genres", "entry.source_line_id"
    )


def to_baseline_entries(movies: DataFrame) -> DataFrame:
    """Add a null ``source_line_id`` so that any delivered entry takes precedence."""
    return movies.withColumn("source_line_id", F.lit(None).cast("long"))


def upsert_catalog(
    store: Store, movies: DataFrame, version: str, lines: DataFrame
) -> DataFrame:
    """Upsert delivered entries into the stored catalog, which is initialized from ``movies``.

    A different ``version`` of ``movies`` replaces the baseline but preserves all delivered entries.
    """
    with store.transaction() as txn:
        if txn.notes.get("catalog_version") != version:
            catalog = to_baseline_entries(movies)
            if txn.has(CATALOG):
                delivered = txn.read(CATALOG).dropna(subset="source_line_id")
                catalog = delivered.unionByName(
                    catalog.join(delivered, "movie_id", "left_anti")
                )
            txn.replace(CATALOG, catalog)
            txn.notes["catalog_version"] = version
        [entries] = load_lines(
            txn, filter_lines_by_layout(lines, MOVIES_CSV), [MOVIES_CSV]
        )
        txn.upsert(CATALOG, get_latest_catalog_entries(entries))
        return txn.read(CATALOG)


def with_change_type(catalog: DataFrame, original: DataFrame) -> DataFrame:
    """Add a ``change_kind`` column: ``inserted``, ``updated`` or ``unchanged``."""
    entry = F.struct("title", "genres")
    change_type = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == entry, "unchanged")
        .otherwise("updated")
    )
    joined = catalog.join(
        original.select("movie_id", entry.alias("before")), "movie_id", "left"
    )
    return joined.select(*catalog.columns, change_type.alias("change_kind"))


def create_delivery_source(store: Store, data_dir: str) -> Source:
    """Create a source over all deliveries. Loading it overwrites the store's quarantine table."""

    def load() -> MovieData:
        with store.transaction() as txn:
            txn.clear(QUARANTINE)
            return load_deliveries(txn, read_table(store.spark, data_dir, "csv_lines"))

    return Source(str(data_dir), (get_table_path(data_dir, "csv_lines"),), load)
