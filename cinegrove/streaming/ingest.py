"""Streaming ingestion of CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinegrove.plans.deliveries import get_target_columns, route_lines
from cinegrove.session import new_temp_path, create_local_df
from cinegrove.sources.store import TABLE_COLUMN
from cinegrove.sources.tables import SCHEMAS
from cinegrove.streaming.job import CHECKPOINT_DIR, create_stream_writer


class CsvIngest:
    """Appends delivered lines to three typed tables and a quarantine table.

    Each line is read once and validated independently, so the query is stateless and needs no
    shuffle. The tables are partitions of one file sink, so each batch is committed to all of them
    exactly once. Takes the same arguments as ``StreamJob``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        every: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = output_dir or new_temp_path(spark)
        self._every = every

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Start the query on a stream of delivered lines."""
        writer = create_stream_writer(
            route_lines(lines), f"{self._folder}/{CHECKPOINT_DIR}", self._every
        )
        return writer.partitionBy(TABLE_COLUMN).start(
            f"{self._folder}/tables", format="parquet"
        )

    def table(self, name: str) -> DataFrame:
        """Read ``movies``, ``ratings``, ``movie_tags`` or ``quarantine`` as ingested so far."""
        columns_by_table = {
            table.name: columns for table, columns in get_target_columns().items()
        }
        return (
            self._all_tables()
            .where(F.col(TABLE_COLUMN) == name)
            .select(*columns_by_table[name])
        )

    def current(self) -> DataFrame:
        """Count loaded lines, rejected lines and distinct movies per delivered file."""
        return (
            self._all_tables()
            .groupBy("delivery_id", "file_name")
            .agg(
                F.count_if(F.isnull("reason")).alias("loaded_rows"),
                F.count("reason").alias("rejected_rows"),
                F.count_distinct("movie_id").alias("movie_ids"),
            )
        )

    def _all_tables(self) -> DataFrame:
        schema = route_lines(
            create_local_df(self._spark, [], SCHEMAS["csv_lines"])
        ).schema
        return self._spark.read.schema(schema).parquet(f"{self._folder}/tables")
