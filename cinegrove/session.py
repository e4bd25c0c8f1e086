"""Spark session setup, checkpointing to a shared directory, and partitioning helpers."""

import tempfile
import uuid
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinegrove.sizing import bounded_tasks, changed_setting, estimate_shuffle_partitions

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Per-movie rows are small but expensive to vectorize, so keep them spread across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Tree levels and micro-batches repeat the same stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    conf = {**_DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("cinegrove").config(map=conf).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cinegrove-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique temporary path under the shared directory."""
    return f"{get_shared_folder(spark)}/cinegrove-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    with bounded_tasks(df):
        return df.checkpoint()


def checkpoint_with_partitioning(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame partitioned by key, so later operations on that key avoid a shuffle.

    A checkpoint preserves partitioning and sort order only if adaptive query execution is off.
    """
    with changed_setting(df.sparkSession, "spark.sql.adaptive.enabled", False):
        return checkpoint(df)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the configured shuffle partition count."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


def get_partition_count(df: DataFrame) -> int:
    """Return the partition count for ``df``: ``get_parallelism``, or more for large inputs."""
    return max(get_parallelism(df.sparkSession), estimate_shuffle_partitions(df))


def repartition_for_fanout(df: DataFrame, key: str = "movie_id") -> DataFrame:
    """Repartition by ``key`` to use all tasks ahead of a fan-out step.

    Spark sizes partitions by bytes, which underestimates the work when every row is about to be
    evaluated against dozens of trees.
    """
    return df.repartition(get_partition_count(df), key)


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, such as options or fitted trees.

    Converting through Arrow embeds the records in the plan, so reading them needs no Python worker.
    With one partition, such DataFrames can be grouped and joined to each other without a shuffle.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        list(records), schema=to_arrow_schema(spark_schema)
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
