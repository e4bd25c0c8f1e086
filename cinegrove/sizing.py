"""Scale partition counts with input size to keep the data per task bounded.

Spark's shuffle partition count is fixed, and adaptive query execution only coalesces partitions.
A task that aggregates events per movie and day holds nearly one group per input row, at ten times
the compressed size, so with a fixed partition count its memory use grows with the event logs.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Maximum compressed bytes per task for file scans and shuffle reads.
SCAN_PARTITION_BYTES = 16 * 1024 * 1024
SHUFFLE_PARTITION_BYTES = 8 * 1024 * 1024

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_UNKNOWN_SIZE = 2**63 - 1


def estimate_shuffle_partitions(rows: DataFrame) -> int:
    """Estimate the shuffle partitions needed for the files and checkpoints that ``rows`` reads."""
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        _estimate_source_bytes(spark, leaves.apply(i)) for i in range(leaves.size())
    )
    return (
        total_bytes
        // min(
            SHUFFLE_PARTITION_BYTES,
            _get_conf_bytes(spark, _ADVISORY_PARTITION_SIZE_KEY),
        )
        + 1
    )


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily tune scan and shuffle partitioning for the input size of ``rows``.

    Settings that already produce smaller tasks are left unchanged. The others are overridden for
    the whole session and restored on exit. Unlike ``repartition``, this preserves map-side partial
    aggregation before the shuffle.
    """
    spark = rows.sparkSession
    num_partitions = estimate_shuffle_partitions(rows)
    size_limits = {
        _MAX_PARTITION_BYTES_KEY: SCAN_PARTITION_BYTES,
        _ADVISORY_PARTITION_SIZE_KEY: SHUFFLE_PARTITION_BYTES,
    }
    partition_counts = {
        name: spark.conf.get(name)
        for name in (_SHUFFLE_PARTITIONS_KEY, _INITIAL_PARTITION_NUM_KEY)
    }
    overrides = {
        name: size
        for name, size in size_limits.items()
        if size < _get_conf_bytes(spark, name)
    }
    overrides |= {
        name: num_partitions
        for name, count in partition_counts.items()
        if count and int(count) < num_partitions
    }
    original_values = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def smaller_tasks(spark: SparkSession, share: float) -> Iterator[None]:
    """Temporarily scale partition sizes by ``share`` to leave memory for wider aggregations."""
    scan_bytes = int(
        share
        * min(SCAN_PARTITION_BYTES, _get_conf_bytes(spark, _MAX_PARTITION_BYTES_KEY))
    )
    shuffle_bytes = int(
        share
        * min(
            SHUFFLE_PARTITION_BYTES,
            _get_conf_bytes(spark, _ADVISORY_PARTITION_SIZE_KEY),
        )
    )
    with changed_setting(spark, _MAX_PARTITION_BYTES_KEY, scan_bytes), changed_setting(
        spark, _ADVISORY_PARTITION_SIZE_KEY, shuffle_bytes
    ):
        yield


@contextmanager
def changed_setting(
    spark: SparkSession, name: str, value: int | bool
) -> Iterator[None]:
    """Temporarily override a session setting and restore it on exit."""
    original_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)


def _get_conf_bytes(spark: SparkSession, name: str) -> int:
    java_utils = spark._jvm.org.apache.spark.network.util.JavaUtils
    return java_utils.byteStringAsBytes(spark.conf.get(name))


def _estimate_source_bytes(spark: SparkSession, leaf: JavaObject) -> int:
    """Estimate the size in bytes of a logical plan leaf, treating an unknown size as zero."""
    estimated_bytes = int(str(leaf.stats().sizeInBytes()))
    known_bytes = estimated_bytes if estimated_bytes < _UNKNOWN_SIZE else 0
    if leaf.nodeName() != "LogicalRDD":
        return known_bytes
    # A LogicalRDD inherits its original plan's estimate, which multiplies the sizes of join inputs.
    checkpoint_file = leaf.rdd().getCheckpointFile()
    if checkpoint_file.isEmpty():
        return min(
            known_bytes,
            leaf.rdd().getNumPartitions()
            * _get_conf_bytes(spark, _MAX_PARTITION_BYTES_KEY),
        )
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_file.get())
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getContentSummary(path)
        .getLength()
    )
