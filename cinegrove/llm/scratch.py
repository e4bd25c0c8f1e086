"""Temporary tables on shared storage for an operator's intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cinegrove.session import checkpoint, new_temp_path
from cinegrove.sources.files import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Context manager for a temporary directory of Parquet tables, deleted on exit.

    The tables survive executor loss. Unlike checkpoints, they support column pruning and provide
    size statistics for query planning.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        shared_dir, _, self._name = new_temp_path(spark).rpartition("/")
        self._shared = Folder(spark, shared_dir)
        self._tables = 0

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._shared.remove(self._name)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet. The result is valid only inside the ``with`` block."""
        self._tables += 1
        path = self._shared / f"{self._name}/{self._tables}"
        with _enable_shuffle_cleanup(self.spark):
            rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def result(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` so the result remains valid after the ``with`` block."""
        with _enable_shuffle_cleanup(self.spark):
            return checkpoint(rows)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete a query's shuffle files once its output is materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
