"""Join a large table to a much smaller lookup table on a potentially skewed key."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from cinegrove.functions.numbers import total
from cinegrove.session import checkpoint, create_local_df, get_parallelism

BROADCAST_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class Lookup:
    """The small side of a join, such as the top tags, a vocabulary or a set of trees.

    Its size is measured, not estimated. Up to ``BROADCAST_BYTES`` it is broadcast. Larger tables
    use a salted shuffle join that replicates only the rows of hot keys, once per salt.
    """

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Checkpoint a DataFrame and create a lookup from it."""
        return cls.of_stored(checkpoint(df))

    @classmethod
    def of_stored(cls, materialized_df: DataFrame) -> "Lookup":
        """Create a lookup from a DataFrame that is cheap to re-read, measuring its size."""
        size_bytes = materialized_df.agg(
            total(F.octet_length(F.to_json(F.struct("*"))))
        ).first()[0]
        return cls(materialized_df, size_bytes <= BROADCAST_BYTES)

    @classmethod
    def of_records(
        cls, spark: SparkSession, records: list[dict], schema: str
    ) -> "Lookup":
        """Create a lookup from records held on the driver, measuring their size."""
        return cls(
            create_local_df(spark, records, schema),
            len(json.dumps(records)) <= BROADCAST_BYTES,
        )

    def select(self, *columns: Column | str) -> "Lookup":
        """Project the lookup, evaluating columns once per key instead of per large-table row."""
        return Lookup(self.table.select(*columns), self.is_small)

    def where(self, condition: Column) -> "Lookup":
        """Filter the lookup by ``condition``."""
        return Lookup(self.table.where(condition), self.is_small)

    def join(self, rows: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
        """Join ``rows`` (the left side) to this lookup. Supports inner, left, semi and anti joins."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), list(keys), how)
        num_salts = _salt_count(rows, keys)
        # Hashing the partition id also spreads duplicate rows, and it is stable across task retries.
        atomic_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
        salted_df = rows.withColumn(
            "_salt", F.pmod(F.xxhash64(F.spark_partition_id(), *atomic_cols), num_salts)
        )
        replicated_df = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
            "_salt"
        )


def _salt_count(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salts per key that limits each salt to a quarter of a task's rows.

    Only keys that need multiple salts are collected, and there are at most four of those per task.
    """
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    key_counts = rows.groupBy(key_hash.alias("key")).count()
    scaled_count = 4 * get_parallelism(rows.sparkSession) * F.col("count")
    required_salts = F.ceil(
        scaled_count / key_counts.agg(F.sum("count")).scalar()
    ).alias("needed")
    hot_keys = key_counts.select("key", required_salts).where("needed > 1")
    num_salts = F.lit(1)
    for count, hashes in (
        hot_keys.groupBy("needed").agg(F.collect_list("key")).collect()
    ):
        num_salts = F.when(key_hash.isin(hashes), count).otherwise(num_salts)
    return num_salts
