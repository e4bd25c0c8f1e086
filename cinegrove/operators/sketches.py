"""Single-pass estimates using fixed-size sketches, for sizing and binning very large inputs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrove.functions.dates import epoch_day_to_date
from cinegrove.functions.numbers import total

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

# Pre-merge sketches in this many groups so no single task merges a sketch from every partition.
MERGE_GROUPS = 64


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)


def approx_decile_edges(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate each column's deciles to within ``rank_error``. Minimum and maximum are exact."""
    percentiles = F.lit([decile / 10 for decile in range(1, 10)])

    def decile_edges(name: str) -> Column:
        value = F.col(name).cast("double")
        estimates = F.percentile_approx(value, percentiles, math.ceil(1 / rank_error))
        return F.concat(F.array(F.min(value)), estimates, F.array(F.max(value))).alias(
            name
        )

    return (
        df.agg(*map(decile_edges, columns))
        .unpivot([], list(columns), "statistic", "edges")
        .select("statistic", F.posexplode("edges").alias("decile", "edge"))
    )


def frequent_tags(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find tags that occur in more than ``min_share`` of events, using a Misra-Gries sketch.

    The sketch is sized for an error below ``0.25 * min_share`` and the cutoff is
    ``0.75 * min_share``, so every tag above ``min_share`` is reported and none below half of it.
    """
    max_items_tracked = math.ceil(20 / min_share)
    most_frequent = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    return (
        _with_merge_group(events)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(tag, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("events"),
        )
        # Group by a constant because approx_top_k_combine fails on empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("events").alias("events"),
        )
        .select("events", F.inline(most_frequent))
        .where(F.col("count") >= 0.75 * min_share * F.col("events"))
        .select(F.col("item").alias("tag"), F.col("count").alias("estimated_events"))
    )


def approx_distinct_counts_by_year(events: DataFrame) -> DataFrame:
    """Estimate distinct movies, movie days and tags per UTC year, and for ``all`` years.

    ``events`` has one row per event, with ``movie_id``, ``day`` and a nullable ``tag``.
    """
    distinct_keys = {
        "distinct_movies": F.col("movie_id"),
        "distinct_movie_days": F.xxhash64("movie_id", "day"),
        "distinct_tags": F.col("tag"),
    }
    sketches = (
        _with_merge_group(events)
        .groupBy("merge_group", F.year(epoch_day_to_date(F.col("day"))).alias("year"))
        .agg(
            F.count("*").alias("event_count"),
            *(
                F.hll_sketch_agg(key, HLL_PRECISION).alias(name)
                for name, key in distinct_keys.items()
            ),
        )
    )
    estimates = [
        total("event_count").alias("event_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in distinct_keys
        ),
    ]
    yearly_df = sketches.groupBy(
        F.format_string("%04d", "year").alias("period_name")
    ).agg(*estimates)
    return yearly_df.union(sketches.agg(F.lit("all"), *estimates))
