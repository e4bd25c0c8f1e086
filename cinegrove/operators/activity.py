"""Aggregate events into daily totals per movie, then into overall totals per movie.

Events are represented as rows of additive measures, where a raw event has a count of one. Stored
totals use the same representation, so full builds, incremental merges and streaming share this
code. Both steps are plain sums, which Spark partially aggregates before each shuffle. This limits
skew: even a movie with a third of all events produces only one row per day from each task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinegrove.functions.dates import day_key, epoch_day
from cinegrove.functions.numbers import nan_to_null, share, split_for_exact_sum, total
from cinegrove.functions.text import normalize_tag
from cinegrove.operators.combine import union_all

ACTIVITY_STAT_COLUMNS = (
    "max_day_interacts",
    "mean_day_interacts",
    "var_day_interacts",
    "total_interacts",
)
RATING_SUM_COLUMNS = ("rating_sum_coarse", "rating_sum_fine", "rating_sum_rest")

# Movie total columns that can be summed across days.
_ADDITIVE_COLUMNS = (
    "rating_rows",
    "rating_count",
    *RATING_SUM_COLUMNS,
    "tag_rows",
    "active_days",
    "day_squares",
    "total_interacts",
)
# Prefix of the ``combined_tag_totals`` columns that include all tags.
_ALL_TAGS_PREFIX = "all_tags_"


def rating_measures(ratings: DataFrame) -> DataFrame:
    """Convert ratings to additive measures.

    ``rating_rows`` counts every row, while ``rating_count`` excludes null and NaN ratings.
    """
    rating = nan_to_null(F.col("rating"))
    return ratings.select(
        "movie_id",
        epoch_day(F.col("epoch_s")).alias("day"),
        F.lit(1).cast("long").alias("rating_rows"),
        rating.isNotNull().cast("long").alias("rating_count"),
        *(
            part.alias(name)
            for part, name in zip(split_for_exact_sum(rating), RATING_SUM_COLUMNS)
        ),
    )


def tag_measures(tags: DataFrame) -> DataFrame:
    """Convert tag events to a ``tag_rows`` measure with a normalized ``tag``."""
    return tags.select(
        "movie_id",
        epoch_day(F.col("epoch_s")).alias("day"),
        normalize_tag("tag").alias("tag"),
        F.lit(1).cast("long").alias("tag_rows"),
    )


def event_measures(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the union of the rating and tag measures."""
    return union_all([rating_measures(ratings), tag_measures(tags)])


def dated_event_measures(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return measures for events that count as activity: those with a movie ID and a timestamp."""
    is_dated = F.col("movie_id").isNotNull() & F.col("epoch_s").isNotNull()
    return event_measures(ratings.where(is_dated), tags.where(is_dated))


def daily_totals(*measures: DataFrame) -> DataFrame:
    """Sum measures per movie and UTC day. Events with no timestamp get a null ``day``."""
    events = union_all(measures).drop("tag").where(F.col("movie_id").isNotNull())
    measure_cols = [name for name in events.columns if name not in ("movie_id", "day")]
    return events.groupBy("movie_id", "day").agg(
        *(total(name).alias(name) for name in measure_cols)
    )


def daily_counts(daily: DataFrame) -> DataFrame:
    """Convert daily totals to event counts per movie and ``day_key``."""
    return daily.where(F.col("day").isNotNull()).select(
        "movie_id",
        day_key(F.col("day")).alias("day_key"),
        F.col("rating_rows").alias("rating_events"),
        F.col("tag_rows").alias("tag_events"),
        (F.col("rating_rows") + F.col("tag_rows")).alias("interact_count"),
    )


def movie_totals(
    daily: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Sum daily totals per movie, and add ``active_days`` and the ``ACTIVITY_STAT_COLUMNS``.

    The statistics describe events per active day and default to 0 when undefined. Sample variance
    is computed from integer-valued sums instead of ``var_samp`` so that it is independent of row
    order: movies with identical activity get identical values, and tree models are reproducible.
    Extra aggregates in ``also`` are computed in the same shuffle.
    """
    return _with_statistics(
        _sum_deltas(_daily_deltas(daily, earlier=F.lit(0)), by, also)
    )


def combined_tag_totals(
    ratings: DataFrame, top_tags: DataFrame, other_tags: DataFrame
) -> DataFrame:
    """Aggregate per movie once for both ``select_top_tag_totals`` and ``select_all_tag_totals``."""
    daily = daily_totals(
        ratings, top_tags, other_tags.withColumnRenamed("tag_rows", "other_rows")
    )
    tag_rows = F.col("tag_rows") + F.col("other_rows")
    event_count = _dated_event_count() + F.when(
        F.col("day").isNotNull(), F.col("other_rows")
    ).otherwise(0)
    aggs = {
        "tag_rows": total(tag_rows),
        "active_days": F.count_if(event_count > 0),
        "day_squares": total(event_count.cast("double") * event_count),
        "total_interacts": total(event_count),
        "max_day_interacts": F.max(event_count),
    }
    return movie_totals(
        daily, also=[expr.alias(_ALL_TAGS_PREFIX + name) for name, expr in aggs.items()]
    )


def select_top_tag_totals(combined: DataFrame) -> DataFrame:
    """Select the movie totals for ratings and top tags from ``combined_tag_totals`` output."""
    all_tag_cols = [
        name for name in combined.columns if name.startswith(_ALL_TAGS_PREFIX)
    ]
    return combined.drop(*all_tag_cols).where(
        F.col("rating_rows") + F.col("tag_rows") > 0
    )


def select_all_tag_totals(combined: DataFrame) -> DataFrame:
    """Select the movie totals for all events from ``combined_tag_totals`` output."""
    all_tag_cols = [
        name for name in combined.columns if name.startswith(_ALL_TAGS_PREFIX)
    ]
    totals = combined.withColumns(
        {name.removeprefix(_ALL_TAGS_PREFIX): F.col(name) for name in all_tag_cols}
    )
    return _with_statistics(totals.drop(*all_tag_cols))


def update_totals(
    totals: DataFrame, existing_daily: DataFrame, new_daily: DataFrame
) -> DataFrame:
    """Incrementally merge new daily totals into movie totals.

    Only the rows of ``existing_daily`` that match a movie and day in ``new_daily`` are used.
    """
    existing_counts = existing_daily.select(
        "movie_id", "day", _dated_event_count().alias("earlier")
    )
    affected_days = new_daily.join(existing_counts, ["movie_id", "day"], "left")
    deltas = _daily_deltas(affected_days, F.coalesce("earlier", F.lit(0)))
    return _with_statistics(_sum_deltas(union_all([totals, deltas])))


def totals_by_year_end(
    yearly: DataFrame, years: Sequence[int], keep: Sequence[str] = ()
) -> DataFrame:
    """Convert movie totals per ``year`` to cumulative totals as of the end of each of ``years``."""
    window = Window.partitionBy("movie_id").orderBy("year")
    window_cols = {name: F.sum(name).over(window) for name in _ADDITIVE_COLUMNS}
    window_cols["max_day_interacts"] = F.max("max_day_interacts").over(window)
    window_cols["until"] = (
        F.lead("year", default=max(years, default=0) + 1).over(window) - 1
    )
    target_years = F.lit(list(years)).cast("array<int>")
    covered_years = F.filter(
        target_years, lambda year: year.between(F.col("year"), F.col("until"))
    )
    forward_filled = yearly.withColumns(window_cols).withColumn(
        "year", F.explode(covered_years)
    )
    columns = ["movie_id", "year", *keep, *_ADDITIVE_COLUMNS, "max_day_interacts"]
    return _with_statistics(forward_filled.select(*columns))


def event_totals(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute ``movie_totals`` for every movie ID in either input, scanning each input once."""
    return movie_totals(daily_totals(event_measures(ratings, tags)))


def _dated_event_count() -> Column:
    return F.when(
        F.col("day").isNotNull(), F.col("rating_rows") + F.col("tag_rows")
    ).otherwise(0)


def _daily_deltas(daily: DataFrame, earlier: Column) -> DataFrame:
    """Compute each day's delta to the movie totals, given its previous event count ``earlier``."""
    updated_count = earlier + _dated_event_count()
    return daily.withColumns(
        {
            "active_days": ((earlier == 0) & (updated_count > 0)).cast("long"),
            "day_squares": _dated_event_count().cast("double")
            * (earlier + updated_count),
            "total_interacts": _dated_event_count(),
            "max_day_interacts": updated_count,
        }
    )


def _sum_deltas(
    deltas: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    return deltas.groupBy("movie_id", *by).agg(
        *(total(name).alias(name) for name in _ADDITIVE_COLUMNS),
        F.max("max_day_interacts").alias("max_day_interacts"),
        *also,
    )


def _with_statistics(totals: DataFrame) -> DataFrame:
    days = F.col("active_days").cast("double")
    count = F.col("total_interacts").cast("double")
    variance = share(days * F.col("day_squares") - count * count, days * (days - 1))
    stats = share(count, days), F.greatest(variance, F.lit(0.0))
    return totals.withColumns(
        dict(zip(("mean_day_interacts", "var_day_interacts"), stats))
    )
