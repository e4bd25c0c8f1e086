"""Volume and burstiness statistics for movie rating and tagging activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrove.operators import activity, sketches
from cinegrove.operators.binning import fit_quantile_bins, fit_uniform_bins
from cinegrove.session import checkpoint
from cinegrove.sources.tables import read_table


def _read_dated_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, tags = (
        read_table(spark, data_dir, name) for name in ("ratings", "movie_tags")
    )
    return activity.dated_event_measures(ratings, tags)


def daily_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating and tag events per movie and active UTC day."""
    daily_totals = activity.daily_totals(_read_dated_event_counts(spark, data_dir))
    return checkpoint(
        activity.daily_counts(daily_totals).select(
            "movie_id", "day_key", "interact_count"
        )
    )


def interaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's total event count and the maximum, mean and variance per active day."""
    daily_totals = activity.daily_totals(_read_dated_event_counts(spark, data_dir))
    return checkpoint(
        activity.movie_totals(daily_totals).select(
            "movie_id", *activity.ACTIVITY_STAT_COLUMNS
        )
    )


def interaction_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign movies to at most ten quantile bins by total event count."""
    counts = _read_dated_event_counts(spark, data_dir).groupBy("movie_id").count()
    totals = checkpoint(counts.withColumnRenamed("count", "total_interacts"))
    bins = fit_quantile_bins(totals, "total_interacts")
    lower, upper = bins.bounds(F.col("bin_no"))
    binned = totals.withColumn("bin_no", bins.number(F.col("total_interacts")))
    return binned.withColumns({"lower_edge": lower, "upper_edge": upper})


def interaction_uniform_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretize each of the three daily statistics into three equal-width bins."""
    statistics = interaction_stats(spark, data_dir)
    output_names = {
        f"{stat}_day_interacts": f"{stat}_bin" for stat in ("max", "mean", "var")
    }
    bins_by_column = fit_uniform_bins(statistics, list(output_names))
    bin_columns = (
        bins.number(F.col(name)).alias(output_names[name])
        for name, bins in bins_by_column.items()
    )
    return statistics.select("movie_id", *bin_columns)


def approx_quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles of the four activity statistics, without sorting the movies."""
    return sketches.approx_decile_edges(
        interaction_stats(spark, data_dir), activity.ACTIVITY_STAT_COLUMNS
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct movies, active movie days and tags per year, to size the feature jobs."""
    return sketches.approx_distinct_counts_by_year(
        _read_dated_event_counts(spark, data_dir)
    )
