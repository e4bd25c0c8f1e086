"""Compute the target label: whether a movie's mean rating exceeds the average across movies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrove.functions.numbers import fill_missing, total
from cinegrove.operators.activity import RATING_SUM_COLUMNS, rating_measures
from cinegrove.operators.combine import cross_join_summaries

LABEL_COLUMNS = ("movie_id", "rating_count", "mean_rating", "threshold", "label")

# Means within the magnitude range are summed as decimals, which is exact and order-independent.
EXACT_DECIMAL_TYPE = "DECIMAL(38, 22)"
EXACT_MAGNITUDE_RANGE = (1e-4, 1e4)


def with_means(totals: DataFrame) -> DataFrame:
    """Add each id's ``mean`` (null without valid ratings) and, if in range, its ``exact_mean``."""
    sums_df = totals.selectExpr(
        "*", "{} + ({} + {}) AS rating_sum".format(*RATING_SUM_COLUMNS)
    )
    approx_mean = "try_divide(rating_sum, rating_count)"
    is_in_range = "rating_sum = 0 OR abs({}) BETWEEN {}D AND {}D".format(
        approx_mean, *EXACT_MAGNITUDE_RANGE
    )
    exact_mean = (
        f"try_divide(try_cast(rating_sum AS {EXACT_DECIMAL_TYPE}), rating_count)"
    )
    means_df = sums_df.selectExpr(
        "*", f"if({is_in_range}, {exact_mean}, NULL) AS exact_mean"
    )
    return means_df.selectExpr(
        "*", f"coalesce(double(exact_mean), {approx_mean}) AS mean"
    )


def rating_totals(ratings: DataFrame) -> DataFrame:
    """Count and sum the valid ratings of every id with at least one ratings row."""
    measures = rating_measures(ratings).where(F.col("movie_id").isNotNull())
    sum_exprs = (
        total(name).alias(name) for name in ("rating_count", *RATING_SUM_COLUMNS)
    )
    return measures.groupBy("movie_id").agg(*sum_exprs)


def rated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Filter the catalog to movies with at least one ratings row. Only these get a label."""
    return movies.join(ratings.select("movie_id").distinct(), "movie_id", "left_semi")


def compute_label_threshold(totals: DataFrame) -> DataFrame:
    """Return one row with the label ``threshold`` and the count of ``rated_ids`` it averages.

    Every id with a mean has equal weight, regardless of its rating count or whether it is in the
    catalog.
    """
    return aggregate_mean_ratings(mean_rating_measures(totals)).select(
        "threshold", "rated_ids"
    )


def mean_rating_measures(
    totals: DataFrame, sign: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Build per-id measures for ``aggregate_mean_ratings``. ``sign=-1`` retracts in-range means."""
    exact_mean = F.col("exact_mean")
    return with_means(totals).select(
        *by,
        F.when(F.col("rating_count") > 0, sign).cast("long").alias("rated_ids"),
        (exact_mean if sign > 0 else -exact_mean).alias("mean_sum"),
        F.when(exact_mean.isNull(), F.col("mean")).alias("extreme_mean"),
    )


def aggregate_mean_ratings(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate measures into ``threshold``, ``rated_ids``, ``mean_sum`` and ``extreme_ids``."""
    rated_count = total("rated_ids")
    extreme_count = F.count("extreme_mean")
    # Rounding could put the average of equal means just below them and label every movie good.
    extreme_avg = fill_missing(F.greatest(F.avg("extreme_mean"), F.min("extreme_mean")))
    exact_term = F.try_divide(total("mean_sum"), rated_count).cast("double")
    return measures.groupBy(*by).agg(
        (exact_term + extreme_avg * F.try_divide(extreme_count, rated_count)).alias(
            "threshold"
        ),
        rated_count.alias("rated_ids"),
        total("mean_sum").alias("mean_sum"),
        extreme_count.alias("extreme_ids"),
    )


def label_movies(
    movies: DataFrame, totals: DataFrame, threshold: Column | None = None
) -> DataFrame:
    """Join the catalog to totals of rated ids and add ``mean_rating``, ``threshold`` and ``label``.

    The label is 1 for a mean strictly above the threshold, else 0. Pass ``threshold`` when
    ``totals`` covers only a subset of the ids.
    """
    if threshold is None:
        threshold = compute_label_threshold(totals).select("threshold").scalar()
    new_columns = {
        "mean_rating": F.coalesce("mean", F.lit(0.0)),
        "threshold": threshold,
    }
    joined_df = movies.join(with_means(totals), "movie_id").withColumns(new_columns)
    label = F.when(F.col("mean") > F.col("threshold"), 1).otherwise(0)
    return joined_df.withColumn("label", label).drop("rating_sum", "exact_mean", "mean")


def class_balance(movies: DataFrame, totals: DataFrame) -> DataFrame:
    """Return one row with the threshold, both class counts and the majority class share."""
    good_count, bad_count = (F.count_if(F.col("label") == value) for value in (1, 0))
    class_counts = label_movies(movies, totals).agg(
        good_count.alias("good_movies"),
        bad_count.alias("bad_movies"),
        F.try_divide(F.greatest(good_count, bad_count), good_count + bad_count).alias(
            "majority_share"
        ),
    )
    return cross_join_summaries(compute_label_threshold(totals), class_counts)
