"""Backtest trees trained at each year end on the movies first rated in the following year.

The logs are scanned once and aggregated by movie and year. Running totals then give every year-end
snapshot, each with its own threshold and labels, and the trees for all years are trained together.

The daily totals are repartitioned by movie once, and every step up to the labelled vectors reuses
that partitioning. Skew is bounded because even a hot movie has only one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinegrove.functions.dates import epoch_day_to_date
from cinegrove.operators.activity import (
    daily_totals,
    dated_event_measures,
    movie_totals,
    totals_by_year_end,
)
from cinegrove.operators.features import feature_rows
from cinegrove.operators.labels import aggregate_mean_ratings, mean_rating_measures
from cinegrove.operators.lookup import Lookup
from cinegrove.operators.metrics import confusion_counts, with_scores
from cinegrove.operators.training import grow_trees, prepare_examples
from cinegrove.operators.validation import THRESHOLD_TOLERANCE
from cinegrove.operators.vectors import feature_vector
from cinegrove.options import TreeOptions
from cinegrove.session import checkpoint_with_partitioning, repartition_for_fanout
from cinegrove.sizing import bounded_tasks
from cinegrove.sources.tables import MovieData


def backtest_by_year(
    data: MovieData, options: TreeOptions = TreeOptions()
) -> DataFrame:
    """Score each UTC year's newly rated catalog movies with a tree trained on all rated earlier.

    Events without a timestamp are ignored, and no event leaks into an earlier year's results.
    """
    daily_df = daily_totals(dated_event_measures(data.ratings, data.tags))
    # These steps can share a partitioning only if they all use the same number of partitions.
    with bounded_tasks(daily_df):
        yearly_df = _aggregate_yearly_totals(daily_df)
        test_years = _get_first_rating_years(data.movies, yearly_df)[1:]
        train_years = [year - 1 for year in test_years]
        snapshots = _build_yearly_snapshots(
            data.movies, yearly_df, sorted({*train_years, *test_years})
        )

        # Each tree's ID is its test year.
        year = F.col("year").cast("long")
        is_train_year = F.col("year").isin(train_years)
        tree_ids = F.when(is_train_year, F.array(year + 1))
        examples = prepare_examples(snapshots.withColumn("tree_ids", tree_ids))
    forest = grow_trees(examples, dict.fromkeys(test_years, options))

    eval_tree_ids = F.array(
        F.when(is_train_year, year + 1), F.when(F.col("debut") == year, year)
    )
    tree_examples = examples.select(
        "label", "features", F.posexplode(eval_tree_ids).alias("is_test", "tree_id")
    )
    predictions = forest.route(tree_examples, THRESHOLD_TOLERANCE)
    scores = with_scores(confusion_counts(predictions, ["tree_id", "is_test"], "label"))
    metrics = {
        "train_rows": (0, "row_count"),
        "test_rows": (1, "row_count"),
        "train_acc": (0, "accuracy"),
        "test_acc": (1, "accuracy"),
        "test_precision": (1, "precision_score"),
        "test_recall": (1, "recall_score"),
    }
    return scores.groupBy(F.col("tree_id").cast("int").alias("test_year")).agg(
        *(
            F.max(F.when(F.col("is_test") == is_test, F.col(score_col))).alias(name)
            for name, (is_test, score_col) in metrics.items()
        )
    )


def _aggregate_yearly_totals(daily_df: DataFrame) -> DataFrame:
    """Sum daily totals by movie and ``year``, adding the movie's first rating year as ``debut``."""
    # Only the year is needed from here on, so replace the day with a constant before the shuffle.
    with_year_df = daily_df.withColumns(
        {"year": F.year(epoch_day_to_date(F.col("day"))), "day": F.lit(0)}
    )
    yearly_df = checkpoint_with_partitioning(
        movie_totals(repartition_for_fanout(with_year_df), by=["year"])
    )
    movie_window = Window.partitionBy("movie_id").orderBy("year")
    unbounded_window = movie_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_rating_year = F.min(F.when(F.col("rating_rows") > 0, F.col("year")))
    return yearly_df.withColumn("debut", first_rating_year.over(unbounded_window))


def _get_first_rating_years(movies: DataFrame, yearly_df: DataFrame) -> list[int]:
    """Return the sorted distinct years in which any catalog movie was first rated."""
    years_df = (
        yearly_df.join(movies, "movie_id", "left_semi")
        .select("debut")
        .dropna()
        .distinct()
    )
    with bounded_tasks(years_df):
        return sorted(year for (year,) in years_df.collect())


def _build_yearly_snapshots(
    movies: DataFrame, yearly_df: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Build point-in-time labelled vectors as of the end of each year in ``years``."""
    totals = checkpoint_with_partitioning(
        totals_by_year_end(yearly_df, years, keep=["debut"])
    )
    mean_ratings = aggregate_mean_ratings(
        mean_rating_measures(totals, by=["year"]), by=["year"]
    )
    with_thresholds = Lookup.of(mean_ratings.select("year", "threshold")).join(
        totals, "year"
    )
    features_df = feature_rows(
        movies, with_thresholds, None, F.col("threshold"), keep=["year", "debut"]
    )
    features = feature_vector(features_df).alias("features")
    return features_df.select("movie_id", "year", "debut", "label", features)
