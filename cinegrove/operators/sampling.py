"""Exact-size holdouts and stratified folds that are deterministic given the seed and the ids.

Movies are sorted by a seeded hash, different for each round, and assigned by rank. Unlike a random
number per row, this gives exact sizes and the same result after executor loss or with differently
partitioned input.
"""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrove.operators.ranking import with_hash_slices, running_totals
from cinegrove.options import SplitOptions

HOLDOUT_FOLD = -1


def _explode_by_round(movies: DataFrame, rounds: Iterable[int]) -> DataFrame:
    return movies.withColumn("round_no", F.explode(F.lit(list(rounds))))


def _rank_in_random_order(df: DataFrame, seed: int, **measures: Column) -> DataFrame:
    hashed_df = df.withColumn(
        "lot", F.xxhash64(F.lit(seed).cast("long"), "round_no", "movie_id")
    )
    measures = {"movies": F.lit(1), **measures}
    return running_totals(
        with_hash_slices(hashed_df, "lot"), ["lot"], measures, within=["round_no"]
    )


def _is_held_out(fraction: float) -> Column:
    """Flag the last ``fraction`` of ranked movies, rounding the count up in decimal arithmetic."""
    holdout_size = F.ceil(F.col("movies_total") * F.lit(Decimal(str(fraction))))
    return F.col("movies_before") >= F.col("movies_total") - holdout_size


def _stratified_fold_number(fold_count: int) -> Column:
    """Assign folds round-robin: ascending for bad movies and descending for good ones.

    Each class is balanced across folds to within one movie. So are the overall fold sizes, because
    the two remainders start at opposite ends.
    """
    good_rank = F.col("good_before")
    bad_rank = F.col("movies_before") - F.col("good_before")
    return (
        F.when(F.col("label") == 1, fold_count - 1 - good_rank % fold_count)
        .otherwise(bad_rank % fold_count)
        .cast("int")
    )


def assign_holdouts(
    movies: DataFrame, rounds: Iterable[int], options: SplitOptions = SplitOptions()
) -> DataFrame:
    """Assign each movie a ``split_name`` of ``test`` or ``train`` per round, unstratified."""
    ranked_df = _rank_in_random_order(
        _explode_by_round(movies.select("movie_id"), rounds), options.seed
    )
    split_name = F.when(_is_held_out(options.holdout_share), "test").otherwise("train")
    return ranked_df.select("round_no", "movie_id", split_name.alias("split_name"))


def assign_stratified_folds(
    pool_df: DataFrame, options: SplitOptions = SplitOptions()
) -> DataFrame:
    """Add a ``fold_no`` stratified by label. Requires ``round_no``, ``movie_id`` and ``label``."""
    ranked_df = _rank_in_random_order(pool_df, options.seed, good=F.col("label"))
    return ranked_df.select(
        *pool_df.columns, _stratified_fold_number(options.folds).alias("fold_no")
    )


def assign_splits(
    labelled_df: DataFrame,
    rounds: Iterable[int],
    options: SplitOptions = SplitOptions(),
) -> DataFrame:
    """Assign holdouts and stratified folds in one shuffle. Held-out movies get ``HOLDOUT_FOLD``."""
    exploded_df = _explode_by_round(labelled_df.select("movie_id", "label"), rounds)
    ranked_df = _rank_in_random_order(exploded_df, options.seed, good=F.col("label"))
    is_held_out = _is_held_out(options.holdout_share)
    fold_no = F.when(is_held_out, HOLDOUT_FOLD).otherwise(
        _stratified_fold_number(options.folds)
    )
    return ranked_df.select("movie_id", "round_no", fold_no.alias("fold_no"))
