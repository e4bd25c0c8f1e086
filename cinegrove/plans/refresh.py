"""Refresh steps for stored per-movie tables, shared by incremental merges and streaming jobs.

The cost of a refresh is proportional to the data it changes. Per-movie statistics are stored as
sums, so updating them requires only the previous counts for days with new events. The running sum
of all mean ratings is kept in the commit metadata. Tables are sorted by their lookup columns, so a
small batch reads only a few pages. Late events are added to their own day and are never dropped.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrove.operators.activity import update_totals, daily_totals, movie_totals
from cinegrove.operators.combine import union_all
from cinegrove.operators.labels import (
    EXACT_DECIMAL_TYPE,
    aggregate_mean_ratings,
    mean_rating_measures,
    with_means,
)
from cinegrove.session import checkpoint, create_local_df
from cinegrove.sources.store import (
    Transaction,
    Table,
    Transform,
    keep_latest,
    sum_by_key,
)

# Hash-partition by movie so its days share a file and aggregate to one row in the reading task.
DAILY_TOTALS = Table(
    "daily_totals",
    sum_by_key("movie_id", "day"),
    sorted_by=("day", "movie_id"),
    hashed_by="movie_id",
)
MOVIE_TOTALS = Table("movie_totals", keep_latest("movie_id"), sorted_by=("movie_id",))
MEANS = Table("means", keep_latest("movie_id"), sorted_by=("mean",))

MAX_LISTED_KEYS = 2000

TableBuilder = Callable[[DataFrame, Column, Transform], DataFrame]


def build_key_filter(key_column: str, *tables: DataFrame) -> Transform:
    """Build a filter that keeps rows whose ``key_column`` value appears in any of ``tables``.

    Small key sets use ``isin`` to allow predicate pushdown. Larger ones use a left semi join.
    """
    keys = union_all(table.select(key_column) for table in tables).dropna().distinct()
    key_values = [key for (key,) in keys.head(MAX_LISTED_KEYS + 1)]
    if len(key_values) <= MAX_LISTED_KEYS:
        return lambda df: df.where(F.col(key_column).isin(key_values))
    checkpointed_keys = checkpoint(keys)
    return lambda df: df.join(checkpointed_keys, key_column, "left_semi").select(
        *df.columns
    )


def add_events(txn: Transaction, measures: DataFrame) -> DataFrame:
    """Add event measures to the daily totals, and return updated totals for the affected movies.

    The caller must upsert the result into ``MOVIE_TOTALS``.
    """
    snapshot = txn.frozen()
    daily_deltas = txn.upsert(DAILY_TOTALS, daily_totals(measures))
    if not snapshot.has(DAILY_TOTALS):
        return movie_totals(daily_deltas)
    movie_filter = build_key_filter("movie_id", daily_deltas)
    day_filter = build_key_filter("day", daily_deltas)
    affected_days = snapshot.read(
        DAILY_TOTALS, only=lambda df: movie_filter(day_filter(df))
    )
    return update_totals(
        snapshot.read(MOVIE_TOTALS, only=movie_filter), affected_days, daily_deltas
    )


def recount_events(txn: Transaction, measures: DataFrame) -> DataFrame:
    """Like ``add_events``, but allow negative measures, which can lower a movie's daily maximum."""
    daily_deltas = txn.upsert(DAILY_TOTALS, daily_totals(measures))
    return movie_totals(
        txn.read(DAILY_TOTALS, only=build_key_filter("movie_id", daily_deltas))
    )


def get_stored_threshold(notes: dict) -> Column:
    """Return the label threshold as of the last refresh."""
    return F.lit(notes.get("threshold")).cast("double")


def refresh_labelled(
    txn: Transaction,
    table: Table,
    new_totals: DataFrame,
    build_rows: TableBuilder,
    *other_changes: DataFrame,
) -> None:
    """Upsert movie totals and rebuild the affected rows of a labelled table.

    A movie is affected if its totals changed, it appears in ``other_changes``, or the label
    threshold moved past its mean rating. ``build_rows`` receives the affected movies' totals, the
    threshold, and a filter for those movies that it can apply to any other table it reads.
    """
    snapshot = txn.frozen()
    old_threshold = get_stored_threshold(txn.notes)
    updated_totals = txn.upsert(MOVIE_TOTALS, new_totals)
    txn.upsert(MEANS, with_means(updated_totals).select("movie_id", "mean"))
    if not snapshot.has(MOVIE_TOTALS):
        _save_threshold_state(txn, mean_rating_measures(updated_totals))
        txn.upsert(
            table,
            build_rows(updated_totals, get_stored_threshold(txn.notes), lambda df: df),
        )
        return

    _update_threshold(
        txn,
        snapshot.read(MOVIE_TOTALS, only=build_key_filter("movie_id", updated_totals)),
        updated_totals,
    )
    threshold = get_stored_threshold(txn.notes)
    low = F.least(old_threshold, threshold)
    high = F.greatest(old_threshold, threshold)
    crosses_threshold = (F.col("mean") > low) & (F.col("mean") <= high)
    movies_to_relabel = snapshot.read(
        MEANS, only=lambda means: means.where(crosses_threshold)
    )
    stale_filter = build_key_filter(
        "movie_id", updated_totals, movies_to_relabel, *other_changes
    )
    txn.upsert(
        table,
        build_rows(txn.read(MOVIE_TOTALS, only=stale_filter), threshold, stale_filter),
    )


def _update_threshold(
    txn: Transaction, old_totals: DataFrame, new_totals: DataFrame
) -> None:
    """Update the threshold by replacing the old means with the new ones in the running sum.

    Extreme means cannot be subtracted exactly, so their presence forces a full recomputation.
    """
    if not txn.notes["extreme_ids"]:
        state = {**txn.notes, "mean_sum": Decimal(txn.notes["mean_sum"])}
        schema = f"rated_ids BIGINT, mean_sum {EXACT_DECIMAL_TYPE}"
        running_totals = create_local_df(new_totals.sparkSession, [state], schema)
        deltas = mean_rating_measures(new_totals), mean_rating_measures(
            old_totals, sign=-1
        )
        _save_threshold_state(txn, union_all([*deltas, running_totals]))
    if txn.notes["extreme_ids"]:
        _save_threshold_state(txn, mean_rating_measures(txn.read(MOVIE_TOTALS)))


def _save_threshold_state(txn: Transaction, measures: DataFrame) -> None:
    state = aggregate_mean_ratings(measures).first()
    txn.notes.update(state.asDict(), mean_sum=str(state.mean_sum))
