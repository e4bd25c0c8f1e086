"""Build the feature table: one row per rated catalog movie, with its label and features.

The label threshold, the top tags and the bins are fitted on the full dataset, before the holdout
split.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrove.functions.text import genre_terms, normalize_text
from cinegrove.operators.activity import (
    ACTIVITY_STAT_COLUMNS,
    daily_totals,
    event_totals,
    movie_totals,
    combined_tag_totals,
    rating_measures,
    tag_measures,
    select_all_tag_totals,
    select_top_tag_totals,
)
from cinegrove.operators.binning import Bins, fit_quantile_bins, fit_uniform_bins
from cinegrove.operators.labels import label_movies
from cinegrove.operators.lookup import Lookup
from cinegrove.operators.tags import (
    build_top_tag_lookup,
    exclude_top_tags,
    filter_to_top_tags,
    aggregate_tag_measures,
)
from cinegrove.operators.terms import hashed_tag_values, tag_term_counts
from cinegrove.operators.vectors import HASH_PREFIX, TAG_PREFIX
from cinegrove.options import FeatureOptions
from cinegrove.session import checkpoint
from cinegrove.sizing import smaller_tasks
from cinegrove.sources.tables import MovieData


@dataclass(frozen=True)
class FittedFeatures:
    """Fitted state of a feature table: the top tags (``kept``) and the ``bins``."""

    options: FeatureOptions
    kept: Lookup | None
    bins: Mapping[str, Bins]

    def describe(self, data: MovieData) -> DataFrame:
        """Compute activity and tag features for all catalog movies, rated or not, without refitting."""
        tags = _prepare_tag_measures(data, self.options)
        totals, tag_features_df = _build_totals_and_tag_features(
            data, tags, self.kept, self.options
        )
        df = data.movies.join(totals, "movie_id", "left").fillna(
            0, [*ACTIVITY_STAT_COLUMNS, "tag_rows"]
        )
        if tag_features_df is not None:
            tagged_df = df.join(tag_features_df, "movie_id", "left")
            df = tagged_df.withColumnRenamed("tag_rows", "tag_count")
        return bin_activity(df, self.bins) if self.bins else df


@dataclass(frozen=True)
class LogAggregates:
    """Log aggregates for a feature table: checkpointed movie totals and optional tag features."""

    totals: DataFrame
    kept: Lookup | None = None
    tag_block: DataFrame | None = None


class SharedAggregates:
    """Aggregates the logs once for two feature tables on the same data, with and without tags.

    The aggregates are computed lazily, when the first table is built.
    """

    def __init__(self, tagged_options: FeatureOptions) -> None:
        if not tagged_options.with_tags:
            raise ValueError("one of the two tables must have tag features")
        self._tagged = tagged_options
        self._sums: LogAggregates | None = None

    def of(self, data: MovieData, options: FeatureOptions) -> LogAggregates:
        """Return the aggregates for the table that ``options`` describes."""
        if options.with_tags and options != self._tagged:
            raise ValueError(f"these sums hold only the tags of {self._tagged}")
        if self._sums is None:
            # Paired aggregation needs about 25% more memory per group, so use fewer groups per task.
            with smaller_tasks(data.ratings.sparkSession, 4 / 5):
                self._sums = _aggregate_logs(data, self._tagged, paired=True)
        if options.with_tags:
            return replace(self._sums, totals=select_top_tag_totals(self._sums.totals))
        return LogAggregates(select_all_tag_totals(self._sums.totals))


def feature_rows(
    movies: DataFrame,
    totals: DataFrame,
    tag_features_df: DataFrame | None = None,
    threshold: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join the catalog, movie totals and optionally ``tag_features`` into feature table rows.

    Pass ``threshold`` when ``totals`` covers only a subset of the ids. Extra columns of ``totals``
    are dropped unless listed in ``keep``.
    """
    columns = [
        "movie_id",
        "title",
        normalize_text("genres").alias("genres"),
        genre_terms("genres").alias("genre_terms"),
        "mean_rating",
        "label",
        *(name for name in ACTIVITY_STAT_COLUMNS if name in totals.columns),
        *keep,
    ]
    labelled_df = label_movies(
        movies, totals.where(F.col("rating_rows") > 0), threshold
    )
    if tag_features_df is None:
        return labelled_df.select(*columns)
    tagged_df = labelled_df.join(tag_features_df, "movie_id", "left")
    return tagged_df.select(
        *columns, F.col("tag_rows").alias("tag_count"), "tag_features"
    )


def tag_features(
    measures: DataFrame, top_tags: Lookup, options: FeatureOptions
) -> DataFrame:
    """Build each tagged movie's ``tag_features`` map: at most one entry per top term or bucket."""
    if options.tag_mode == "hashed":
        values_df = hashed_tag_values(measures, top_tags, options.hash_buckets)
        prefix = HASH_PREFIX
        key_col = "bucket_no"
        value_col = "hashed_value"
    else:
        values_df = tag_term_counts(measures, top_tags)
        prefix = TAG_PREFIX
        key_col = "term"
        value_col = "term_count"
    feature_name = F.concat(F.lit(prefix), F.col(key_col).cast("string"))
    entries = F.sort_array(
        F.collect_list(F.struct(feature_name, F.col(value_col).cast("double")))
    )
    return values_df.groupBy("movie_id").agg(
        F.map_from_entries(entries).alias("tag_features")
    )


def fit_activity_bins(totals: DataFrame) -> dict[str, Bins]:
    """Fit quantile bins to total interactions and equal-width bins to the daily maximum.

    The bins are fitted on every id with a dated event, including unrated and uncatalogued ones.
    """
    active_df = totals.where(F.col("active_days") > 0)
    peak_bins = fit_uniform_bins(active_df, ["max_day_interacts"])
    return peak_bins | {
        "total_interacts": fit_quantile_bins(active_df, "total_interacts")
    }


def bin_activity(totals: DataFrame, bins_by_column: Mapping[str, Bins]) -> DataFrame:
    """Replace the four activity statistics with two bin indices."""
    bin_indices = {
        name: bins.number(F.col(name)).cast("long")
        for name, bins in bins_by_column.items()
    }
    return totals.withColumns(bin_indices).drop(
        "mean_day_interacts", "var_day_interacts"
    )


def fit_features(
    data: MovieData, options: FeatureOptions, shared: SharedAggregates | None = None
) -> tuple[FittedFeatures, DataFrame]:
    """Return the fitted state and the feature table, scanning each log once."""
    aggregates = shared.of(data, options) if shared else _aggregate_logs(data, options)
    bins = fit_activity_bins(aggregates.totals) if options.binned else {}
    totals = bin_activity(aggregates.totals, bins) if bins else aggregates.totals
    features_df = feature_rows(data.movies, totals, aggregates.tag_block)
    return FittedFeatures(options, aggregates.kept, bins), features_df


def build_feature_table(
    data: MovieData,
    options: FeatureOptions = FeatureOptions(),
    shared: SharedAggregates | None = None,
) -> DataFrame:
    """Build the feature table."""
    return fit_features(data, options, shared)[1]


def unrated_activity(data: MovieData) -> DataFrame:
    """Join catalog movies that have no ratings rows to their activity, computed from tags only."""
    unrated_df = data.movies.join(
        data.ratings.select("movie_id").distinct(), "movie_id", "left_anti"
    )
    empty_ratings = data.ratings.where(F.lit(False))
    return unrated_df.join(
        checkpoint(event_totals(empty_ratings, data.tags)), "movie_id", "left"
    )


def _prepare_tag_measures(data: MovieData, options: FeatureOptions) -> DataFrame:
    measures = tag_measures(data.tags)
    return aggregate_tag_measures(measures) if options.with_tags else measures


def _aggregate_logs(
    data: MovieData, options: FeatureOptions, paired: bool = False
) -> LogAggregates:
    tags = _prepare_tag_measures(data, options)
    top_tags = (
        build_top_tag_lookup(tags, options.top_tags) if options.with_tags else None
    )
    totals, tag_features_df = _build_totals_and_tag_features(
        data, tags, top_tags, options, paired
    )
    # Checkpoint the totals, since the threshold, the bins and the feature rows all read them.
    return LogAggregates(checkpoint(totals), top_tags, tag_features_df)


def _build_totals_and_tag_features(
    data: MovieData,
    tags: DataFrame,
    top_tags: Lookup | None,
    options: FeatureOptions,
    paired: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    ratings = rating_measures(data.ratings)
    included_tags = tags
    tag_features_df = None
    if top_tags is not None:
        included_tags = filter_to_top_tags(tags, top_tags)
        tag_features_df = tag_features(tags, top_tags, options)
        if paired:
            return (
                combined_tag_totals(
                    ratings, included_tags, exclude_top_tags(tags, top_tags)
                ),
                tag_features_df,
            )
    return movie_totals(daily_totals(ratings, included_tags)), tag_features_df
