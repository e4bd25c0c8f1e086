"""Build several variants of the feature table from a single scan of each log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrove.operators.activity import (
    daily_totals,
    movie_totals,
    rating_measures,
    tag_measures,
)
from cinegrove.operators.features import (
    bin_activity,
    feature_rows,
    fit_activity_bins,
    tag_features,
)
from cinegrove.operators.lookup import Lookup
from cinegrove.operators.tags import aggregate_tag_measures, tag_counts, rank_top_tags
from cinegrove.options import FeatureOptions
from cinegrove.session import checkpoint
from cinegrove.sources.tables import MovieData

_NO_TAGS_CUTOFF = 0


class FeatureVariants:
    """Feature table variants that share intermediate results.

    Their totals differ only by the tag *cutoff*: the number of top tags that count as activity.
    """

    def __init__(self, data: MovieData, variants: Sequence[FeatureOptions]) -> None:
        self._movies = data.movies
        self._tags = aggregate_tag_measures(tag_measures(data.tags))
        cutoffs = sorted({_tag_cutoff(options) for options in variants})
        self._ranked = Lookup.of(rank_top_tags(tag_counts(self._tags), cutoffs[-1]))
        totals = self._totals_per_cut(rating_measures(data.ratings), cutoffs)
        self._totals = {
            cutoff: totals.where(F.col("cut") == cutoff) for cutoff in cutoffs
        }
        binned_cutoffs = {
            _tag_cutoff(options) for options in variants if options.binned
        }
        self._bins = {
            cutoff: fit_activity_bins(self._totals[cutoff]) for cutoff in binned_cutoffs
        }

    def kept_tags(self, top_n: int) -> Lookup:
        """Return the ``top_n`` most frequent tags."""
        return self._ranked.where(F.col("tag_rank") <= top_n)

    def table(self, options: FeatureOptions) -> DataFrame:
        """Return the feature table for one of the variants."""
        totals = self._totals[_tag_cutoff(options)]
        if options.binned:
            totals = bin_activity(totals, self._bins[_tag_cutoff(options)])
        if not options.with_tags:
            return feature_rows(self._movies, totals)
        tag_features_df = tag_features(
            self._tags, self.kept_tags(options.top_tags), options
        )
        return feature_rows(self._movies, totals, tag_features_df)

    def _totals_per_cut(self, ratings: DataFrame, cutoffs: list[int]) -> DataFrame:
        """Compute movie totals per cutoff, unpivoting tag counts only after daily aggregation."""

        def tag_rows_for_cutoff(cutoff: int) -> Column:
            is_included = (
                F.lit(True)
                if cutoff == _NO_TAGS_CUTOFF
                else F.col("tag_rank") <= cutoff
            )
            return F.when(is_included, F.col("tag_rows")).alias(str(cutoff))

        ranked_tags = self._ranked.join(self._tags, "tag", how="left")
        daily_by_cutoff = (
            daily_totals(
                ratings,
                ranked_tags.select(
                    "movie_id", "day", *map(tag_rows_for_cutoff, cutoffs)
                ),
            )
            .unpivot(ratings.columns, None, "cut", "tag_rows")
            .withColumn("cut", F.col("cut").cast("int"))
            .where(F.col("rating_rows") + F.col("tag_rows") > 0)
        )
        return checkpoint(movie_totals(daily_by_cutoff, by=["cut"]))


def _tag_cutoff(options: FeatureOptions) -> int:
    return options.top_tags if options.with_tags else _NO_TAGS_CUTOFF
