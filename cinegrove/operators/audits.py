"""Data quality audits that report what the feature table silently imputes or drops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrove.functions.dates import epoch_day
from cinegrove.functions.numbers import nan_to_null, total
from cinegrove.operators.activity import event_measures, tag_measures
from cinegrove.operators.combine import cross_join_summaries, union_all
from cinegrove.operators.labels import rated_movies
from cinegrove.operators.lookup import Lookup
from cinegrove.operators.tags import (
    select_top_tags,
    filter_to_top_tags,
    aggregate_tag_measures,
    tag_counts,
)
from cinegrove.session import checkpoint
from cinegrove.sources.tables import MovieData


def _flag_missing_values(
    table_name: str, df: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Return a ``table_name`` column of 1s and a ``table_name:column`` null/NaN flag per column."""
    flags = [F.lit(1).alias(table_name)]
    for column, data_type in df.dtypes:
        value = nan_to_null(F.col(column)) if data_type == "double" else F.col(column)
        flags.append(value.isNull().cast("int").alias(f"{table_name}:{column}"))
    return df.select("movie_id", *flags, *extra_cols)


def count_missing_values(data: MovieData) -> DataFrame:
    """Count nulls and NaNs in every input column, and the feature values that are imputed as 0.

    The counts are carried through the per-movie aggregation, so each input is scanned once.
    """
    day = epoch_day(F.col("epoch_s")).alias("day")
    event_flags = _flag_missing_values(
        "ratings", data.ratings, day
    ), _flag_missing_values("movie_tags", data.tags, day)
    flagged = union_all([_flag_missing_values("movies", data.movies), *event_flags])
    sums = [total(name).alias(name) for name in flagged.drop("movie_id", "day").columns]
    # The date span distinguishes zero, one and multiple active days without a daily aggregation.
    per_movie = flagged.groupBy("movie_id").agg(
        *sums, (F.max("day") - F.min("day")).alias("span")
    )

    has_feature_row = F.expr("movies > 0 and ratings > 0")
    is_inactive = F.isnull("span")
    conditions = {
        "features": F.lit(True),
        "features:mean_rating": F.col("ratings") == F.col("ratings:rating"),
        "features:max_day_interacts": is_inactive,
        "features:mean_day_interacts": is_inactive,
        "features:var_day_interacts": is_inactive | (F.col("span") == 0),
        "features:total_interacts": is_inactive,
    }
    feature_counts = (
        F.count_if(has_feature_row & condition).alias(name)
        for name, condition in conditions.items()
    )
    counts = per_movie.agg(*sums, *feature_counts)

    def build_report_row(name: str) -> Column:
        table, column = name.split(":")
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(table).alias("row_count"),
            F.col(name).alias("missing_count"),
        )

    report_rows = (build_report_row(name) for name in counts.columns if ":" in name)
    return counts.select(F.inline(F.array(*report_rows)))


def find_unmatched_ids(data: MovieData) -> DataFrame:
    """Return the ``uncatalogued`` and ``unrated`` IDs that get no feature row, with row counts."""
    count_cols = ["rating_rows", "tag_rows"]
    event_counts = (
        event_measures(data.ratings, data.tags)
        .where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    catalog = data.movies.withColumn("is_listed", F.lit(True))
    reason = F.when(F.isnull("is_listed"), "uncatalogued").when(
        F.isnull("rating_rows"), "unrated"
    )
    return (
        catalog.join(event_counts, "movie_id", "full")
        .select("movie_id", reason.alias("reason"), "title", *count_cols)
        .where(F.col("reason").isNotNull())
        .fillna(0, count_cols)
    )


def row_counts(data: MovieData, top_n: int) -> DataFrame:
    """Return one row of row and tag counts before and after filtering to the ``top_n`` tags."""
    measures = aggregate_tag_measures(tag_measures(data.tags).drop("day"))
    counts = checkpoint(tag_counts(measures))
    top_tags = Lookup.of(select_top_tags(counts, top_n))
    tagged = (
        filter_to_top_tags(measures, top_tags)
        .select("movie_id", F.lit(True).alias("is_tagged"))
        .distinct()
    )
    features = rated_movies(data.movies, data.ratings).join(tagged, "movie_id", "left")
    row_count = F.count("*")
    return cross_join_summaries(
        data.movies.agg(row_count.alias("catalog_rows")),
        data.ratings.agg(row_count.alias("rating_rows")),
        counts.agg(
            total("tag_rows").alias("tag_rows"), row_count.alias("distinct_tags")
        ),
        filter_to_top_tags(counts, top_tags).agg(
            row_count.alias("kept_tags"), total("tag_rows").alias("kept_tag_rows")
        ),
        features.agg(
            row_count.alias("feature_rows"),
            F.count("is_tagged").alias("tagged_feature_rows"),
        ),
    )
