"""Rank tags by frequency and filter the tag log to the most frequent ones.

Tags are ranked by their number of events with a non-null ``movie_id``. Ties are broken by tag in
ascending code point order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinegrove.functions.numbers import share, total
from cinegrove.functions.text import normalize_tag
from cinegrove.operators.combine import cross_join_summaries
from cinegrove.operators.lookup import Lookup
from cinegrove.operators.ranking import with_range_slices, running_totals
from cinegrove.session import checkpoint


def tag_frequency_order() -> list[Column]:
    """Return the sort order used to rank tags."""
    return [F.desc("tag_events"), F.asc("tag")]


def aggregate_tag_measures(tag_measures: DataFrame) -> DataFrame:
    """Sum ``tag_rows`` by all other columns and checkpoint, so the log is scanned only once."""
    group_keys = tag_measures.drop("tag_rows").columns
    return checkpoint(
        tag_measures.groupBy(*group_keys).agg(F.sum("tag_rows").alias("tag_rows"))
    )


def tag_counts(tag_measures: DataFrame) -> DataFrame:
    """Count all rows (``tag_rows``) and rows with a movie (``tag_events``) per normalized tag."""
    rows_with_movie = F.when(F.col("movie_id").isNotNull(), F.col("tag_rows"))
    return tag_measures.groupBy("tag").agg(
        total(rows_with_movie).alias("tag_events"), total("tag_rows").alias("tag_rows")
    )


def select_top_tags(counts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent tags. Each task emits at most ``top_n`` rows."""
    return (
        counts.orderBy(*tag_frequency_order()).limit(top_n).select("tag", "tag_events")
    )


def rank_top_tags(counts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent tags with a 1-based ``tag_rank``."""
    rank = F.row_number().over(Window.orderBy(*tag_frequency_order())).alias("tag_rank")
    return select_top_tags(counts, top_n).select("tag", rank, "tag_events")


def build_top_tag_lookup(tag_measures: DataFrame, top_n: int) -> Lookup:
    """Build a lookup of the ``top_n`` tags to use as features."""
    return Lookup.of(select_top_tags(tag_counts(tag_measures), top_n))


def filter_to_top_tags(df: DataFrame, top_tags: Lookup) -> DataFrame:
    """Return the rows whose normalized ``tag`` is in ``top_tags``."""
    return top_tags.select("tag").join(df, "tag", how="left_semi").select(*df.columns)


def exclude_top_tags(df: DataFrame, top_tags: Lookup) -> DataFrame:
    """Return the rows that ``filter_to_top_tags`` drops."""
    return top_tags.select("tag").join(df, "tag", how="left_anti").select(*df.columns)


def cumulative_share(counts: DataFrame) -> DataFrame:
    """Rank all tags and add cumulative events, as a count and as a percentage of all tag rows."""
    measures = {
        "tags": F.lit(1),
        "events": F.col("tag_events"),
        "rows": F.col("tag_rows"),
    }
    running_events = F.col("events_before") + F.col("tag_events")
    return running_totals(
        with_range_slices(counts, tag_frequency_order()),
        tag_frequency_order(),
        measures,
    ).select(
        "tag",
        (F.col("tags_before") + 1).alias("tag_rank"),
        "tag_events",
        running_events.alias("running_events"),
        share(100.0 * running_events, "rows_total").alias("running_percent"),
    )


def build_tag_documents(top_tag_measures: DataFrame) -> DataFrame:
    """Concatenate each movie's top-tag events into a sorted, space-separated ``tag_document``.

    Only one count per movie and tag is shuffled. Repeated tags are expanded in the final step.
    """
    entries = (
        top_tag_measures.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id", "tag")
        .agg(F.sum("tag_rows").alias("repeats"))
        .select(
            "movie_id",
            F.struct(normalize_tag("tag").alias("text"), "repeats").alias("entry"),
        )
    )

    def expand_repeats(entry: Column) -> Column:
        suffix = F.repeat(
            F.concat(F.lit(" "), entry["text"]), (entry["repeats"] - 1).cast("int")
        )
        return F.concat(entry["text"], suffix)

    document = F.array_join(
        F.transform(F.sort_array(F.collect_list("entry")), expand_repeats), " "
    )
    return entries.groupBy("movie_id").agg(
        F.sum("entry.repeats").alias("tag_count"), document.alias("tag_document")
    )


def coverage_by_cutoff(
    tag_measures: DataFrame, movies: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute how many tag events and ``movies`` each top-N tag cutoff covers."""
    tag_measures = aggregate_tag_measures(tag_measures.drop("day"))
    ranked_tags = Lookup.of(rank_top_tags(tag_counts(tag_measures), max(cutoffs)))
    rank = F.col("tag_rank")
    best_ranks = (
        ranked_tags.join(tag_measures, "tag")
        .groupBy("movie_id")
        .agg(F.min(rank).alias("tag_rank"))
    )

    def sum_per_cutoff(measure: Column) -> Column:
        return F.array(*(total(F.when(rank <= cutoff, measure)) for cutoff in cutoffs))

    summary = cross_join_summaries(
        tag_measures.agg(
            total("tag_rows").alias("all_rows"), F.lit(list(cutoffs)).alias("top_n")
        ),
        ranked_tags.table.agg(
            sum_per_cutoff(F.lit(1)).alias("kept_tags"),
            sum_per_cutoff(F.col("tag_events")).alias("kept_events"),
        ),
        movies.join(best_ranks, "movie_id", "left").agg(
            F.count("*").alias("all_movies"),
            sum_per_cutoff(F.lit(1)).alias("tagged_movies"),
        ),
    )
    cutoff_rows = F.inline(
        F.arrays_zip("top_n", "kept_tags", "kept_events", "tagged_movies")
    )
    return summary.select("all_rows", "all_movies", cutoff_rows).select(
        "top_n",
        "kept_tags",
        "kept_events",
        share(100.0 * F.col("kept_events"), "all_rows").alias("event_percent"),
        "tagged_movies",
        share(100.0 * F.col("tagged_movies"), "all_movies").alias("movie_percent"),
    )
