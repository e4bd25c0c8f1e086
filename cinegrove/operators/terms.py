"""Genre and tag term vectors in long format, with one row per movie and non-zero entry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinegrove.functions.hashing import murmur3, signed_bucket
from cinegrove.functions.text import count_terms, genre_terms, tag_terms
from cinegrove.operators.lookup import Lookup
from cinegrove.operators.ranking import with_range_slices, running_totals


def vocabulary(terms: DataFrame) -> Lookup:
    """Assign each distinct ``term`` a 0-based ``term_index`` in code point order."""
    distinct_terms = Lookup.of(terms.select("term").distinct())
    terms_df = (
        distinct_terms.table
        if distinct_terms.is_small
        else with_range_slices(distinct_terms.table, ["term"])
    )
    indexed_df = running_totals(terms_df, ["term"], {"terms": F.lit(1)})
    term_index = F.col("terms_before").cast("int").alias("term_index")
    return Lookup(indexed_df.select("term", term_index), distinct_terms.is_small)


def with_term_index(counts: DataFrame, vocab: Lookup) -> DataFrame:
    """Join term counts to a vocabulary to add ``term_index``."""
    return vocab.join(counts, "term").select(
        "movie_id", "term", "term_index", "term_count"
    )


def genre_term_counts(movies: DataFrame) -> DataFrame:
    """Count the terms in each movie's genre list, without a shuffle."""
    tokenized_df = movies.select("movie_id", genre_terms("genres").alias("terms"))
    return tokenized_df.select("movie_id", F.inline(count_terms(F.col("terms"))))


def top_tag_term_counts(top_tags: Lookup) -> DataFrame:
    """Count the occurrences of each top-tag term across all movies."""
    used_tags = top_tags.table.where(F.col("tag_events") > 0)
    terms = used_tags.select(F.explode(tag_terms("tag")).alias("term"), "tag_events")
    return terms.groupBy("term").agg(F.sum("tag_events").alias("term_count"))


def tag_term_counts(tag_measures: DataFrame, top_tags: Lookup) -> DataFrame:
    """Count the terms in each movie's top-tag events."""
    return (
        top_tags.select("tag", tag_terms("tag").alias("terms"))
        .join(tag_measures.where(F.col("movie_id").isNotNull()), "tag")
        .select("movie_id", F.explode("terms").alias("term"), "tag_rows")
        .groupBy("movie_id", "term")
        .agg(F.sum("tag_rows").alias("term_count"))
    )


def hashed_tag_values(
    tag_measures: DataFrame, top_tags: Lookup, num_buckets: int
) -> DataFrame:
    """Apply signed feature hashing to each movie's top-tag terms and L1-normalize the result.

    Buckets whose signed counts sum to zero are omitted.
    """
    hashes = F.transform(tag_terms("tag"), murmur3)
    signed_buckets = F.transform(
        hashes, lambda term_hash: signed_bucket(term_hash, num_buckets)
    )
    l1_norm = F.sum(F.abs("signed_count")).over(Window.partitionBy("movie_id"))
    return (
        top_tags.select("tag", signed_buckets.alias("slots"))
        .join(tag_measures.where(F.col("movie_id").isNotNull()), "tag")
        .select("movie_id", F.inline_outer("slots"), "tag_rows")
        .groupBy("movie_id", "bucket_no")
        .agg(F.sum(F.col("term_sign") * F.col("tag_rows")).alias("signed_count"))
        .where(F.col("signed_count") != 0)
        .select(
            "movie_id",
            "bucket_no",
            (F.col("signed_count") / l1_norm).alias("hashed_value"),
        )
    )


def bucket_members(top_tags: Lookup, num_buckets: int) -> DataFrame:
    """List each top-tag term with its hash bucket, sign and the number of terms in that bucket."""
    bucket = signed_bucket(F.col("hashed"), num_buckets).alias("slot")
    return (
        top_tag_term_counts(top_tags)
        .withColumn("hashed", murmur3(F.col("term")))
        .select("term", bucket, "term_count")
        .select("term", "slot.*", "term_count")
        .withColumn("bucket_terms", F.count("*").over(Window.partitionBy("bucket_no")))
    )
