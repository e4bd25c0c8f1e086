"""Jobs that rank tags by frequency and build term vectors from tags and genres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrove.functions.text import normalize_tag
from cinegrove.operators import sketches, tags, terms
from cinegrove.operators.activity import tag_measures
from cinegrove.operators.labels import rated_movies
from cinegrove.options import FeatureOptions
from cinegrove.session import checkpoint
from cinegrove.sources.tables import read_table

TOP_TAGS = FeatureOptions.top_tags
HASH_BUCKETS = FeatureOptions.hash_buckets
HASHED_TOP_TAGS = 1000
COVERAGE_CUTOFFS = (10, 100, 1000, 10_000)


def _read_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_measures(read_table(spark, data_dir, "movie_tags"))


def _read_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return rated_movies(
        *(read_table(spark, data_dir, name) for name in ("movies", "ratings"))
    )


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 10 most frequent tags, which are used to build the tag features."""
    return tags.rank_top_tags(
        tags.tag_counts(_read_tag_counts(spark, data_dir)), TOP_TAGS
    )


def tag_cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tags with their cumulative share of tag events, to help choose a top-N cutoff."""
    return tags.cumulative_share(tags.tag_counts(_read_tag_counts(spark, data_dir)))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags that occur in more than 0.2% of events, without counting the long tail."""
    return sketches.frequent_tags(
        _read_tag_counts(spark, data_dir).where(F.isnotnull("movie_id"))
    )


def kept_tag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize tags and filter the tag events to the top 10 tags."""
    tag_events = read_table(spark, data_dir, "movie_tags")
    top_tag_lookup = tags.build_top_tag_lookup(tag_measures(tag_events), TOP_TAGS)
    return tags.filter_to_top_tags(
        tag_events.withColumn("tag", normalize_tag("tag")), top_tag_lookup
    )


def movie_tag_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each movie's occurrences of the top 10 tags into one document."""
    tag_counts = _read_tag_counts(spark, data_dir)
    return tags.build_tag_documents(
        tags.filter_to_top_tags(
            tag_counts, tags.build_top_tag_lookup(tag_counts, TOP_TAGS)
        )
    )


def tag_cut_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tag event and rated movie coverage for the top 10, 100, 1,000 and 10,000 tags."""
    movies = _read_rated_movies(spark, data_dir)
    return tags.coverage_by_cutoff(
        _read_tag_counts(spark, data_dir), movies, COVERAGE_CUTOFFS
    )


def genre_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rated movie's genre terms, with terms indexed alphabetically."""
    term_counts = checkpoint(
        terms.genre_term_counts(_read_rated_movies(spark, data_dir))
    )
    return terms.with_term_index(term_counts, terms.vocabulary(term_counts))


def tag_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each movie's terms from the top 10 tags, with terms indexed alphabetically."""
    tag_counts = _read_tag_counts(spark, data_dir)
    top_tag_lookup = tags.build_top_tag_lookup(tag_counts, TOP_TAGS)
    vocabulary = terms.vocabulary(terms.top_tag_term_counts(top_tag_lookup))
    return terms.with_term_index(
        terms.tag_term_counts(tag_counts, top_tag_lookup), vocabulary
    )


def tag_hash_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each movie's terms from the top 1,000 tags into a signed, normalized feature vector."""
    tag_counts = _read_tag_counts(spark, data_dir)
    return terms.hashed_tag_values(
        tag_counts, tags.build_top_tag_lookup(tag_counts, HASHED_TOP_TAGS), HASH_BUCKETS
    )


def tag_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the buckets of ``tag_hash_vectors`` back to their terms and report hash collisions."""
    top_tag_lookup = tags.build_top_tag_lookup(
        _read_tag_counts(spark, data_dir), HASHED_TOP_TAGS
    )
    return terms.bucket_members(top_tag_lookup, HASH_BUCKETS)
