"""Convert a feature table into numeric feature vectors for decision trees.

A movie's vector is a sparse map from feature name to value, in which an absent feature is 0. Each
group of terms has its own prefix, so a genre called ``title`` cannot cause a name collision. The
ID, title, raw genre text and mean rating are never used as features.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrove.functions.numbers import clip, fill_missing, total
from cinegrove.functions.text import count_terms, genre_terms
from cinegrove.operators.activity import ACTIVITY_STAT_COLUMNS
from cinegrove.operators.lookup import Lookup
from cinegrove.operators.terms import vocabulary
from cinegrove.session import checkpoint

GENRE_PREFIX = "genre:"
TAG_PREFIX = "tag:"
HASH_PREFIX = "hash:"

SCALAR_FEATURES = ("tag_count", *ACTIVITY_STAT_COLUMNS)


def scalar_feature_names(features_df: DataFrame) -> list[str]:
    """Return the names of the table's scalar features, which every movie has."""
    return [name for name in SCALAR_FEATURES if name in features_df.columns]


def _term_features(features_df: DataFrame) -> Column:
    genre_entries = F.transform(
        count_terms(F.col("genre_terms")),
        lambda entry: F.struct(
            F.concat(F.lit(GENRE_PREFIX), entry["term"]),
            entry["term_count"].cast("double"),
        ),
    )
    if "tag_features" not in features_df.columns:
        return F.map_from_entries(genre_entries)
    return F.map_concat(
        F.map_from_entries(genre_entries), F.coalesce("tag_features", F.create_map())
    )


def feature_vector(features_df: DataFrame) -> Column:
    """Assemble a row's feature map, filling missing values with 0 and clipping extreme values."""
    scalar_names = scalar_feature_names(features_df)
    values = F.array(*(F.col(name).cast("double") for name in scalar_names))
    vector = F.map_concat(
        _term_features(features_df), F.map_from_arrays(F.lit(scalar_names), values)
    )
    return F.transform_values(vector, lambda _, value: clip(fill_missing(value)))


def labelled_vectors(features_df: DataFrame) -> DataFrame:
    """Project a feature table to ``movie_id``, ``label`` and the ``features`` map."""
    return features_df.select(
        "movie_id", "label", feature_vector(features_df).alias("features")
    )


def unlabelled_vectors(movies: DataFrame) -> DataFrame:
    """Add the ``features`` map to catalog rows already joined to their activity statistics."""
    tokenized_df = movies.withColumn("genre_terms", genre_terms("genres"))
    return tokenized_df.withColumn("features", feature_vector(tokenized_df))


def feature_values(features_df: DataFrame) -> DataFrame:
    """Explode a feature table into one row per movie and ``feature``."""
    entries = F.explode(feature_vector(features_df)).alias("feature", "feature_value")
    return features_df.select("movie_id", "label", entries)


def feature_index(features_df: DataFrame) -> Lookup:
    """Assign each feature a 0-based index: terms in code point order first, then scalars."""
    vocab = vocabulary(
        features_df.select(
            F.explode(F.map_keys(_term_features(features_df))).alias("term")
        )
    )
    scalar_positions = F.posexplode(F.lit(scalar_feature_names(features_df))).alias(
        "position", "feature"
    )
    scalar_index = (
        vocab.table.agg(F.count("*").cast("int").alias("terms"))
        .select("terms", scalar_positions)
        .select((F.col("terms") + F.col("position")).alias("feature_index"), "feature")
    )
    return Lookup(
        scalar_index.union(vocab.table.select("term_index", "term")), vocab.is_small
    )


def to_sparse_vectors(features_df: DataFrame, index: Lookup) -> DataFrame:
    """Return each movie's label and sparse vector as ascending ``indices`` and their ``values``."""
    entry = F.struct("feature_index", "feature_value")
    return (
        index.join(feature_values(features_df), "feature")
        .groupBy("movie_id", "label")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(
            "movie_id",
            "label",
            F.col("entries.feature_index").alias("indices"),
            F.col("entries.feature_value").alias("values"),
        )
    )


def label_rates(features_df: DataFrame) -> DataFrame:
    """Compute the positive-label rate among movies with and without each term."""
    # Also count every movie under a null feature to get the overall totals in the same pass.
    terms = F.array_append(
        F.map_keys(_term_features(features_df)), F.lit(None).cast("string")
    )
    counts = checkpoint(
        features_df.select("label", F.explode(terms).alias("feature"))
        .groupBy("feature")
        .agg(F.count("*").alias("movie_count"), F.sum("label").alias("good_movies"))
    )
    movie_count = F.col("movie_count")
    good_count = F.col("good_movies")
    totals = counts.where(F.col("feature").isNull()).agg(
        total(movie_count), total(good_count)
    )
    total_movies, total_good = totals.first()
    return counts.where(F.col("feature").isNotNull()).withColumns(
        {
            "good_share": good_count / movie_count,
            "others_good_share": F.try_divide(
                total_good - good_count, total_movies - movie_count
            ),
        }
    )
