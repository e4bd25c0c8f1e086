"""Jobs that generate holdouts and folds, search split thresholds and fit single decision trees."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrove.operators.feature_ranking import find_best_split_per_feature
from cinegrove.operators.features import build_feature_table
from cinegrove.operators.forest import node_table
from cinegrove.operators.labels import rated_movies
from cinegrove.operators.sampling import (
    HOLDOUT_FOLD,
    assign_stratified_folds,
    assign_holdouts,
)
from cinegrove.operators.training import grow_tree
from cinegrove.operators.vectors import labelled_vectors
from cinegrove.options import (
    ExperimentOptions,
    FeatureOptions,
    SplitOptions,
    TreeOptions,
)
from cinegrove.plans.backtest import backtest_by_year
from cinegrove.plans.deliveries import create_delivery_source, apply_deliveries
from cinegrove.plans.feature_store import get_or_create_splits
from cinegrove.plans.model import Model
from cinegrove.queries.labels import movie_labels
from cinegrove.session import checkpoint
from cinegrove.sources.files import fingerprint_files
from cinegrove.sources.store import Store, Table
from cinegrove.sources.tables import read_movie_data, read_table, get_table_path

HOLDOUTS = Table("holdouts")
TREE = Table("tree")
PREDICTIONS = Table("predictions")
WIDE_FEATURES = FeatureOptions("counted", top_tags=1000)
GINI_TOLERANCE = 0.001


def _build_labelled_vectors(
    spark: SparkSession, data_dir: str, options: FeatureOptions
) -> DataFrame:
    return labelled_vectors(
        build_feature_table(read_movie_data(spark, data_dir), options)
    )


def _store_tree(tree: DataFrame, output_dir: str | None) -> DataFrame:
    stored_tree = Store(tree.sparkSession, output_dir).publish(TREE, tree)
    return node_table(stored_tree).drop("tree_id", "node_no", "node_depth")


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ExperimentOptions = ExperimentOptions(),
) -> DataFrame:
    """Sample and store an exact-size holdout of rated movies per round, reusing stored ones."""
    table_names = ("movies", "ratings")
    source_fingerprint = fingerprint_files(
        spark, [get_table_path(data_dir, name) for name in table_names]
    )

    def sample_holdouts(rounds: list[int]) -> DataFrame:
        movies = rated_movies(
            *(read_table(spark, data_dir, name) for name in table_names)
        )
        return assign_holdouts(
            checkpoint(movies.select("movie_id")), rounds, options.split
        )

    split_config = {"sources": source_fingerprint, **asdict(options.split)}
    return get_or_create_splits(
        Store(spark, output_dir),
        HOLDOUTS,
        split_config,
        range(options.runs),
        sample_holdouts,
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, options: SplitOptions = SplitOptions()
) -> DataFrame:
    """Assign the training movies of each saved split to new folds, stratified by label."""
    train_movies = read_table(spark, data_dir, "saved_splits").where(
        F.col("fold_no") != HOLDOUT_FOLD
    )
    labels = checkpoint(movie_labels(spark, data_dir).select("movie_id", "label"))
    return assign_stratified_folds(
        train_movies.join(labels, "movie_id").select("round_no", *labels.columns),
        options,
    )


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's best split threshold, to rank genre, top tag and activity features."""
    vectors = _build_labelled_vectors(spark, data_dir, FeatureOptions("counted"))
    return find_best_split_per_feature(vectors, TreeOptions.min_leaf)


def approx_best_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a threshold within 0.001 Gini of the optimum per feature, using the top 1,000 tags."""
    vectors = _build_labelled_vectors(spark, data_dir, WIDE_FEATURES)
    return find_best_split_per_feature(vectors, TreeOptions.min_leaf, GINI_TOLERANCE)


def tree_fit_exact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and store a tree with default options on all labelled movies, and return its nodes."""
    return _store_tree(
        grow_tree(_build_labelled_vectors(spark, data_dir, FeatureOptions())),
        output_dir,
    )


def tree_fit_wide_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and store a tree of max depth 8 using the top 1,000 tags, and return its nodes."""
    tree = grow_tree(
        _build_labelled_vectors(spark, data_dir, WIDE_FEATURES),
        TreeOptions(max_depth=8),
    )
    return _store_tree(tree, output_dir)


def train_and_score_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a model on hashed tags and binned features, then apply deliveries and score."""
    store = Store(spark, output_dir)
    data = read_movie_data(spark, data_dir)
    Model.fit(data, FeatureOptions("hashed", binned=True)).save(store)
    scored = Model.load(store).score(
        apply_deliveries(data, create_delivery_source(store, data_dir).load())
    )
    predictions = scored.select(
        "movie_id",
        "tag_count",
        F.col("max_day_interacts").cast("int").alias("max_day_bin"),
        F.col("total_interacts").cast("int").alias("total_bin"),
        "node_path",
        "good_share",
        "predicted",
    )
    return store.publish(PREDICTIONS, predictions)


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree at the end of each year and evaluate it on the next year's new movies."""
    return backtest_by_year(read_movie_data(spark, data_dir))
