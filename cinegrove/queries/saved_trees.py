"""Scoring, evaluation and inspection jobs for the decision trees in the ``saved_trees`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrove.functions.trees import graphviz_source
from cinegrove.operators import forest
from cinegrove.operators.activity import event_totals
from cinegrove.operators.features import build_feature_table, unrated_activity
from cinegrove.operators.forest import Forest
from cinegrove.operators.metrics import (
    CONFUSION_CELLS,
    SCORE_COLUMNS,
    confusion_counts,
    with_scores,
)
from cinegrove.operators.ranking import flag_best_row
from cinegrove.operators.vectors import labelled_vectors, unlabelled_vectors
from cinegrove.session import checkpoint
from cinegrove.sources.store import Store, Table
from cinegrove.sources.tables import read_movie_data, read_table

PREDICTIONS = Table("predictions")


def _read_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_trees")


def _predict_labelled_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = labelled_vectors(build_feature_table(read_movie_data(spark, data_dir)))
    return Forest.of(_read_saved_trees(spark, data_dir)).predict(vectors)


def saved_tree_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every rated movie with every saved tree and publish the predictions."""
    data = read_movie_data(spark, data_dir)
    rated_totals = event_totals(data.ratings, data.tags).where(F.col("rating_rows") > 0)
    vectors = unlabelled_vectors(data.movies.join(rated_totals, "movie_id"))
    predictions = Forest.of(_read_saved_trees(spark, data_dir)).predict(vectors)
    columns = ["tree_id", "movie_id", "leaf_no", "good_share", "predicted"]
    return Store(spark, output_dir).publish(PREDICTIONS, predictions.select(*columns))


def saved_tree_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved trees on the current labels and flag each model's most accurate tree."""
    predictions = _predict_labelled_movies(spark, data_dir)
    counts = checkpoint(confusion_counts(predictions, ["tree_id"], "label"))
    scores = with_scores(
        _read_saved_trees(spark, data_dir).join(counts, "tree_id", "left").fillna(0)
    )
    columns = ["tree_id", "model_name", "fold_no", *CONFUSION_CELLS, *SCORE_COLUMNS]
    return flag_best_row(
        scores.select(*columns), [F.desc("accuracy"), "fold_no"], ["model_name"]
    )


def unrated_movie_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the label of each unrated movie by majority vote of each model's trees."""
    vectors = unlabelled_vectors(unrated_activity(read_movie_data(spark, data_dir)))
    return forest.majority_votes(
        Forest.of(_read_saved_trees(spark, data_dir)).predict(vectors)
    )


def saved_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved tree's nodes with class counts computed from the current data."""
    nodes = forest.node_table(_read_saved_trees(spark, data_dir)).drop("good_rows")
    nodes_with_counts = forest.with_visit_counts(
        nodes, _predict_labelled_movies(spark, data_dir)
    )
    return nodes_with_counts.withColumnRenamed("row_count", "saved_rows")


def saved_tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved tree's feature importances by feature name."""
    return forest.feature_importances(_read_saved_trees(spark, data_dir))


def saved_tree_drawings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved tree's Graphviz DOT source in the ``drawing`` column."""
    dot_source = graphviz_source(F.col("nodes")).alias("drawing")
    return _read_saved_trees(spark, data_dir).select(
        "tree_id", "model_name", "fold_no", dot_source
    )
