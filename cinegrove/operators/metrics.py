"""Score predictions, select each round's best fold and summarize each round as one record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrove.functions.numbers import first_highest, share
from cinegrove.functions.text import genre_terms
from cinegrove.operators.lookup import Lookup
from cinegrove.operators.ranking import flag_best_row
from cinegrove.sources.run_logs import FOLD_METRICS, METRICS, TEST_METRICS

SPLIT_NAMES = ("train", "validation", "test")
SCORE_COLUMNS = ("accuracy", "precision_score", "recall_score")

# Maps each confusion matrix cell to its (predicted, actual) classes.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}


def confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Count ``CONFUSION_CELLS`` per group. Null predictions are counted as ``unscored_rows``."""
    predicted = F.col("predicted")
    return predictions.groupBy(*group_cols).agg(
        *(
            F.count_if(
                (predicted == predicted_class) & (F.col(label_col) == actual_class)
            ).alias(name)
            for name, (predicted_class, actual_class) in CONFUSION_CELLS.items()
        ),
        F.count_if(predicted.isNull()).alias("unscored_rows"),
    )


def with_scores(confusion_df: DataFrame) -> DataFrame:
    """Add row counts and class 1 metrics to confusion counts. A zero denominator gives 0."""
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    row_count = tp + fp + fn + tn
    return confusion_df.withColumns(
        {
            "row_count": row_count,
            "good_rows": tp + fn,
            "accuracy": share(tp + tn, row_count),
            "precision_score": share(tp, tp + fp),
            "recall_score": share(tp, tp + fn),
            "neg_mse": share(-(fp + fn), row_count),
        }
    )


def score_prediction_log(log_df: DataFrame) -> DataFrame:
    """Score every tree and split in a prediction log, deduplicating rows repeated by retries."""
    group_cols = ["trial", "round_no", "fold_no", "split_name"]
    return with_scores(confusion_counts(log_df.distinct(), group_cols, "actual"))


def fold_scores(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pivot each fold's splits into columns: ``train_rows``, ``train_acc``, ``test_recall``, etc.

    ``is_best`` flags the highest validation accuracy per group. Ties go to the lowest fold number.
    """
    source_cols = {
        "rows": "row_count",
        **dict(zip(METRICS, SCORE_COLUMNS, strict=True)),
    }
    agg_exprs = (F.max(column).alias(suffix) for suffix, column in source_cols.items())
    folds_df = (
        scores.groupBy(*group_cols, "fold_no")
        .pivot("split_name", list(SPLIT_NAMES))
        .agg(*agg_exprs)
    )
    return flag_best_row(
        folds_df.fillna(0), [F.desc("validation_acc"), "fold_no"], within=group_cols
    )


def selection_gain(folds_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compare the best fold's accuracies with the means across folds."""

    def best_fold_value(name: str) -> Column:
        return F.max(F.when(F.col("is_best"), F.col(name)))

    accuracy_cols = ("validation_acc", "test_acc")
    return folds_df.groupBy(*group_cols).agg(
        best_fold_value("fold_no").alias("best_fold"),
        *(best_fold_value(name).alias(f"best_{name}") for name in accuracy_cols),
        *(F.avg(name).alias(f"mean_{name}") for name in accuracy_cols),
    )


def build_round_records(
    folds_df: DataFrame, group_cols: Sequence[str], fold_count: int
) -> DataFrame:
    """Build run log records with an array per fold metric and the best fold's test metrics.

    An empty fold scores 0. The records also include the ``pool_rows`` and ``test_rows`` counts.
    """
    fold_entry = F.struct("fold_no", F.struct(*FOLD_METRICS, *TEST_METRICS))
    rounds_df = folds_df.groupBy(*group_cols).agg(
        F.sum("validation_rows").alias("pool_rows"),
        F.max("test_rows").alias("test_rows"),
        F.map_from_entries(F.collect_list(fold_entry)).alias("folds"),
    )

    def fold_metric(fold_no: Column, metric: str) -> Column:
        return F.coalesce(F.col("folds")[fold_no][metric], F.lit(0.0))

    def metric_per_fold(metric: str) -> Column:
        return F.transform(
            F.lit(list(range(fold_count))), lambda fold: fold_metric(fold, metric)
        )

    best_fold = first_highest(metric_per_fold("validation_acc"))
    return rounds_df.withColumn("best_model_index", best_fold).select(
        *group_cols,
        "pool_rows",
        "test_rows",
        "best_model_index",
        *(metric_per_fold(metric).alias(metric) for metric in FOLD_METRICS),
        *(
            fold_metric(F.col("best_model_index"), metric).alias(metric)
            for metric in TEST_METRICS
        ),
    )


def errors_by_genre(log_df: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute holdout errors and accuracy of the best folds' trees per trial and genre term."""
    tree_keys = ["trial", "round_no", "fold_no"]
    # Only validation rows select the best fold. Null the other ids so that deduplication collapses
    # those rows while still recording that their fold exists.
    masked_id = F.when(F.col("split_name") == "validation", F.col("movie_id"))
    folds_df = fold_scores(
        score_prediction_log(log_df.withColumn("movie_id", masked_id)),
        ["trial", "round_no"],
    )
    best_folds = Lookup.of(folds_df.where("is_best").select(*tree_keys))

    test_df = log_df.where(
        (F.col("split_name") == "test") & F.col("predicted").isNotNull()
    )
    best_test_df = best_folds.join(test_df, *tree_keys, how="left_semi").distinct()
    terms = F.explode(F.array_distinct(genre_terms("genres")))
    terms_df = best_test_df.join(movies, "movie_id").withColumn("term", terms)
    return with_scores(confusion_counts(terms_df, ["trial", "term"], "actual")).select(
        "trial",
        "term",
        F.col("row_count").alias("test_rows"),
        F.col("fp").alias("false_good"),
        F.col("fn").alias("false_bad"),
        "accuracy",
    )
