"""Jobs that evaluate predictions from previous trials in the ``prediction_log`` table."""

from pyspark.sql import DataFrame, SparkSession

from cinegrove.operators import metrics
from cinegrove.plans.log_archive import log_trials
from cinegrove.sources.store import Store
from cinegrove.sources.tables import read_table


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and negative MSE per tree/split."""
    scores_df = metrics.score_prediction_log(_read_prediction_log(spark, data_dir))
    return scores_df.drop("unscored_rows", "row_count", "good_rows")


def best_fold_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each round's best fold and compare its accuracy with the mean across folds."""
    group_cols = ["trial", "round_no"]
    fold_scores_df = metrics.fold_scores(
        metrics.score_prediction_log(_read_prediction_log(spark, data_dir)), group_cols
    )
    return metrics.selection_gain(fold_scores_df, group_cols)


def holdout_errors_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the holdout errors of the best-fold trees by genre."""
    return metrics.errors_by_genre(
        _read_prediction_log(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def round_summary_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate predictions into a JSON run log with one record per round and read it back."""
    return log_trials(Store(spark, output_dir), _read_prediction_log(spark, data_dir))
