"""Jobs that report on and audit previous experiment results in the ``run_logs`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrove.operators import reports
from cinegrove.plans.log_archive import (
    publish_reports,
    parse_and_quarantine_logs,
    replace_folder_logs,
)
from cinegrove.sources.run_logs import (
    FOLD_METRICS,
    TEST_METRICS,
    with_options,
    with_rounds,
)
from cinegrove.sources.store import Store
from cinegrove.sources.tables import read_table


def _read_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_logs")


def run_log_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten run logs into metrics per round and fold, and quarantine malformed logs."""
    fields = ["best_model_index", *FOLD_METRICS]
    logs_df = parse_and_quarantine_logs(
        Store(spark, output_dir), _read_run_logs(spark, data_dir), fields
    )
    return reports.fold_table(logs_df, "experiment_id")


def experiment_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report with each experiment's nine metrics per round and its mean test accuracy."""
    store = Store(spark, output_dir)
    fields = ["best_model_index", *FOLD_METRICS, *TEST_METRICS]
    logs_df = parse_and_quarantine_logs(store, _read_run_logs(spark, data_dir), fields)
    return publish_reports(store, logs_df).drop("options")


def run_log_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest experiment per output folder to one store and return its test metrics."""
    latest_logs_df = replace_folder_logs(
        Store(spark, output_dir), _read_run_logs(spark, data_dir)
    )
    rounds_df = latest_logs_df.select(
        "*", F.posexplode("rounds").alias("round_no", "record")
    )
    fields = (f"record.{name}" for name in ("best_model_index", *TEST_METRICS))
    return rounds_df.select("output_folder", "round_no", "experiment_id", *fields)


def run_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect interrupted runs, incorrect best folds and training recall copied from validation."""
    fields = ["best_model_index", "validation_acc", "train_recall", "validation_recall"]
    return reports.audit_logs(
        with_rounds(with_options(_read_run_logs(spark, data_dir)), fields)
    )


def holdout_metric_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each experiment's three test metrics."""
    logs_df = with_rounds(_read_run_logs(spark, data_dir), TEST_METRICS)
    return reports.box_statistics(logs_df, "experiment_id")


def accuracy_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training, validation and test accuracy per round to help detect overfitting."""
    fields = ["best_model_index", "train_acc", "validation_acc", "test_acc"]
    return reports.split_accuracies(
        with_rounds(_read_run_logs(spark, data_dir), fields), "experiment_id"
    )


def options_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test accuracy across all experiments by data folder and effective options."""
    return reports.leaderboard(
        with_rounds(with_options(_read_run_logs(spark, data_dir)), ["test_acc"])
    )


def logged_importance_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of feature importances across each experiment's rounds."""
    return reports.importance_stability(
        with_rounds(_read_run_logs(spark, data_dir), ["feature_importance"])
    )
