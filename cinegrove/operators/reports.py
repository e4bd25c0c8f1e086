"""Reports over run logs, which have one row per experiment with its records in ``rounds``.

Since an experiment's records are in a single row, per-experiment results are computed on that
row's array without a shuffle. Logged values are reported as is, never corrected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrove.functions.numbers import first_highest, sorted_quantile
from cinegrove.operators.metrics import SPLIT_NAMES
from cinegrove.options import SplitOptions
from cinegrove.sources.run_logs import FOLD_METRICS, TEST_METRICS, get_log_error

WHISKER_IQR_FACTOR = 1.5
OUTLIER_TOLERANCE = 1e-9
MIN_IMPORTANCE = 1e-9


def _explode_rounds(logs: DataFrame, *passthrough_cols: str) -> DataFrame:
    return logs.select(
        *passthrough_cols, F.posexplode("rounds").alias("round_no", "record")
    )


def _round_label() -> Column:
    return F.concat(F.lit("R"), (F.col("round_no") + 1).cast("string")).alias(
        "round_label"
    )


def _logged_metric_values(metric: str) -> Column:
    return F.array_compact(F.col("rounds")[metric])


def best_fold_metrics(record: Column) -> dict[str, Column]:
    """Extract the nine metrics of a record's best fold. Missing values are null."""
    fold_metrics = {
        name: F.get(record[name], record["best_model_index"]) for name in FOLD_METRICS
    }
    return fold_metrics | {name: record[name] for name in TEST_METRICS}


def round_report(logs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the best fold's nine metrics per round, with the experiment's ``mean_test_acc``."""
    accuracies = _logged_metric_values("test_acc")
    mean = F.try_divide(
        F.aggregate(accuracies, F.lit(0.0), lambda acc, x: acc + x), F.size(accuracies)
    )
    metrics = (
        value.alias(name) for name, value in best_fold_metrics(F.col("record")).items()
    )
    records = _explode_rounds(
        logs.withColumn("mean_test_acc", mean), *passthrough_cols, "mean_test_acc"
    )
    return records.select(*passthrough_cols, _round_label(), *metrics, "mean_test_acc")


def split_accuracies(logs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the best fold's accuracy with one row per round and split."""
    metrics = best_fold_metrics(F.col("record"))
    accuracies = F.array(*(metrics[f"{split}_acc"] for split in SPLIT_NAMES))
    accuracy_by_split = F.map_from_arrays(F.lit(list(SPLIT_NAMES)), accuracies)
    entries = F.explode(accuracy_by_split).alias("split_name", "accuracy")
    return _explode_rounds(logs, *passthrough_cols).select(
        *passthrough_cols, _round_label(), entries
    )


def fold_table(
    logs: DataFrame, *passthrough_cols: str, folds: int = SplitOptions.folds
) -> DataFrame:
    """Flatten logs to one row per round and fold. Folds missing from a metric array are null."""
    record = F.col("record")
    fold_no = F.col("fold_no")
    return (
        _explode_rounds(logs, *passthrough_cols)
        .withColumn("fold_no", F.explode(F.lit(list(range(folds)))))
        .select(
            *passthrough_cols,
            "round_no",
            "fold_no",
            record["best_model_index"].eqNullSafe(fold_no).alias("is_best"),
            *(F.get(record[name], fold_no).alias(name) for name in FOLD_METRICS),
        )
    )


def box_statistics(logs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute each test metric's quartiles, whiskers and outlier count per experiment."""
    series = F.array(
        *(F.sort_array(_logged_metric_values(metric)) for metric in TEST_METRICS)
    )
    values_by_metric = F.explode(F.map_from_arrays(F.lit(list(TEST_METRICS)), series))
    values = F.col("values")
    q1 = F.col("q1")
    q3 = F.col("q3")
    fence_offset = WHISKER_IQR_FACTOR * (q3 - q1) + OUTLIER_TOLERANCE
    return (
        logs.select(*passthrough_cols, values_by_metric.alias("metric", "values"))
        .where(F.size(values) > 0)
        .withColumns({f"q{n}": sorted_quantile(values, n / 4) for n in (1, 2, 3)})
        .withColumn(
            "usual",
            F.filter(
                values,
                lambda value: value.between(q1 - fence_offset, q3 + fence_offset),
            ),
        )
        .select(
            *passthrough_cols,
            "metric",
            F.size(values).alias("round_count"),
            "q1",
            "q2",
            "q3",
            F.least(q1, F.array_min("usual")).alias("whisker_low"),
            F.greatest(q3, F.array_max("usual")).alias("whisker_high"),
            (F.size(values) - F.size("usual")).alias("outlier_count"),
        )
    )


def importance_stability(logs: DataFrame) -> DataFrame:
    """Count the rounds using each feature per experiment, with its mean and max importance."""
    logs_with_counts = logs.withColumn("round_count", F.size("rounds"))
    entries = F.explode("record.feature_importance").alias("feature", "importance")
    return (
        _explode_rounds(logs_with_counts, "experiment_id", "round_count")
        .select("experiment_id", "round_count", entries)
        .where(F.col("importance") > 0)
        .groupBy("experiment_id", "feature", "round_count")
        .agg(
            F.count("*").cast("int").alias("rounds_used"),
            (F.sum("importance") / F.col("round_count")).alias("mean_importance"),
            F.max("importance").alias("max_importance"),
        )
    )


def _effective_options() -> list[Column]:
    with_tags = F.col("with_tags")
    tag_mode = (
        F.when(~with_tags, "none")
        .when(F.col("hash_tags"), "hashed")
        .otherwise("counted")
    )
    return [
        F.col("depth").alias("max_depth"),
        F.col("min_leaf_samples").alias("min_leaf"),
        F.when(with_tags.isNotNull(), tag_mode).alias("tag_mode"),
        F.when(~with_tags, 0).otherwise(F.col("tag_nums")).alias("top_n"),
        F.col("kbeans").alias("binned"),
    ]


def leaderboard(logs: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate test accuracy by data folder, effective ``options`` and ``group_cols``.

    Experiments with missing options are excluded.
    """
    options_df = logs.select("experiment_id", "rounds", "options.*").drop(
        "output_folder", "runs"
    )
    accuracies = F.posexplode(_logged_metric_values("test_acc")).alias(
        "position", "test_acc"
    )
    scores_df = options_df.dropna().select("*", accuracies)
    return scores_df.groupBy("data_folder", *_effective_options(), *group_cols).agg(
        F.count_if(F.col("position") == 0).alias("experiment_count"),
        F.count("*").alias("round_count"),
        F.avg("test_acc").alias("mean_test_acc"),
        F.min("test_acc").alias("min_test_acc"),
        F.max("test_acc").alias("max_test_acc"),
    )


def audit_logs(logs: DataFrame) -> DataFrame:
    """Detect unfinished experiments, wrong best folds and train recall copied from validation."""
    rounds = F.coalesce("rounds", F.array())

    def has_wrong_best_fold(record: Column) -> Column:
        is_correct = record["best_model_index"] == first_highest(
            record["validation_acc"]
        )
        return ~F.coalesce(is_correct, F.lit(False))

    def has_copied_recall(record: Column) -> Column:
        return record["train_recall"] == record["validation_recall"]

    completion_status = F.when(
        F.size(rounds) == F.col("options.runs"), "complete"
    ).otherwise("unfinished")
    return logs.select(
        "experiment_id",
        F.coalesce(get_log_error(), completion_status).alias("log_status"),
        F.size(rounds).alias("logged_rounds"),
        F.size(F.filter(rounds, has_wrong_best_fold)).alias("wrong_best_rounds"),
        F.size(F.filter(rounds, has_copied_recall)).alias("copied_recall_rounds"),
    )


def experiment_overview(logs: DataFrame) -> DataFrame:
    """Summarize each experiment's options, audit results, test accuracy and used features."""
    used_features = importance_stability(logs).where(
        F.col("mean_importance") > MIN_IMPORTANCE
    )
    entries = F.sort_array(F.collect_list(F.struct("feature", "mean_importance")))
    importances = used_features.groupBy("experiment_id").agg(entries.alias("used"))
    accuracies = leaderboard(logs, "experiment_id").select(
        "experiment_id", "mean_test_acc", "min_test_acc", "max_test_acc"
    )
    overview_df = logs.select("experiment_id", "options.*").select(
        "experiment_id", *_effective_options()
    )
    for report in (audit_logs(logs), accuracies, importances):
        overview_df = overview_df.join(report, "experiment_id", "left")
    array_fields = {
        "used_features": "used.feature",
        "mean_importances": "used.mean_importance",
    }
    array_cols = {
        name: F.coalesce(field, F.array()) for name, field in array_fields.items()
    }
    return overview_df.withColumns(array_cols).drop("used")
