"""End-to-end experiments, and cross-validation on the holdouts and folds in ``saved_splits``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrove.operators.features import SharedAggregates, build_feature_table
from cinegrove.operators.metrics import CONFUSION_CELLS, SCORE_COLUMNS
from cinegrove.operators.ranking import flag_best_row
from cinegrove.operators.reports import experiment_overview
from cinegrove.operators.sampling import HOLDOUT_FOLD
from cinegrove.operators.validation import CrossValidation
from cinegrove.operators.vectors import feature_index
from cinegrove.options import TAG_MODES, ExperimentOptions, FeatureOptions
from cinegrove.plans.deliveries import create_delivery_source
from cinegrove.plans.experiment import (
    Experiment,
    run_experiment_on_splits,
    run_experiment,
    cross_validate_on_splits,
)
from cinegrove.plans.sweeps import (
    by_validation_accuracy,
    compare_variants,
    sweep_tree_limits,
)
from cinegrove.session import checkpoint, new_temp_path
from cinegrove.sources.run_logs import (
    FOLD_METRICS,
    TEST_METRICS,
    read_result_folders,
    with_options,
    with_rounds,
)
from cinegrove.sources.store import Store
from cinegrove.sources.tables import read_movie_data, read_table, create_table_source

DEPTH_GRID = (2, 3, 5, 8)
LEAF_SIZE_GRID = (3, 30)
TOP_TAGS_GRID = (10, 100, 1000)


def _run_experiment_with_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feature_options: FeatureOptions,
) -> DataFrame:
    store = Store(spark, output_dir)
    source = create_table_source(spark, data_dir)
    return run_experiment(store, source, ExperimentOptions(feature_options)).drop(
        "attempt"
    )


def _build_features(
    spark: SparkSession, data_dir: str, options: FeatureOptions = FeatureOptions()
) -> DataFrame:
    return build_feature_table(read_movie_data(spark, data_dir), options)


def _cross_validate_saved_splits(
    features_df: DataFrame, data_dir: str
) -> CrossValidation:
    return cross_validate_on_splits(
        features_df, read_table(features_df.sparkSession, data_dir, "saved_splits")
    )


def _read_first_round_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    splits_df = read_table(spark, data_dir, "saved_splits")
    return splits_df.where(
        (F.col("round_no") == 0) & (F.col("fold_no") != HOLDOUT_FOLD)
    )


def experiment_default(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict above-average ratings from genre and activity features over ten holdout rounds."""
    return _run_experiment_with_features(spark, data_dir, output_dir, FeatureOptions())


def experiment_counted_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the experiment with term counts of the ten most frequent tags as additional features."""
    return _run_experiment_with_features(
        spark, data_dir, output_dir, FeatureOptions("counted")
    )


def experiment_hashed_tags_binned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the experiment with hashed tag features and binned activity."""
    return _run_experiment_with_features(
        spark, data_dir, output_dir, FeatureOptions("hashed", binned=True)
    )


def experiment_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the default experiment end to end, using only the raw CSV deliveries as input."""
    store = Store(spark, output_dir)
    return run_experiment(store, create_delivery_source(store, data_dir)).drop(
        "attempt"
    )


def experiment_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interrupt and resume a short experiment to show that its results are unaffected.

    The first attempt logs one round and writes the split for the next. The second shares only the
    output directory with the first, and reuses the features, splits and run log stored there.
    """
    store = Store(spark, output_dir)
    source = create_table_source(spark, data_dir)
    options = ExperimentOptions(runs=3)
    first_attempt = Experiment(store, source, options)
    first_attempt.run_rounds([0])
    first_attempt.splits([1])
    return run_experiment(Store(spark, store.folder.path), source, options, resume=True)


def experiment_on_saved_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the default experiment on the saved splits and return per-fold metrics."""
    splits_df = read_table(spark, data_dir, "saved_splits")
    scores_df = run_experiment_on_splits(
        Store(spark, output_dir), create_table_source(spark, data_dir), splits_df
    )
    count_cols = ["train_rows", "validation_rows"]
    return scores_df.select(
        "round_no", "fold_no", *count_cols, "is_best", *FOLD_METRICS, *TEST_METRICS
    )


def experiments_to_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run experiments with and without tag features and compare their stored results."""
    root_dir = output_dir or new_temp_path(spark)
    source = create_table_source(spark, data_dir)
    splits_df = read_table(spark, data_dir, "saved_splits")
    shared_aggregates = SharedAggregates(FeatureOptions("counted"))
    for tag_mode in ("none", "counted"):
        store = Store(spark, f"{root_dir}/tags_{tag_mode}")
        run_experiment_on_splits(
            store, source, splits_df, FeatureOptions(tag_mode), shared=shared_aggregates
        )
    logs_df = checkpoint(
        with_rounds(with_options(read_result_folders(spark, root_dir)))
    )
    return experiment_overview(logs_df).select(
        *("tag_mode", "top_n", "max_depth", "min_leaf"),
        *("log_status", "logged_rounds", "wrong_best_rounds"),
        *(
            "mean_test_acc",
            "min_test_acc",
            "max_test_acc",
            "used_features",
            "mean_importances",
        ),
    )


def cross_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each fold's tree on its training and validation sets, using tag count features."""
    scores_df = _cross_validate_saved_splits(
        _build_features(spark, data_dir, FeatureOptions("counted")), data_dir
    ).scores()
    key_cols = [F.col("trial_no").alias("round_no"), "fold_no", "split_name"]
    neg_mse = (F.col("accuracy") - 1).alias("neg_mse")
    metric_cols = ["row_count", "good_rows", *CONFUSION_CELLS, *SCORE_COLUMNS, neg_mse]
    return scores_df.where(F.col("split_name") != "test").select(
        *key_cols, *metric_cols
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the label of each holdout movie using the tree from its round's best fold."""
    predictions_df = _cross_validate_saved_splits(
        _build_features(spark, data_dir), data_dir
    ).holdout_predictions()
    renamed_df = predictions_df.withColumnsRenamed(
        {"trial_no": "round_no", "fold_no": "best_fold"}
    )
    return renamed_df.select(
        "round_no", "movie_id", "label", "best_fold", "good_share", "predicted"
    )


def feature_importance_across_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize feature importance across folds, including how many trees use each feature."""
    features_df = _build_features(spark, data_dir)
    return _cross_validate_saved_splits(features_df, data_dir).importance_summary(
        feature_index(features_df).table
    )


def depth_leaf_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search maximum depth and minimum leaf size to tune them and detect overfitting."""
    features_df = _build_features(spark, data_dir)
    folds_df = _read_first_round_folds(spark, data_dir)
    return sweep_tree_limits(features_df, folds_df, DEPTH_GRID, LEAF_SIZE_GRID)


def feature_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the six feature variants to measure the effect of tags, hashing and binning."""
    variants = [
        FeatureOptions(tag_mode, binned=binned)
        for tag_mode in TAG_MODES
        for binned in (False, True)
    ]
    movie_data = read_movie_data(spark, data_dir)
    folds_df = _read_first_round_folds(spark, data_dir)
    return compare_variants(movie_data, folds_df, variants).drop("top_n", "tag_terms")


def kept_tags_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the number of top tags by validation accuracy, breaking ties by the smallest value."""
    variants = [FeatureOptions("counted", top_tags=top_n) for top_n in TOP_TAGS_GRID]
    movie_data = read_movie_data(spark, data_dir)
    folds_df = _read_first_round_folds(spark, data_dir)
    comparison_df = compare_variants(movie_data, folds_df, variants).drop(
        "tag_mode", "binned", "feature_count"
    )
    return flag_best_row(comparison_df, [by_validation_accuracy(), "top_n"])
