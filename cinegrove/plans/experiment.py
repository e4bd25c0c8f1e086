"""End-to-end experiment: features, repeated holdouts, cross-validated trees, run log and report."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinegrove.functions.trees import graphviz_source
from cinegrove.operators.features import SharedAggregates
from cinegrove.operators.reports import best_fold_metrics, box_statistics, round_report
from cinegrove.operators.sampling import assign_splits
from cinegrove.operators.validation import CrossValidation, with_folds
from cinegrove.operators.vectors import labelled_vectors
from cinegrove.options import ExperimentOptions, FeatureOptions, TreeOptions
from cinegrove.plans.feature_store import (
    FEATURES,
    get_or_build_features,
    get_or_create_splits,
)
from cinegrove.session import create_local_df
from cinegrove.sources.run_logs import OPTION_FIELDS, OPTIONS, RUN_LOG, TEST_METRICS
from cinegrove.sources.store import Transaction, Store, Table
from cinegrove.sources.tables import Source

logger = logging.getLogger(__name__)

SPLITS = Table("splits")
TREES = Table("trees")
REPORT = Table("report", format="json")
BOX_STATISTICS = Table("box_statistics", format="json")

# Rounds in a batch share their passes over the data. An interruption loses at most one batch.
ROUNDS_PER_BATCH = 10


class Experiment:
    """A single attempt at running an experiment in an output folder.

    Initialization builds or reuses the feature table and resets the run log. With ``resume``,
    the log is preserved as long as the sources, options and seed are unchanged.
    """

    def __init__(
        self,
        store: Store,
        source: Source,
        options: ExperimentOptions = ExperimentOptions(),
        resume: bool = False,
    ) -> None:
        self.store = store
        self.source = source
        self.options = options
        self.features = get_or_build_features(store, source, options.features)
        with store.transaction() as txn:
            source_fingerprint = txn.notes[FEATURES.name]["sources"]
            self._split_recipe = {
                "sources": source_fingerprint,
                **asdict(options.split),
            }
            recipe = {
                **self._split_recipe,
                **asdict(options.features),
                **asdict(options.tree),
            }
            if not resume or txn.notes.get("experiment") != recipe:
                _reset_log(txn, recipe)
            for table in (REPORT, BOX_STATISTICS, OPTIONS):
                txn.clear(table)
            self.attempt = txn.notes["attempt"] = txn.notes["attempt"] + 1

    def pending_rounds(self) -> list[int]:
        """Return the rounds that have not been logged yet."""
        logged_rounds = self.store.snapshot().notes["logged_rounds"]
        return [
            round_no
            for round_no in range(self.options.runs)
            if round_no not in logged_rounds
        ]

    def splits(self, rounds: Iterable[int]) -> DataFrame:
        """Return holdout and fold assignments for ``rounds``, generating and storing each once."""

        def generate_splits(missing_rounds: list[int]) -> DataFrame:
            return assign_splits(self.features, missing_rounds, self.options.split)

        return get_or_create_splits(
            self.store, SPLITS, self._split_recipe, rounds, generate_splits
        )

    def run_rounds(self, rounds: Sequence[int]) -> None:
        """Cross-validate and test a batch of rounds, and log them in one transaction."""
        if not set(rounds) <= set(self.pending_rounds()):
            raise ValueError(f"only rounds {self.pending_rounds()} are still to be run")
        logger.info("attempt %d runs rounds %s", self.attempt, rounds)
        vectors = with_folds(
            labelled_vectors(self.features), self.splits(rounds), rounds
        )
        trials = dict.fromkeys(rounds, self.options.tree)
        validation = CrossValidation.fit(vectors, trials, self.options.split.folds)
        scores = validation.fold_scores()
        with self.store.transaction() as txn:
            _log_rounds(txn, validation, scores, self.attempt)
            txn.notes["logged_rounds"] += rounds

    def finish(self) -> DataFrame:
        """Run the pending rounds, write the report, and return one row of results per round."""
        while rounds := self.pending_rounds()[:ROUNDS_PER_BATCH]:
            self.run_rounds(rounds)
        run_log = self.store.read(RUN_LOG).where(F.col("round_no") < self.options.runs)
        with self.store.transaction() as txn:
            _write_report(
                txn, run_log, _build_options_df(self.store, self.source, self.options)
            )
        return summarize_rounds(run_log, "attempt")


def run_experiment(
    store: Store,
    source: Source,
    options: ExperimentOptions = ExperimentOptions(),
    resume: bool = False,
) -> DataFrame:
    """Run an experiment end to end and return one row of results per round.

    Each round holds out a test set, splits the remaining movies into stratified folds and trains
    one tree per fold. The tree with the best validation accuracy is evaluated on the holdout
    without refitting.
    """
    return Experiment(store, source, options, resume).finish()


def summarize_rounds(run_log: DataFrame, *extra_columns: str) -> DataFrame:
    """Summarize each run log record as per-fold accuracies and the best fold's nine metrics."""
    metrics = best_fold_metrics(F.struct(*run_log.columns))
    return run_log.select(
        "round_no",
        *extra_columns,
        "pool_rows",
        "test_rows",
        F.col("validation_acc").alias("fold_accuracies"),
        F.col("best_model_index").alias("best_fold"),
        *(value.alias(name) for name, value in metrics.items()),
    )


def cross_validate_on_splits(
    features: DataFrame, splits: DataFrame, options: TreeOptions = TreeOptions()
) -> CrossValidation:
    """Train one tree per fold for every round in ``splits``."""
    rounds = sorted(
        row.round_no for row in splits.select("round_no").distinct().collect()
    )
    vectors = with_folds(labelled_vectors(features), splits, rounds)
    return CrossValidation.fit(vectors, dict.fromkeys(rounds, options))


def run_experiment_on_splits(
    store: Store,
    source: Source,
    splits: DataFrame,
    feature_options: FeatureOptions = FeatureOptions(),
    tree_options: TreeOptions = TreeOptions(),
    shared: SharedAggregates | None = None,
) -> DataFrame:
    """Run, log and report an experiment on predefined splits, and return per-fold scores.

    Holdout scores are null for all but the best fold of each round.
    """
    validation = cross_validate_on_splits(
        get_or_build_features(store, source, feature_options, shared),
        splits,
        tree_options,
    )
    scores = validation.fold_scores()
    num_runs = len(validation.forest.tree_ids) // validation.folds
    options = _build_options_df(
        store, source, ExperimentOptions(feature_options, tree_options)
    )
    reported_options = options.withColumn("runs", F.lit(num_runs)).drop(
        "holdout_share", "seed"
    )
    with store.transaction() as txn:
        _reset_log(txn, recipe=None)
        _log_rounds(txn, validation, scores, attempt=1)
        _write_report(txn, txn.read(RUN_LOG), reported_options)
    masked_test_metrics = {
        name: F.when(F.col("is_best"), F.col(name)) for name in TEST_METRICS
    }
    return scores.withColumns(masked_test_metrics).withColumnRenamed(
        "trial_no", "round_no"
    )


def export_fold_trees(validation: CrossValidation) -> DataFrame:
    """Export fold trees as one model per round, with each tree's Graphviz source in ``drawing``."""
    return validation.trees().select(
        "tree_id",
        F.format_string("round_%d", "trial_no").alias("model_name"),
        "fold_no",
        "nodes",
        graphviz_source(F.col("nodes")).alias("drawing"),
    )


def _reset_log(txn: Transaction, recipe: dict | None) -> None:
    txn.clear(RUN_LOG)
    txn.clear(TREES)
    txn.notes.update(experiment=recipe, attempt=0, logged_rounds=[])


def _log_rounds(
    txn: Transaction, validation: CrossValidation, scores: DataFrame, attempt: int
) -> None:
    records = validation.log_records(scores).withColumnRenamed("trial_no", "round_no")
    txn.append(TREES, export_fold_trees(validation))
    txn.append(RUN_LOG, records.withColumn("attempt", F.lit(attempt)))


def _write_report(txn: Transaction, run_log: DataFrame, options: DataFrame) -> None:
    records = F.collect_list(F.struct("*"))
    sorted_records = F.array_sort(
        records, lambda left, right: left["round_no"] - right["round_no"]
    )
    experiment = run_log.agg(sorted_records.alias("rounds"))
    txn.replace(REPORT, round_report(experiment))
    txn.replace(BOX_STATISTICS, box_statistics(experiment))
    txn.replace(OPTIONS, options)


def _build_options_df(
    store: Store, source: Source, options: ExperimentOptions
) -> DataFrame:
    feature_options = options.features
    tree_options = options.tree
    record = {
        "data_folder": source.folder,
        "output_folder": store.folder.path,
        "runs": options.runs,
        "depth": tree_options.max_depth,
        "min_leaf_samples": tree_options.min_leaf,
        "with_tags": feature_options.with_tags,
        "tag_nums": feature_options.top_tags,
        "hash_tags": feature_options.tag_mode == "hashed",
        "kbeans": feature_options.binned,
        "hash_buckets": feature_options.hash_buckets,
        **asdict(options.split),
    }
    schema = f"{OPTION_FIELDS}, hash_buckets INT, holdout_share DOUBLE, folds INT, seed BIGINT"
    return create_local_df(store.spark, [record], schema)
