"""Cross-validation of many trials at once.

A *trial* is any configuration with its own set of per-fold trees: an experiment round, a feature
variant or a choice of hyperparameters. All trees are trained together and scored in one pass.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrove.operators.forest import Forest, feature_importances
from cinegrove.operators.lookup import Lookup
from cinegrove.operators.metrics import (
    CONFUSION_CELLS,
    SPLIT_NAMES,
    confusion_counts,
    fold_scores,
    build_round_records,
    with_scores,
)
from cinegrove.operators.sampling import HOLDOUT_FOLD
from cinegrove.operators.training import grow_trees, prepare_examples
from cinegrove.options import SplitOptions, TreeOptions
from cinegrove.session import create_local_df

# An unseen value can equal a midpoint threshold; rounding error must not decide its branch.
THRESHOLD_TOLERANCE = 1e-9


def with_folds(
    vectors: DataFrame, splits: DataFrame, rounds: Sequence[int]
) -> DataFrame:
    """Add ``folds``, a map from round to the movie's fold. Drops movies not in ``splits``."""
    fold_per_round = (
        F.max(F.when(F.col("round_no") == n, F.col("fold_no"))) for n in rounds
    )
    pivoted = F.map_from_arrays(F.lit(list(rounds)), F.array(*fold_per_round)).cast(
        "map<int, int>"
    )
    folds = F.map_filter(pivoted, lambda _, fold_no: fold_no.isNotNull()).alias("folds")
    return vectors.join(splits.groupBy("movie_id").agg(folds), "movie_id")


def _fold_numbers(num_folds: int) -> Column:
    return F.sequence(F.lit(0), F.lit(num_folds - 1))


@dataclass(frozen=True)
class CrossValidation:
    """Per-fold trees and their examples. Each tree is trained with one fold left out."""

    examples: DataFrame
    forest: Forest
    folds: int

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        trials: Mapping[int, TreeOptions],
        num_folds: int = SplitOptions.folds,
    ) -> "CrossValidation":
        """Train one tree per trial and fold on labelled vectors with a ``folds`` map by trial."""

        def training_tree_ids(entry: Column) -> Column:
            other_folds = F.array_remove(_fold_numbers(num_folds), entry["value"])
            return F.transform(
                other_folds, lambda fold: entry["key"].cast("long") * num_folds + fold
            )

        non_holdout_entries = F.filter(
            F.map_entries("folds"), lambda entry: entry["value"] != HOLDOUT_FOLD
        )
        tree_ids = F.flatten(F.transform(non_holdout_entries, training_tree_ids))
        examples = prepare_examples(vectors.withColumn("tree_ids", tree_ids))
        tree_options = {
            n * num_folds + fold: options
            for n, options in trials.items()
            for fold in range(num_folds)
        }
        return cls(examples, grow_trees(examples, tree_options), num_folds)

    def cut_at(self, depth: int) -> "CrossValidation":
        """Return a copy with the trees truncated at ``depth``, as if trained with that limit."""
        return replace(self, forest=self.forest.cut_at(depth))

    def trees(self) -> DataFrame:
        """Return the table of trees, with each tree's ``trial_no`` and validation ``fold_no``."""
        return self._with_trial_and_fold(self.forest.trees.table)

    def scores(self) -> DataFrame:
        """Score each tree on its ``train``, ``validation`` and ``test`` movies, in one pass.

        Runs eagerly and collects three rows per tree to the driver, so the result is cheap to
        reuse.
        """
        own_fold = F.col("own_fold")
        fold_no = F.col("fold_no")
        split_no = (
            F.when(own_fold == HOLDOUT_FOLD, SPLIT_NAMES.index("test"))
            .when(own_fold == fold_no, SPLIT_NAMES.index("validation"))
            .otherwise(SPLIT_NAMES.index("train"))
        )
        tree_examples = self._by_trial().withColumn(
            "fold_no", F.explode(_fold_numbers(self.folds))
        )
        predictions = self._predict(tree_examples).withColumn("split_no", split_no)
        counts = confusion_counts(
            predictions, ["tree_id", "split_no"], "label"
        ).collect()

        counts_by_key = {(row.tree_id, row.split_no): row.asDict() for row in counts}
        zero_counts = dict.fromkeys(CONFUSION_CELLS, 0)
        records = [
            {
                **counts_by_key.get((tree_id, split_index), zero_counts),
                "tree_id": tree_id,
                "split_name": name,
            }
            for tree_id in self.forest.tree_ids
            for split_index, name in enumerate(SPLIT_NAMES)
        ]
        schema = "tree_id BIGINT, split_name STRING, tp BIGINT, fp BIGINT, fn BIGINT, tn BIGINT"
        confusion_df = create_local_df(self.examples.sparkSession, records, schema)
        return with_scores(self._with_trial_and_fold(confusion_df))

    def fold_scores(self) -> DataFrame:
        """Return one row of scores per ``trial_no`` and ``fold_no``, with the best fold flagged."""
        return fold_scores(self.scores(), ["trial_no"])

    def holdout_predictions(self) -> DataFrame:
        """Predict each trial's holdout movies with its best fold's tree, without refitting."""
        best_folds = Lookup.of(
            self.fold_scores().where("is_best").select("trial_no", "fold_no")
        )
        holdout_df = self._by_trial().where(F.col("own_fold") == HOLDOUT_FOLD)
        return self._predict(best_folds.join(holdout_df, "trial_no"))

    def log_records(self, scores: DataFrame) -> DataFrame:
        """Build one run log record per trial from fold scores, with the best tree's importances."""
        entries = F.sort_array(F.collect_list(F.struct("feature", "importance")))
        importances = (
            self._with_trial_and_fold(feature_importances(self.forest.trees.table))
            .groupBy("trial_no", F.col("fold_no").alias("best_model_index"))
            .agg(F.map_from_entries(entries).alias("feature_importance"))
        )
        return (
            build_round_records(scores, ["trial_no"], self.folds)
            .join(importances, ["trial_no", "best_model_index"], "left")
            .withColumn(
                "feature_importance", F.coalesce("feature_importance", F.create_map())
            )
        )

    def importance_summary(self, features: DataFrame) -> DataFrame:
        """Count the trees that use each ``feature``, and average its importance over all trees."""
        importances = feature_importances(self.forest.trees.table)
        feature_usage = importances.groupBy("feature").agg(
            F.count("*").cast("int").alias("trees_using"),
            (F.sum("importance") / len(self.forest.tree_ids)).alias("mean_importance"),
        )
        return (
            features.select("feature").join(feature_usage, "feature", "left").fillna(0)
        )

    def _by_trial(self) -> DataFrame:
        fold_assignments = F.explode("folds").alias("trial_no", "own_fold")
        return self.examples.select("movie_id", "label", "features", fold_assignments)

    def _predict(self, df: DataFrame) -> DataFrame:
        tree_id = F.col("trial_no").cast("long") * self.folds + F.col("fold_no")
        return self.forest.route(df.withColumn("tree_id", tree_id), THRESHOLD_TOLERANCE)

    def _with_trial_and_fold(self, df: DataFrame) -> DataFrame:
        trial_no = F.floor(F.col("tree_id") / self.folds)
        fold_no = F.col("tree_id") % self.folds
        return df.withColumns(
            {"trial_no": trial_no.cast("int"), "fold_no": fold_no.cast("int")}
        )
