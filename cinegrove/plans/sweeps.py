"""Compare tree hyperparameters and feature variants by cross-validation on the same folds.

``folds`` has one row per ``movie_id`` with its ``fold_no``. All candidates in a comparison are
trained together in shared passes over the data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrove.operators.combine import union_all
from cinegrove.operators.ranking import flag_best_row
from cinegrove.operators.terms import top_tag_term_counts
from cinegrove.operators.validation import CrossValidation
from cinegrove.operators.variants import FeatureVariants
from cinegrove.operators.vectors import labelled_vectors, scalar_feature_names
from cinegrove.options import FeatureOptions, TreeOptions
from cinegrove.session import checkpoint, create_local_df
from cinegrove.sizing import bounded_tasks
from cinegrove.sources.tables import MovieData


def _build_trial_vectors(
    features: DataFrame, folds: DataFrame, *trials: int
) -> DataFrame:
    """Build labelled vectors with a ``folds`` column that maps each trial to the movie's fold."""
    fold_by_trial = F.map_from_arrays(
        F.lit(list(trials)), F.array_repeat("fold_no", len(trials))
    )
    vectors = labelled_vectors(features).join(folds, "movie_id")
    return vectors.select("movie_id", "label", "features", fold_by_trial.alias("folds"))


def _cross_validate(
    trial_vectors: DataFrame, trial_options: Sequence[TreeOptions]
) -> CrossValidation:
    return CrossValidation.fit(trial_vectors, dict(enumerate(trial_options)))


def _compute_mean_accuracies(scores: DataFrame, *group_keys: str) -> DataFrame:
    def mean_accuracy(split: str) -> Column:
        accuracy = F.when(F.col("split_name") == split, F.col("accuracy"))
        # Round so that floating-point error cannot break a tie between candidates.
        return F.round(F.avg(accuracy), 12).alias(f"mean_{split}_acc")

    return scores.groupBy(*group_keys).agg(
        mean_accuracy("train"), mean_accuracy("validation")
    )


def by_validation_accuracy() -> Column:
    """Return a sort expression for descending mean validation accuracy."""
    return F.desc("mean_validation_acc")


def sweep_tree_limits(
    features: DataFrame,
    folds: DataFrame,
    depths: Sequence[int],
    leaf_sizes: Sequence[int],
) -> DataFrame:
    """Grid search over depths and leaf sizes, breaking ties in favour of the simplest tree.

    Only the deepest trees are trained, since shallower ones can be obtained by truncating them.
    """
    trial_options = [TreeOptions(max(depths), size) for size in leaf_sizes]
    validation = _cross_validate(
        _build_trial_vectors(features, folds, *range(len(trial_options))), trial_options
    )
    scores = union_all(
        validation.cut_at(depth).scores().withColumn("max_depth", F.lit(depth))
        for depth in depths
    )
    grid_scores = scores.withColumn(
        "min_leaf", F.lit(list(leaf_sizes))[F.col("trial_no")]
    )
    sort_order = [by_validation_accuracy(), "max_depth", F.desc("min_leaf")]
    return flag_best_row(
        _compute_mean_accuracies(grid_scores, "max_depth", "min_leaf"), sort_order
    )


def compare_variants(
    data: MovieData,
    folds: DataFrame,
    variants: Sequence[FeatureOptions],
    tree_options: TreeOptions = TreeOptions(),
) -> DataFrame:
    """Cross-validate feature variants, and count the features and tag terms in each."""
    feature_variants = FeatureVariants(data, variants)
    tables = [feature_variants.table(options) for options in variants]
    # Checkpoint each variant, or a single task of the union would sort the joins of all variants.
    trial_vectors = [
        checkpoint(_build_trial_vectors(table, folds, trial_no))
        for trial_no, table in enumerate(tables)
    ]
    scores = _cross_validate(
        union_all(trial_vectors), [tree_options] * len(variants)
    ).scores()

    with bounded_tasks(tables[0]):
        num_genres = tables[0].select(F.explode("genre_terms")).distinct().count()
    top_n_values = {options.top_tags for options in variants if options.with_tags}
    term_counts = {
        top_n: top_tag_term_counts(feature_variants.kept_tags(top_n)).count()
        for top_n in top_n_values
    }

    def describe_variant(trial_no: int, options: FeatureOptions) -> dict:
        num_tag_terms = term_counts[options.top_tags] if options.with_tags else 0
        num_tag_features = (
            options.hash_buckets if options.tag_mode == "hashed" else num_tag_terms
        )
        return {
            "trial_no": trial_no,
            "tag_mode": options.tag_mode,
            "top_n": options.top_tags,
            "binned": options.binned,
            "tag_terms": num_tag_terms,
            "feature_count": num_genres
            + num_tag_features
            + len(scalar_feature_names(tables[trial_no])),
        }

    variant_metadata = create_local_df(
        folds.sparkSession,
        [
            describe_variant(trial_no, options)
            for trial_no, options in enumerate(variants)
        ],
        "trial_no INT, tag_mode STRING, top_n INT, binned BOOLEAN,"
        " tag_terms INT, feature_count INT",
    )
    return variant_metadata.join(
        _compute_mean_accuracies(scores, "trial_no"), "trial_no"
    ).drop("trial_no")
