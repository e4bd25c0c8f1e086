"""Tests that task count scales with input size while task size stays bounded."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cinegrove.operators import activity, ranking, split_search
from cinegrove.operators.validation import CrossValidation
from cinegrove.options import FeatureOptions, TreeOptions
from cinegrove.plans.sweeps import compare_variants
from cinegrove.queries import activity as activity_jobs
from cinegrove.queries import experiments, features, saved_trees, training
from cinegrove.session import checkpoint, repartition_for_fanout
from cinegrove.sources.tables import read_movie_data, read_table

WIDTH = 2
DAILY_TOTALS_KEY_PATTERN = r"movie_id#\d+L, day#\d+L"


class StepReached(Exception):
    """Raised to abort a job at the step under test, carrying the value to assert on."""


@pytest.fixture
def narrow(spark):
    """Return a session with too few shuffle partitions to meet its advisory partition size."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", WIDTH)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def shuffle_width(narrow):
    """Run a job until an action shuffles by ``key_pattern``, and return the partition count."""

    def get_partition_count(job, data_dir, key_pattern):
        def intercept(patch, cls, method_name, get_df):
            original = getattr(cls, method_name)

            def wrapper(self, *args):
                plan = get_df(self)._jdf.queryExecution().executedPlan().toString()
                if match := re.search(
                    rf"Exchange hashpartitioning\({key_pattern}, (\d+)\)", plan
                ):
                    raise StepReached(int(match[1]))
                return original(self, *args)

            patch.setattr(cls, method_name, wrapper)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StepReached
        ) as exc_info:
            for method_name in ("checkpoint", "collect", "count"):
                intercept(patch, type(narrow.range(0)), method_name, lambda df: df)
            intercept(patch, DataFrameWriter, "save", lambda writer: writer._df)
            job(narrow, data_dir)
        return exc_info.value.args[0]

    return get_partition_count


def max_partition_rows(df) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def compute_daily_rating_totals(session, data_dir):
    return activity.daily_totals(
        activity.rating_measures(read_table(session, data_dir, "ratings"))
    )


def test_partition_size_stays_bounded_with_10x_events(
    narrow, data_dir, larger_data_dir
):
    small_df, large_df = (
        checkpoint(compute_daily_rating_totals(narrow, path))
        for path in (data_dir, larger_data_dir)
    )
    assert max_partition_rows(large_df) < 2 * max_partition_rows(small_df)
    expected_df = compute_daily_rating_totals(narrow, larger_data_dir)
    assert (
        large_df.count() == expected_df.count()
        and large_df.exceptAll(expected_df).isEmpty()
    )


def test_large_file_is_read_in_small_partitions(narrow, tmp_path):
    narrow.conf.set("spark.sql.files.minPartitionNum", 1)
    noise_df = narrow.range(5_000_000, numPartitions=1).select(
        F.xxhash64("id").alias("noise")
    )
    noise_df.write.option("parquet.block.size", 1 << 20).parquet(
        str(tmp_path / "noise")
    )
    assert (
        max_partition_rows(checkpoint(narrow.read.parquet(str(tmp_path / "noise"))))
        < 2_500_000
    )


def test_checkpointed_join_is_repartitioned_by_actual_size(narrow):
    ids_df = narrow.range(100_000)
    checkpointed_df = checkpoint(ids_df.join(ids_df, "id").join(ids_df, "id"))
    assert (
        16 < repartition_for_fanout(checkpointed_df, "id").rdd.getNumPartitions() < 1000
    )


def test_checkpoint_restores_conf_after_success_and_failure(narrow, data_dir):
    daily_df = compute_daily_rating_totals(narrow, data_dir)
    original_conf = narrow.conf.getAll
    checkpoint(daily_df)
    with pytest.raises(Exception, match="on purpose"):
        checkpoint(daily_df.select(F.raise_error("on purpose")))
    assert narrow.conf.getAll == original_conf


def test_higher_shuffle_partition_setting_is_preserved(narrow, shuffle_width, data_dir):
    narrow.conf.set("spark.sql.shuffle.partitions", 500)
    assert (
        shuffle_width(
            features.feature_table_default, data_dir, DAILY_TOTALS_KEY_PATTERN
        )
        == 500
    )


def test_year_end_totals_are_not_reaggregated(narrow, data_dir):
    daily_df = compute_daily_rating_totals(narrow, data_dir).selectExpr(
        "*", "2000 AS year", "0L AS tag_rows"
    )
    yearly_df = checkpoint(activity.movie_totals(daily_df, by=["year"]))
    totals_df = activity.totals_by_year_end(yearly_df, [2000, 2001])
    assert "Aggregate" not in totals_df._jdf.queryExecution().executedPlan().toString()
    assert totals_df.count() == 2 * yearly_df.count()


def test_slice_count_scales_with_row_count(narrow):
    df = narrow.range(100_000).withColumn("lot", F.xxhash64("id"))
    for sliced_df in (
        ranking.with_hash_slices(df, "lot"),
        ranking.with_range_slices(df, ["lot"]),
    ):
        assert sliced_df.select(ranking.SLICE_COLUMN).distinct().count() > 90


@pytest.mark.parametrize(
    "job",
    [
        training.yearly_backtest,
        experiments.feature_variant_comparison,
        experiments.kept_tags_sweep,
        experiments.depth_leaf_sweep,
        experiments.experiment_default,
        experiments.experiment_resume,
        experiments.experiments_to_reports,
        experiments.feature_importance_across_folds,
        features.feature_matrix,
        features.feature_table_binned,
        features.feature_table_default,
        activity_jobs.daily_interactions,
        activity_jobs.interaction_stats,
        saved_trees.unrated_movie_predictions,
        saved_trees.saved_tree_evaluation,
        saved_trees.saved_tree_nodes,
        training.tree_fit_exact,
        training.approx_best_splits,
        training.tree_fit_wide_tags,
        experiments.experiment_on_saved_splits,
        experiments.holdout_predictions,
        training.best_split_per_feature,
        experiments.cross_validation_scores,
    ],
)
def test_daily_totals_partitions_scale_with_input_size(
    shuffle_width, data_dir, larger_data_dir, job
):
    small_count, large_count = (
        shuffle_width(job, path, DAILY_TOTALS_KEY_PATTERN)
        for path in (data_dir, larger_data_dir)
    )
    assert large_count >= 4 * small_count


def test_materialized_table_scales_shuffle_partitions(shuffle_width, larger_data_dir):
    job = experiments.experiment_default
    assert shuffle_width(job, larger_data_dir, r"round_no#\d+, slice_no#\d+L") > WIDTH


def test_genre_counts_scale_shuffle_partitions(shuffle_width, larger_data_dir):
    def job(session, data_dir):
        data = read_movie_data(session, data_dir)
        folds_df = data.movies.selectExpr("movie_id", "0 AS fold_no")
        return compare_variants(
            data, folds_df, [FeatureOptions()], TreeOptions(max_depth=1)
        )

    assert shuffle_width(job, larger_data_dir, r"col#\d+") > WIDTH


def test_variant_joins_are_materialized_before_union(narrow, data_dir, monkeypatch):
    def capture_plan(vectors_df, trials):
        raise StepReached(vectors_df._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(CrossValidation, "fit", capture_plan)
    data = read_movie_data(narrow, data_dir)
    folds_df = data.movies.selectExpr("movie_id", "0 AS fold_no")
    with pytest.raises(StepReached, match="Union") as exc_info:
        compare_variants(
            data, folds_df, [FeatureOptions(), FeatureOptions(binned=True)]
        )
    assert "Join" not in str(exc_info.value)


def test_confusion_counts_scale_shuffle_partitions(shuffle_width, larger_data_dir):
    job = saved_trees.saved_tree_evaluation
    assert shuffle_width(job, larger_data_dir, r"tree_id#\d+L") > WIDTH


def test_node_visit_counts_scale_shuffle_partitions(shuffle_width, larger_data_dir):
    job = saved_trees.saved_tree_nodes
    assert shuffle_width(job, larger_data_dir, r"tree_id#\d+L, leaf_no#\d+") > WIDTH


def test_tree_level_split_search_scales_shuffle_partitions(
    shuffle_width, larger_data_dir
):
    job = training.tree_fit_exact
    assert shuffle_width(job, larger_data_dir, r"node#\d+L, feature#\d+L") > WIDTH


def test_refined_grid_cell_counts_scale_shuffle_partitions(
    shuffle_width, larger_data_dir
):
    key_pattern = r"node#\d+L, feature#\d+, is_positive#\d+, step#\d+L, \w+#\d+"
    assert (
        shuffle_width(training.approx_best_splits, larger_data_dir, key_pattern) > WIDTH
    )


def test_sliced_feature_scoring_scales_shuffle_partitions(
    shuffle_width, larger_data_dir, monkeypatch
):
    monkeypatch.setattr(split_search, "ROWS_PER_WINDOW", 100)
    key_pattern = r"node#\d+L, feature#\d+, slice_no#\d+"
    assert (
        shuffle_width(training.best_split_per_feature, larger_data_dir, key_pattern)
        > WIDTH
    )
