"""Tests for running totals, lookup joins, binning, options and the shared checkpoint directory."""

import random
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinegrove.operators import lookup
from cinegrove.operators.binning import fit_quantile_bins, fit_uniform_bins
from cinegrove.operators.lookup import Lookup
from cinegrove.operators.ranking import (
    with_hash_slices,
    with_range_slices,
    running_totals,
)
from cinegrove.options import (
    ExperimentOptions,
    FeatureOptions,
    SplitOptions,
    TreeOptions,
)
from cinegrove.session import create_local_df, get_shared_folder

SLICING_METHODS = {
    "one window": lambda df: df,
    "by range": lambda df: with_range_slices(df, ["team", "key"]),
    "by hash": lambda df: with_hash_slices(df, "key"),
}


@pytest.mark.parametrize("slicing", SLICING_METHODS)
def test_running_totals_continue_across_slices(spark, slicing):
    rng = random.Random(1)
    rows = [
        {
            "team": rng.choice("aab"),
            "key": rng.getrandbits(64) - 2**63,
            "size": rng.randrange(9),
        }
        for _ in range(500)
    ]
    df = SLICING_METHODS[slicing](
        create_local_df(spark, rows, "team STRING, key BIGINT, size INT")
    )
    result = running_totals(
        df, ["key"], {"sum": F.col("size")}, ["team"], ["key"]
    ).collect()
    assert len(result) == len(rows)
    for team in "ab":
        team_rows = sorted(
            (row for row in result if row.team == team), key=lambda row: row.key
        )
        prefix_sums = list(accumulate((row.size for row in team_rows), initial=0))
        assert [row.sum_before for row in team_rows] == prefix_sums[:-1]
        assert {row.sum_total for row in team_rows} == {prefix_sums[-1]}
        keys = [None, *(row.key for row in team_rows), None]
        assert [row.previous_key for row in team_rows] == keys[:-2]
        assert [row.next_key for row in team_rows] == keys[2:]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_too_large_to_broadcast_matches_plain_join(spark, monkeypatch, how):
    skewed_df = spark.range(0, 300, numPartitions=6).withColumn(
        "key", F.least("id", F.lit(5))
    )
    lookup_df = spark.range(3, 9).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    assert Lookup.of(lookup_df).is_small
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 10)
    large_lookup = Lookup.of(lookup_df)
    assert not large_lookup.is_small
    joined_df = large_lookup.join(skewed_df, "key", how=how)
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key", how).collect()
    )
    assert (
        "BroadcastExchange"
        not in joined_df._jdf.queryExecution().executedPlan().toString()
    )


def create_counts_df(spark, counts):
    return create_local_df(spark, [{"n": count} for count in counts], "n BIGINT")


@pytest.mark.parametrize(
    "counts",
    [
        [7],
        [3, 3, 3],
        [1, 1_000_000],
        list(range(31)),
        [int(random.Random(n).paretovariate(0.3)) % 10**9 for n in range(1000)],
    ],
    ids=["one", "constant", "two", "on the edges", "long tail"],
)
def test_quantile_bins_match_numpy(spark, counts):
    edges = np.unique(np.percentile(counts, np.arange(0, 101, 10)).round(6))
    df = create_counts_df(spark, counts)
    bins = fit_quantile_bins(df, "n")
    assert bins.edges == pytest.approx(edges)
    bin_indices = [row[0] for row in df.select(bins.number(F.col("n"))).collect()]
    assert bin_indices == list(np.searchsorted(edges[1:-1], counts, side="right"))


@pytest.mark.parametrize(
    ("counts", "expected"), [([1, 2, 3, 4], [0, 1, 2, 2]), ([5, 5], [0, 0]), ([], [])]
)
def test_uniform_bins_assign_edge_values_to_upper_bin(spark, counts, expected):
    df = create_counts_df(spark, counts)
    bin_index = fit_uniform_bins(df, ["n"])["n"].number(F.col("n"))
    assert [row[0] for row in df.select(bin_index).collect()] == expected


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (FeatureOptions, {"tag_mode": "all"}),
        (FeatureOptions, {"top_tags": 0}),
        (TreeOptions, {"min_leaf": 0}),
        (SplitOptions, {"holdout_share": 1.0}),
        (SplitOptions, {"folds": 1}),
        (ExperimentOptions, {"runs": 0}),
    ],
)
def test_invalid_options_are_rejected(kind, values):
    with pytest.raises(ValueError, match=next(iter(values))):
        kind(**values)


def fake_session(master: str, conf: dict, checkpoint_dirs: list) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_is_read_from_session_conf():
    checkpoint_dirs = []
    session = fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs
    )
    assert [get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_session(master, {}, []))
