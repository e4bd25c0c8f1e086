"""Tests that feature tables built from shared aggregates match those built independently."""

import pytest

from cinegrove.operators import lookup
from cinegrove.operators.features import SharedAggregates, build_feature_table
from cinegrove.options import FeatureOptions
from cinegrove.sources.tables import read_movie_data
from tests.folders import write_tables

SECONDS_PER_DAY = 86_400
TOP_TAG_OPTIONS = FeatureOptions("counted", top_tags=1)


@pytest.mark.parametrize(
    ("folder", "tagged"),
    [
        ("awkward_dir", FeatureOptions("counted", top_tags=2)),
        ("awkward_dir", FeatureOptions("hashed", top_tags=1, binned=True)),
        ("empty_dir", FeatureOptions("counted")),
    ],
)
def test_shared_aggregates_match_standalone_build(spark, request, folder, tagged):
    data = read_movie_data(spark, request.getfixturevalue(folder))
    shared_aggs = SharedAggregates(tagged)
    for options in (FeatureOptions(binned=tagged.binned), tagged):
        shared_df, standalone_df = (
            build_feature_table(data, options, aggs) for aggs in (shared_aggs, None)
        )
        assert shared_df.dtypes == standalone_df.dtypes
        assert sorted(shared_df.collect()) == sorted(standalone_df.collect())


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, 0])
def test_each_feature_table_counts_only_its_selected_tags(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    # Synthetic events: duplicates, null timestamps, null movie IDs and a movie with only a rare tag.
    ratings = [(1, 1, 4.0, 0), (1, 1, 4.0, 0), (1, 1, None, None), (1, None, 3.0, 0)]
    tags = [(1, 1, "top", 0)] * 3 + [(1, 1, "top", None), (1, None, "top", 0)]
    tags += [
        (1, 1, "rare", 0),
        (1, 1, None, SECONDS_PER_DAY),
        (1, 1, "", None),
        (1, 2, "rare", 0),
    ]
    data_dir = write_tables(
        tmp_path, {"movies": [], "ratings": ratings, "movie_tags": tags}
    )
    data = read_movie_data(spark, data_dir)
    shared_aggs = SharedAggregates(TOP_TAG_OPTIONS)
    original_conf = spark.conf.getAll

    def collect_activity(options):
        columns = (
            "movie_id",
            "tag_rows",
            "active_days",
            "max_day_interacts",
            "var_day_interacts",
        )
        return sorted(shared_aggs.of(data, options).totals.select(*columns).collect())

    assert collect_activity(TOP_TAG_OPTIONS) == [(1, 4, 1, 5, 0.0)]
    assert collect_activity(FeatureOptions()) == [(1, 7, 2, 6, 12.5), (2, 1, 1, 1, 0.0)]
    assert spark.conf.getAll == original_conf


def test_shared_aggregates_reject_incompatible_tag_options(spark, awkward_dir):
    with pytest.raises(ValueError, match="hold only the tags"):
        SharedAggregates(TOP_TAG_OPTIONS).of(
            read_movie_data(spark, awkward_dir), FeatureOptions("counted")
        )
    with pytest.raises(ValueError, match="must have tag features"):
        SharedAggregates(FeatureOptions())
