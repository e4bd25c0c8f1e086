"""Tests that sketch estimates stay within their documented error bounds."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from cinegrove.operators import sketches
from cinegrove.operators.activity import ACTIVITY_STAT_COLUMNS
from cinegrove.queries import activity, activity_sql, tags, tags_sql
from cinegrove.session import create_local_df
from tests.compare import run_sql
from tests.folders import read_rows

DATA_DIR_FIXTURES = ["larger_data_dir", "awkward_dir", "empty_dir"]


def assert_frequent_tag_estimates(rows, exact_counts):
    total_events = sum(exact_counts.values())
    estimates = dict(rows)
    assert {
        tag for tag, count in exact_counts.items() if count > 0.002 * total_events
    } <= estimates.keys()
    for tag, estimate in estimates.items():
        assert (
            exact_counts[tag]
            >= 0.001 * total_events
            >= abs(estimate - exact_counts[tag])
        )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_frequent_tags(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_rows = run_sql(tags_sql.TAG_CUMULATIVE_SHARE, data_dir)
    exact_counts = {row["tag"]: row["tag_events"] for row in exact_rows}
    assert_frequent_tag_estimates(
        tags.approx_frequent_tags(spark, data_dir).collect(), exact_counts
    )


def test_frequent_tags_when_long_tail_exceeds_sketch_capacity(spark):
    head_tags = [f"head {count}" for count in range(100, 900, 10) for _ in range(count)]
    events = head_tags + [f"tail {n}" for n in range(200_000)]
    df = create_local_df(
        spark, [{"tag": tag} for tag in events], "tag STRING"
    ).coalesce(2)
    assert_frequent_tag_estimates(sketches.frequent_tags(df).collect(), Counter(events))


def assert_deciles(rows, statistic, values):
    edges = [row.edge for row in sorted(rows) if row.statistic == statistic]
    assert len(edges) == (11 if values else 0) and edges == sorted(edges)
    for decile, edge in enumerate(edges):
        rank_tolerance = 0.005 * len(values) + 1
        expected_rank = decile / 10 * len(values)
        assert (
            sum(value < edge - 1e-9 for value in values)
            <= expected_rank + rank_tolerance
        )
        assert (
            sum(value <= edge + 1e-9 for value in values)
            >= expected_rank - rank_tolerance
        )
    if values:
        assert (edges[0], edges[-1]) == pytest.approx((min(values), max(values)))


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_quantile_edges(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = activity.approx_quantile_edges(spark, data_dir).collect()
    exact_rows = run_sql(activity_sql.INTERACTION_STATS, data_dir)
    for column in ACTIVITY_STAT_COLUMNS:
        assert_deciles(rows, column, [row[column] for row in exact_rows])


def test_quantile_edges_when_input_exceeds_sketch_capacity(spark):
    rng = random.Random(0)
    values = [rng.lognormvariate(0, 3) for _ in range(50_000)]
    df = create_local_df(spark, [{"x": value} for value in values], "x DOUBLE")
    assert_deciles(sketches.approx_decile_edges(df, ["x"]).collect(), "x", values)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_distinct_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    events_by_period = defaultdict(list, {"all": []})
    for table in ("ratings", "movie_tags"):
        for _, movie_id, value, timestamp in read_rows(data_dir, table):
            if movie_id is not None and timestamp is not None:
                day = date(1970, 1, 1) + timedelta(days=timestamp // 86_400)
                if table == "movie_tags" and value is not None:
                    value = value.replace(" ", "_").replace("-", "_").upper()
                for period in (str(day.year), "all"):
                    events_by_period[period].append((movie_id, day, table, value))

    rows = activity.approx_distinct_counts(spark, data_dir).collect()
    assert sorted(row.period_name for row in rows) == sorted(events_by_period)
    for period, event_count, *estimates in rows:
        events = events_by_period[period]
        assert event_count == len(events)
        distinct_sets = [
            {event[0] for event in events},
            {event[:2] for event in events},
            {event[3] for event in events if event[2] == "movie_tags"},
        ]
        for estimate, values in zip(estimates, distinct_sets, strict=True):
            assert estimate == pytest.approx(len(values), rel=0.05)
