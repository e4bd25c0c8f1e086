"""Tests that the backtest shuffles by movie only once and handles edge-case events."""

import re

from cinegrove.queries.training import yearly_backtest
from tests.folders import write_tables


def test_per_movie_steps_share_one_shuffle(spark, larger_data_dir, monkeypatch):
    session, plans = spark.newSession(), []
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    dataframe_cls = type(session.range(0))
    original_conf = session.conf.getAll
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_plan_and_checkpoint)
    yearly_backtest(session, larger_data_dir)
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(movie_id#.*\n(.*)", "\n".join(plans)
    )
    event_shuffles = [
        columns for columns in shuffle_inputs if re.search("rating|year", columns)
    ]
    assert len(event_shuffles) == 2, "once by movie and day, and once by movie"
    assert session.conf.getAll == original_conf


def test_yearly_splits_handle_undated_duplicate_and_unmatched_events(spark, tmp_path):
    ts_1970, ts_1971, ts_1973 = (days * 86_400 for days in (0, 365, 1096))
    # Synthetic events. Movie 2 is tagged years before it is rated, and 1972 has no events.
    ratings = [
        (1, 1, 5.0, -1),
        (1, 1, 5.0, -1),
        (1, 2, 4.0, ts_1973),
        (1, 3, None, ts_1971),
    ]
    ratings += [(1, 4, 5.0, None), (1, None, 5.0, ts_1970), (1, 99, 1.0, ts_1970)]
    tags = [(1, 2, None, -1), (1, 4, "", ts_1970), (1, None, "odd", ts_1971)]
    movies = [
        (1, "One", "Drama"),
        (2, "Two", None),
        (3, None, ""),
        (4, "Four", "Drama"),
    ]
    data_dir = write_tables(
        tmp_path, {"movies": movies, "ratings": ratings, "movie_tags": tags}
    )
    assert sorted(yearly_backtest(spark, data_dir).collect()) == [
        (1971, 1, 1, 1.0, 0.0, 0.0, 0.0),
        (1973, 2, 1, 0.5, 0.0, 0.0, 0.0),
    ]
