"""Jobs that read, write and archive run logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinegrove.operators.metrics import (
    fold_scores,
    score_prediction_log,
    build_round_records,
)
from cinegrove.operators.reports import round_report
from cinegrove.options import SplitOptions
from cinegrove.session import checkpoint
from cinegrove.sources.run_logs import get_log_error, with_options, with_rounds
from cinegrove.sources.store import Store, Table, keep_latest

UNREADABLE_LOGS = Table("unreadable_logs")
EXPERIMENT_REPORTS = Table("experiment_reports")
TRIAL_LOGS = Table("trial_logs", keep_latest("trial"), format="json")
FOLDER_LOGS = Table(
    "folder_logs", keep_latest("output_folder", by=["started_at", "experiment_id"])
)


def parse_and_quarantine_logs(
    store: Store, logs: DataFrame, fields: list[str]
) -> DataFrame:
    """Parse run logs once, quarantine missing or unreadable ones, and return the valid ones."""
    is_readable = F.isnotnull("rounds")
    error_columns = {
        "summary_json": F.when(~is_readable, F.col("summary_json")),
        "reason": get_log_error(),
    }
    parsed = checkpoint(with_rounds(logs, fields).withColumns(error_columns))
    store.publish(UNREADABLE_LOGS, parsed.where(~is_readable).drop("rounds"))
    return parsed.where(is_readable).drop("summary_json", "reason")


def publish_reports(store: Store, logs: DataFrame) -> DataFrame:
    """Publish a report for every readable log, including its experiment's ``options``."""
    return store.publish(
        EXPERIMENT_REPORTS, round_report(with_options(logs), "experiment_id", "options")
    )


def log_trials(store: Store, predictions: DataFrame) -> DataFrame:
    """Write one JSON record per trial and round, and return the full stored log.

    A trial's existing records are replaced atomically by its new ones. Other trials are
    unaffected.
    """
    group_keys = ["trial", "round_no"]
    records = build_round_records(
        fold_scores(score_prediction_log(predictions), group_keys),
        group_keys,
        SplitOptions.folds,
    )
    with store.transaction() as txn:
        txn.upsert(TRIAL_LOGS, records.drop("pool_rows", "test_rows"))
        return txn.read(TRIAL_LOGS)


def replace_folder_logs(store: Store, logs: DataFrame) -> DataFrame:
    """Upsert the full records and options of the latest experiment in each output folder.

    Each folder is stored as one row, so a shorter or empty log fully replaces the previous one,
    and a late-arriving older experiment has no effect. Only the latest log per folder is parsed.
    """
    latest_id = F.max(F.struct("started_at", "experiment_id"))["experiment_id"]
    latest_experiments = logs.groupBy("output_folder").agg(
        latest_id.alias("experiment_id")
    )
    parsed = with_options(
        with_rounds(logs.join(latest_experiments, "experiment_id", "left_semi"))
    )
    with store.transaction() as txn:
        txn.upsert(FOLDER_LOGS, parsed.drop("arguments_json", "summary_json"))
        return txn.read(FOLDER_LOGS)
