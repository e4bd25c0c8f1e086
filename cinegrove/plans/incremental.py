"""Incrementally update the default feature table as CSV deliveries arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrove.operators.activity import event_measures
from cinegrove.operators.features import feature_rows
from cinegrove.plans.deliveries import CATALOG, load_deliveries, to_baseline_entries
from cinegrove.plans.feature_store import FEATURES
from cinegrove.plans.refresh import add_events, build_key_filter, refresh_labelled
from cinegrove.session import checkpoint
from cinegrove.sources.files import fingerprint_files, list_files
from cinegrove.sources.store import Transaction, Snapshot, Store, Table, Transform
from cinegrove.sources.tables import SCHEMAS, MovieData, Source

APPLIED_DELIVERIES = Table("applied_deliveries")
SEEN_FILES = Table("seen_files")
INITIAL_LABELS = Table("initial_labels")


def initialize_feature_table(store: Store, source: Source) -> None:
    """Write a source's feature table and its underlying aggregates, unless already initialized.

    If the source files have changed, the store is reset and all deliveries are treated as new.
    """
    source_fingerprint = fingerprint_files(store.spark, source.paths)
    if store.snapshot().notes.get("base") == source_fingerprint:
        return
    data = source.load()
    with store.transaction() as txn:
        txn.start_over()
        txn.notes["base"] = source_fingerprint
        _merge_new_deliveries(
            txn, MovieData(to_baseline_entries(data.movies), data.ratings, data.tags)
        )
        labels = txn.read(FEATURES).select(
            "movie_id", F.col("label").alias("previous_label")
        )
        txn.replace(INITIAL_LABELS, labels)


def merge_deliveries(store: Store, lines_path: str) -> None:
    """Merge the complete deliveries at ``lines_path``, skipping those already applied.

    Only new or modified files are read. Each delivery is recorded in the same transaction as its
    changes, so replaying it counts its events exactly once, even after an interrupted merge.
    """
    snapshot, files = store.snapshot(), list_files(store.spark, [lines_path])
    if snapshot.has(SEEN_FILES):
        files = files.join(snapshot.read(SEEN_FILES), files.columns, "left_anti")
    files = checkpoint(files)
    paths = [path for (path,) in files.select("path").collect()]
    if not paths:
        return
    lines = store.spark.read.schema(SCHEMAS["csv_lines"]).parquet(*paths)
    new_deliveries = _find_new_deliveries(snapshot, lines)
    with store.transaction() as txn:
        txn.append(SEEN_FILES, files)
        if not new_deliveries.isEmpty():
            _merge_new_deliveries(
                txn,
                load_deliveries(
                    txn,
                    lines.transform(build_key_filter("delivery_id", new_deliveries)),
                ),
            )
            txn.append(APPLIED_DELIVERIES, new_deliveries)


def with_previous_labels(store: Store) -> DataFrame:
    """Return the feature table with each movie's label from before any delivery, if it had one."""
    snapshot = store.snapshot()
    return snapshot.read(FEATURES).join(
        snapshot.read(INITIAL_LABELS), "movie_id", "left"
    )


def _find_new_deliveries(snapshot: Snapshot, lines: DataFrame) -> DataFrame:
    """Return deliveries not yet applied. Raise if an applied one reappears with other line IDs."""
    incoming = lines.groupBy("delivery_id").agg(
        F.count("*").alias("line_count"),
        F.bit_xor(F.xxhash64("line_id")).alias("line_digest"),
    )
    if not snapshot.has(APPLIED_DELIVERIES):
        return checkpoint(incoming)
    applied = snapshot.read(APPLIED_DELIVERIES)
    new_deliveries = checkpoint(incoming.join(applied, incoming.columns, "left_anti"))
    if conflict := new_deliveries.join(applied, "delivery_id", "left_semi").first():
        raise ValueError(
            f"delivery {conflict.delivery_id} was applied with other lines"
        )
    return new_deliveries


def _merge_new_deliveries(txn: Transaction, new_data: MovieData) -> None:
    def build_rows(
        totals: DataFrame, threshold: Column, stale_filter: Transform
    ) -> DataFrame:
        return feature_rows(
            txn.read(CATALOG, only=stale_filter), totals, None, threshold
        )

    entries = txn.upsert(CATALOG, new_data.movies)
    totals = add_events(txn, event_measures(new_data.ratings, new_data.tags))
    refresh_labelled(txn, FEATURES, totals, build_rows, entries)
