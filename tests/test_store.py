"""Tests for store commits, upserts and recovery from interrupted jobs."""

import pytest

from cinegrove.session import create_local_df
from cinegrove.sources import store as store_module
from cinegrove.sources.files import fingerprint_files
from cinegrove.sources.store import Store, Table, keep_latest, sum_by_key

PLAIN_TABLE = Table("plain")
LATEST_TABLE = Table("latest", keep_latest("key"))
MAX_BY_TABLE = Table("highest", keep_latest("key", by=["n"]), format="json")
SUM_TABLE = Table("sums", sum_by_key("key"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    def create_df(**values):
        records = [{"key": key, "n": n} for key, n in values.items()]
        return create_local_df(spark, records, "key STRING, n BIGINT").coalesce(1)

    return create_df


def content(reader, table):
    return sorted(reader.read(table).collect())


def test_upsert_applies_table_merge_strategy(store, rows):
    for batch_df in (rows(a=5, b=1), rows(a=2, c=3)):
        with store.transaction() as txn:
            for table in (LATEST_TABLE, MAX_BY_TABLE, SUM_TABLE):
                txn.upsert(table, batch_df)
    for table, expected in [(LATEST_TABLE, 2), (MAX_BY_TABLE, 5), (SUM_TABLE, 7)]:
        assert content(store, table) == [("a", expected), ("b", 1), ("c", 3)]


def test_compaction_preserves_rows_and_limits_part_count(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_COMPACTION", 2)
    for n in range(5):
        with store.transaction() as txn:
            txn.upsert(SUM_TABLE, rows(a=n))
            txn.upsert(LATEST_TABLE, rows(a=n, **{f"b{n % 2}": n}))
    assert content(store, SUM_TABLE) == [("a", 10)]
    assert content(store, LATEST_TABLE) == [("a", 4), ("b0", 4), ("b1", 3)]
    assert len(store.snapshot().paths()) == 4


def test_failed_transaction_leaves_tables_unchanged(store, rows):
    store.publish(PLAIN_TABLE, rows(a=1))
    with pytest.raises(ConnectionError), store.transaction() as txn:
        txn.replace(PLAIN_TABLE, rows(a=2))
        txn.upsert(SUM_TABLE, rows(a=2))
        txn.notes["done"] = True
        raise ConnectionError
    snapshot = store.snapshot()
    assert content(snapshot, PLAIN_TABLE) == [("a", 1)]
    assert not snapshot.has(SUM_TABLE) and not snapshot.notes
    with pytest.raises(LookupError):
        snapshot.read(SUM_TABLE)


def test_second_concurrent_commit_fails(spark, store, rows):
    with pytest.raises(FileExistsError), store.transaction() as txn:
        txn.replace(PLAIN_TABLE, rows(slow=1))
        Store(spark, store.folder.path).publish(PLAIN_TABLE, rows(fast=1))
    assert content(store, PLAIN_TABLE) == [("fast", 1)]


def test_append_rejects_schema_mismatch(store, rows):
    store.publish(PLAIN_TABLE, rows(a=1))
    with pytest.raises(ValueError, match="does not fit"), store.transaction() as txn:
        txn.append(PLAIN_TABLE, rows(a=1).drop("n"))


def test_build_once_rebuilds_only_when_config_changes(store, rows):
    def build_with(build_config, n):
        return store.build_once(PLAIN_TABLE, build_config, lambda: rows(a=n)).first().n

    assert [
        build_with({"x": 1}, 1),
        build_with({"x": 1}, 2),
        build_with({"x": 2}, 3),
    ] == [1, 1, 3]


def test_store_deletes_only_its_own_superseded_parts(
    spark, store, rows, tmp_path, monkeypatch
):
    Store(spark, str(tmp_path)).publish(PLAIN_TABLE, rows(earlier_run=1))
    previous_run_snapshot = store.snapshot()
    store.publish(PLAIN_TABLE, rows(a=1))
    current_run_snapshot = store.snapshot()
    store.publish(PLAIN_TABLE, rows(a=2))
    assert content(current_run_snapshot, PLAIN_TABLE) == [("a", 1)]

    monkeypatch.setattr(store_module, "READER_GRACE_SECONDS", -1)
    store.publish(PLAIN_TABLE, rows(a=3))
    remaining_parts = {f"plain/{part.name}" for part in (tmp_path / "plain").iterdir()}
    assert remaining_parts == previous_run_snapshot.paths() | store.snapshot().paths()


def test_distribute_routes_rows_to_multiple_tables(store, rows):
    routed_df = rows(a=1, b=2).selectExpr(
        "*", "if(n = 1, 'plain', 'latest') AS table_name"
    )
    with store.transaction() as txn:
        txn.distribute(
            routed_df,
            {PLAIN_TABLE: ["n"], LATEST_TABLE: ["key", "n"], SUM_TABLE: ["key", "n"]},
        )
    assert [
        content(store, table) for table in (PLAIN_TABLE, LATEST_TABLE, SUM_TABLE)
    ] == [[(1,)], [("b", 2)], []]


def test_parts_from_previous_runs_expire_after_grace_period(
    spark, store, rows, tmp_path, monkeypatch
):
    store.publish(PLAIN_TABLE, rows(a=1))
    superseded_parts = store.snapshot().paths()
    with pytest.raises(ConnectionError), store.transaction() as aborted_txn:
        aborted_txn.replace(PLAIN_TABLE, rows(a=2))
        raise ConnectionError
    with store.transaction() as txn:
        txn.clear(PLAIN_TABLE)
        txn.distribute(
            rows(a=3).selectExpr("*", "'plain' AS table_name"),
            {PLAIN_TABLE: ["key", "n"]},
        )
    (tmp_path / "plain" / "my notes").mkdir()

    reopened_store = Store(spark, str(tmp_path))
    assert reopened_store.expired_parts() == []
    monkeypatch.setattr(store_module, "READER_GRACE_SECONDS", -1)
    expired_parts = sorted(superseded_parts | aborted_txn.written)
    assert reopened_store.expired_parts() == [
        f"{tmp_path}/{part}" for part in expired_parts
    ]


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    def compute_fingerprint():
        return fingerprint_files(spark, [str(tmp_path)])

    (tmp_path / "a").write_text("one")
    fingerprints = [compute_fingerprint(), compute_fingerprint()]
    (tmp_path / "a").write_text("other")
    fingerprints.append(compute_fingerprint())
    (tmp_path / "year=2024").mkdir()
    (tmp_path / "year=2024" / "b").write_text("new")
    fingerprints.append(compute_fingerprint())
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 3
