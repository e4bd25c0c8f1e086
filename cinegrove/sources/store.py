"""Transactional job output: plain Parquet or JSON tables published through commit markers.

Every write goes to a new subfolder, called a *part*. A transaction commits by adding a small
marker file to ``_ready/`` that lists the parts of all tables and the job's progress metadata
(``notes``). Readers use only the latest marker, so an interrupted job leaves the last committed
state intact, partial output is never read, and related tables are updated atomically.

Upserts are merge-on-read: only the changed rows are written. Each folder supports a single writer
at a time and any number of readers.
"""

import copy
import json
import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinegrove.session import new_temp_path
from cinegrove.sizing import bounded_tasks
from cinegrove.sources.files import Folder

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

MARKS = "_ready"
TABLE_COLUMN = "table_name"
PARTS_PER_COMPACTION = 8
READER_GRACE_SECONDS = 6 * 3600
SORTED_PAGE_ROWS = 1024

_PART_NO = "_part_no"


def keep_latest(*key: str, by: Sequence[str] = ()) -> Transform:
    """Return a merge rule that keeps each key's rows with the highest ``by``, then latest write."""

    def merge(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*key).orderBy(*map(F.desc, [*by, _PART_NO]))
        return (
            rows.withColumn("_age", F.rank().over(window))
            .where("_age = 1")
            .drop("_age")
        )

    return merge


def sum_by_key(*key: str) -> Transform:
    """Return a merge rule that groups by ``key`` and sums all other columns."""

    def merge(rows: DataFrame) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in (*key, _PART_NO)]
        return rows.groupBy(*key).agg(*(F.sum(name).alias(name) for name in value_cols))

    return merge


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. Upserts require a ``merge`` rule.

    With ``sorted_by``, parts are written with small pages, so filters on those columns can skip
    most pages using Parquet statistics and the page index. Files are range-partitioned on those
    columns, which requires a sampling pass and a shuffle. Two layouts are cheaper to write:

    - With ``hashed_by``, files are hash-partitioned on that column. This avoids sampling, and
      filters on the column skip non-matching files using Bloom filters.
    - With ``seldom_searched``, new rows are sorted within their partitions, without a shuffle.
      Until they are compacted, a filter reads at least one page from each of their files.
    """

    name: str
    merge: Transform | None = None
    format: str = "parquet"
    sorted_by: tuple[str, ...] = ()
    hashed_by: str | None = None
    seldom_searched: bool = False


class Snapshot:
    """A store's tables and metadata at a committed version, by default the latest."""

    def __init__(self, folder: Folder, version: int | None = None) -> None:
        self._folder = folder
        self.version = _find_latest_version(folder) if version is None else version
        marker = (
            json.loads(folder.read_text(_get_commit_marker_path(self.version)))
            if self.version
            else {}
        )
        self.notes: dict = marker.get("notes", {})
        self._tables: dict = marker.get("tables", {})

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot."""
        return table.name in self._tables

    def paths(self) -> set[str]:
        """Return the part paths of all tables, relative to the store's folder."""
        return {
            part["path"] for entry in self._tables.values() for part in entry["parts"]
        }

    def read(self, table: Table, only: Transform | None = None) -> DataFrame:
        """Read a table. ``only`` filters keys before the merge to avoid shuffling the rest."""
        if not self.has(table):
            raise LookupError(f"{self._folder.path} has no ready table {table.name}")
        return self._read(table, self._tables[table.name]["parts"], only)

    def _read(
        self, table: Table, parts: list[dict], only: Transform | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(self._tables[table.name]["schema"])
        reader = self._folder.spark.read.schema(schema).format(table.format)
        paths = [self._folder / part["path"] for part in parts]
        only = only or (lambda rows: rows)
        if table.merge is None or len(paths) == 1:
            return only(reader.load(paths))
        part_dfs = [
            reader.load(path).withColumn(_PART_NO, F.lit(part_no))
            for part_no, path in enumerate(paths)
        ]
        return table.merge(only(reduce(DataFrame.union, part_dfs))).select(
            *schema.names
        )


class Transaction(Snapshot):
    """A snapshot with uncommitted changes. Each write returns its rows, read from the new part."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.written: set[str] = set()

    def frozen(self) -> Snapshot:
        """Return a snapshot of the current tables, isolated from later changes."""
        snapshot = Snapshot(self._folder, version=0)
        snapshot._tables = copy.deepcopy(self._tables)
        return snapshot

    def start_over(self) -> None:
        """Drop all tables and metadata from this transaction."""
        self._tables.clear()
        self.notes.clear()

    def clear(self, table: Table) -> None:
        """Drop a table, retaining its files for active readers."""
        self._tables.pop(table.name, None)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows to a table and invalidate its entry in ``notes``."""
        self._admit(table, rows)
        return self._add(table, self._write(table, rows, tier=0))

    def distribute(
        self, rows: DataFrame, columns_by_table: Mapping[Table, list[str]]
    ) -> list[DataFrame]:
        """Append to several Parquet tables in one pass, routing each row by ``table_name``."""
        path, appended_dfs = self._new_path("loads"), []
        rows.write.partitionBy(TABLE_COLUMN).format("parquet").save(self._folder / path)
        for table, columns in columns_by_table.items():
            self._admit(table, rows.select(*columns))
            partition_path = f"{path}/{TABLE_COLUMN}={table.name}"
            self._folder.make(partition_path)
            self.written.add(partition_path)
            appended_dfs.append(self._add(table, {"path": partition_path, "tier": 0}))
        return appended_dfs

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``."""
        self.clear(table)
        return self.append(table, rows)

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert rows using the table's merge rule. The input must already be merged by key."""
        if table.merge is None:
            raise ValueError(f"table {table.name} has no merge rule")
        return self.append(table, rows)

    def commit(self) -> None:
        """Write the commit marker. Fails if another job committed since this transaction began."""
        marker = json.dumps({"notes": self.notes, "tables": self._tables})
        self._folder.publish_text(
            _get_commit_marker_path(self.version + 1),
            marker,
            f"_mark-{uuid.uuid4().hex}",
        )

    def _admit(self, table: Table, rows: DataFrame) -> None:
        entry = {"schema": rows.schema.jsonValue(), "parts": []}
        stored_schema = StructType.fromJson(
            self._tables.setdefault(table.name, entry)["schema"]
        )
        if dict(rows.dtypes) != {
            field.name: field.dataType.simpleString() for field in stored_schema
        }:
            raise ValueError(
                f"{rows.schema.simpleString()} does not fit table {table.name}"
            )
        self.notes.pop(table.name, None)

    def _add(self, table: Table, part: dict) -> DataFrame:
        entry = self._tables[table.name]
        entry["parts"] = self._compacted(table, [*entry["parts"], part])
        return self._read(table, [part])

    def _new_path(self, name: str) -> str:
        return f"{name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _compacted(self, table: Table, parts: list[dict]) -> list[dict]:
        """Compact each full tier into one part of the next tier, limiting write amplification."""
        tier_size = PARTS_PER_COMPACTION
        while (
            len(parts) >= tier_size and parts[-tier_size]["tier"] == parts[-1]["tier"]
        ):
            merged_df = self._read(table, parts[-tier_size:])
            parts = [
                *parts[:-tier_size],
                self._write(table, merged_df, parts[-1]["tier"] + 1),
            ]
        return parts

    def _write(self, table: Table, rows: DataFrame, tier: int) -> dict:
        path = self._new_path(table.name)
        writer = rows.write
        if table.sorted_by:
            sorted_df = _repartition_for_write(table, rows, tier).sortWithinPartitions(
                *table.sorted_by
            )
            writer = sorted_df.write.option(
                "parquet.page.row.count.limit", SORTED_PAGE_ROWS
            )
            if table.hashed_by:
                writer = writer.option(
                    f"parquet.bloom.filter.enabled#{table.hashed_by}", True
                )
                writer = writer.option("parquet.bloom.filter.adaptive.enabled", True)
        with bounded_tasks(rows):
            writer.format(table.format).save(self._folder / path)
        self.written.add(path)
        return {"path": path, "tier": tier}


class Store:
    """A transactional output folder. Defaults to a new temporary path in the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder or new_temp_path(spark))
        self._own_parts: set[str] = set()
        self._superseded_at: dict[str, float] = {}

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        return Snapshot(self.folder)

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it atomically unless the block raises."""
        txn = Transaction(self.folder)
        yield txn
        txn.commit()
        logger.info("marked ready in %s: %s", self.folder.path, sorted(txn.written))
        self._own_parts |= txn.written
        self._remove_superseded(txn.paths())

    def publish(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite one table in its own transaction and return the stored rows."""
        with self.transaction() as txn:
            return txn.replace(table, rows)

    def build_once(
        self, table: Table, recipe: dict, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the table, building it first unless it was committed with the same ``recipe``."""
        snapshot = self.snapshot()
        if snapshot.has(table) and snapshot.notes.get(table.name) == recipe:
            logger.info("%s in %s is up to date", table.name, self.folder.path)
            return snapshot.read(table)
        rows = build()
        with self.transaction() as txn:
            stored_df = txn.replace(table, rows)
            txn.notes[table.name] = recipe
        return stored_df

    def expired_parts(self) -> list[str]:
        """List superseded or uncommitted parts, from any run, past the reader grace period.

        A store deletes only the parts it wrote itself, so the folder's owner must clean these up.
        """
        cutoff = time.time() - READER_GRACE_SECONDS
        commit_times, in_use = self.folder.change_times(f"{MARKS}/*.json"), set()
        for version in range(self.snapshot().version, 0, -1):
            paths = Snapshot(self.folder, version).paths()
            in_use |= {path.partition(f"/{TABLE_COLUMN}=")[0] for path in paths}
            if commit_times.get(_get_commit_marker_path(version), cutoff) < cutoff:
                break
        part_mtimes = self.folder.change_times(f"*/{'[0-9]' * 8}-{'[0-9a-f]' * 12}")
        return sorted(
            self.folder / name
            for name in part_mtimes.keys() - in_use
            if part_mtimes[name] < cutoff
        )

    def _remove_superseded(self, active_paths: set[str]) -> None:
        """Delete superseded parts written by this instance once the reader grace period ends."""
        now = time.monotonic()
        self._superseded_at.update(dict.fromkeys(self._own_parts - active_paths, now))
        self._own_parts &= active_paths
        for path, superseded_at in list(self._superseded_at.items()):
            if now - superseded_at > READER_GRACE_SECONDS:
                self.folder.remove(path)
                del self._superseded_at[path]


def _repartition_for_write(table: Table, rows: DataFrame, tier: int) -> DataFrame:
    if table.hashed_by:
        return rows.repartition(table.hashed_by)
    if table.seldom_searched and tier == 0:
        return rows
    return rows.repartitionByRange(*table.sorted_by)


def _get_commit_marker_path(version: int) -> str:
    return f"{MARKS}/{version:08d}.json"


def _find_latest_version(folder: Folder) -> int:
    """Find the latest version by exponential search to avoid listing the commit markers.

    Versions are consecutive and start at 1.
    """
    version, step = 0, 1
    while step:
        if folder.exists(_get_commit_marker_path(version + step)):
            version, step = version + step, 2 * step
        else:
            step //= 2
    return version
