"""Shared streaming job infrastructure: checkpoints, triggers and exactly-once store updates."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cinegrove.sources.store import Transaction, Store

logger = logging.getLogger(__name__)

CHECKPOINT_DIR = "_stream"

BatchHandler = Callable[[Transaction, DataFrame], None]

# Use RocksDB to keep state off the heap, and changelog checkpointing to upload only state changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults that the session has not already configured."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_stream_writer(
    rows: DataFrame, checkpoint_location: str, every: str | None
) -> DataStreamWriter:
    """Create a stream writer with trigger interval ``every``, or ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return rows.writeStream.option("checkpointLocation", checkpoint_location).trigger(
        **trigger
    )


class StreamJob:
    """Base class for streaming jobs that incrementally update tables in an output directory.

    Each micro-batch is committed in a single transaction along with its batch ID. A committed batch
    that Spark replays after a restart is skipped, and an interrupted one leaves no partial writes.

    Args:
        spark: The Spark session.
        output_dir: Directory for the tables and the stream checkpoint. Reuse it to resume.
        every: A trigger interval such as ``5 minutes``. If omitted, the job stops after
            processing all available input.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        every: str | None = None,
    ) -> None:
        self.store = Store(spark, output_dir)
        self._every = every

    def _start(
        self, rows: DataFrame, batch_handler: BatchHandler, **settings: object
    ) -> StreamingQuery:
        """Start a query that passes each batch's new or updated ``rows`` to ``batch_handler``."""
        settings = {"job": type(self).__name__, **settings}
        self._check_can_continue(settings)

        def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= self.store.snapshot().notes.get("batch_id", -1):
                logger.info(
                    "batch %d of %s is already applied",
                    batch_id,
                    self.store.folder.path,
                )
                # Spark only advances its state store if the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with self.store.transaction() as txn:
                txn.notes.update(batch_id=batch_id, settings=settings)
                batch_handler(txn, batch_df)

        writer = create_stream_writer(
            rows, self.store.folder / CHECKPOINT_DIR, self._every
        )
        with _use_state_store_defaults(rows.sparkSession):
            return writer.outputMode("update").foreachBatch(apply_batch_once).start()

    def _check_can_continue(self, settings: dict) -> None:
        """Raise if the settings changed, or if a missing checkpoint would reset the batch IDs."""
        folder = self.store.folder
        stored_settings = self.store.snapshot().notes.get("settings")
        if stored_settings and stored_settings != settings:
            raise ValueError(f"{folder.path} was started with {stored_settings}")
        if stored_settings and not folder.exists(CHECKPOINT_DIR):
            raise ValueError(
                f"{folder.path} has tables, but not the checkpoint of their stream"
            )
