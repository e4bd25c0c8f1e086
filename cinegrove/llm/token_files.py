"""Read and write a corpus as bit-packed token IDs, sorted by ascending ``doc_id``.

The output directory contains the shard files under ``ids/`` and two Parquet tables. ``documents``
stores each document's offset within its shard. ``shards`` stores each shard's offset within the
corpus and is written last. Every task attempt writes a uniquely named file, and only files listed
in the tables are read, so failed or retried tasks cannot corrupt the output.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinegrove.llm.tasks import (
    to_binary_array,
    sizes_to_offsets,
    runs,
    ship_package,
    iter_batch_slices,
)
from cinegrove.llm.token_shards import ShardReader, ShardWriter
from cinegrove.llm.tokenizing import encode, max_token_id, read_tokenizer
from cinegrove.operators.lookup import Lookup
from cinegrove.session import repartition_for_fanout
from cinegrove.sources.files import Folder

IDS_PER_READ = 1 << 20

_SHARD_KEY_CHARS = 32
_DOCUMENTS_SCHEMA = "doc_id BIGINT, shard STRING, position BIGINT, n_tokens BIGINT"
_SHARDS_SCHEMA = "shard STRING, start BIGINT, n_tokens BIGINT"


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = 0
) -> None:
    """Tokenize documents, append ``end_id`` to each, and write them to a new directory.

    IDs use the bit width of the largest ID in the vocabulary. Every row is written: null
    ``doc_id`` values sort first, and rows with the same ``doc_id`` are ordered by text. Null or
    empty text is encoded as just ``end_id``. Other columns are ignored, and empty input produces
    empty tables.
    """
    spark = docs.sparkSession
    ship_package(spark)
    output_dir = Folder(spark, path).qualified()
    tokenizer_definition = read_tokenizer(tokenizer_path)
    bit_width = max(max_token_id(tokenizer_definition), end_id, 1).bit_length()

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        shard_name = (
            f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}.bin"
        )
        with ShardWriter(f"{output_dir}/ids/{shard_name}", bit_width) as writer:
            for batch in chain([first_batch], batches):
                for row_slice in iter_batch_slices(batch["text"]):
                    ids, offsets = encode(
                        tokenizer_definition, batch["text"][row_slice], end_id
                    )
                    index_entries = {
                        "doc_id": batch["doc_id"][row_slice],
                        "shard": pa.repeat(shard_name, len(offsets) - 1),
                        "position": writer.count + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                    writer.append(ids)
                    yield pa.record_batch(index_entries)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    # Include a text prefix in the partition key to avoid skew from rows with a null doc_id.
    text_prefix = F.substring("text", 1, _SHARD_KEY_CHARS)
    sorted_df = texts.repartitionByRange("doc_id", text_prefix).sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_df.mapInArrow(write_shard, _DOCUMENTS_SCHEMA).write.parquet(
        f"{output_dir}/documents"
    )

    documents = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{output_dir}/documents")
    shard_sizes = documents.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    # There is only one shard per task, so this unpartitioned window processes few rows.
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_sizes.select("shard", shard_start.alias("start"), "n_tokens").write.parquet(
        f"{output_dir}/shards"
    )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``shard``, in-shard ``position``, ``n_tokens`` and global ``start``."""
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    documents = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")
    joined_df = Lookup.of(shards.select("shard", "start")).join(documents, "shard")
    return joined_df.withColumn("start", F.col("start") + F.col("position"))


def read_tokens(index_df: DataFrame, path: str) -> DataFrame:
    """Read the token IDs for all or a subset of the rows from ``read_token_index``.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    """
    ship_package(index_df.sparkSession)
    input_dir = Folder(index_df.sparkSession, path).qualified()
    passthrough_columns = ["doc_id", "start", "n_tokens"]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_slice in runs(batch["shard"].to_numpy(zero_copy_only=False)):
                index_entries = batch[shard_slice]
                with ShardReader(
                    f"{input_dir}/ids/{index_entries['shard'][0]}"
                ) as reader:
                    for row_slice, ids in _read_contiguous_documents(
                        reader, index_entries
                    ):
                        yield index_entries[row_slice].select(
                            passthrough_columns
                        ).append_column("ids", ids)

    # The index is tiny compared to the token data it references, so its size understates the work.
    partitioned_df = repartition_for_fanout(index_df, "shard").sortWithinPartitions(
        "shard", "position"
    )
    return partitioned_df.mapInArrow(
        read_partition, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def _read_contiguous_documents(
    reader: ShardReader, index_entries: pa.RecordBatch
) -> Iterator[tuple[slice, pa.Array]]:
    """Read documents, coalescing contiguous ones into requests of about ``IDS_PER_READ`` IDs."""
    positions = index_entries["position"].to_numpy()
    token_counts = index_entries["n_tokens"].to_numpy()
    cumulative_gaps = positions - sizes_to_offsets(token_counts)[:-1]
    for contiguous in runs(cumulative_gaps):
        for chunk in runs(positions[contiguous] // IDS_PER_READ):
            row_slice = slice(
                contiguous.start + chunk.start, contiguous.start + chunk.stop
            )
            ids = reader.read(
                int(positions[row_slice.start]), int(token_counts[row_slice].sum())
            )
            yield row_slice, to_binary_array(
                ids, sizes_to_offsets(token_counts[row_slice])
            ).cast(pa.binary())
