"""Sequence packing for training, using sum-of-squares bin packing (Csirik et al., 2006).

Let ``n[g]`` be the number of open sequences with ``g`` free tokens. Each chunk is placed so as to
minimize the sum of all ``n[g] ** 2``. This keeps gaps of many sizes available, so later chunks tend
to find an exact fit.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinegrove.llm.tasks import (
    to_binary_array,
    repartition_evenly,
    flat_map_text,
    enumerate_group_items,
    ship_package,
)
from cinegrove.llm.tokenizing import encode, read_tokenizer

SEQUENCE_LENGTH = 2048
DOCUMENTS_PER_GROUP = 16_000


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    documents_per_group: int = DOCUMENTS_PER_GROUP,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, heuristically minimizing their number.

    Returns the columns of ``chunk_documents`` plus those added by ``pack_chunks``. Every row is
    packed, including duplicates and rows with a null ``doc_id``. A null or empty text is encoded as
    just ``eos_id``. Other columns are ignored, and empty input gives empty output.
    """
    num_groups = max(1, math.ceil(docs.count() / documents_per_group))
    chunks = chunk_documents(docs, tokenizer_path, sequence_length, eos_id)
    return pack_chunks(chunks, num_groups, sequence_length)


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize texts, append ``eos_id``, and split into chunks of at most ``sequence_length``.

    Only a document's first chunk can be shorter. Returns ``doc_id``, ``piece`` (the chunk index),
    ``start`` within the document, ``length``, and ``ids`` as little-endian uint32 values.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def chunk_batch(texts: pa.Array) -> tuple:
        token_ids, offsets = encode(tokenizer_definition, texts, eos_id)
        doc_lengths = np.diff(offsets)
        chunk_counts = -(-doc_lengths // sequence_length)
        doc_index, chunk_index = enumerate_group_items(chunk_counts)
        ends = (
            doc_lengths[doc_index]
            - (chunk_counts[doc_index] - 1 - chunk_index) * sequence_length
        )
        starts = np.maximum(ends - sequence_length, 0)
        chunk_tokens = to_binary_array(
            token_ids, np.append(0, offsets[doc_index] + ends)
        )
        return doc_index, chunk_index, starts, ends - starts, chunk_tokens

    schema = "piece INT, start BIGINT, length BIGINT, ids BINARY"
    return flat_map_text(docs.select("doc_id", "text"), chunk_batch, schema)


def pack_chunks(
    chunks: DataFrame, num_groups: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each row of ``chunk_documents`` a ``sequence_id`` and a contiguous ``offset`` in it.

    Chunks are hash-partitioned into ``num_groups`` groups. The hash includes their tokens, which
    avoids skew from duplicate or null ``doc_id`` values. Each group is packed independently,
    longest chunk first and then by ``doc_id``, ``piece`` and that hash. Each task streams its
    chunks and keeps only open sequences in memory.
    """
    ship_package(chunks.sparkSession)
    chunks = chunks.drop("sequence_id", "offset")
    schema = StructType(
        [*chunks.schema, *StructType.fromDDL("sequence_id BIGINT, offset BIGINT")]
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, sequences = None, None
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            rows = zip(batch["_share"].to_pylist(), batch["length"].to_pylist())
            for row_index, (group, length) in enumerate(rows):
                if group != current_group:
                    current_group = group
                    sequences = OpenSequences(sequence_length, group << 32)
                placements[:, row_index] = sequences.place(length)
            yield pa.record_batch(
                [*batch.drop_columns("_share").columns, *placements], schema.names
            )

    hashed = chunks.withColumn("_hash", F.xxhash64("doc_id", "piece", "ids"))
    partitioned = repartition_evenly(hashed, F.col("_hash"), num_groups)
    ordered = partitioned.sortWithinPartitions(
        "_share", F.desc("length"), "doc_id", "piece", "_hash"
    )
    return ordered.drop("_hash").mapInArrow(pack_partition, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence: ``doc_ids``, ``offsets`` and ``ids``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )


class OpenSequences:
    """The partially filled sequences of one group, indexed by remaining capacity (gap)."""

    def __init__(self, capacity: int, first_id: int = 0) -> None:
        self._capacity = capacity
        self._next_id = first_id
        self._by_gap: list[list[int]] = [[] for _ in range(capacity)]
        self._counts = np.zeros(capacity, np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk and return (sequence id, offset). Open a sequence only if none has room."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens fits no sequence of {self._capacity}"
            )
        gaps = np.flatnonzero(self._counts[length:]) + length
        if len(gaps):
            # Placing a chunk decrements one gap count and, unless it fits exactly, increments another.
            cost_deltas = (
                2 * (self._counts[gaps - length] - self._counts[gaps])
                + 1
                + (gaps > length)
            )
            gap = int(gaps[cost_deltas.argmin()])
            sequence_id = self._by_gap[gap].pop()
            self._counts[gap] -= 1
        else:
            gap, sequence_id = self._capacity, self._next_id
            self._next_id += 1
        if gap > length:
            self._by_gap[gap - length].append(sequence_id)
            self._counts[gap - length] += 1
        return sequence_id, self._capacity - gap
