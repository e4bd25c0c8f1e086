"""Helpers for running NumPy code on a text column inside Spark tasks, in size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from cinegrove.session import new_temp_path, get_parallelism
from cinegrove.sources.files import Folder

SLICE_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 256

_ARCHIVE_NAME = "cinegrove-tasks.zip"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to Python workers, unless they already have it as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    temp_dir = Folder(spark, new_temp_path(spark))
    temp_dir.write_bytes(_ARCHIVE_NAME, zip_buffer.getvalue())
    sc.addPyFile(temp_dir / _ARCHIVE_NAME)


def repartition_evenly(df: DataFrame, hash_col: Column, num_buckets: int) -> DataFrame:
    """Add a zero-based hash bucket column ``_share`` and spread buckets evenly across partitions."""
    bucketed_df = df.withColumn("_share", F.pmod(hash_col, num_buckets).cast("int"))
    return bucketed_df.repartitionById(
        min(num_buckets, get_parallelism(df.sparkSession)), "_share"
    )


def runs(labels: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal labels."""
    if len(labels):
        boundaries = np.flatnonzero(labels[1:] != labels[:-1]) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(labels)]):
            yield slice(start, end)


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices of about ``SLICE_BYTES`` each, keeping every text whole."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )
    return runs(np.cumsum(sizes) // SLICE_BYTES)


def map_text(
    df: DataFrame, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF; it must return one ``return_type`` value per text."""
    ship_package(df.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            func(texts[row_slice]).cast(arrow_type)
            for row_slice in iter_batch_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(map_batch, return_type)("text")


def flat_map_text(
    df: DataFrame, func: Callable[[pa.Array], Sequence], new_columns: str
) -> DataFrame:
    """Map each row to zero or more rows, replacing ``text`` with ``new_columns`` and keeping the rest.

    ``func`` returns an array of source row indices, followed by one array per new column.
    """
    ship_package(df.sparkSession)
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(new_columns)])
    arrow_schema = to_arrow_schema(schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                row_indices, *new_arrays = func(batch["text"][row_slice])
                other_columns = batch[row_slice].drop_columns("text").columns
                passthrough = [
                    column.take(pa.array(row_indices, pa.int64()))
                    for column in other_columns
                ]
                yield pa.record_batch([*passthrough, *new_arrays], schema=arrow_schema)

    return df.mapInArrow(flat_map_batches, schema)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split values like ``to_list_array``, but return each slice's raw bytes as a binary value."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    binary_array = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment sizes to cumulative offsets, with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_group_items(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each item's group index and its position within the group."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(sizes)[group_indices],
    )
