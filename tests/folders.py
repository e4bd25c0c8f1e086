"""Helpers to read and write small Parquet test datasets without Spark."""

import uuid
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cinegrove.sources.tables import get_table_path

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_DOUBLE = pa.float64()
_NODE_TYPE = pa.struct(
    dict(
        node_no=_INT,
        feature=_TEXT,
        threshold=_DOUBLE,
        left_no=_INT,
        right_no=_INT,
        bad_rows=_LONG,
        good_rows=_LONG,
    )
)
_COLUMN_TYPES = {
    "movies": dict(movie_id=_LONG, title=_TEXT, genres=_TEXT),
    "ratings": dict(user_id=_LONG, movie_id=_LONG, rating=_DOUBLE, epoch_s=_LONG),
    "movie_tags": dict(user_id=_LONG, movie_id=_LONG, tag=_TEXT, epoch_s=_LONG),
    "csv_lines": dict(
        line_id=_LONG,
        delivery_id=_LONG,
        file_name=_TEXT,
        line_no=_LONG,
        line_text=_TEXT,
    ),
    "run_logs": dict(
        experiment_id=_LONG,
        output_folder=_TEXT,
        started_at=pa.timestamp("us", "UTC"),
        arguments_json=_TEXT,
        summary_json=_TEXT,
    ),
    "saved_splits": dict(movie_id=_LONG, round_no=_INT, fold_no=_INT),
    "saved_trees": dict(
        tree_id=_LONG, model_name=_TEXT, fold_no=_INT, nodes=pa.list_(_NODE_TYPE)
    ),
    "prediction_log": dict(
        trial=_TEXT,
        round_no=_INT,
        fold_no=_INT,
        movie_id=_LONG,
        split_name=_TEXT,
        actual=_INT,
        predicted=_INT,
    ),
}


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Append one Parquet file to each of the given tables and return the data directory path."""
    for name, rows in tables.items():
        records = [dict(zip(_COLUMN_TYPES[name], row, strict=True)) for row in rows]
        table_dir = Path(get_table_path(str(data_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(records, pa.schema(_COLUMN_TYPES[name]))
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(table, table_dir / "_unfinished")
        (table_dir / "_unfinished").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read a table as a list of tuples, the row format that ``write_tables`` accepts."""
    return [
        tuple(row.values())
        for row in pq.read_table(get_table_path(data_dir, table_name)).to_pylist()
    ]
