"""Read CSV files in place, as typed tables or as raw lines for validation, and write CSV output."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrove.operators.combine import union_all
from cinegrove.operators.ranking import SLICE_COLUMN, running_totals
from cinegrove.sources.csv_format import (
    FILE_NUMBER_PATTERNS,
    LAYOUTS,
    CsvLayout,
    inferred_type,
    nullify_missing,
    drop_headers,
)
from cinegrove.sources.tables import MovieData, Source

_EXTRA_FIELD_COLUMN = "_surplus_field"
# Embedded quotes are escaped by doubling, and a backslash is a literal character.
_CSV_OPTIONS = {"header": True, "escape": '"'}


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    drop: Iterable[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file with a header. An extra value or a malformed number fails the job.

    Args:
        spark: The Spark session.
        path: A file, or a directory of files with the same header.
        types: Column types by header name. Other types are inferred in an additional pass.
        drop: Columns to drop, by header name.
        multi_line: Allow line breaks in quoted fields. Each file is then read by a single task.
    """
    texts, types = _read_as_strings(spark, path, drop, multi_line), dict(types or {})
    types |= _infer_types(texts.drop(*types))
    return texts.withColumns(
        {name: F.col(f"`{name}`").cast(types[name]) for name in texts.columns}
    )


def write_csv(df: DataFrame, path: str, rows_per_file: int = 5_000_000) -> None:
    """Write ``df`` to a new directory of CSV files, readable by ``read_csv`` with ``multi_line``.

    Nulls are written as empty fields. Multi-line files are not splittable, so each is capped at
    ``rows_per_file`` rows.
    """
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = df.write.option("maxRecordsPerFile", rows_per_file)
    writer.csv(path, emptyValue="", **_CSV_OPTIONS, **whitespace_options)


def create_csv_source(
    spark: SparkSession, folder: str, multi_line: bool = False
) -> Source:
    """Create a ``Source`` for ``movies.csv``, ``ratings.csv`` and ``tags.csv`` in ``folder``."""
    paths = tuple(f"{folder}/{layout.file_name}" for layout in LAYOUTS)

    def load() -> MovieData:
        raw_dfs = (_read_as_strings(spark, path, (), multi_line) for path in paths)
        return MovieData(*map(_cast_to_layout, raw_dfs, LAYOUTS))

    return Source(
        str(folder), paths, load, "multi-line" if multi_line else "single-line"
    )


def read_folder_records(spark: SparkSession, folder: str) -> DataFrame:
    """Union the records of the three CSV files, each with its file's inferred ``column_types``.

    Values are cast to their target table's types, since a double would round a 64-bit ID.
    """

    def read_records(layout: CsvLayout) -> DataFrame:
        texts = _read_as_strings(
            spark, f"{folder}/{layout.file_name}", (), multi_line=True
        )
        column_types = F.lit(",".join(_infer_types(texts).values())).alias(
            "column_types"
        )
        file_name = F.lit(layout.file_name).alias("file_name")
        return _cast_to_layout(texts, layout).select(file_name, column_types, "*")

    return union_all(map(read_records, LAYOUTS))


def read_delivery_lines(
    spark: SparkSession, folder: str, delivery_id: int, first_line_id: int
) -> DataFrame:
    """Read a delivery's three CSV files as raw lines in the ``csv_lines`` table schema.

    Large files are split into blocks and read in parallel. Line numbers continue across blocks.
    """
    paths = [f"{folder}/{layout.file_name}" for layout in LAYOUTS]
    lines = spark.read.text(paths, lineSep="\n").select(
        F.col("value").alias("line_text"),
        "_metadata.file_name",
        F.col("_metadata.file_block_start").alias(SLICE_COLUMN),
        F.monotonically_increasing_id().alias("read_order"),
    )
    file_no = F.array_position(
        F.lit([layout.file_name for layout in LAYOUTS]), F.col("file_name")
    )
    line_id = first_line_id + F.col("lines_before") * len(LAYOUTS) + file_no - 1
    return running_totals(
        lines, ["read_order"], {"lines": F.lit(1)}, ["file_name"]
    ).select(
        line_id.alias("line_id"),
        F.lit(delivery_id).cast("long").alias("delivery_id"),
        "file_name",
        (F.col("lines_before") + 1).alias("line_no"),
        "line_text",
    )


def _read_as_strings(
    spark: SparkSession, path: str, drop: Iterable[str], multi_line: bool
) -> DataFrame:
    """Read fields as string columns named by the header, converting missing values to null."""
    schema = spark.read.csv(path, multiLine=multi_line, **_CSV_OPTIONS).schema
    column_names = drop_headers(schema.names, drop)
    raw_df = spark.read.csv(
        path,
        schema.add(_EXTRA_FIELD_COLUMN, "string"),
        multiLine=multi_line,
        **_CSV_OPTIONS,
    )
    no_extra_fields = F.assert_true(
        F.isnull(_EXTRA_FIELD_COLUMN), f"{path} has a line with too many fields"
    ).isNull()
    columns = (nullify_missing(F.col(f"`{name}`")).alias(name) for name in column_names)
    return raw_df.where(no_extra_fields).select(*columns)


def _infer_types(texts: DataFrame) -> dict[str, str]:
    type_exprs = [
        inferred_type(F.col(f"`{name}`"), FILE_NUMBER_PATTERNS)
        for name in texts.columns
    ]
    return (
        dict(zip(texts.columns, texts.agg(*type_exprs).first(), strict=True))
        if type_exprs
        else {}
    )


def _cast_to_layout(texts: DataFrame, layout: CsvLayout) -> DataFrame:
    present_columns = [
        column for column in layout.columns if column.header in texts.columns
    ]
    return texts.select(
        *(F.col(c.header).cast(c.data_type).alias(c.name) for c in present_columns)
    )
