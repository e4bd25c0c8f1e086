"""Readers for experiment JSON logs: the saved options and one record of metrics per round."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrove.functions.evaluation import expand_struct_once
from cinegrove.functions.json_text import is_single_json_element
from cinegrove.operators.lookup import Lookup
from cinegrove.sources.store import Store, Table

METRICS = ("acc", "precision", "recall")
FOLD_METRICS = tuple(
    f"{split}_{metric}" for split in ("train", "validation") for metric in METRICS
)
TEST_METRICS = tuple(f"test_{metric}" for metric in METRICS)

# Schemas of the per-round record and the saved options. Field names match the JSON files.
RECORD_FIELDS = {
    "best_model_index": "INT",
    **dict.fromkeys(FOLD_METRICS, "ARRAY<DOUBLE>"),
    **dict.fromkeys(TEST_METRICS, "DOUBLE"),
    "feature_importance": "MAP<STRING, DOUBLE>",
}
OPTION_FIELDS = (
    "data_folder STRING, output_folder STRING, runs INT, depth INT, min_leaf_samples INT,"
    " with_tags BOOLEAN, tag_nums INT, hash_tags BOOLEAN, kbeans BOOLEAN"
)

# Tables in which this library's experiments store their round records and options.
RUN_LOG = Table("run_log", format="json")
OPTIONS = Table("options", format="json")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STANDALONE_FILE_PATTERN = r"^(.*)/(arguments|summary)\.json$"
_STORE_FILE_PATTERN = f"^(.*)/((?:{RUN_LOG.name}|{OPTIONS.name})/[^/]+)/part-[^/]+$"


def read_result_folders(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the experiments under ``root`` into rows for the ``run_logs`` table.

    An experiment is either an output folder of this library, read at its latest commit, or a folder
    with ``arguments.json`` or ``summary.json``. ``started_at`` is the earliest modification time
    among the files read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.option("pathGlobFilter", "{arguments,summary,part-*}.json").load(
        root
    )

    def select_matching_files(pattern: str) -> DataFrame:
        return files.where(F.col("path").rlike(pattern)).select(
            F.regexp_extract("path", pattern, 1).alias("output_folder"),
            F.regexp_extract("path", pattern, 2).alias("part"),
            "modificationTime",
            F.col("content").cast("string").alias("text"),
        )

    store_files = select_matching_files(_STORE_FILE_PATTERN)
    committed_parts = [
        {"output_folder": folder, "part": part}
        for (folder,) in store_files.select("output_folder").distinct().collect()
        for part in Store(spark, folder).snapshot().paths()
    ]
    parts_lookup = Lookup.of_records(
        spark, committed_parts, "output_folder STRING, part STRING"
    )
    committed_files = parts_lookup.join(
        store_files, "output_folder", "part", how="left_semi"
    )
    log_files = select_matching_files(_STANDALONE_FILE_PATTERN).union(committed_files)

    def get_file_text(*names: str) -> Column:
        return F.when(F.substring_index("part", "/", 1).isin(*names), F.col("text"))

    has_store_files = F.count(get_file_text(RUN_LOG.name, OPTIONS.name)) > 0
    stored_log = F.when(
        has_store_files, _aggregate_json_array(get_file_text(RUN_LOG.name))
    )
    experiments = log_files.groupBy("output_folder").agg(
        F.min("modificationTime").alias("started_at"),
        F.max(get_file_text("arguments", OPTIONS.name)).alias("arguments_json"),
        F.coalesce(stored_log, F.max(get_file_text("summary"))).alias("summary_json"),
    )
    return experiments.select(F.xxhash64("output_folder").alias("experiment_id"), "*")


def _aggregate_json_array(json_lines: Column) -> Column:
    """Aggregate JSON Lines files into one JSON array ordered by ``round_no``."""

    def add_sort_key(line: Column) -> Column:
        return F.struct(
            F.get_json_object(line, "$.round_no").cast("int"), line.alias("line")
        )

    lines = F.array_remove(F.flatten(F.collect_list(F.split(json_lines, "\n"))), "")
    sorted_lines = F.sort_array(F.transform(lines, add_sort_key))["line"]
    return F.concat(F.lit("["), F.array_join(sorted_lines, ",\n"), F.lit("]"))


def _parse_json_strict(df: DataFrame, json_col: str, data_type: str) -> DataFrame:
    """Add ``parsed`` and ``is_json``, which is true only if the entire string is one JSON value.

    By default, ``from_json`` ignores trailing content and accepts an object as a single-element
    array. Wrapping a single value in an object, followed by a sentinel field, detects both cases.
    """
    wrapped = F.concat(F.lit('{"parsed":'), F.col(json_col), F.lit(',"is_json":true}'))
    fields = F.from_json(
        wrapped, f"parsed {data_type}, is_json BOOLEAN", _STRICT_JSON_OPTIONS
    )
    return df.select(
        "*", expand_struct_once(F.when(is_single_json_element(json_col), fields))
    )


def with_rounds(
    logs: DataFrame, fields: Iterable[str] = tuple(RECORD_FIELDS)
) -> DataFrame:
    """Add ``rounds``, parsed from ``summary_json``, or null if that is not a valid JSON array.

    Pass only the required ``fields`` to avoid converting the others.
    """
    record_schema = "STRUCT<{}>".format(
        ", ".join(f"{name} {RECORD_FIELDS[name]}" for name in fields)
    )
    parsed_elements = F.transform(
        F.from_json("summary_json", "ARRAY<STRING>"),
        lambda text: F.from_json(text, record_schema),
    )
    # A non-object element nulls the whole typed array, so fall back to parsing each one separately.
    rounds = F.when(F.col("is_json"), F.coalesce("parsed", parsed_elements))
    parsed_df = _parse_json_strict(logs, "summary_json", f"ARRAY<{record_schema}>")
    return parsed_df.select(*logs.columns, rounds.alias("rounds"))


def with_options(logs: DataFrame) -> DataFrame:
    """Add ``options``, parsed from ``arguments_json``, or null if that is not a JSON object."""
    parsed_df = _parse_json_strict(logs, "arguments_json", f"STRUCT<{OPTION_FIELDS}>")
    return parsed_df.select(
        *logs.columns, F.when(F.col("is_json"), F.col("parsed")).alias("options")
    )


def get_log_error() -> Column:
    """Return ``missing`` or ``unreadable`` for a log without ``rounds``, and null otherwise."""
    is_missing = F.col("summary_json").isNull()
    is_unreadable = F.col("rounds").isNull()
    return F.when(is_missing, "missing").when(is_unreadable, "unreadable")
