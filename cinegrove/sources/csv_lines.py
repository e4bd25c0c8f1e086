"""Line-by-line validation and parsing of delivered CSV files.

The input has one row per raw line: ``line_id``, ``delivery_id``, ``file_name``, ``line_no`` and
``line_text``. Lines are validated and split with regexes built from the file's layout, because
``from_csv`` accepts malformed quotes and extra fields, and lets some control characters corrupt
the next row. Only type inference shuffles, and the same functions also work on streaming input.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrove.functions.evaluation import expand_struct_once
from cinegrove.sources.csv_format import (
    LAYOUTS,
    MISSING_MARKERS,
    NUMBER_PATTERNS,
    CsvLayout,
    inferred_type,
    matches,
    nullify_missing,
    drop_headers,
)

# Possessive quantifiers never backtrack, so matching is linear even on very long fields.
_ANY_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def _build_field_pattern(data_type: str) -> str:
    if data_type not in NUMBER_PATTERNS:
        return _ANY_FIELD_PATTERN
    value_pattern = "|".join(
        [NUMBER_PATTERNS[data_type], *map(re.escape, MISSING_MARKERS)]
    )
    return f'(?:{value_pattern}|"(?:{value_pattern})")'


def _matches_field_patterns(patterns: list[str]) -> Column:
    """Check ``record`` against the field patterns, allowing trailing fields to be omitted."""
    record_pattern = reduce(
        lambda acc, field: f"{field}(?:,{acc})?", reversed(patterns)
    )
    return matches(F.col("record"), record_pattern)


def _has_no_extra_fields(layout: CsvLayout) -> Column:
    return _matches_field_patterns([_ANY_FIELD_PATTERN] * len(layout.columns))


def _has_valid_types(layout: CsvLayout) -> Column:
    return _matches_field_patterns(
        [_build_field_pattern(column.data_type) for column in layout.columns]
    )


def _get_layout_error(layout: CsvLayout) -> Column:
    has_valid_quotes = matches(
        F.col("record"), f"{_ANY_FIELD_PATTERN}(?:,{_ANY_FIELD_PATTERN})*+"
    )
    return (
        F.when(_has_valid_types(layout), None)
        .when(~has_valid_quotes, "bad_quote")
        .when(~_has_no_extra_fields(layout), "extra_fields")
        .otherwise("bad_number")
    )


def _get_rejection_reason(layouts: Sequence[CsvLayout]) -> Column:
    reason = F.lit("unknown_file")
    for layout in layouts:
        reason = F.when(
            F.col("file_name") == layout.file_name, _get_layout_error(layout)
        ).otherwise(reason)
    return reason


def _extract_records(lines: DataFrame) -> DataFrame:
    """Drop headers and blank lines, and add ``record``: the line with one trailing CR stripped."""
    text = F.col("line_text")
    record = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    is_record = (F.col("line_no") != 1) & ~F.ltrim(text, F.lit(" \t")).isin("", "\r")
    return lines.where(is_record).withColumn("record", record)


def _split_fields(
    records: DataFrame, headers: list[str], *passthrough_cols: str
) -> DataFrame:
    """Split validly quoted records into one unquoted string column per header, null if missing."""
    record = F.col("record")
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_ANY_FIELD_PATTERN}),"), 1
    )
    fields = F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))

    def unquote_field(position: int) -> Column:
        field = F.get("fields", position)
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields_struct = F.struct(
        *(unquote_field(i).alias(header) for i, header in enumerate(headers))
    )
    return (
        records.withColumn("fields", fields)
        .select(*passthrough_cols, expand_struct_once(fields_struct))
        .withColumns({header: nullify_missing(F.col(header)) for header in headers})
    )


def filter_lines_by_layout(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the lines whose ``file_name`` matches the layout."""
    return lines.where(F.col("file_name") == layout.file_name)


def parse_valid_lines(
    lines: DataFrame, layout: CsvLayout, drop: Iterable[str] = ()
) -> DataFrame:
    """Parse a layout's valid lines into ``line_id``, ``delivery_id`` and its typed columns.

    ``drop`` lists columns to exclude, by CSV header name. They are still validated.
    """
    selected_headers = drop_headers(layout.headers, drop)
    keys = ["line_id", "delivery_id"]
    typed_cols = [
        F.col(column.header).cast(column.data_type).alias(column.name)
        for column in layout.columns
        if column.header in selected_headers
    ]
    valid_df = _extract_records(filter_lines_by_layout(lines, layout)).where(
        _has_valid_types(layout)
    )
    return _split_fields(valid_df, layout.headers, *keys).select(*keys, *typed_cols)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines, unchanged, with the first rejection ``reason`` that applies.

    The reasons are ``unknown_file``, ``bad_quote`` (a quoted field is not closed immediately before
    a comma or the end of the line), ``extra_fields`` and ``bad_number``.
    """
    validated_df = _extract_records(lines).select(
        *lines.columns, _get_rejection_reason(LAYOUTS).alias("reason")
    )
    return validated_df.where(F.col("reason").isNotNull())


def validate_and_parse_lines(
    lines: DataFrame, layouts: Sequence[CsvLayout]
) -> DataFrame:
    """Validate and parse every line in one pass.

    Rejected lines keep their ``line_text`` and get a ``reason``, as in ``get_rejected_lines``.
    Valid lines have their layout's columns populated instead, as in ``parse_valid_lines``.
    """
    reason_col = expand_struct_once(
        F.struct(_get_rejection_reason(layouts).alias("reason"))
    )
    is_valid = F.col("reason").isNull()
    masked_cols = {
        "record": F.when(is_valid, F.col("record")),
        "line_text": F.when(~is_valid, F.col("line_text")),
    }
    records = _extract_records(lines).select("*", reason_col).withColumns(masked_cols)

    typed_cols: dict[str, Column] = {}
    fields = [
        f"field_{i}" for i in range(max(len(layout.columns) for layout in layouts))
    ]
    for layout in layouts:
        matches_layout = F.col("file_name") == layout.file_name
        for field, column in zip(fields, layout.columns):
            typed_value = F.when(matches_layout, F.col(field).cast(column.data_type))
            typed_cols[column.name] = typed_value.otherwise(typed_cols.get(column.name))
    passthrough_cols = [*lines.columns, "reason"]
    return (
        _split_fields(records, fields, *passthrough_cols)
        .withColumns(typed_cols)
        .drop(*fields)
    )


def column_types(lines: DataFrame) -> DataFrame:
    """Infer each delivered file's column types from all of its structurally valid records."""
    keys = ["delivery_id", "file_name"]

    def unpivot_fields(layout: CsvLayout) -> DataFrame:
        records = _extract_records(filter_lines_by_layout(lines, layout)).where(
            _has_no_extra_fields(layout)
        )
        fields_df = _split_fields(records, layout.headers, *keys)
        return fields_df.unpivot(keys, None, "column_name", "value")

    return (
        reduce(DataFrame.union, map(unpivot_fields, LAYOUTS))
        .groupBy(*keys, "column_name")
        .agg(
            inferred_type(F.col("value")).alias("inferred_type"),
            F.count("*").alias("record_count"),
            F.count_if(F.isnull("value")).alias("missing_count"),
        )
    )
