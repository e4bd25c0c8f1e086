"""Tests for parsing CSV lines and reading CSV files. All malformed lines are synthetic."""

import csv
import io
import itertools
import re

import pytest

from cinegrove.session import create_local_df
from cinegrove.sources.csv_files import read_delivery_lines, read_csv, write_csv
from cinegrove.sources.csv_format import (
    LAYOUTS,
    MISSING_MARKERS,
    MOVIES_CSV,
    RATINGS_CSV,
)
from cinegrove.sources.csv_lines import parse_valid_lines, get_rejected_lines
from cinegrove.sources.tables import SCHEMAS
from tests.compare import assert_same_rows, collect_rows


def create_csv_lines_df(spark, lines, file_name="movies.csv"):
    records = [
        dict(
            line_id=n, delivery_id=1, file_name=file_name, line_no=n + 2, line_text=line
        )
        for n, line in enumerate(lines)
    ]
    return create_local_df(spark, records, SCHEMAS["csv_lines"])


def reference_parse_catalog_line(line):
    """Return the three parsed fields of a catalog line, or its rejection reason if invalid."""
    try:
        fields = next(csv.reader([line], strict=True))
    except csv.Error:
        return "bad_quote"
    if len(fields) > 3:
        return "extra_fields"
    movie_id, *text_fields = (
        None if field in MISSING_MARKERS else field for field in [*fields, "", ""]
    )
    if movie_id and not re.fullmatch("-?[0-9]{1,18}", movie_id):
        return "bad_number"
    return movie_id and int(movie_id), *text_fields[:2]


def test_parser_matches_python_strict_reader_on_all_short_lines(spark):
    suffixes = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product('",\\ 1', repeat=n)
    ]
    lines = [
        line for suffix in suffixes for line in (suffix, f"1,{suffix}") if line.strip()
    ]
    lines_df = create_csv_lines_df(spark, lines)
    accepted = [
        (row.line_id, row[2:])
        for row in parse_valid_lines(lines_df, MOVIES_CSV).collect()
    ]
    rejected = [
        (row.line_id, row.reason) for row in get_rejected_lines(lines_df).collect()
    ]
    assert len(accepted) + len(rejected) == len(lines)
    for line_id, outcome in accepted + rejected:
        assert outcome == reference_parse_catalog_line(lines[line_id]), lines[line_id]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_text_fields_round_trip(spark, quoting):
    titles = [
        "\x00nul\x00",
        "\ufeffmark",
        "a\uffffb",
        "#",
        "\t",
        "a\rb",
        "泣👍",
        '",' * 50_000,
    ]

    def to_csv_line(title):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow([1, title, title])
        return buffer.getvalue().removesuffix("\n")

    rows = sorted(
        parse_valid_lines(
            create_csv_lines_df(spark, map(to_csv_line, titles)), MOVIES_CSV
        ).collect()
    )
    assert [row.title for row in rows] == [row.genres for row in rows] == titles


def test_missing_markers_are_null_in_numeric_and_text_fields(spark):
    lines = [f'{marker},"{marker}",{marker}' for marker in MISSING_MARKERS]
    rows = parse_valid_lines(create_csv_lines_df(spark, lines), MOVIES_CSV).collect()
    assert [row[2:] for row in rows] == [(None, None, None)] * len(MISSING_MARKERS)


def test_lines_from_unknown_file_are_rejected(spark):
    assert (
        get_rejected_lines(create_csv_lines_df(spark, ["1,2"], "links.csv"))
        .first()
        .reason
        == "unknown_file"
    )


def test_dropping_unknown_column_raises(spark):
    with pytest.raises(ValueError, match="user_id"):
        parse_valid_lines(create_csv_lines_df(spark, []), RATINGS_CSV, drop=["user_id"])


def test_read_csv_infers_schema(spark, tmp_path):
    path = tmp_path / "any.csv"
    path.write_text('\ufeffid,a.b,gaps,note,skip\n1,0.5,NA,"x,\n""y""",0\n2,3,4,007\n')
    df = read_csv(spark, str(path), drop=["skip"], multi_line=True)
    expected_dtypes = [
        ("id", "bigint"),
        ("a.b", "double"),
        ("gaps", "double"),
        ("note", "string"),
    ]
    assert df.dtypes == expected_dtypes
    assert sorted(df.collect()) == [(1, 0.5, None, 'x,\n"y"'), (2, 3.0, 4.0, "007")]


def test_read_csv_accepts_common_numeric_formats(spark, tmp_path):
    path = tmp_path / "numbers.csv"
    path.write_text(f"a,b,c,d,e\n+2,1e-05,5.,{2**63},.\n-{2**63},.5,-1E+2,1,1e\n")
    df = read_csv(spark, str(path))
    assert [dtype for _, dtype in df.dtypes] == ["bigint", *["double"] * 3, "string"]
    assert df.collect() == [(2, 1e-05, 5, 2.0**63, "."), (-(2**63), 0.5, -100, 1, "1e")]


def test_csv_files_round_trip(spark, tmp_path):
    texts = [
        " a ",
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        '"',
        'a\\"b\\',
        "\t",
        ",",
        "#泣👍",
        " ",
        None,
    ]
    records = [
        {},
        {},
        *({"text": text, "n": n, "last": text} for n, text in enumerate(texts)),
    ]
    df = create_local_df(spark, records, "text STRING, n BIGINT, last STRING")
    write_csv(df, path := str(tmp_path / "out.csv"), rows_per_file=5)
    assert_same_rows(
        read_csv(spark, path, {"n": "bigint"}, multi_line=True), collect_rows(df)
    )


@pytest.mark.parametrize(
    ("line", "error"), [("1,2,3", "too many fields"), ("1,x", "CAST_INVALID")]
)
def test_read_csv_raises_on_malformed_line(spark, tmp_path, line, error):
    path = tmp_path / "bad.csv"
    path.write_text(f"a,b\n{line}\n")
    with pytest.raises(Exception, match=error):
        read_csv(spark, str(path), {"a": "bigint", "b": "bigint"}).collect()


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    expected = []
    for layout in LAYOUTS:
        lines = [",".join(layout.headers), "", *(f"{n},line\r" for n in range(400))]
        (tmp_path / layout.file_name).write_bytes("\n".join(lines).encode())
        expected += [
            (7, layout.file_name, n, line) for n, line in enumerate(lines, start=1)
        ]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    rows = read_delivery_lines(
        session, str(tmp_path), delivery_id=7, first_line_id=500
    ).collect()
    rows.sort(key=lambda row: (row.file_name, row.line_id))
    assert [row[1:] for row in rows] == expected
    assert len({row.line_id for row in rows}) == len(rows) and rows[0].line_id == 500
