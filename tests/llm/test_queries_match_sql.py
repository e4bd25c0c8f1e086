"""Tests that corpus jobs with a SQL equivalent return the same rows as DuckDB."""

import duckdb
import pytest

from cinegrove.llm import queries, queries_sql
from cinegrove.sources.tables import get_table_path
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.exact_dedup, queries_sql.EXACT_DEDUP),
        (queries.near_dedup, queries_sql.NEAR_DEDUP),
        (queries.license_scan, queries_sql.LICENSE_PHRASES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, larger_data_dir, job, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(
            get_table_path(larger_data_dir, "documents")
        ).create_view("documents")
        expected = connection.sql(sql).to_arrow_table()
    actual = job(spark, larger_data_dir).select(*expected.column_names)
    assert_same_rows(actual, expected.to_pylist())
