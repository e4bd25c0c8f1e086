"""Tests that each job with a SQL equivalent returns the same rows as that query in DuckDB."""

import importlib
import pkgutil

import pytest

from cinegrove import queries
from tests.compare import assert_same_rows, run_sql

# Jobs that fit parameters to their input, or return rows even when the input is empty.
NONEMPTY_ON_EMPTY_INPUT = {
    "dataset_counts",
    "feature_table_hashed_tags_binned",
    "label_threshold",
    "missing_value_audit",
    "saved_tree_predictions",
    "stream_top_tags",
    "tag_cut_coverage",
}


def get_job_sql_pairs():
    """Yield each job with the same-named SQL constant from its sibling ``*_sql`` module."""
    module_names = {module.name for module in pkgutil.iter_modules(queries.__path__)}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        job_module = importlib.import_module(f"{queries.__name__}.{name}")
        sql_by_name = vars(importlib.import_module(f"{job_module.__name__}_sql"))
        for job_name, job in vars(job_module).items():
            if callable(job) and job_name.upper() in sql_by_name:
                yield pytest.param(job, sql_by_name[job_name.upper()], id=job_name)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize(("job", "sql"), list(get_job_sql_pairs()))
def test_job_matches_reference_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(sql, data_dir)
    assert expected
    assert_same_rows(job(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "sql"),
    [case for case in get_job_sql_pairs() if case.id in NONEMPTY_ON_EMPTY_INPUT],
)
def test_job_matches_reference_sql_on_empty_tables(spark, empty_dir, job, sql):
    assert_same_rows(job(spark, empty_dir), run_sql(sql, empty_dir))
