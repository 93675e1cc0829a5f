"""Validate a job's output against its reference SQL or brute-force reference implementation."""

from reelmill.jobs import JOBS, load_reference_sql
from tests.support import plain_catalogue, plain_pages, plain_snapshots
from tests.support.compare import assert_same_rows
from tests.support.tables import run_duckdb_query

REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (plain_catalogue, plain_pages, plain_snapshots)
    for name in JOBS
    if hasattr(module, name)
}
EXACT_JOBS = [
    name
    for name, job in JOBS.items()
    if name in REFERENCE_IMPLEMENTATIONS or load_reference_sql(job)
]


def assert_matches_reference(result_df, job_name, data_dir):
    if job_name in REFERENCE_IMPLEMENTATIONS:
        expected_rows = REFERENCE_IMPLEMENTATIONS[job_name](data_dir)
    else:
        expected_columns, expected_rows = run_duckdb_query(
            data_dir, load_reference_sql(JOBS[job_name])
        )
        assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)
