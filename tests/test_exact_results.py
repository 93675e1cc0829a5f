"""Tests that every deterministic job matches its SQL or brute-force reference implementation."""

import pytest

from reelmill.jobs import JOBS
from tests.support.expected import EXACT_JOBS, assert_matches_reference


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_output_matches_reference(spark, data_dir, name):
    assert_matches_reference(JOBS[name](spark, data_dir), name, data_dir)
