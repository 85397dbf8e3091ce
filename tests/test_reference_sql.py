"""Every job with reference SQL returns exactly the rows the SQL states, at sf0.01."""

from __future__ import annotations

import pytest

from shelfsight.cli import JOBS
from shelfsight.jobs.reference import reference_sql
from tests.compare import assert_same_rows, duckdb_result

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_job_matches_reference_sql(spark, sf001, name, sql):
    assert name in JOBS
    assert_same_rows(JOBS[name](spark, sf001), duckdb_result(sf001, sql))
