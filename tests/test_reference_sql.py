"""Every query with reference SQL returns the same rows as DuckDB running that
SQL over the same landed tables."""

from __future__ import annotations

import pytest

from incidentgrid.plans import jobs, oracle, saved_views, snapshot, stream_jobs
from tests.conftest import assert_same_rows, duckdb_rows

MODULES = (jobs, saved_views, snapshot, stream_jobs)


def job_for(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(oracle.queries()))
def test_matches_reference_sql(spark, landed_small, name):
    result = job_for(name)(spark, landed_small)
    expected = duckdb_rows(landed_small, oracle.queries()[name])
    assert_same_rows(result.collect(), expected)
