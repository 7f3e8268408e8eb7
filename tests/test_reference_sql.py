"""Every job with a SQL statement of its result matches DuckDB on real and odd tables."""

from __future__ import annotations

import pytest

from ledgerlens.plans import jobs, reference_sql
from tests.compare import assert_same, duckdb_result
from tests.conftest import data_dir

JOB_FOR = {name: getattr(jobs, name if name != "ingest_transactions" else "ingest_transactions_job")
           for name in reference_sql.QUERIES}

@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    expected = duckdb_result(reference_sql.QUERIES[name], folder)
    got = JOB_FOR[name](spark, folder)
    assert_same(got, expected, rel=1e-9, abs_tol=1e-6)
