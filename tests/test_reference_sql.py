"""Each job with reference SQL returns the same rows as the SQL run by DuckDB."""

import os

import pytest

from boheom.plans import facts, pages, sql
from tests.compare import assert_same_rows, duckdb_result

JOBS = {}
for module in (facts, pages):
    for name in sql.available():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    source = os.path.join(data_root, folder)
    expected = duckdb_result(source, sql.load(name))
    assert_same_rows(JOBS[name](spark, source), expected)


def test_every_reference_sql_has_a_job():
    assert set(JOBS) == set(sql.available())
