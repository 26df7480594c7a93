"""Every job with a SQL statement of its result returns what DuckDB returns."""

import os

import pytest

from pageflow import jobs
from pageflow.oracle import oracle_queries
from tests.helpers import duck, duck_rows, spark_rows

STATEMENTS = {name: sql for name, sql in oracle_queries().items() if hasattr(jobs, name)}
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, path)
    columns, expected = duck_rows(duck(path), STATEMENTS[name])
    assert df.columns == columns
    assert spark_rows(df) == expected
