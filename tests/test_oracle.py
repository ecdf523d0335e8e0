"""Every job with a SQL statement returns the same rows as that statement
run by DuckDB over the same raw tables: at a small scale and on the table
set with nulls, repeated rows and repeated keys."""

import pytest

from cuenca.plans import jobs, oracle
from tests.compare import assert_same_rows, duck_for
from tests.conftest import data_dir

STATEMENTS = oracle.statements()
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, name, folder):
    base = f"{data_dir()}/{folder}"
    df = getattr(jobs, name)(spark, base)
    actual = [tuple(r) for r in df.collect()]
    con = duck_for(base)
    rel = con.sql(STATEMENTS[name])
    expected = rel.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert_same_rows(actual, expected, df.columns)
