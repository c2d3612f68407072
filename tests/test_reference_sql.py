"""Each report with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from churnscope import jobs
from churnscope.reference_sql import reference_sql
from tests.conftest import assert_same_rows, duck_for

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf_dir, name):
    df = getattr(jobs, name)(spark, sf_dir)
    rows = [tuple(r) for r in df.collect()]
    con = duck_for(sf_dir)
    cur = con.execute(SQL[name])
    expected_cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert df.columns == expected_cols
    assert_same_rows(rows, expected, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    rows = [tuple(r) for r in df.collect()]
    expected = duck_for(odd_dir).execute(SQL[name]).fetchall()
    assert_same_rows(rows, expected, name)
