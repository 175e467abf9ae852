"""Each job with a SQL statement of its result is compared with DuckDB running that SQL over the
same Parquet tables, at sf0.01 and on the small table copies with nulls, repeats and repeated keys."""

import os

import pytest

from quarry.plans import catalog
from quarry.testing import Rows, compare_frames, duckdb_frame

CASES = sorted(catalog.SQL_CHECKS)


def _run(spark, name, root):
    fn, sql, keys, tol = catalog.SQL_CHECKS[name]
    got = Rows.of_spark(fn(spark, root))
    want = duckdb_frame(sql, root)
    return compare_frames(got, want, keys, rel=tol, abs_=tol)


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_sf001(spark, sf001, name):
    problems = _run(spark, name, sf001)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_odd(spark, odd_dir, name):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd tables")
    problems = _run(spark, name, odd_dir)
    assert not problems, "\n".join(problems)
