"""Compare jobs with their reference SQL (DuckDB) on the sf0.01 tables."""

import math

import duckdb
import pytest

from tractlens.plans import analysis, jobs, oracle
from tractlens.sources.tables import INPUT_TABLES

STATEMENTS = oracle.statements()


def _job(name):
    return getattr(jobs, name, None) or getattr(analysis, name)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    for t in INPUT_TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet', "
                  f"file_row_number = true)")
    return c


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, sf001, con, name):
    df = _job(name)(spark, sf001)
    cols = df.columns
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    cur = con.execute(STATEMENTS[name])
    names = [d[0] for d in cur.description]
    want_rows = cur.fetchall()
    want = sorted((tuple(r[names.index(c)] for c in cols) for r in want_rows), key=repr)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not all(_same(x, y) for x, y in zip(g, w))]
    assert not bad[:5]
