"""Every job with a stated result matches its reference SQL, run by DuckDB on the same dumps."""

import decimal
import os
import tempfile

import duckdb
import pytest

from reelhouse.plans import checks
from reelhouse.plans import reference_sql as sql

RAW = ["raw_titles", "raw_names", "raw_crew", "raw_akas", "raw_episodes", "raw_principals", "raw_ratings"]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def snapshot(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def duck(snapshot):
    con = duckdb.connect()
    for t in RAW:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{snapshot}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def shared_root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_odd_snapshot_checks_match(spark, data_dir, shared_root):
    """The small snapshot with NULLs, repeated rows and repeated keys."""
    odd = os.path.join(os.path.dirname(os.path.normpath(data_dir)), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd snapshot beside the scale folders")
    con = duckdb.connect()
    for t in RAW:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{odd}/{t}.parquet'")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = _rows(checks.validate_snapshot(spark, odd, root).collect())
    assert got == _rows(con.sql(sql.SNAPSHOT_RULE_VIOLATIONS).fetchall())
    assert any(r[3] > 0 for r in got)
