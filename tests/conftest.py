"""Shared fixtures: one local Spark session, the test-data folders and a
DuckDB connection over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from loanlens.session import build_session

TABLES = ("account", "card", "client", "disposition", "district", "loan", "payment_order", "trans")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="loanlens-test-ckpt-")
    s = build_session("local[4]", "loanlens-tests", shuffle_partitions=8, checkpoint_dir=ckpt)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def base():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def small():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v
    return v


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def assert_same(spark_df, sql: str, base_dir: str, ordered: bool = False) -> None:
    got = [tuple(r) for r in spark_df.collect()]
    con = duck(base_dir)
    res = con.execute(sql)
    want = res.fetchall()
    names = [d[0] for d in res.description]
    assert spark_df.columns == names, (spark_df.columns, names)
    if ordered:
        g, w = [tuple(_norm(v) for v in r) for r in got], [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = normalize(got), normalize(want)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w, strict=True):
        assert len(a) == len(b)
        for x, y in zip(a, b, strict=True):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
