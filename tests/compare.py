"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("areas", "area_codes", "area_census", "case_reports", "trips", "locality_census", "locality_cases",
          "locality_shapes")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return v + 0.0
    if isinstance(v, datetime.datetime):
        return v
    return v


def rows_of(columns, records):
    return Counter(tuple(norm(r[c]) for c in columns) for r in records)


def assert_same(spark_df, con, sql):
    cols = spark_df.columns
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert sorted(names) == sorted(cols), (names, cols)
    ref = [dict(zip(names, r)) for r in res.fetchall()]
    got = [r.asDict() for r in spark_df.collect()]
    assert len(got) == len(ref), f"{len(got)} rows, expected {len(ref)}"
    a, b = _sorted(cols, got), _sorted(cols, ref)
    for x, y in zip(a, b):
        if not all(_close(u, v) for u, v in zip(x, y)):
            raise AssertionError(f"row differs: got {x}, expected {y}")


def _key(v):
    if isinstance(v, float):
        return (2, "" if math.isnan(v) else f"{v:.6g}")
    return (0, "") if v is None else (1, str(v))


def _sorted(cols, records):
    rows = [tuple(norm(r[c]) for c in cols) for r in records]
    return sorted(rows, key=lambda t: tuple(_key(v) for v in t))


def _close(u, v) -> bool:
    if isinstance(u, float) and isinstance(v, float):
        return u == v or math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
        return float(u) == float(v)
    return u == v
