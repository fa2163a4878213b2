"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v)), v) for v in row)


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False):
    con = duckdb_over(data_dir)
    cur = con.execute(sql)
    expected_cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    actual = spark_df.collect()
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    if ordered:
        got = [tuple(_norm(v) for v in r) for r in actual]
        want = [tuple(_norm(v) for v in r) for r in expected]
    else:
        got, want = normalized_rows(actual), normalized_rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
