"""Compare a Spark result with a DuckDB result as unordered row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["delivery_orders", "order_feed", "feed_batches"]


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, base_dir: str, sql: str, float_tol: float = 1e-9):
    cols, expected = duckdb_rows(base_dir, sql)
    assert list(spark_df.columns) == list(cols), f"columns differ: {spark_df.columns} vs {cols}"
    got = normalized(spark_df.collect())
    exp = normalized(expected)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), f"{g} != {e}"
            else:
                assert a == b, f"first difference: spark {g} vs sql {e}"
