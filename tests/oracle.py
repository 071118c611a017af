"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{root}/{f}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows(records, digits: int) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in rec) for rec in records), key=repr)


def assert_same(spark_df, root: str, sql: str, digits: int = 9) -> None:
    """Same columns and the same multiset of rows (floats rounded to ``digits`` places)."""
    got = spark_df.collect()
    names, want = duck(root, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    g, w = rows(got, digits), rows(want, digits)
    assert len(g) == len(w), (len(g), len(w))
    if g != w:
        diff = [(a, b) for a, b in zip(g, w) if a != b][:3]
        raise AssertionError(f"{sum(a != b for a, b in zip(g, w))} rows differ, first: {diff}")
