"""Bag comparison of Spark results with DuckDB reference SQL over export tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("messages", "statuses", "message_updates", "status_updates", "export_files")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows):
    out = {}
    for r in rows:
        k = tuple(_norm(x) for x in r)
        out[k] = out.get(k, 0) + 1
    return out


def duck(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def same_bag(df, con, sql):
    res = con.sql(sql)
    return list(df.columns) == list(res.columns) and bag(map(tuple, df.collect())) == bag(res.fetchall())
