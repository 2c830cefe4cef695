"""Row comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb

TABLES = ["log_lines", "db_changes", "search_requests", "provinces", "dict_terms"]
JSON_COLUMNS = {"value", "line", "series"}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, json_col=False, parsed=False):
    if v is None:
        return None
    if json_col and isinstance(v, str):
        return _norm(json.loads(v), parsed=True)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return float(v)
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 5)
    if isinstance(v, dict):
        if parsed:
            return tuple(sorted((k, _norm(x, parsed=True)) for k, x in v.items()))
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, parsed=parsed) for x in v)
    return v


def normalize(rows, columns):
    flags = [c in JSON_COLUMNS for c in columns]
    return Counter(tuple(_norm(v, f) for v, f in zip(r, flags)) for r in rows)


def diff(spark_df, sql: str, folder: str, limit: int = 5):
    """Return (n_spark, n_sql, missing, extra) where missing/extra are sample rows."""
    cols = spark_df.columns
    got = normalize(spark_df.collect(), cols)
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_rows = res.fetchall()
    assert names == cols, f"columns differ: sql {names} vs spark {cols}"
    want = normalize(want_rows, cols)
    missing = list((want - got).elements())[:limit]
    extra = list((got - want).elements())[:limit]
    return sum(got.values()), sum(want.values()), missing, extra
