"""Compare a Spark query with its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2 ** 53 else v
    if hasattr(v, "asDict"):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, str):
        return _norm(float(v))
    return v


def _key(t):
    return tuple((x is None, str(x)) for x in t)


def compare(spark_df, data_dir: str, sql: str, max_report: int = 5) -> list[str]:
    """Differences between the two results as text lines; empty when they agree."""
    cols, expected = duckdb_rows(data_dir, sql)
    got_df = spark_df.select(*cols)
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if got == exp:
        return []
    problems = [f"rows: spark={len(got)} reference={len(exp)}"]
    exp_set, got_set = set(map(repr, exp)), set(map(repr, got))
    problems += ["only spark: " + x for x in sorted(got_set - exp_set)[:max_report]]
    problems += ["only reference: " + x for x in sorted(exp_set - got_set)[:max_report]]
    return problems
