"""Helpers that run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("watchlist", "price_rows", "release_files", "legacy_release_files", "training_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        ts = pd.Timestamp(v)
        return ts.tz_convert(None) if ts.tzinfo is not None else ts
    if hasattr(v, "tolist") and not hasattr(v, "item") or (hasattr(v, "ndim") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _same(a, b, rel: float, abs_tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def mismatches(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-9,
               abs_tol: float = 1e-9, columns: list[str] | None = None) -> list:
    """Rows that differ between a Spark DataFrame and expected rows, matched on key."""
    got = spark_df.toPandas()
    cols = columns or list(expected.columns)
    if missing := set(cols) - set(got.columns):
        return [("columns missing in result", sorted(missing))]
    got_rows = {tuple(_norm(r[k]) for k in key): r for r in got.to_dict("records")}
    exp_rows = {tuple(_norm(r[k]) for k in key): r for r in expected.to_dict("records")}
    out = []
    if len(got_rows) != len(got):
        out.append(("duplicate keys in result", len(got), len(got_rows)))
    for k in set(got_rows) | set(exp_rows):
        g, e = got_rows.get(k), exp_rows.get(k)
        if g is None or e is None:
            out.append((k, "missing in result" if g is None else "extra in result"))
            continue
        for c in cols:
            if not _same(g[c], e[c], rel, abs_tol):
                out.append((k, c, g[c], e[c]))
    return out
