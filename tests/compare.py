"""Multiset comparison of a Spark result with a DuckDB result, floats within tolerance."""

from __future__ import annotations

import math
import datetime as dt

import duckdb
import pandas as pd

INPUT_TABLES = ("job_export", "build_log", "forecast_month_store", "forecast_day_store")


def duckdb_result(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "as_tuple") and not isinstance(v, (str, bytes)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def compare_rows(cols_a, rows_a, cols_b, rows_b, limit: int = 5) -> list[str]:
    """Differences between two results as readable lines; empty when they agree."""
    problems = []
    if list(cols_a) != list(cols_b):
        problems.append(f"columns differ: {list(cols_a)} vs {list(cols_b)}")
        return problems
    a = sorted([tuple(_norm(v) for v in r) for r in rows_a], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in rows_b], key=_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for ra, rb in zip(a, b):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"row differs:\n  {ra}\n  {rb}")
            if len(problems) >= limit:
                break
    return problems
