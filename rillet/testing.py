"""Helpers for checking a job against an independent DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

TABLES = ["meter_readings", "report_exports", "export_polls", "meter_catalog", "asset_tags", "unit_factors", "historian_records", "report_downloads"]


def duckdb_frame(base: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each table of ``base`` registered as a view under its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("SET enable_progress_bar = false")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base.rstrip('/')}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(pdf: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    def one(v):
        if isinstance(v, float):
            v = round(v, 4)
        return (v is None, str(type(v)), v if v is not None else 0)

    return tuple(one(v) for v in row)


def compare_frames(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> list[str]:
    """Differences between two result sets as bags of rows (empty list when equal)."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        return [f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"]
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} vs {len(expected)}")
    a = sorted(_rows(actual, list(actual.columns)), key=_key)
    e = sorted(_rows(expected, list(expected.columns)), key=_key)
    bad = 0
    for ra, re_ in zip(a, e):
        if not _same(ra, re_, rel):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: {ra} vs {re_}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems


def _same(a, b, rel) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6):
                return False
        elif isinstance(x, tuple) and isinstance(y, tuple):
            if not _same(x, y, rel):
                return False
        elif x != y:
            return False
    return True
