"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("stock_daily", "store_demand", "assortment", "score_requests", "holdout_scores")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.date, dt.datetime)):
        return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False)]


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v))
                 for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-6) -> None:
    """Same columns and the same rows as a multiset, floats within ``tol``."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = sorted(rows_of(got, got.columns), key=_key)
    b = sorted(rows_of(expected, expected.columns), key=_key)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert all(_close(u, v, tol) for u, v in zip(x, y)), (x, y)
