"""Helpers for comparing a Spark result with the same result from DuckDB."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

SOURCE_TABLES = (
    "daily_uber_aggr",
    "dsp_hourly_impression_enhanced_v2",
    "daily_promotion",
    "daily_automation",
    "daily_shared_budget",
    "daily_eig",
    "daily_overbid",
    "promotion",
    "campaign",
    "app",
    "admin_user",
    "company",
    "sfdc_accounts_users",
)


def duckdb_result(source_dir: str, sql: str, views: dict | None = None) -> pd.DataFrame:
    """Run ``sql`` over the source tables and over ``views``, Arrow tables by name."""
    con = duckdb.connect()
    for name, table in (views or {}).items():
        con.register(name, table)
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = Path(source_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet')"
                    if path.is_dir() else f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        return v.date()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return int(v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, float(v))
    if isinstance(v, int):
        return (1, v)
    if isinstance(v, float):
        return (1, float(f"{v:.9g}"))
    return (2, str(v))


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def close(a, b, rel=1e-7, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-7, abs_=1e-6):
    """Same column names in the same order, and the same multiset of rows within a float tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = rows_of(got, got.columns), rows_of(expected, expected.columns)
    for i, (rg, re_) in enumerate(zip(g, e)):
        bad = [c for c, x, y in zip(got.columns, rg, re_) if not close(x, y, rel, abs_)]
        assert not bad, f"row {i} differs in {bad}: {rg} != {re_}"
