"""Result comparison between Spark DataFrames and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "customer_changes", "doc_events", "orders_raw", "order_files", "api_responses",
    "customer_state", "rejections", "column_policies",
)


def data_dir(scale: str) -> str:
    """Folder of one test scale, from the TEST_DATA_DIR environment variable."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 4)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-3)
    return a == b


def compare(spark_df, sql: str, con, ordered: bool = False) -> list[str]:
    """Differences between a Spark result and a DuckDB query (empty when equal)."""
    got_pdf = spark_df.toPandas()
    want_pdf = con.execute(sql).df()
    problems = []
    if list(got_pdf.columns) != list(want_pdf.columns):
        problems.append(f"columns {list(got_pdf.columns)} != {list(want_pdf.columns)}")
        return problems
    got, want = rows(got_pdf), rows(want_pdf)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        if not all(_close(a, b) for a, b in zip(g, w)):
            problems.append(f"row {i}: {g} != {w}")
            if len(problems) > 5:
                break
    return problems
