"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd

TABLES = ["upload_rows", "upload_files", "url_polls", "sessions", "analyses", "questions",
          "goals", "feedback", "completions", "embeddings", "orders"]


def duck_query(tables_dir: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return "NaN" if math.isnan(f) else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        row = []
        for v in rec:
            if not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v) and not (isinstance(v, float) and not pd.isnull(v)):
                if isinstance(v, float) and math.isnan(v):
                    row.append(None)
                    continue
                row.append(None)
                continue
            row.append(_norm(v))
        out.append(tuple(row))
    return out


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6g}"))
        elif isinstance(v, dt.datetime):
            key.append((2, v.isoformat()))
        else:
            key.append((3, repr(v)))
    return key


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, name: str = "") -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (
        f"{name}: columns {list(spark_pdf.columns)} != {list(duck_pdf.columns)}")
    a = sorted(_rows(spark_pdf), key=_sort_key)
    b = sorted(_rows(duck_pdf), key=_sort_key)
    assert len(a) == len(b), f"{name}: {len(a)} rows vs {len(b)} reference rows"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, f"{name}: {len(bad)} rows differ, e.g. {bad[:3]}"
