"""Compare a Spark result with an independent DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "departments", "doctors", "insurers", "patients",
    "appointments", "billing", "insurance_claims", "claim_updates",
    "claim_case_log",
]


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, np.ndarray):
        return v.tolist()
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0) and v.tzinfo is None:
        v = v.date()
    if hasattr(v, "is_nan"):  # Decimal
        v = float(v)
    return v


def _key(row):
    return tuple(
        (0, "") if v is None else (1, str(round(float(v), 6)) if isinstance(v, (int, float)) else str(v))
        for v in row
    )


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-9):
    got = spark_df.toPandas()
    want = duckdb_rows(sql, data_dir)
    assert list(got.columns) == list(want.columns) or sorted(got.columns) == sorted(want.columns), (
        list(got.columns), list(want.columns))
    want = want[list(got.columns)]
    g = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want.itertuples(index=False)), key=_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            numeric = (int, float)
            if (isinstance(x, float) or isinstance(y, float)) and (
                x is None or y is None or (isinstance(x, numeric) and isinstance(y, numeric))
            ):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                if hasattr(x, "date") and not hasattr(y, "date"):
                    pass
                assert str(x) == str(y) or x == y, (a, b)
