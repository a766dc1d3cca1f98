"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["film_records", "rating_requests", "model_outputs", "tuning_trials", "stop_terms",
          "film_releases", "served_scores"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, pd.Timestamp):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else (str(v) if v is not None else ""))
                 for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, folder: str, sql: str, key: list[str] | None = None) -> int:
    """Rows of ``spark_df`` equal those of ``sql`` (order-insensitive); returns the row count."""
    got = spark_df.toPandas()
    want = duckdb_result(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    order = [cols.index(k) for k in key] if key else list(range(len(cols)))
    g = sorted(_rows(got, cols), key=lambda r: _sort_key([r[i] for i in order]))
    w = sorted(_rows(want, cols), key=lambda r: _sort_key([r[i] for i in order]))
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from the reference"
    for a, b in zip(g, w):
        assert _close(a, b), f"Spark {a}\n reference {b}"
    return len(g)
