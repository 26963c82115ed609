"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("car_ads", "price_requests", "price_predictions", "class_predictions", "past_ads")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _same_scalar(x, y) -> bool:
    if x == y or str(x) == str(y):
        return True
    dx = x.date() if isinstance(x, datetime.datetime) else x
    dy = y.date() if isinstance(y, datetime.datetime) else y
    if isinstance(dx, datetime.date) and isinstance(dy, datetime.date):
        return dx == dy and (not isinstance(x, datetime.datetime) or not isinstance(y, datetime.datetime))
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same_scalar(a, b) for a, b in zip(x, y))
    return False


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same(spark_df, sql: str, folder: str, keys: list[str] | None = None, rel: float = 1e-9,
                abs_tol: float = 1e-9, columns: list[str] | None = None) -> int:
    """Asserts equal rows (as multisets, doubles within tolerance); returns the row count."""
    got = spark_df.toPandas()
    want = duck(sql, folder)
    cols = columns or list(want.columns)
    missing = [c for c in cols if c not in got.columns]
    assert not missing, f"Spark result lacks {missing}"
    g, w = _rows(got, cols), _rows(want, cols)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs reference {len(w)}"
    order = [cols.index(k) for k in keys] if keys else list(range(len(cols)))
    g.sort(key=lambda r: _key([r[i] for i in order]))
    w.sort(key=lambda r: _key([r[i] for i in order]))
    for a, b in zip(g, w):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{c}: {x} vs {y} in {a} / {b}"
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), f"{c}: {x} vs {y} in {a} / {b}"
            else:
                assert _same_scalar(x, y), f"{c}: {x!r} vs {y!r} in {a} / {b}"
    return len(g)
