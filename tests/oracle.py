"""Helpers that compare a Spark job's result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

from loadcast.sources.tables import TABLE_NAMES


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _rows(df: pd.DataFrame):
    rows = [tuple(_cell(v) for v in r) for r in df.itertuples(index=False, name=None)]

    def key(r):
        return tuple((0, "") if v is None else (1, round(v, 5) if isinstance(v, float) else
                                                  (str(v) if not isinstance(v, (int, bool)) else v))
                     for v in r)
    return sorted(rows, key=key)


def _close(a, b, rtol, atol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b)
                and all(_close(x, y, rtol, atol) for x, y in zip(a, b)))
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(float(a)) or math.isinf(float(b)):
            return a == b
        return abs(float(a) - float(b)) <= atol + rtol * abs(float(b))
    return a == b


def assert_same(spark_df, sql: str, root: str, rtol: float = 1e-6, atol: float = 1e-8):
    got = spark_df.toPandas()
    want = duck(sql, root)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = _rows(got), _rows(want)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert all(_close(p, q, rtol, atol) for p, q in zip(x, y)), f"row {i}: {x} != {y}"
