"""Run a reference query in DuckDB over the Parquet tables and compare results."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return (0, 0)
    if isinstance(v, float):
        if math.isnan(v):
            return (0, 0)
        return (1, v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    if isinstance(v, float) and pd.isna(v):
        return (0, 0)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return (1, datetime.datetime(v.year, v.month, v.day))
    if isinstance(v, pd.Timestamp):
        return (1, v.to_pydatetime().replace(tzinfo=None))
    return (1, v)


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((a, repr(b)) for a, b in r))


def _close(a, b, tol):
    if a == b:
        return True
    if isinstance(a, float) or isinstance(b, float):
        if not isinstance(a, (int, float)) or not isinstance(b, (int, float)):
            return False
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, duck_df: pd.DataFrame, tol: float = 1e-9, sort_keys=None):
    """Same columns, same row count and the same rows (floats within ``tol``).

    ``spark_df`` may be a Spark DataFrame or its ``toPandas()`` result.
    """
    got = spark_df if isinstance(spark_df, pd.DataFrame) else spark_df.toPandas()
    cols = list(got.columns)
    assert cols == [c for c in duck_df.columns], (cols, list(duck_df.columns))
    assert len(got) == len(duck_df), (len(got), len(duck_df))
    if sort_keys:
        g = got.sort_values(sort_keys, na_position="first").reset_index(drop=True)
        d = duck_df.sort_values(sort_keys, na_position="first").reset_index(drop=True)
        a = [tuple(_norm(v) for v in r) for r in g[cols].itertuples(index=False, name=None)]
        b = [tuple(_norm(v) for v in r) for r in d[cols].itertuples(index=False, name=None)]
    else:
        a, b = _rows(got, cols), _rows(duck_df, cols)
    for i, (x, y) in enumerate(zip(a, b)):
        assert all(_close(p, q, tol) for p, q in zip(x, y)), f"row {i}: {x} != {y}"
