"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every Parquet table of ``root`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _sort_key(row, digits):
    def k(x):
        if x is None:
            return (1, "")
        if isinstance(x, float):
            return (0, f"{round(x, digits):+.{digits}e}")
        if isinstance(x, tuple):
            return (0, str(tuple(k(y) for y in x)))
        return (0, str(x))

    return tuple(k(x) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def rows(pdf: pd.DataFrame, digits: int = 4) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: _sort_key(r, digits))


def spark_rows(df) -> pd.DataFrame:
    data = [tuple(r) for r in df.collect()]
    return pd.DataFrame.from_records(data, columns=df.columns) if data else pd.DataFrame(columns=df.columns)


def assert_same(df, root: str, sql: str, rel: float = 1e-6) -> None:
    """Same columns and the same multiset of rows; numbers equal within ``rel``."""
    expected = duck(root, sql)
    actual = spark_rows(df)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows(actual), rows(expected)
    assert len(a) == len(e), (len(a), len(e))
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y, rel)]
    if bad:
        raise AssertionError(f"{len(bad)} rows differ, e.g. {bad[:3]}")
