"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_match(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_):
                return False
        elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                return False
        elif isinstance(x, tuple) and isinstance(y, tuple):
            if not rows_match(x, y, rel, abs_):
                return False
        elif x != y:
            return False
    return True


def _flat(pdf) -> bool:
    for c in pdf.columns:
        if pdf[c].dtype == object and any(isinstance(v, (list, tuple, dict, np.ndarray)) for v in pdf[c].head(50)):
            return False
    return True


def _sorted_frame(pdf):
    keys = pdf.copy()
    for c in keys.columns:
        if pd.api.types.is_float_dtype(keys[c]):
            keys[c] = keys[c].round(6)
        elif keys[c].dtype == object:
            keys[c] = keys[c].astype(str)
    order = keys.sort_values(list(keys.columns), kind="mergesort").index
    return pdf.loc[order].reset_index(drop=True)


def _assert_same_frames(got, want, rel, abs_):
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got, want = _sorted_frame(got), _sorted_frame(want)
    for g, w in zip(got.columns, want.columns):
        a, b = got[g], want[w]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b) and not pd.api.types.is_bool_dtype(a):
            ok = np.isclose(a.astype(float), b.astype(float), rtol=rel, atol=abs_, equal_nan=True)
        else:
            ok = (a.astype(str) == b.astype(str)).to_numpy()
        assert ok.all(), f"column {g}: {int((~ok).sum())} rows differ, e.g. {a[~ok].head(3).tolist()} vs {b[~ok].head(3).tolist()}"


def assert_same(df: DataFrame, sql: str, tables_dir: str, rel: float = 1e-9, abs_: float = 1e-9):
    """Assert ``df`` holds the same multiset of rows as ``sql`` (order ignored)."""
    if len(df.columns) and not any(t.startswith(("array", "struct", "map", "timestamp", "date")) for _, t in df.dtypes):
        got_pd = df.toPandas()
        want_pd = duck(tables_dir).execute(sql).df()
        if _flat(got_pd) and _flat(want_pd):
            _assert_same_frames(got_pd, want_pd, rel, abs_)
            return
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    con = duck(tables_dir)
    want = sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not rows_match(g, w, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
