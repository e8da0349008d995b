"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(col: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(col):
        c = col
        if getattr(c.dt, "tz", None) is not None:
            c = c.dt.tz_convert("UTC").dt.tz_localize(None)
        return c.astype("datetime64[us]").astype("int64").where(c.notna(), None).astype("object")
    return col


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys, rtol: float = 1e-9,
                atol: float = 1e-9, check_columns: bool = True) -> None:
    """Same columns (in order), same rows by ``keys``; doubles to a relative tolerance."""
    if check_columns:
        assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    expected = expected[list(actual.columns)]
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.apply(_norm).sort_values(list(keys), na_position="first").reset_index(drop=True)
    e = expected.apply(_norm).sort_values(list(keys), na_position="first").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c}: first mismatch at {np.argmin(ok)}: {xv[~ok][:3]} vs {yv[~ok][:3]}"
        else:
            xs = [None if (v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NA or v is pd.NaT) else v
                  for v in x.tolist()]
            ys = [None if (v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NA or v is pd.NaT) else v
                  for v in y.tolist()]
            xs = [int(v) if isinstance(v, (np.integer,)) else v for v in xs]
            ys = [int(v) if isinstance(v, (np.integer,)) else v for v in ys]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"column {c}: {len(bad)} mismatches, first {xs[bad[0]]!r} vs {ys[bad[0]]!r} at {bad[0]}"


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()


# Four places in Midtown Manhattan (name, latitude, longitude).
LANDMARKS = (
    ("Times Square", 40.7580, -73.9855),
    ("Empire State Building", 40.7484, -73.9857),
    ("Grand Central Terminal", 40.7527, -73.9772),
    ("Bryant Park", 40.7536, -73.9832),
)


def default_landmarks(spark):
    """A landmark table of these places, ids numbered from 1."""
    return spark.createDataFrame([(i, *place) for i, place in enumerate(LANDMARKS, 1)],
                                 "landmark_id long, location string, latitude double, longitude double")
