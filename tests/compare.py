"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["outlet_figures", "outlet_cohorts", "saved_views", "feed_headers"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)) and not hasattr(v, "tzinfo"):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (1, f"{v:.6e}")
                 for v in row)


def assert_frames_match(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9,
                        keys: list[str] | None = None) -> None:
    """Same columns, same multiset of rows, doubles within tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    sort_cols = keys or cols
    g = sorted(_rows(got, cols), key=lambda r: _key(tuple(r[cols.index(c)] for c in sort_cols)))
    e = sorted(_rows(expected, cols), key=lambda r: _key(tuple(r[cols.index(c)] for c in sort_cols)))
    for a, b in zip(g, e):
        for c, x, y in zip(cols, a, b):
            if x is None or y is None:
                assert x is None and y is None, (c, a, b)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, x, y, a, b)
            else:
                assert _norm_value(x) == _norm_value(y), (c, x, y, a, b)
