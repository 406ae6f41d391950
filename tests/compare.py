"""Compare a Spark result with a DuckDB reference query over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

SOURCE_TABLES = ["shipment_feed", "city_master", "weather_risk", "traffic_risk", "carrier_reliability"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or (not isinstance(v, (list, tuple, dict)) and not hasattr(v, "__len__") and pd.isna(v)):
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).isoformat()
        except Exception:
            return str(v)
    if isinstance(v, (bool,)):
        return bool(v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, v) if isinstance(v, str) else (2, float(v)) if isinstance(v, (int, float, bool)) else (3, str(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, tol: float = 1e-9, sort_on: list[str] | None = None):
    """The Spark frame and the DuckDB query return the same rows (order-insensitive)."""
    got = spark_df.toPandas()
    want = duckdb_result(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    assert len(got) == len(want), f"rows: spark {len(got)} vs duckdb {len(want)}"
    keys = sort_on or cols
    idx = [cols.index(k) for k in keys]
    g = sorted(_rows(got, cols), key=lambda r: _key([r[i] for i in idx]))
    w = sorted(_rows(want, cols), key=lambda r: _key([r[i] for i in idx]))
    for rg, rw in zip(g, w):
        assert all(_close(a, b, tol) for a, b in zip(rg, rw)), f"\nspark : {rg}\nduckdb: {rw}"
