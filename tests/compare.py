"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

LANDING = (
    "customer_landing",
    "customer_landing_delta",
    "accelerometer_landing",
    "step_trainer_landing",
    "landing_lines",
    "customer_landing_delta_2",
    "zone_versions",
    "zone_reads",
)


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).where(df.notna(), None).itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    """Same columns and the same multiset of rows (floats to 9 decimals)."""
    got = spark_df.toPandas()
    want = duck(tables_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got), rows(want)
    assert len(g) == len(w), (len(g), len(w))
    if g != w:
        diff_g = [r for r in g if r not in w][:5]
        diff_w = [r for r in w if r not in g][:5]
        raise AssertionError(f"rows differ; spark only: {diff_g}; sql only: {diff_w}")
