"""Compare a Spark job with its DuckDB reference query."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

SURVEY_TABLES = (
    "household_register", "household_detail", "person_register",
    "adult_detail", "responses", "codebook",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SURVEY_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(df: pd.DataFrame, places: int) -> list[tuple]:
    rows = [tuple(_norm(v, places) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_matches(spark_df, sql: str, data_dir: str, places: int = 6) -> int:
    """Spark result equals the reference result as a multiset of rows."""
    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    want = want.astype(object).where(want.notna(), None)
    got = got.astype(object).where(got.notna(), None)
    g, w = _rows(got, places), _rows(want, places)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=10 ** -places), (a, b)
            else:
                assert x == y, (a, b)
    return len(g)
