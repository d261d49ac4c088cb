"""Comparing a Spark result with a DuckDB result as unordered multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("wave_responses", "regional_responses", "score_archive", "country_codebook", "construct_items",
          "audience_definitions", "output_columns", "variable_dictionary")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (int, bool, str)):
        return v
    try:
        f = float(v)
        return round(f, 6)
    except (TypeError, ValueError):
        return str(v)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    left = spark_df.toPandas()
    assert list(left.columns) == list(duck_df.columns), (list(left.columns), list(duck_df.columns))
    a, b = rows_of(left, list(left.columns)), rows_of(duck_df, list(duck_df.columns))
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        assert all(
            (p == q) or (isinstance(p, float) and isinstance(q, float) and abs(p - q) <= 1e-6 * max(1, abs(q)))
            or (isinstance(p, (int, float)) and isinstance(q, (int, float)) and abs(p - q) <= 1e-6 * max(1, abs(q)))
            for p, q in zip(x, y)
        ), (x, y)
