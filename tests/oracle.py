"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["sales_train", "november_sales", "goods", "item_categories", "shops", "forecast_requests",
          "category_names", "city_names", "subcategory_names"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, pd.Timestamp):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return None
        return round(float(v), 6)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, folder: str, sql: str):
    got = spark_df.toPandas()
    want = duckdb_result(folder, sql)
    assert list(got.columns) == [c for c in got.columns], "columns"
    assert sorted(want.columns) == sorted(got.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    assert len(got) == len(want), (len(got), len(want))
    g, w = rows_of(got, cols), rows_of(want, cols)
    for a, b in zip(g, w):
        assert a == b, (a, b)
