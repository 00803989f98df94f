"""Comparing a query's rows with DuckDB running its reference SQL."""

from __future__ import annotations

import datetime
import decimal

import duckdb
import numpy as np
import pandas as pd

from tripwise.schema import ALL_TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ALL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalize(df: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    out = df[cols].copy()
    for c in cols:
        if out[c].dtype == object and out[c].map(lambda v: isinstance(v, decimal.Decimal)).any():
            out[c] = out[c].map(lambda v: None if v is None else float(v)).astype(float)
        elif out[c].dtype.kind == "M":
            out[c] = out[c].map(lambda v: None if pd.isna(v) else
                                (v.strftime("%Y-%m-%d") if v == v.normalize() else str(v)))
        elif out[c].dtype == object and out[c].map(lambda v: isinstance(v, datetime.datetime)).any():
            out[c] = out[c].map(lambda v: None if v is None else str(pd.Timestamp(v)))
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v))
                                else (str(list(v)) if isinstance(v, (list, np.ndarray)) else str(v)))
    return out.sort_values(cols, na_position="first").reset_index(drop=True)


def assert_same_rows(spark_df: pd.DataFrame, oracle_df: pd.DataFrame, atol: float = 1e-6) -> None:
    cols = list(oracle_df.columns)
    a, b = normalize(spark_df, cols), normalize(oracle_df, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for c in cols:
        x, y = a[c], b[c]
        if x.dtype.kind in "fiub" and y.dtype.kind in "fiub":
            ok = np.isclose(x.astype(float), y.astype(float), atol=atol, equal_nan=True)
        else:
            ok = (x.astype(str) == y.astype(str)).values
        assert ok.all(), f"column {c} differs: {a[~ok].head(3).to_dict('records')} vs {b[~ok].head(3).to_dict('records')}"
