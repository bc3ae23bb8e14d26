"""Comparing a Spark result with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "isoformat") and hasattr(v, "year") and not hasattr(v, "hour"):
        return v.isoformat()
    if hasattr(v, "hour"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (int,)) or type(v).__name__.startswith("int"):
        return int(v)
    if type(v).__name__.startswith("float"):
        return round(float(v), 6)
    if type(v).__name__ == "bool_":
        return bool(v)
    return v


def rows_of(df: pd.DataFrame, columns) -> list:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_canon(v) for v in rec))
    return sorted(out, key=repr)


def _as_dates(df: pd.DataFrame, columns) -> pd.DataFrame:
    df = df.copy()
    for c in columns:
        df[c] = [None if v is None or (not isinstance(v, str) and pd.isna(v)) else pd.Timestamp(v).date().isoformat()
                 for v in df[c]]
    return df


def assert_same_rows(spark_df, tables_dir: str, sql: str, ordered: bool = False):
    date_cols = [f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"]
    got_pd = _as_dates(spark_df.toPandas(), date_cols)
    want_pd = _as_dates(duckdb_result(tables_dir, sql), date_cols)
    cols = list(got_pd.columns)
    assert sorted(cols) == sorted(want_pd.columns), (cols, list(want_pd.columns))
    if ordered:
        got = [tuple(_canon(v) for v in r) for r in got_pd[cols].itertuples(index=False, name=None)]
        want = [tuple(_canon(v) for v in r) for r in want_pd[cols].itertuples(index=False, name=None)]
    else:
        got, want = rows_of(got_pd, cols), rows_of(want_pd, cols)
    assert len(got) == len(want), (len(got), len(want))
    mismatch = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatch, mismatch[:5]
