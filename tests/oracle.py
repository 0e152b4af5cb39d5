"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in list(v))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT or (not isinstance(v, (str, bytes, list, tuple)) and pd.isna(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float):
            return round(v, digits)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in list(v))
    return v


def rows(df: pd.DataFrame, columns, digits: int = 6):
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 6, ignore=()):
    got = spark_df.toPandas()
    want = duckdb_result(sql, data_dir)
    for f in spark_df.schema.fields:
        if f.dataType.typeName() == "date" and f.name in want.columns:
            want[f.name] = [None if pd.isna(v) else pd.Timestamp(v).date() for v in want[f.name]]
    cols = [c for c in spark_df.columns if c not in ignore]
    assert sorted(cols) == sorted(c for c in want.columns if c not in ignore), (cols, list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = rows(got, cols, digits), rows(want, cols, digits)
    for a, b in zip(g, w):
        assert a == b, (a, b)
