"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return rows_of([r.asDict(recursive=True) for r in df.collect()], columns)


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    recs = [dict(zip(names, r)) for r in cur.fetchall()]
    return rows_of(recs, columns)


def assert_same(df, con, sql, rel_tol=1e-6):
    cols = df.columns
    a = spark_rows(df, cols)
    b = duck_rows(con, sql, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        for x, y, c in zip(ra, rb, cols):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
