"""Compare a Spark result with the same query written in DuckDB SQL."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(records, columns, digits: int):
    return sorted(
        (tuple(_norm(r[c], digits) for c in columns) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 9, columns=None):
    """The Spark frame and the SQL give the same multiset of rows."""
    con = duckdb_tables(data_dir)
    expected = con.execute(sql).fetchdf()
    columns = columns or list(spark_df.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"SQL lacks columns {missing}"
    got = spark_df.select(*columns).toPandas()
    exp_rows = rows_of(expected.astype(object).where(expected.notna(), None).to_dict("records"), columns, digits)
    got_rows = rows_of(got.astype(object).where(got.notna(), None).to_dict("records"), columns, digits)
    assert len(got_rows) == len(exp_rows), f"{len(got_rows)} rows, expected {len(exp_rows)}"
    for i, (g, e) in enumerate(zip(got_rows, exp_rows)):
        assert g == e, f"row {i} differs: {g} != {e}"
    return len(got_rows)
