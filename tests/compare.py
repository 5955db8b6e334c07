"""Helpers to compare a Spark result with a DuckDB result as multisets of rounded rows."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["lyrics", "song_vectors", "stored_neighbors", "song_requests"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (float, np.floating)):
        return round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) is None else pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    return v


def rows(records: list[tuple], digits: int) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns: list[str], digits: int = 6) -> list[tuple]:
    return rows([tuple(r[c] for c in columns) for r in df.select(*columns).collect()], digits)


def duck_rows(con, sql: str, columns: list[str], digits: int = 6) -> list[tuple]:
    res = con.execute(sql).fetchdf()
    res = res[columns]
    return rows([tuple(x) for x in res.itertuples(index=False, name=None)], digits)
