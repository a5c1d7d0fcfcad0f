"""Compare a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["movie_ratings", "retail_lines", "country_codes", "people", "name_counts",
          "passengers", "ad_responses", "housing", "run_log"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return _norm(float(v), digits)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    return v


def normalise(rows, digits: int = 9):
    return [tuple(_norm(x, digits) for x in r) for r in rows]


def _key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def compare(spark_rows, duck_rows, ordered: bool = False, digits: int = 9):
    """Return a list of problems (empty when the results agree)."""
    a = normalise([tuple(r) for r in spark_rows], digits)
    b = normalise(duck_rows, digits)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)} duckdb {len(b)}"]
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    return [f"spark {x} != duckdb {y}" for x, y in diffs[:5]]
