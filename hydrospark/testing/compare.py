"""Multiset comparison of a Spark result with a DuckDB result.

Rows are compared as multisets after rounding floats, so row order and
partitioning never matter.  Timestamps compare as naive datetimes and maps and
structs compare by value.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame

from hydrospark.sources.raw import FEEDS, RAW_COLUMNS, TYPED_SCHEMAS

TABLES = list(RAW_COLUMNS) + list(TYPED_SCHEMAS)


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df: DataFrame, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def duckdb_rows(sql: str, root: str, digits: int = 6) -> Counter:
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def compare_frames(df: DataFrame, sql: str, root: str, digits: int = 6) -> tuple[bool, str]:
    """(equal, message) for a Spark result against DuckDB SQL over ``root``."""
    a = spark_rows(df, digits)
    b = duckdb_rows(sql, root, digits)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows; "
                   f"only spark {only_a}; only duckdb {only_b}")


__all__ = ["FEEDS", "compare_frames", "duckdb_rows", "spark_rows"]
