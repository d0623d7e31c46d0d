"""Comparing a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def diff(left_rows, right_rows, places: int = 6, show: int = 5) -> str:
    """Empty string when equal; otherwise a short description of the difference."""
    left, right = normalise(left_rows, places), normalise(right_rows, places)
    if left == right:
        return ""
    only_left = list((left - right).elements())[:show]
    only_right = list((right - left).elements())[:show]
    return (f"{sum(left.values())} vs {sum(right.values())} rows; "
            f"only in first: {only_left}; only in second: {only_right}")


def duckdb_rows(con, sql: str):
    return con.execute(sql).fetchall()


def register_tables(con, root: str, names) -> None:
    for name in names:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
