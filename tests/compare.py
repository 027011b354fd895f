"""Helpers to compare a Spark result with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

RAW_TABLES = ["song_info", "download_stats", "jam_links", "jam_users", "play_triplets", "query_lines"]


def duck_connection(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise_rows(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
    return x == y


def diff(spark_rows, duck_rows, digits: int = 9, rel: float = 2e-8):
    """Rows only in the Spark result and rows only in the DuckDB result.

    Floats are rounded to `digits` significant digits; rows still left over
    are paired when every float agrees to `rel`, which covers values that
    round differently because the engines summed in another order.
    """
    a, b = normalise_rows(spark_rows, digits), normalise_rows(duck_rows, digits)
    only_a, only_b = a - b, b - a
    for row in list(only_a.elements()):
        match = next((other for other in only_b.elements() if _close(row, other, rel)), None)
        if match is not None:
            only_a[row] -= 1
            only_b[match] -= 1
            only_a, only_b = +only_a, +only_b
    return only_a, only_b
