"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan",)
        return ("n", round(float(v), 9))
    if v is None:
        return ("null",)
    if hasattr(v, "asDict"):
        return ("row", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("row", tuple(_norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("s", str(v))


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(got, expected, limit: int = 5) -> None:
    a, b = normalized(got), normalized(expected)
    if a != b:
        extra = list((a - b).elements())[:limit]
        missing = list((b - a).elements())[:limit]
        raise AssertionError(
            f"rows differ: {sum(a.values())} vs {sum(b.values())}\nonly in result: {extra}\nonly in expected: {missing}"
        )


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("click_events", "procedure_events", "weather_readings", "landing_files", "audit_rows"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    return cur.fetchall(), [d[0] for d in cur.description]
