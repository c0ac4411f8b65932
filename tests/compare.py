"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["messages", "lexicon", "watch_terms", "fetch_log", "rated_posts", "search_hits",
          "summary_lines", "timeline_posts", "archive_users", "archive_posts"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same(spark_rows, duck_rows):
    a, b = multiset(spark_rows), multiset(duck_rows)
    only_spark = list((a - b).items())[:5]
    only_duck = list((b - a).items())[:5]
    assert a == b, f"only in Spark: {only_spark}\nonly in DuckDB: {only_duck}"
