"""Helpers to compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

FEED_TABLES = ["customer_feed", "account_feed", "transaction_feed", "landing_lines", "events"]


def duck(data_dir: str, tables=FEED_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("num", decimal.Decimal(repr(round(v, 6))).normalize())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("num", decimal.Decimal(v))
    if isinstance(v, (list, tuple)):
        return tuple(sorted((_norm(x) for x in v), key=repr))
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows, limit=5):
    a, b = collections.Counter(spark_rows), collections.Counter(duck_rows)
    only_spark = list((a - b).elements())
    only_duck = list((b - a).elements())
    assert not only_spark and not only_duck, (
        f"{len(only_spark)} rows only in Spark, e.g. {only_spark[:limit]}; "
        f"{len(only_duck)} rows only in reference, e.g. {only_duck[:limit]}")
