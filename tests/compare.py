"""Multiset comparison of Spark results with DuckDB reference SQL."""

import collections
import datetime
import decimal

import duckdb
from pyspark.sql import Row

SHOP_TABLES = ["purchases", "shoppers", "games", "reviews", "shop_log", "stock_files",
               "supply_terms"]


def normalize(v):
    if isinstance(v, Row):
        return tuple(sorted((k, normalize(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def as_multiset(rows):
    return collections.Counter(tuple(normalize(x) for x in r) for r in rows)


def assert_same_rows(spark_rows, expected_rows):
    got, exp = as_multiset(spark_rows), as_multiset(expected_rows)
    extra = list((got - exp).items())[:3]
    missing = list((exp - got).items())[:3]
    assert got == exp, f"only in Spark: {extra}; only in SQL: {missing}"
