"""Comparison helpers: results as order-insensitive multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["user_visit_action", "user_info", "product_info", "city_info", "ads_log", "task_conditions"]


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(data_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


def duck_columns(data_dir: str, sql: str) -> list[str]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]


def rows_of(spark, data, schema):
    return spark.createDataFrame(data, schema)
