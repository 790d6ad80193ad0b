"""Comparing a Spark result with the same query written in SQL and run by DuckDB."""

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ["raw_events", "feed_polls", "lake_lines", "event_messages", "taxi_trips"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _spark_comparable(df):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(field.dataType, T.TimestampNTZType):
            c = F.unix_micros(c.cast("timestamp"))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def spark_rows(df):
    return [tuple(_norm(v) for v in row) for row in _spark_comparable(df).collect()]


def duck_rows(con, sql):
    described = con.execute(f"DESCRIBE ({sql})").fetchall()
    cols = []
    for name, dtype, *_ in described:
        quoted = '"' + name.replace('"', '""') + '"'
        if dtype.startswith("TIMESTAMP"):
            cols.append(f"epoch_us({quoted}) AS {quoted}")
        else:
            cols.append(quoted)
    wrapped = f"SELECT {', '.join(cols)} FROM ({sql})"
    return [tuple(_norm(v) for v in row) for row in con.execute(wrapped).fetchall()]


def assert_same_rows(df, con, sql):
    got = Counter(spark_rows(df))
    want = Counter(duck_rows(con, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
