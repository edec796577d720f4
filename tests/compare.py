"""Compare a Spark result with DuckDB reference SQL as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row

from docketeer.tables import LANDING_TABLES


def normalize(value):
    """A hashable, engine-neutral form: structs as tuples, maps as sorted pairs, times in UTC."""
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        if set(value.keys()) == {"key", "value"} and isinstance(value.get("key"), list):
            return tuple(sorted((normalize(k), normalize(v)) for k, v in zip(value["key"], value["value"])))
        return ("map", tuple(sorted(((normalize(k), normalize(v)) for k, v in value.items()), key=repr)))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    return value


def spark_rows(df: DataFrame) -> list:
    return sorted((normalize(r) for r in df.collect()), key=repr)


def duckdb_rows(sql: str, root: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDING_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    is_map = [str(d[1]).upper().startswith("MAP") for d in result.description]
    rows = []
    for r in result.fetchall():
        rows.append(tuple(_map_value(v) if m else _duck_value(v) for v, m in zip(r, is_map)))
    con.close()
    return sorted((normalize(r) for r in rows), key=repr)


def _map_value(v):
    if v is None:
        return None
    return ("map", tuple(sorted(((normalize(k), normalize(_duck_value(x))) for k, x in v.items()), key=repr)))


def _duck_value(v):
    if isinstance(v, dict) and not (set(v.keys()) == {"key", "value"}):
        # DuckDB returns structs as dicts in field order
        return tuple(_duck_value(x) for x in v.values())
    if isinstance(v, list):
        return [_duck_value(x) for x in v]
    return v


def assert_same(df: DataFrame, sql: str, root: str) -> None:
    got = spark_rows(df)
    want = duckdb_rows(sql, root)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} from SQL\nonly in SQL: {missing}\nonly in Spark: {extra}"
        )
