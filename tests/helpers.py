"""Comparison helpers for test results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def normalise(value):
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        # a struct from DuckDB: its field values in declared order, as a Spark Row gives them
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}") + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list:
    return sorted((normalise(r) for r in df.collect()), key=repr)


def duck_rows(sql: str, folder: str, tables: list[str]) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = [tuple(normalise(v) for v in row) for row in rel.fetchall()]
    return names, sorted(out, key=repr)
