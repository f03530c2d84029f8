"""Raw line validation against a plain-Python model of the rules."""

from __future__ import annotations

import csv
import datetime as dt
import re

import duckdb

from tests.helpers import normalise, rows_of
from tickerlens.operators import quote_lines as ql
from tickerlens.operators.updates import APPLY_PRICE_UPDATES_SQL
from tickerlens.sources import tables

NULL_LIKE = {"", "N/A", "NaN", "null"}
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGRAL = re.compile(r"[+-]?[0-9]+(\.0*)?")


def model(file_name, line_no, line):
    """(row, reason) for one raw line, or None for a skipped line."""
    if line.endswith("\r"):
        line = line[:-1]
    if line_no == 1 and line.startswith("﻿"):
        line = line[1:]
    if not line.strip() or line == ql.HEADER:
        return None
    fields = next(csv.reader([line]))
    if len(fields) != 10:
        return None, "field_count"
    ticker = fields[0].strip()
    if not ticker:
        return None, "ticker"
    if any(f not in NULL_LIKE and not DECIMAL.fullmatch(f) for f in fields[1:5]):
        return None, "number"
    vol = fields[5]
    if vol not in NULL_LIKE and not INTEGRAL.fullmatch(vol):
        return None, "volume"
    try:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fields[6]):
            raise ValueError
        day = dt.date.fromisoformat(fields[6])
    except ValueError:
        return None, "date"
    nums = [None if f in NULL_LIKE else float(f) for f in fields[1:5]]
    volume = None if vol in NULL_LIKE else int(vol.split(".")[0])
    text = [f if f != "" else None for f in fields[7:]]
    return (file_name, line_no, ticker, *nums, volume, day, *text), None


def test_parse_matches_python_model(spark, sf001):
    lines = tables.quote_lines(spark, sf001)
    valid, rejected = [], []
    for r in lines.collect():
        out = model(r["file_name"], r["line_no"], r["line"])
        if out is None:
            continue
        row, reason = out
        if row is not None:
            valid.append(normalise(row))
        else:
            rejected.append((r["file_name"], r["line_no"], reason))
    assert rows_of(ql.parse_quote_lines(lines)) == sorted(valid, key=repr)
    got = sorted((r[0], r[1], r[3]) for r in ql.quote_line_rejects(lines).collect())
    assert got == sorted(rejected)
