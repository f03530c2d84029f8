"""Cleaning, preparation joins and raw line validation on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickerlens.functions import clean_text
from tickerlens.operators import quote_lines as ql


def test_clean_text_cases(spark):
    cases = [('  "ALPHA, INC."  ', "ALPHA INC."), ('" BETA "', " BETA "), ('""GAMMA""', "GAMMA"),
             ('THE "D" BANK', 'THE "D" BANK'), ("\tPHI,", "PHI"), (" NBSP ", "NBSP"),
             (None, None)]
    df = spark.createDataFrame([(a,) for a, _ in cases], "v string")
    assert [r[0] for r in df.select(clean_text("v")).collect()] == [b for _, b in cases]


HEADER = ql.HEADER
# Made-up raw lines, one per rule, plus the cases the rules must accept.
LINES = [
    (1, "﻿" + HEADER + "\r"),
    (2, 'AAA,1.5,2,1,2.5,100,2015-01-02,"ACME, ""THE"" CO",TECH,CHIPS\r'),
    (3, " aaa ,1e2,-2.5,.5,3.,100.0,2015-01-05,,,"),
    (4, "BBB,N/A,NaN,null,,,2015-01-06,B,S,I"),
    (5, ""),
    (6, HEADER),
    (7, "CCC,1,2,3,4,5,2015-01-07,N,S"),
    (8, "CCC,1,2,3,4,5,2015-01-07,N,S,I,extra"),
    (9, "   ,1,2,3,4,5,2015-01-07,N,S,I"),
    (10, "DDD,1.2.3,2,3,4,5,2015-01-07,N,S,I"),
    (11, "DDD,1,2,3,4,12.5,2015-01-07,N,S,I"),
    (12, "DDD,1,2,3,4,5,2015-02-30,N,S,I"),
    (13, "DDD,1,2,3,4,5,07/01/2015,N,S,I"),
    (14, "DDD,1,12,5,3,4,5,2015-01-07,N,S,I"),
    (15, "   "),
]


def test_line_validation(spark):
    lines = spark.createDataFrame([("f.csv", n, text) for n, text in LINES],
                                  "file_name string, line_no bigint, line string")
    rows = {r["line_no"]: r for r in ql.parse_quote_lines(lines).collect()}
    rejects = {r["line_no"]: r["reason"] for r in ql.quote_line_rejects(lines).collect()}
    assert sorted(rows) == [2, 3, 4]
    assert rows[2]["name"] == 'ACME, "THE" CO' and rows[2]["industry"] == "CHIPS"
    assert rows[3]["ticker"] == "aaa" and rows[3]["open"] == 100.0 and rows[3]["volume"] == 100
    assert rows[3]["name"] is None
    assert rows[4]["open"] is None and rows[4]["volume"] is None
    assert rejects == {7: "field_count", 8: "field_count", 9: "ticker", 10: "number",
                       11: "volume", 12: "date", 13: "date", 14: "field_count"}


def test_every_line_lands_once(spark, sf001):
    from tickerlens.sources import tables
    lines = tables.quote_lines(spark, sf001)
    valid = ql.parse_quote_lines(lines)
    rejected = ql.quote_line_rejects(lines)
    kept = ql.normalise_lines(lines).where(
        (F.trim("line") != "") & (F.col("line") != HEADER)).count()
    assert valid.count() + rejected.count() == kept
    assert valid.join(rejected, ["file_name", "line_no"]).count() == 0
