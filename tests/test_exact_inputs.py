"""Values that would show a lost digit, a lost line break or an unstable draw."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from tickerlens.functions.numeric import pct_change
from tickerlens.operators.industries import industry_report
from tickerlens.operators.profile import describe_numeric, describe_numeric_approx, describe_strings
from tickerlens.operators.quote_lines import checked_lines
from tickerlens.operators.sampling import sample_exact, sample_sizes
from tickerlens.operators.trends import trend_windows_gaps
from tickerlens.plans.queries import ticker_year_stats, ticker_year_stats_csv
from tickerlens.sources.files import read_csv, write_csv


def test_exact_halves_round_away_from_zero(spark):
    pairs = [(2000 * m / 2**k, 2001 * m / 2**k) for k in (10, 13, 15, 17) for m in range(1, 394, 7)]
    exact = [(s, e) for s, e in pairs if all(len(f"{x:.30f}".rstrip("0").split(".")[1]) <= 15 for x in (s, e))]
    df = spark.createDataFrame(exact, "s double, e double").select(pct_change(F.col("s"), F.col("e")).alias("c"))
    assert len(exact) > 100
    assert {r.c for r in df.collect()} == {0.1}


def test_huge_ratios_and_prices(spark):
    df = spark.createDataFrame([(1e-6, 1e14), (1e21, 2e21), (2.0, 1.0)], "s double, e double")
    found = [r.c for r in df.select(pct_change(F.col("s"), F.col("e")).alias("c")).collect()]
    assert found == [1e22 - 100, None, -50.0]


def test_fields_split_as_csv_rules_say(spark):
    # Made-up lines; the long one holds a quoted field of a million characters.
    start = "AAA,1,2,1,2,5,2012-01-02,"
    tails = ['6" PIPE,8" CO,I', ' "A, B",S,I', '"A ""B"", C",S,I', "N,S,I", "N,S", "N,S,I,X", '"' + "x" * 1_000_000 + '",S,I',
             '"A,S,I']
    lines = spark.createDataFrame([("f", i + 2, start + t) for i, t in enumerate(tails)],
                                  "file_name string, line_no long, line string")
    rejected = {r.line_no - 2 for r in checked_lines(lines).where("reason is not null").collect()}
    csv.field_size_limit(10_000_000)
    expected = {i for i, t in enumerate(tails) if len(next(csv.reader(io.StringIO(start + t)))) != 10}
    assert rejected == expected


def test_gap_windows_span_many_years(spark):
    rows = [(k, y, 1.5) for k in ("A", "B") for y in (2000, 2010, 2080)]
    found = trend_windows_gaps(spark.createDataFrame(rows, "industry string, year int, change_pct double")).collect()
    assert [(list(r.years), list(r.industries)) for r in found] == [([2000, 2010, 2080], ["A", "B"])]


def test_csv_round_trip_keeps_text(spark, tmp_path):
    rows = [(" CHIPS ",), ("A\nB",), ('say "x", y',), ("",), (None,), ("\t",)]
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "id long, name string")
    write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_sample_does_not_depend_on_splits(spark, tmp_path):
    spark.range(20_000).coalesce(1).write.option("parquet.block.size", 16_384).parquet(str(tmp_path / "t"))
    found = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted(r.id for r in sample_exact(spark.read.parquet(str(tmp_path / "t")), 500, 1).collect()))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(found[0]) == 500 and found[0] == found[1]


def test_columns_without_values_are_described(spark):
    df = spark.createDataFrame([(None, 1.0, None), (None, 2.0, "x")], "a double, b double, c string")
    for describe in (describe_numeric, describe_numeric_approx):
        assert [(r["column_name"], r["count"], r["mean"]) for r in describe(df).collect()] == [("a", 0, None), ("b", 2, 1.5)]
        assert [r["count"] for r in describe(df.limit(0)).collect()] == [0, 0]
    empty = describe_strings(df.select("c").limit(0)).collect()
    assert [(r["column_name"], r["count"], r["top"]) for r in empty] == [("c", 0, None)]


def test_ticker_statistics_survive_csv(spark, sf0001):
    whole = ticker_year_stats(spark, sf0001)
    assert sorted(map(repr, ticker_year_stats_csv(spark, sf0001).collect())) == sorted(map(repr, whole.collect()))


def test_samples_of_partitioned_tables_have_their_exact_size(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.range(20_000).withColumn("part", F.col("id") % 10).repartition(1)
    rows.write.partitionBy("part").parquet(path)
    # Files of one name in every partition folder, as some writers leave them.
    for folder in (tmp_path / "t").glob("part=*"):
        for file in folder.glob("*.parquet"):
            file.rename(folder / "data.parquet")
    table = spark.read.parquet(path)
    for n in (990, 1001, 5013):
        assert sample_exact(table, n, 7).distinct().count() == n
    sizes = sample_sizes(table, [10, 3000, 30_000]).groupBy("sample_size").agg(F.count_distinct("id")).collect()
    assert {tuple(r) for r in sizes} == {(10, 10), (3000, 3000), (30_000, 20_000)}
    per_part = sample_exact(table, 10_000, 3).groupBy("part").count().collect()
    assert all(850 < r["count"] < 1150 for r in per_part)
