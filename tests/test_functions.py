"""Column functions: exact half-away rounding and plain number text."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickerlens.functions import pct_change, plain_number, round_ratio, rounded_mean


def test_round_ratio_half_away_from_zero(spark):
    cases = [(1, 40, 0.0), (1, 20, 0.1), (-1, 20, -0.1), (3, 2, 1.5), (1, 3, 0.3), (0, 5, 0.0),
             (5, 0, None), (None, 2, None), (-1, -20, 0.1)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a bigint, b bigint").select(
        F.col("a").cast("decimal(38,18)").alias("a"), F.col("b").cast("decimal(38,18)").alias("b"))
    got = [r[0] for r in df.select(round_ratio(F.col("a"), F.col("b"), 1)).collect()]
    assert got == [c for *_, c in cases]
    zero = df.select(round_ratio(F.col("a"), F.col("b"), 1, on_zero="zero")).collect()
    assert zero[6][0] == 0.0


def test_pct_change_and_mean(spark):
    df = spark.createDataFrame([(8.0, 12.5), (1.0, 1.15), (0.0, 2.0), (4.0, 3.0), (1e-15, 1e6)],
                               "s double, e double")
    got = [r[0] for r in df.select(pct_change(F.col("s"), F.col("e"))).collect()]
    assert got[:4] == [56.3, 15.0, None, -25.0]
    assert abs(got[4] - 1e23) / 1e23 < 1e-9
    means = spark.createDataFrame([(601, 3), (5, 2), (-5, 2)], "t bigint, n bigint")
    assert [r[0] for r in means.select(rounded_mean(F.col("t"), F.col("n"))).collect()] == \
        [200.3, 2.5, -2.5]


def test_plain_number(spark):
    values = [1e25, 1.5e-20, 2.0e7, 12345678.9, 0.000123, -3.2e-5, 7.5, 13.0, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(plain_number("v", "null")).collect()]
    assert got == ["10000000000000000000000000.0", "0.000000000000000000015", "20000000.0",
                   "12345678.9", "0.000123", "-0.000032", "7.5", "13.0",
                   "null"]
    assert all(float(t) == v for t, v in zip(got, values) if v is not None)


def test_missing_markers(spark):
    from tickerlens.functions import label_missing, missing_to_null, strip_space

    df = spark.createDataFrame([("",), ("N/A",), (None,), (" x\t",), ("NA",)], "v string")
    rows = df.select(missing_to_null("v"), label_missing("v"), strip_space("v")).collect()
    assert [r[0] for r in rows] == [None, None, None, " x\t", "NA"]
    assert [r[1] for r in rows] == ["NA", "N/A", "NA", " x\t", "NA"]
    assert [r[2] for r in rows] == ["", "N/A", None, "x", "NA"]


def test_checkpoint_root_uses_the_session_setting(spark):
    import os

    from tickerlens.session import checkpoint_root, work_path

    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert spark.sparkContext.getCheckpointDir() is not None
    assert work_path(spark, "a", "b") == os.path.join(root, "tickerlens", "a", "b")
