"""Profiling: column types and null counts, numeric and text summaries, key counts.

Each summary is one aggregation over the table (or over a long form of it),
so a profile costs one scan per table, never a driver-side loop over rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.functions import clean_text
from tickerlens.operators.industries import present

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: its Spark SQL type name, non-null and null counts (one scan)."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(df.schema.fields)])
    long = counts.select("_rows", F.posexplode(entries).alias("_pos", "_e"))
    return long.select(
        F.lit(table_name).alias("table_name"), "_e.column_name", "_e.data_type", "_e.non_null",
        (F.col("_rows") - F.col("_e.non_null")).alias("null_count"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def _long_form(df: DataFrame, columns: Sequence[str], value_type: str) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
        for c in columns])).alias("_e")).select("_e.column_name", "_e.value")


def _moments(long: DataFrame) -> DataFrame:
    return long.where(F.col("value").isNotNull()).groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
        F.max("value").alias("max"))


def _ordered(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column, in their order; a column without values has a count of 0 and nulls."""
    names = summary.sparkSession.range(1).select(
        F.posexplode(F.array(*[F.lit(c) for c in columns])).alias("_pos", "column_name"))
    return names.join(summary, "column_name", "left").orderBy("_pos").select(
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) if c == "count" else c for c in summary.columns])


def describe_numeric_approx(df: DataFrame, columns: Sequence[str] | None = None,
                            accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample stddev, min, max exactly; quartiles from a mergeable
    quantile sketch (rank error at most ``1 / accuracy`` of the count)."""
    columns = list(columns or numeric_columns(df))
    long = _long_form(df, columns, "double")
    moments = _moments(long)
    quartiles = long.where(F.col("value").isNotNull()).groupBy("column_name").agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    out = moments.join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "stddev", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        "max")
    return _ordered(out, columns)


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None,
                     buckets: int = 256) -> DataFrame:
    """Count, mean, sample stddev, min, exact interpolated quartiles and max.

    Quartile q is the value at position q x (n - 1) of the sorted values,
    interpolated between its two neighbours.  The order statistics are found
    without sorting a whole column in one task: a quantile sketch gives each
    column ``buckets`` split points (a bounded list, the only thing brought to
    the driver), a binary-search bucketizer assigns every value its range, one
    aggregation counts the rows per range, and only the ranges holding a
    wanted rank are opened, as value counts ranked within their own range.
    """
    columns = list(columns or numeric_columns(df))
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    probs = [i / buckets for i in range(1, buckets)]
    sketch = wide.agg(*[F.percentile_approx(c, probs, 4 * buckets).alias(c) for c in columns]).first()
    # A column without values still needs a split point.
    splits = [[float("-inf"), *sorted({v for v in (sketch[c] or []) if v is not None} or {0.0}), float("inf")]
              for c in columns]
    bucket_cols = [f"_b{i}" for i in range(len(columns))]
    bucketed_wide = Bucketizer(splitsArray=splits, inputCols=columns, outputCols=bucket_cols,
                               handleInvalid="keep").transform(wide)
    long = bucketed_wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                 F.col(b).cast("int").alias("_bucket"))
        for c, b in zip(columns, bucket_cols)])).alias("_e")).select("_e.*")
    bucketed = long.where(F.col("value").isNotNull())
    moments = _moments(bucketed.select("column_name", "value"))
    per_bucket = bucketed.groupBy("column_name", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(_running(["column_name"], "_bucket"))
    per_bucket = per_bucket.withColumn("_before", upto - F.col("_n"))
    # wanted 0-based ranks: floor and ceil of q (n - 1) for each quartile
    wanted = moments.select("column_name", "count", F.explode(F.array(*[
        F.struct(F.lit(q).alias("q"), (F.lit(q) * (F.col("count") - 1)).alias("pos"))
        for q in (0.25, 0.5, 0.75)])).alias("_w")).select(
        "column_name", "_w.q", "_w.pos",
        F.explode(F.array(F.floor("_w.pos"), F.ceil("_w.pos"))).alias("rank"))
    located = wanted.join(per_bucket, "column_name").where(
        (F.col("rank") >= F.col("_before")) & (F.col("rank") < F.col("_before") + F.col("_n"))
    ).select("column_name", "q", "pos", "rank", "_bucket",
             (F.col("rank") - F.col("_before")).alias("_local"))
    targets = located.select("column_name", "_bucket").distinct()
    values = bucketed.join(targets, ["column_name", "_bucket"], "left_semi").groupBy(
        "column_name", "_bucket", "value").agg(F.count(F.lit(1)).alias("_k"))
    in_bucket = _running(["column_name", "_bucket"], "value")
    values = values.withColumn("_end", F.sum("_k").over(in_bucket))
    values = values.withColumn("_start", F.col("_end") - F.col("_k"))
    picked = located.join(values, ["column_name", "_bucket"]).where(
        (F.col("_local") >= F.col("_start")) & (F.col("_local") < F.col("_end"))
    ).select("column_name", "q", "pos", "rank", "value")
    quart = picked.groupBy("column_name", "q", "pos").agg(
        F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    quart = quart.select("column_name", "q", (
        F.col("_lo") + (F.col("pos") - F.floor("pos")) * (F.col("_hi") - F.col("_lo"))).alias("v"))
    wide_q = quart.groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == q, F.col("v"))).alias(n)
          for q, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
    out = moments.join(wide_q, "column_name", "left").select(
        "column_name", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max")
    return _ordered(out, columns)


def _running(partition: Sequence[str], order: str) -> Window:
    """Rows from the start of the partition up to the current one, in ``order``."""
    return Window.partitionBy(*partition).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)


def describe_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per string column: non-null count, distinct values, most frequent value
    (ties to the smallest) and its frequency."""
    columns = list(columns or [f.name for f in df.schema.fields
                               if isinstance(f.dataType, T.StringType)])
    long = _long_form(df, columns, "string").where(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    out = freq.groupBy("column_name").agg(
        F.sum("_n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("_n")).alias("m"), F.col("value").alias("v"))).alias("_top"))
    out = out.select("column_name", "count", "unique", F.col("_top.v").alias("top"),
                     (-F.col("_top.m")).alias("freq"))
    return _ordered(out, columns)


def key_counts(df: DataFrame, table_name: str, key: str = "ticker") -> DataFrame:
    """Rows and distinct keys (a null key counts as one value) of a table."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.sum("_n").cast("long").alias("row_count"),
                       F.count(F.lit(1)).alias("distinct_tickers")).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("row_count", F.lit(0).cast("long")).alias("row_count"), "distinct_tickers")


def key_summary(spark: SparkSession, prices: DataFrame, companies: DataFrame,
                quotes: DataFrame) -> DataFrame:
    """Rows and distinct tickers of each input and of the pruned company list."""
    price_keys = prices.select(clean_text("ticker").alias("ticker")).distinct()
    pruned = companies.select(clean_text("ticker").alias("ticker")).join(
        price_keys, "ticker", "left_semi")
    parts = [key_counts(prices, "stock_prices"), key_counts(companies, "stock_list"),
             key_counts(quotes, "daily_quotes"), key_counts(pruned, "stock_list_pruned")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tickers_per_industry(quotes: DataFrame) -> DataFrame:
    """Distinct tickers per known industry, by a two-level aggregation."""
    pairs = quotes.where(present("industry")).select("industry", "ticker").distinct()
    return pairs.groupBy("industry").agg(F.count(F.lit(1)).alias("ticker_count")).orderBy("industry")


def approx_tickers_per_industry(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct tickers per industry from a HyperLogLog++ sketch (relative error ``rsd``)."""
    return quotes.where(present("industry")).groupBy("industry").agg(
        F.approx_count_distinct("ticker", rsd).alias("ticker_count"))


def duplicate_ticker_days(quotes: DataFrame) -> DataFrame:
    """Ticker-days on more than one row, with their row and distinct-row counts."""
    distinct_rows = quotes.groupBy(*quotes.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_day = distinct_rows.groupBy("ticker", "date").agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_day.where(F.col("row_count") > 1)


def industries_in_several_sectors(quotes: DataFrame) -> DataFrame:
    """Industries whose rows carry at least two distinct known sectors."""
    pairs = quotes.where(present("industry") & present("sector")).select(
        "industry", "sector").distinct()
    grouped = pairs.groupBy("industry").agg(F.sort_array(F.collect_list("sector")).alias("sectors"))
    grouped = grouped.withColumn("sector_count", F.size("sectors").cast("long"))
    return grouped.where(F.col("sector_count") >= 2)


# Distinct tickers per industry stated in SQL over a ``daily_quotes`` view.
TICKERS_PER_INDUSTRY_SQL = """
SELECT industry, count(DISTINCT ticker) AS ticker_count
FROM daily_quotes WHERE industry IS NOT NULL AND industry <> '' GROUP BY industry
"""

# Repeated ticker-days stated in SQL over a ``daily_quotes`` view.
DUPLICATE_TICKER_DAYS_SQL = """
WITH d AS (
  SELECT ticker, date, count(*) AS n
  FROM daily_quotes GROUP BY ticker, open, close, low, high, volume, date, name, sector, industry)
SELECT ticker, date, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM d GROUP BY ticker, date HAVING sum(n) > 1
"""

# The merged quotes without exact repeats, stated in SQL.
DISTINCT_QUOTES_SQL = """
SELECT DISTINCT ticker, open, close, low, high, volume, date, name, sector, industry
FROM daily_quotes
"""

INDUSTRIES_IN_SEVERAL_SECTORS_SQL = """
SELECT industry, list_sort(list(DISTINCT sector)) AS sectors, count(DISTINCT sector) AS sector_count
FROM daily_quotes
WHERE industry IS NOT NULL AND industry <> '' AND sector IS NOT NULL AND sector <> ''
GROUP BY industry HAVING count(DISTINCT sector) >= 2
"""

# Numeric summaries of ``stock_prices`` stated in SQL; quantile_cont interpolates
# linearly between the two nearest ranks.
DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
       stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max
FROM stock_prices""" for c in ["open", "close", "adj_close", "low", "high", "volume"])

DESCRIBE_STRINGS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, sum(n) AS count, count(*) AS "unique",
       arg_min(v, struct_pack(m := -n, v := v)) AS top, max(n) AS freq
FROM (SELECT {c} AS v, count(*) AS n FROM stock_list WHERE {c} IS NOT NULL GROUP BY {c})"""
    for c in ["ticker", "exchange", "name", "sector", "industry"])
DESCRIBE_STRINGS_SQL = (f'SELECT column_name, CAST(count AS BIGINT) AS count, "unique", top, freq '
                        f"FROM ({DESCRIBE_STRINGS_SQL})")

# Column types, present and missing counts of ``stock_prices`` and ``stock_list``
# stated in SQL, with DuckDB's type names written as Spark's.
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
       CASE any_value(typeof({c})) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
            WHEN 'BIGINT' THEN 'bigint' WHEN 'DATE' THEN 'date' END AS data_type,
       count({c}) AS non_null, count(*) - count({c}) AS null_count
FROM {t}"""
    for t, cols in (("stock_prices", ["ticker", "open", "close", "adj_close", "low", "high",
                                      "volume", "date"]),
                    ("stock_list", ["ticker", "exchange", "name", "sector", "industry"]))
    for c in cols)
