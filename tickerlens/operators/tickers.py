"""Job 1: per ticker and year price statistics, and its nested and text forms.

Each year's first and last close are taken as the minimum and maximum of
``(date, close)`` over rows with a known close, so neither input order nor
partitioning matters, and one aggregation with map-side partial combine
computes every measure in a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.functions import pct_change, plain_number, rounded_mean

STAT_FIELDS = ["price_change_pct", "min_price", "max_price", "avg_volume"]


def year_of(date: str = "date") -> Column:
    """Calendar year of a date column, as an int."""
    return F.year(F.col(date)).cast("int")


def _first_last(close: str = "close", date: str = "date") -> list[Column]:
    point = F.when(F.col(close).isNotNull(), F.struct(F.col(date).alias("d"), F.col(close).alias("c")))
    return [F.min(point).alias("_first"), F.max(point).alias("_last")]


def ticker_year_stats(quotes: DataFrame, keys: Sequence[str] = ("ticker", "name"),
                      volume_scale: int | None = 1) -> DataFrame:
    """Per ``keys`` and calendar year: close change, price range and mean volume.

    ``price_change_pct`` compares the year's first and last known close (rows
    ordered by date, then close), rounded half away from zero to one decimal;
    0.0 for a one-day year, null when the first close is 0 or none is known.
    ``min_price`` / ``max_price`` are the lowest low and highest high and
    ``avg_volume`` the mean volume, rounded to ``volume_scale`` decimals
    (unrounded when ``None``).  Every row counts, repeats included.
    """
    keys = list(keys)
    stats = quotes.groupBy(*keys, year_of().alias("year")).agg(
        *_first_last(),
        F.min("low").alias("min_price"),
        F.max("high").alias("max_price"),
        F.sum(F.col("volume").cast("decimal(38,0)")).alias("_volume_sum"),
        F.count("volume").alias("_volume_count"),
        F.avg("volume").alias("_volume_avg"),
    )
    avg_volume = (F.col("_volume_avg") if volume_scale is None
                  else rounded_mean(F.col("_volume_sum"), F.col("_volume_count"), volume_scale))
    return stats.select(
        *keys, "year",
        pct_change(F.col("_first.c"), F.col("_last.c")).alias("price_change_pct"),
        "min_price", "max_price",
        F.when(F.col("_volume_count") > 0, avg_volume).alias("avg_volume"),
    )


def first_last_close(quotes: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Per ``keys`` and year, the first and last day with a known close and those closes."""
    keys = list(keys)
    return quotes.groupBy(*keys, year_of().alias("year")).agg(*_first_last()).select(
        *keys, "year",
        F.col("_first.d").alias("first_date"), F.col("_first.c").alias("first_close"),
        F.col("_last.d").alias("last_date"), F.col("_last.c").alias("last_close"),
    )


def daily_with_year_stats(quotes: DataFrame) -> DataFrame:
    """Every daily row with its ticker-year low, high and unrounded mean volume alongside.

    The yearly figures are aggregated once per ticker-year and joined back on
    ``(ticker, year)``; unlike a window over the daily rows this never needs a
    whole ticker-year in one task, and the small aggregate side is broadcast
    when its measured size allows.
    """
    daily = quotes.select("ticker", "date", "close", "low", "high", "volume",
                          year_of().alias("year"))
    yearly = daily.groupBy("ticker", "year").agg(
        F.min("low").alias("year_min_price"),
        F.max("high").alias("year_max_price"),
        F.avg("volume").alias("year_avg_volume"),
    )
    joined = daily.join(yearly, ["ticker", "year"], "left")
    return joined.select("ticker", "date", "close", "year_min_price", "year_max_price",
                         "year_avg_volume")


def lookup_ticker(quotes: DataFrame, ticker: str) -> DataFrame:
    """Job 1 statistics of one ticker; the filter reaches the Parquet scan."""
    return ticker_year_stats(quotes.where(F.col("ticker") == F.lit(ticker)))


def _history_struct() -> Column:
    return F.struct(F.col("year"), *[F.col(c) for c in STAT_FIELDS])


def ticker_history(stats: DataFrame, keys: Sequence[str] = ("ticker", "name")) -> DataFrame:
    """One row per ticker holding its yearly statistics as an array ascending by year."""
    return stats.groupBy(*keys).agg(F.sort_array(F.collect_list(_history_struct())).alias("history"))


def ticker_history_map(stats: DataFrame, keys: Sequence[str] = ("ticker", "name")) -> DataFrame:
    """One row per ticker with its yearly statistics keyed by year."""
    entry = F.struct(F.col("year"), F.struct(*[F.col(c) for c in STAT_FIELDS]))
    return stats.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias("by_year"))


def _one_decimal(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("null")).otherwise(F.format_string("%.1f", c))


def format_history(history: Column) -> Column:
    """``(YEAR, CHANGE, MIN, MAX, AVG)`` per year, joined by single spaces."""
    def year_text(s: Column) -> Column:
        return F.concat(
            F.lit("("), s["year"].cast("string"), F.lit(", "),
            _one_decimal(s["price_change_pct"]), F.lit(", "),
            plain_number(s["min_price"], "null"), F.lit(", "),
            plain_number(s["max_price"], "null"), F.lit(", "),
            _one_decimal(s["avg_volume"]), F.lit(")"))
    return F.array_join(F.transform(history, year_text), " ")


def ticker_history_text(stats: DataFrame, keys: Sequence[str] = ("ticker", "name")) -> DataFrame:
    """Per ticker, its yearly statistics rendered as one text value."""
    nested = ticker_history(stats, keys)
    return nested.select(*keys, format_history(F.col("history")).alias("history_text"))


# Ticker-year statistics stated in SQL over a ``daily_quotes`` view (DuckDB
# dialect), for checking the DataFrame plan against an independent statement.
TICKER_YEAR_STATS_SQL = """
WITH g AS (
  SELECT ticker, name, CAST(year(date) AS INTEGER) AS year,
         min(CASE WHEN close IS NOT NULL THEN struct_pack(d := date, c := close) END) AS f,
         max(CASE WHEN close IS NOT NULL THEN struct_pack(d := date, c := close) END) AS l,
         min(low) AS min_price, max(high) AS max_price,
         avg(CAST(volume AS DECIMAL(38,0))) AS v
  FROM daily_quotes GROUP BY ALL)
SELECT ticker, name, year,
       CASE WHEN f.c = 0 THEN NULL
            ELSE round((CAST(l.c AS DECIMAL(38,18)) - CAST(f.c AS DECIMAL(38,18))) * 100
                       / CAST(f.c AS DECIMAL(38,18)), 1) + 0.0 END AS price_change_pct,
       min_price, max_price, round(v, 1) + 0.0 AS avg_volume
FROM g
"""

FIRST_LAST_CLOSE_SQL = """
WITH g AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year,
         min(CASE WHEN close IS NOT NULL THEN struct_pack(d := date, c := close) END) AS f,
         max(CASE WHEN close IS NOT NULL THEN struct_pack(d := date, c := close) END) AS l
  FROM daily_quotes GROUP BY ALL)
SELECT ticker, year, f.d AS first_date, f.c AS first_close, l.d AS last_date, l.c AS last_close
FROM g
"""

TICKER_YEAR_STATS_RAW_VOLUME_SQL = TICKER_YEAR_STATS_SQL.replace(
    "round(v, 1) + 0.0 AS avg_volume", "CAST(v AS DOUBLE) AS avg_volume")

# The point lookup of the smallest ticker, stated in SQL.
LOOKUP_TICKER_SQL = f"""
SELECT * FROM ({TICKER_YEAR_STATS_SQL})
WHERE ticker = (SELECT min(ticker) FROM daily_quotes)
"""

DAILY_WITH_YEAR_STATS_SQL = """
SELECT ticker, date, close,
       min(low) OVER w AS year_min_price, max(high) OVER w AS year_max_price,
       avg(volume) OVER w AS year_avg_volume
FROM daily_quotes
WINDOW w AS (PARTITION BY ticker, year(date))
"""

TICKER_HISTORY_SQL = f"""
SELECT ticker, name,
       list(struct_pack(year := year, price_change_pct := price_change_pct, min_price := min_price,
                        max_price := max_price, avg_volume := avg_volume) ORDER BY year) AS history
FROM ({TICKER_YEAR_STATS_SQL}) GROUP BY ticker, name
"""

# The history text in SQL; prices are written with DuckDB's shortest digits,
# which match Spark's plain form for prices between 1e-3 and 1e7.
TICKER_HISTORY_TEXT_SQL = f"""
SELECT ticker, name,
       string_agg('(' || CAST(year AS VARCHAR) || ', '
                  || coalesce(printf('%.1f', price_change_pct), 'null') || ', '
                  || coalesce(CAST(min_price AS VARCHAR), 'null') || ', '
                  || coalesce(CAST(max_price AS VARCHAR), 'null') || ', '
                  || coalesce(printf('%.1f', avg_volume), 'null') || ')', ' ' ORDER BY year)
         AS history_text
FROM ({TICKER_YEAR_STATS_SQL}) GROUP BY ticker, name
"""
