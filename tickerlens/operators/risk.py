"""Risk and co-movement: how closes vary within a year, and which industries move together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions import exact
from tickerlens.operators.industries import present
from tickerlens.operators.tickers import year_of


def daily_closes(quotes: DataFrame) -> DataFrame:
    """The highest known close per ticker and date, where it is above 0."""
    return quotes.groupBy("ticker", "date").agg(F.max("close").alias("close")).where("close > 0")


def ticker_year_risk(quotes: DataFrame) -> DataFrame:
    """Per ticker and year: trading days, volatility of daily changes and deepest fall from a peak.

    A window holds the days of one ticker's year, so at most 366 rows, however
    often a day is repeated in the input.
    """
    days = daily_closes(quotes).withColumn("year", year_of())
    by_date = Window.partitionBy("ticker", "year").orderBy("date")
    previous, peak = F.lag("close").over(by_date), F.max("close").over(by_date)
    moves = days.select("ticker", "year", "date", ((F.col("close") - previous) / previous * 100).alias("change"),
                        ((peak - F.col("close")) / peak * 100).alias("fall"))
    # Of equal falls the first date counts, so dates are ranked backwards.
    deepest = F.max(F.struct("fall", (-F.unix_date("date")).alias("day"))).alias("deepest")
    per_year = moves.groupBy("ticker", "year").agg(
        F.count("*").alias("trading_days"), F.stddev_samp("change").alias("volatility_pct"), deepest)
    return per_year.select(
        "ticker", "year", "trading_days", "volatility_pct", F.col("deepest.fall").alias("max_drawdown_pct"),
        F.when(F.col("deepest.fall") > 0, F.date_from_unix_date(-F.col("deepest.day"))).alias("trough_date"))


def monthly_changes(quotes: DataFrame, first_year: int = 2000) -> DataFrame:
    """Per industry and month, the change of summed closes over summed opens, where there is one."""
    rows = quotes.where(F.col("date") >= F.lit(dt.date(first_year, 1, 1))).where(present("industry"))
    sums = rows.groupBy("industry", F.trunc("date", "month").alias("month")).agg(
        F.try_sum(exact("open")).alias("opened"), F.try_sum(exact("close")).alias("closed"))
    change = (F.col("closed") - F.col("opened")).cast("double") / F.nullif(F.col("opened").cast("double"), F.lit(0.0))
    return sums.select("industry", "month", change.alias("change")).where("change is not null")


def industry_correlations(quotes: DataFrame, first_year: int = 2000) -> DataFrame:
    """For every two industries that share a month: ``months`` and ``correlation`` of their changes.

    The daily rows shrink to one row per industry and month before industries
    meet.  Pairs meet by month and are summed up where they meet, by running means,
    so large changes cost no digits.  The correlation is null for fewer than two
    shared months, or when one of both industries never changes its rate in them.
    """
    changes = monthly_changes(quotes, first_year)

    def side(letter: str) -> DataFrame:
        return changes.select("month", F.col("industry").alias(f"industry_{letter}"), F.col("change").alias(letter))

    def varies(name: str) -> Column:
        return F.min(name) < F.max(name)

    pairs = side("a").join(side("b"), "month").where("industry_a < industry_b")
    spread = F.nullif(F.stddev_pop("a") * F.stddev_pop("b"), F.lit(0.0))
    value = F.covar_pop("a", "b") / spread
    return pairs.groupBy("industry_a", "industry_b").agg(
        F.count("*").alias("months"),
        F.when(varies("a") & varies("b") & spread.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))
        .alias("correlation"))


# The yearly risk in SQL over a ``daily_quotes`` view (DuckDB dialect).
TICKER_YEAR_RISK_SQL = """
WITH days AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year, date, max(close) AS close
  FROM daily_quotes GROUP BY ticker, date HAVING max(close) > 0),
falls AS (
  SELECT *, lag(close) OVER w AS previous, (max(close) OVER w - close) / max(close) OVER w * 100 AS fall
  FROM days WINDOW w AS (PARTITION BY ticker, year ORDER BY date)),
years AS (
  SELECT ticker, year, count(*) AS trading_days,
         stddev_samp((close - previous) / previous * 100) AS volatility_pct, max(fall) AS max_drawdown_pct
  FROM falls GROUP BY ticker, year)
SELECT ticker, year, trading_days, volatility_pct, max_drawdown_pct,
       (SELECT min(date) FROM falls f WHERE f.ticker = y.ticker AND f.year = y.year
          AND f.fall = y.max_drawdown_pct AND f.fall > 0) AS trough_date
FROM years y
"""
