"""Long-run price paths: an index per industry, and trades on crossing averages.

Both start from one close per ticker and day, settled by an aggregation with
map-side combine.  A window then holds the days of one ticker, or of one
industry, so its size is bounded by the calendar and not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions import exact
from tickerlens.functions.numeric import WHOLE
from tickerlens.operators.industries import present

#: Bits of each half of a close as a whole number (see :func:`_as_whole`).
HALF_BITS = 52


def finite_closes(quotes: DataFrame, *keys: str) -> DataFrame:
    """The highest finite close above 0 per ``keys`` and date; dates without one are left out."""
    return (quotes.where((F.col("close") > 0) & (F.col("close") < float("inf")))
            .groupBy(*keys, "date").agg(F.max("close").alias("close")))


def industry_index(quotes: DataFrame) -> DataFrame:
    """Per industry and day with a change: ``tickers`` listed, ``change_pct`` and ``index_level``.

    A ticker counts as listed after its first day and up to its last, so a day
    without a close is a change of 0.  ``change_pct`` is the mean change of the
    listed tickers, and ``index_level`` is 100 times all growth so far.
    """
    of_ticker = Window.partitionBy("industry", "ticker").orderBy("date")
    previous = F.lag("close").over(of_ticker)
    moves = finite_closes(quotes.where(present("industry")), "industry", "ticker").select(
        "industry", "date", (F.col("close") / previous - 1).alias("change"),
        previous.isNull().cast("long").alias("starts"),
        F.lead("close").over(of_ticker).isNull().cast("long").alias("ends"))
    # Decimals add up to the same sum in any order.  They don't hold a change of 1e20 or more.
    total = F.when(F.count(exact("change")) == F.count("change"), F.try_sum(exact("change")).cast("double"))
    days = moves.groupBy("industry", "date").agg(
        F.coalesce(total, F.sum("change")).alias("total"), F.sum("starts").alias("starts"),
        F.sum("ends").alias("ends"))
    by_date = Window.partitionBy("industry").orderBy("date")
    earlier = by_date.rowsBetween(Window.unboundedPreceding, -1)
    listed = days.withColumn("tickers", F.sum(F.col("starts") - F.col("ends")).over(earlier)).where("total IS NOT NULL")
    growth = F.col("total") / F.col("tickers")
    upto = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return listed.select("industry", "date", "tickers", (growth * 100).alias("change_pct"),
                         (F.product(growth + 1).over(upto) * 100).alias("index_level"))


def _as_whole(value: Column, largest: Column) -> Column:
    """A positive double as a whole number, on a scale set by the ``largest`` of its group.

    Scaling by a power of two loses nothing, so sums of these numbers compare as
    exactly as the doubles themselves.  Only digits below 2**-104 of the largest
    value are cut.
    """
    half = F.lit(float(2 ** HALF_BITS))
    scaled = value * F.pow(F.lit(2.0), -F.greatest(F.floor(F.log2(largest)), F.lit(-1000))) * half
    upper = F.floor(scaled)
    lower = F.floor((scaled - upper) * half)
    return (upper.cast("decimal(17,0)") * F.lit(2 ** HALF_BITS).cast("decimal(16,0)")).cast(WHOLE) + lower.cast(WHOLE)


def crossover_trades(quotes: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """Purchases by the rule "hold while the ``short``-day mean close exceeds the ``long``-day mean".

    The rule looks at a ticker from its ``long``-th day on.  It buys at the close of
    the day on which the short mean comes to exceed the long one, and sells at the
    close of the next day on which it no longer does.  Equal means don't count as
    exceeding, and no rounding error can make them differ.  A purchase that is never
    sold has null ``sell_date`` and ``sell_close``; its return runs to the last close.

    Sums of the last days are differences of running sums, so a day costs the
    same whatever the two lengths are.
    """
    of_ticker = Window.partitionBy("ticker")
    by_date = of_ticker.orderBy("date")
    every = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = finite_closes(quotes, "ticker").select(
        "ticker", "date", "close", F.row_number().over(by_date).alias("day"),
        F.last("close").over(every).alias("last_close"), F.max("close").over(every).alias("largest"))
    sums = days.withColumn("total", F.sum(_as_whole(F.col("close"), F.col("largest"))).over(upto))

    def last_days(n: int) -> Column:
        return (F.col("total") - F.coalesce(F.lag("total", n).over(by_date), F.lit(0).cast(WHOLE))).cast(WHOLE)

    above = (last_days(short) * F.lit(long)).cast(WHOLE) > (last_days(long) * F.lit(short)).cast(WHOLE)
    signals = sums.withColumn("on", (F.col("day") >= long) & above)
    turns = signals.withColumn("was_on", F.lag("on", 1, False).over(by_date)).where("on <> was_on")
    trades = turns.select(
        "ticker", F.col("date").alias("buy_date"), F.col("close").alias("buy_close"),
        F.lead("date").over(by_date).alias("sell_date"), F.lead("close").over(by_date).alias("sell_close"),
        "last_close", "on").where("on")
    end = F.coalesce("sell_close", "last_close")
    return trades.select("ticker", "buy_date", "buy_close", "sell_date", "sell_close",
                         ((end - F.col("buy_close")) / F.col("buy_close") * 100).alias("return_pct"))


# The index in SQL over a ``daily_quotes`` view (DuckDB dialect): listed tickers are
# counted by joining each day to the spans that hold it.
INDUSTRY_INDEX_SQL = """
WITH closes AS (
  SELECT industry, ticker, date, max(close) AS close FROM daily_quotes
  WHERE industry <> '' AND isfinite(close) AND close > 0 GROUP BY ALL),
changes AS (
  SELECT industry, date, close / lag(close) OVER (PARTITION BY industry, ticker ORDER BY date) - 1 AS change
  FROM closes),
moved AS (SELECT industry, date, fsum(change) AS total FROM changes WHERE change IS NOT NULL GROUP BY ALL),
spans AS (SELECT industry, ticker, min(date) AS first, max(date) AS last FROM closes GROUP BY ALL),
days AS (
  SELECT m.industry, m.date, count(*) AS tickers, any_value(total) / count(*) AS growth
  FROM moved m JOIN spans s ON m.industry = s.industry AND first < m.date AND m.date <= last GROUP BY ALL)
SELECT industry, date, tickers, growth * 100 AS change_pct,
       100 * exp(sum(ln(1 + growth)) OVER (PARTITION BY industry ORDER BY date)) AS index_level
FROM days
"""

# The trades in SQL (DuckDB dialect), with each mean taken over its own frame.
CROSSOVER_TRADES_SQL = """
WITH closes AS (
  SELECT ticker, date, max(close) AS close FROM daily_quotes
  WHERE isfinite(close) AND close > 0 GROUP BY ALL),
signals AS (
  SELECT *, last_value(close) OVER (PARTITION BY ticker ORDER BY date
              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_close,
    row_number() OVER w >= 200
      AND 4 * sum(CAST(close AS DECIMAL(30, 14))) OVER (w ROWS 49 PRECEDING)
          > sum(CAST(close AS DECIMAL(30, 14))) OVER (w ROWS 199 PRECEDING) AS is_on
  FROM closes WINDOW w AS (PARTITION BY ticker ORDER BY date)),
turns AS (
  SELECT * FROM signals
  QUALIFY is_on <> coalesce(lag(is_on) OVER (PARTITION BY ticker ORDER BY date), false)),
trades AS (
  SELECT *, lead(date) OVER w AS sell_date, lead(close) OVER w AS sell_close
  FROM turns WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT ticker, date AS buy_date, close AS buy_close, sell_date, sell_close,
       (coalesce(sell_close, last_close) - close) / close * 100 AS return_pct
FROM trades WHERE is_on
"""
