"""Prices as they stood at any moment, and what the feed changed in the yearly figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions import strip_space
from tickerlens.operators.tickers import ticker_year_stats, year_of

KEY = ["ticker", "date"]
#: Of several base rows of a ticker and date, the greatest by these counts, nulls lowest.
RANKED = ["volume", "close", "open", "high", "low", "adj_close"]
VALUES = ["open", "close", "adj_close", "low", "high", "volume"]
COMPARED = ["open", "close", "low", "high", "volume"]
STATS = ["price_change_pct", "min_price", "max_price", "avg_volume"]


def base_prices(prices: DataFrame) -> DataFrame:
    """The raw price table with one row per trimmed ticker and date."""
    best = prices.groupBy(strip_space("ticker").alias("ticker"), "date").agg(F.max(F.struct(*RANKED)).alias("_best"))
    return best.select(*KEY, *[F.col(f"_best.{c}").alias(c) for c in VALUES])


def price_versions(prices: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each ticker-day's prices, with the time from and until which it was valid.

    The base row comes first and is valid from the beginning (null); each message of
    the feed adds a version.  Copies of a message count once.  A window holds the
    versions of one ticker-day.
    """
    none = F.lit(None)
    base = base_prices(prices).select(*KEY, *VALUES, F.lit(False).alias("deleted"), none.cast("long").alias("update_id"),
                                      none.cast("timestamp").alias("valid_from"))
    # Copies of a message are equal, so grouping by its id and key keeps one of them.
    once = updates.groupBy("update_id", *KEY).agg(F.max(F.struct("received_at", "action", *VALUES)).alias("m"))
    is_delete = F.col("m.action") == "delete"
    messages = once.select(*KEY, *[F.when(~is_delete, F.col(f"m.{c}")).alias(c) for c in VALUES],
                           is_delete.alias("deleted"), "update_id", F.col("m.received_at").alias("valid_from"))
    in_time = Window.partitionBy(*KEY).orderBy(F.col("valid_from").asc_nulls_first(), F.col("update_id").asc_nulls_first())
    return base.unionByName(messages).select(
        *KEY, F.row_number().over(in_time).alias("version"), *VALUES, "deleted", "update_id", "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"))


def prices_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The price table as it stood at a moment: one row per ticker and date."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    lasting = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))
    return versions.where(begun & lasting & ~F.col("deleted")).select(*KEY, *VALUES)


def restated_ticker_years(prices: DataFrame, updates: DataFrame) -> DataFrame:
    """The yearly ticker statistics before and after the feed, for years in which any day differs.

    Both tables come from one aggregation per ticker and date.  ``days_added``,
    ``days_removed`` and ``days_revised`` count the days behind a difference.
    """
    ranked = RANKED[:-1]
    old = prices.select(strip_space("ticker").alias("ticker"), "date", F.struct(*ranked).alias("old"))
    message = updates.select(*KEY, F.struct("received_at", "update_id", "action", *ranked).alias("last"))
    settled = old.unionByName(message, allowMissingColumns=True).groupBy(*KEY).agg(
        F.max("old").alias("old"), F.max("last").alias("last"))
    given = F.struct(*[F.col(f"last.{c}").alias(c) for c in ranked])
    days = settled.select(*KEY, year_of().alias("year"), "old", F.when(F.col("last").isNull(), F.col("old")).when(
        F.col("last.action") != "delete", given).alias("new"))
    was, now = F.col("old").isNotNull(), F.col("new").isNotNull()
    same = F.lit(True)
    for c in COMPARED:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    counts = days.groupBy("ticker", "year").agg(
        F.count_if(~was & now).alias("days_added"), F.count_if(was & ~now).alias("days_removed"),
        F.count_if(was & now & ~same).alias("days_revised"))
    changed = counts.where("days_added + days_removed + days_revised > 0")

    # One aggregation gives the statistics over both tables.
    sides = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("row")) for side in ("old", "new")]))
    rows = days.select(*KEY, sides.alias("s")).where("s.row is not null").select(*KEY, "s.side", "s.row.*")
    stats = ticker_year_stats(rows, keys=["ticker", "side"])

    def of(side: str, name: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(name))).alias(f"{side}_{name}")

    both = stats.groupBy("ticker", "year").agg(*[of(side, name) for name in STATS for side in ("old", "new")])
    return changed.join(both, ["ticker", "year"], "left")


# Every version in SQL over ``stock_prices`` and ``price_updates`` views (DuckDB dialect).
PRICE_VERSIONS_SQL = """
WITH base AS (
  SELECT * REPLACE (trim(ticker) AS ticker) FROM stock_prices
  QUALIFY row_number() OVER (PARTITION BY trim(ticker), date ORDER BY volume DESC NULLS LAST,
    close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
    adj_close DESC NULLS LAST) = 1),
versions AS (
  SELECT ticker, date, open, close, adj_close, low, high, volume, false AS deleted,
         CAST(NULL AS BIGINT) AS update_id, CAST(NULL AS TIMESTAMP) AS valid_from FROM base
  UNION ALL
  SELECT DISTINCT ticker, date, open, close, adj_close, low, high, volume, action = 'delete', update_id,
         received_at FROM price_updates)
SELECT ticker, date, CAST(row_number() OVER w AS INTEGER) AS version, open, close, adj_close, low, high, volume,
       deleted, update_id, valid_from, lead(valid_from) OVER w AS valid_to
FROM versions
WINDOW w AS (PARTITION BY ticker, date ORDER BY valid_from NULLS FIRST, update_id NULLS FIRST)
"""
