"""Merge the price feed into the price table.

The feed holds upserts and deletes per (ticker, date), possibly late,
corrected or redelivered.  Per key only the last message counts: the latest
``received_at``, ties to the larger ``update_id``.  Taking the maximum of a
struct that starts with those two fields picks it in one aggregation with
map-side combine, whatever the arrival order, and makes re-applying the same
messages a no-op (redelivered copies are equal, so they pick the same row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions import strip_space

PRICE_VALUES = ["open", "close", "adj_close", "low", "high", "volume"]
KEY = ["ticker", "date"]


def last_messages(updates: DataFrame) -> DataFrame:
    """The last message per (ticker, date), with its action, values and arrival."""
    last = updates.groupBy(*KEY).agg(F.max(F.struct(
        "received_at", "update_id", "action", *PRICE_VALUES)).alias("_m"))
    return last.select(*KEY, *[F.col(f"_m.{c}").alias(c)
                               for c in ["action", *PRICE_VALUES, "received_at", "update_id"]])


def apply_price_updates(prices: DataFrame, updates: DataFrame) -> DataFrame:
    """The price table after the feed: one row per ticker and date.

    Base rows and feed messages are settled together in one aggregation per
    (ticker, date), with no join: the winner is the maximum of a ranking
    struct in which any message outranks every base row, messages rank by
    arrival (``received_at``, then ``update_id``) and base rows by volume, then
    close, nulls lowest.  Exact repeats and redelivered copies pick the same
    winner, so they count once.  A winning delete removes the key.
    """
    rank_values = ["volume", "close", "open", "adj_close", "low", "high"]
    base = prices.select(
        strip_space("ticker").alias("ticker"), "date", F.lit(0).alias("_source"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("long").alias("update_id"), F.lit("base").alias("action"),
        *rank_values)
    feed = updates.select("ticker", "date", F.lit(1).alias("_source"), "received_at",
                          "update_id", "action", *rank_values)
    rows = base.unionByName(feed)
    best = rows.groupBy(*KEY).agg(F.max(F.struct(
        "_source", "received_at", "update_id", *rank_values, "action")).alias("_w"))
    return best.where(F.col("_w.action") != "delete").select(
        *KEY, *[F.col(f"_w.{c}").alias(c) for c in PRICE_VALUES])


# The merged price table stated in SQL over ``stock_prices`` and
# ``price_updates`` views (DuckDB dialect).
APPLY_PRICE_UPDATES_SQL = """
WITH base AS (
  SELECT ticker, date,
         arg_max(struct_pack(open := open, close := close, adj_close := adj_close, low := low,
                             high := high, volume := volume),
                 struct_pack(vn := volume IS NOT NULL, v := coalesce(volume, 0),
                             cn := close IS NOT NULL, c := coalesce(close, 0),
                             o_n := open IS NOT NULL, o := coalesce(open, 0),
                             an := adj_close IS NOT NULL, a := coalesce(adj_close, 0),
                             ln := low IS NOT NULL, l := coalesce(low, 0),
                             hn := high IS NOT NULL, h := coalesce(high, 0))) AS r
  FROM (SELECT DISTINCT trim(ticker) AS ticker, open, close, adj_close, low, high, volume, date
        FROM stock_prices)
  GROUP BY ticker, date),
msg AS (
  SELECT ticker, date,
         arg_max(struct_pack(action := action, open := open, close := close,
                             adj_close := adj_close, low := low, high := high, volume := volume),
                 struct_pack(t := received_at, u := update_id)) AS m
  FROM price_updates GROUP BY ticker, date)
SELECT coalesce(msg.ticker, base.ticker) AS ticker, coalesce(msg.date, base.date) AS date,
       CASE WHEN m IS NULL THEN r.open ELSE m.open END AS open,
       CASE WHEN m IS NULL THEN r.close ELSE m.close END AS close,
       CASE WHEN m IS NULL THEN r.adj_close ELSE m.adj_close END AS adj_close,
       CASE WHEN m IS NULL THEN r.low ELSE m.low END AS low,
       CASE WHEN m IS NULL THEN r.high ELSE m.high END AS high,
       CASE WHEN m IS NULL THEN r.volume ELSE m.volume END AS volume
FROM base FULL OUTER JOIN msg ON base.ticker = msg.ticker AND base.date = msg.date
WHERE m IS NULL OR m.action = 'upsert'
"""

# Job 1 statistics per ticker and year over the merged price table, in SQL.
REFRESHED_TICKER_YEAR_STATS_SQL = f"""
WITH merged AS ({APPLY_PRICE_UPDATES_SQL}),
g AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year,
         min(CASE WHEN close IS NOT NULL THEN struct_pack(d := date, c := close) END) AS f,
         max(CASE WHEN close IS NOT NULL THEN struct_pack(d := date, c := close) END) AS l,
         min(low) AS min_price, max(high) AS max_price,
         avg(CAST(volume AS DECIMAL(38,0))) AS v
  FROM merged GROUP BY ALL)
SELECT ticker, year,
       CASE WHEN f.c = 0 THEN NULL
            ELSE round((CAST(l.c AS DECIMAL(38,18)) - CAST(f.c AS DECIMAL(38,18))) * 100
                       / CAST(f.c AS DECIMAL(38,18)), 1) + 0.0 END AS price_change_pct,
       min_price, max_price, round(v, 1) + 0.0 AS avg_volume
FROM g
"""
