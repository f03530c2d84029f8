"""One full price history from several sources, by precedence.

Delivered quotes, the raw price table and the price feed all describe ticker-days.
They are settled in one aggregation per ticker and date with map-side combine, so
no source is joined to another and a ticker-day repeated many times costs one row
for each task.  Only the company fields are joined, to the settled rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.functions import strip_space
from tickerlens.operators.prepare import COMPANIES_SQL, COMPANY_FIELDS, clean_companies
from tickerlens.schemas import QUOTE_COLUMNS

KEY = ["ticker", "date"]
#: Of several rows of one source, the greatest by these counts, nulls lowest.
RANKED = ["volume", "close", "open", "high", "low"]


def company_of_ticker(companies: DataFrame) -> DataFrame:
    """One cleaned company row per ticker: the smallest by name, sector and industry, nulls last."""
    ordered = [c for name in COMPANY_FIELDS for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    return (clean_companies(companies).groupBy("ticker").agg(F.min(F.struct(*ordered)).alias("company"))
            .select("ticker", *[F.col(f"company.{name}").alias(name) for name in COMPANY_FIELDS]))


def full_quote_history(quotes: DataFrame, prices: DataFrame, updates: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per ticker and date with the columns of ``quotes``.

    The price table, corrected by the feed's last message for a ticker and date,
    comes before the delivered ``quotes``.  A ticker-day that the feed deletes
    falls back to the delivered quote, if there is one.  Rows that come from the
    price table get the fields of :func:`company_of_ticker`.
    """
    def rows(df: DataFrame, ticker: Column, name: str, *first: Column, more: tuple[str, ...] = ()) -> DataFrame:
        return df.select(ticker.alias("ticker"), "date", F.struct(*first, *RANKED, *more).alias(name))

    def rank(source: int, received: Column, number: Column, action: Column) -> list[Column]:
        return [F.lit(source).alias("source"), received.cast("timestamp").alias("received_at"),
                number.cast("long").alias("update_id"), action.cast("string").alias("action")]

    none = F.lit(None)
    delivered = rows(quotes, F.col("ticker"), "old", more=tuple(COMPANY_FIELDS))
    base = rows(prices, strip_space("ticker"), "new", *rank(0, none, none, F.lit("upsert")))
    feed = rows(updates, F.col("ticker"), "new",
                *rank(1, F.col("received_at"), F.col("update_id"), F.col("action")))
    settled = (delivered.unionByName(base.unionByName(feed), allowMissingColumns=True)
               .groupBy(*KEY).agg(F.max("old").alias("old"), F.max("new").alias("new"))
               .withColumn("is_new", F.coalesce(F.col("new.action") != "delete", F.lit(False)))
               .where(F.col("is_new") | F.col("old").isNotNull()))
    fields = company_of_ticker(companies).select(
        F.col("ticker").alias("company_ticker"), F.struct(*COMPANY_FIELDS).alias("company"))
    named = settled.join(fields, F.col("is_new") & (F.col("ticker") == F.col("company_ticker")), "left")

    def value(name: str) -> Column:
        newer = "company" if name in COMPANY_FIELDS else "new"
        return F.when(F.col("is_new"), F.col(f"{newer}.{name}")).otherwise(F.col(f"old.{name}")).alias(name)

    return named.select([F.col(c) if c in KEY else value(c) for c in QUOTE_COLUMNS])


# The same history in SQL (DuckDB dialect): each source ranked by itself, then joined.
FULL_QUOTE_HISTORY_SQL = f"""
WITH old AS (
  SELECT * FROM daily_quotes
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY volume DESC NULLS LAST,
    close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
    name DESC NULLS LAST, sector DESC NULLS LAST, industry DESC NULLS LAST) = 1),
base AS (
  SELECT * REPLACE (trim(ticker) AS ticker) FROM stock_prices
  QUALIFY row_number() OVER (PARTITION BY trim(ticker), date ORDER BY volume DESC NULLS LAST,
    close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1),
last AS (
  SELECT * FROM price_updates
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, update_id DESC) = 1),
company AS (
  SELECT * FROM ({COMPANIES_SQL})
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY name NULLS LAST, sector NULLS LAST,
    industry NULLS LAST) = 1),
new AS (
  SELECT ticker, open, close, low, high, volume, date FROM last WHERE action = 'upsert'
  UNION ALL
  SELECT ticker, open, close, low, high, volume, date FROM base ANTI JOIN last USING (ticker, date))
SELECT new.*, name, sector, industry FROM new LEFT JOIN company USING (ticker)
UNION ALL
SELECT ticker, open, close, low, high, volume, date, name, sector, industry
FROM old ANTI JOIN new USING (ticker, date)
"""
