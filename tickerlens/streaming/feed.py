"""Streaming upsert of the price feed and the reports it revises.

The feed is read as a file stream.  Each micro-batch:

1. appends the last message per (ticker, date) of the batch to the *latest-price*
   table, whose readers take the newest message (``received_at``, then
   ``update_id``) of each key.  Late messages therefore apply whenever they
   arrive, older ones never override newer ones, and redelivered copies change
   nothing.
2. recomputes the job 1 statistics of the ticker-years the batch touched, and
   the industry-year changes of the industries those tickers belong to, from
   the latest-price table, and appends them to tables of their own.

Progress is checkpointed by Structured Streaming; a restarted stream resumes
at the first unfinished batch, and replaying that batch is idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions import clean_text, exact, missing_to_null
from tickerlens.operators.industries import change_of
from tickerlens.operators.tickers import ticker_year_stats, year_of
from tickerlens.operators.updates import KEY, PRICE_VALUES
from tickerlens.schemas import PRICE_UPDATES
from tickerlens.session import checkpoint_root
from tickerlens.streaming import keyed_table as kt

LATEST_COLUMNS = [*KEY, *PRICE_VALUES, "received_at", "update_id"]
STATS_SCHEMA = ("ticker string, year int, price_change_pct double, min_price double, "
                "max_price double, avg_volume double")
INDUSTRY_SCHEMA = ("industry string, year int, open_sum double, close_sum double, "
                   "row_count bigint, industry_change_pct double")


ARRIVAL = ["received_at", "update_id"]


def newest_messages(rows: DataFrame) -> DataFrame:
    """The last message per ticker and date."""
    return kt.newest(rows, KEY, ARRIVAL)


def industry_map(companies: DataFrame) -> DataFrame:
    """Distinct (ticker, industry) pairs of the company list with a known industry."""
    cleaned = companies.select(clean_text("ticker").alias("ticker"),
                               missing_to_null(clean_text("industry")).alias("industry"))
    return cleaned.where(F.col("industry").isNotNull()).distinct()


def industry_changes(prices: DataFrame, industries: DataFrame) -> DataFrame:
    """Per industry and year: exact open and close sums, rows and change."""
    joined = prices.join(industries, "ticker")
    agg = joined.groupBy("industry", year_of().alias("year")).agg(
        F.try_sum(exact("open")).alias("open_sum"), F.try_sum(exact("close")).alias("close_sum"),
        F.count(F.lit(1)).alias("row_count"))
    return agg.select("industry", "year", F.col("open_sum").cast("double").alias("open_sum"),
                      F.col("close_sum").cast("double").alias("close_sum"), "row_count",
                      change_of().alias("industry_change_pct"))


class FeedPipeline:
    """The feed stream and the three tables it maintains below ``root``."""

    def __init__(self, spark: SparkSession, root: str, companies: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.companies = companies
        self.latest_path = f"{root}/latest_prices"
        self.stats_path = f"{root}/ticker_year_stats"
        self.industry_path = f"{root}/industry_year_change"
        self.checkpoint = f"{root}/_checkpoint"

    # -- batch logic ------------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the latest-price table, then revise the
        ticker-year statistics and industry-year changes it can have changed."""
        messages = batch.select(*KEY, *PRICE_VALUES, *ARRIVAL, (F.col("action") == "upsert").alias(kt.LIVE))
        # Sorted by date, so that a reader of some years can skip most of each file.
        kt.append(self.latest_path, newest_messages(messages).sortWithinPartitions("date"), batch_id)

        touched = batch.select("ticker", year_of().alias("year")).distinct()
        checkpoint_root(self.spark)
        touched = touched.checkpoint(eager=True)
        years = touched.agg(F.min("year"), F.max("year")).first()
        latest = self.latest((years[0], years[1])) if years[0] is not None else self.latest()
        kt.append(self.stats_path, self._stats_changes(touched, latest), batch_id)

        if self.companies is not None:
            industries = industry_map(self.companies)
            keys = touched.join(industries, "ticker").select("industry", "year").distinct()
            members = industries.join(keys.select("industry").distinct(), "industry", "left_semi")
            prices = latest.join(members.select("ticker").distinct(), "ticker", "left_semi")
            fresh = industry_changes(prices, members).join(keys, ["industry", "year"], "left_semi")
            changes = keys.join(fresh, ["industry", "year"], "left") \
                .withColumn(kt.LIVE, F.col("row_count").isNotNull())
            kt.append(self.industry_path, changes, batch_id)

    def _stats_changes(self, touched: DataFrame, latest: DataFrame) -> DataFrame:
        rows = latest.withColumn("year", year_of()).join(touched, ["ticker", "year"], "left_semi")
        stats = ticker_year_stats(rows.drop("year"), keys=["ticker"]).withColumn(kt.LIVE, F.lit(True))
        return touched.join(stats, ["ticker", "year"], "left").withColumn(
            kt.LIVE, F.coalesce(F.col(kt.LIVE), F.lit(False)))

    # -- running ------------------------------------------------------------
    def start(self, source_dir: str, pattern: str = "*.parquet", once: bool = True,
              files_per_batch: int | None = None):
        reader = self.spark.readStream.schema(PRICE_UPDATES).option("pathGlobFilter", pattern)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream = reader.parquet(source_dir)
        writer = (stream.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if once else writer.trigger(
            processingTime="1 minute")
        return writer.start()

    def run_available(self, source_dir: str, pattern: str = "*.parquet",
                      files_per_batch: int | None = None) -> None:
        """Process everything available now, then stop."""
        query = self.start(source_dir, pattern, True, files_per_batch)
        query.awaitTermination()

    # -- results ------------------------------------------------------------
    def latest(self, years: tuple[int, int] | None = None) -> DataFrame:
        """One row per ticker and date whose last message is an upsert
        (only dates from the first to the last of ``years`` when given)."""
        if not kt.exists(self.spark, self.latest_path):
            return self.spark.createDataFrame([], _latest_schema())
        rows = self.spark.read.parquet(self.latest_path).drop(kt.BATCH)
        if years is not None:
            rows = rows.where(F.col("date").between(dt.date(years[0], 1, 1), dt.date(years[1], 12, 31)))
        return newest_messages(rows).where(kt.LIVE).select(*LATEST_COLUMNS)

    def ticker_year_stats(self) -> DataFrame:
        if not kt.exists(self.spark, self.stats_path):
            return self.spark.createDataFrame([], STATS_SCHEMA)
        return kt.read_live(self.spark, self.stats_path, ["ticker", "year"]).select(
            "ticker", F.col("year").cast("int").alias("year"), "price_change_pct", "min_price",
            "max_price", "avg_volume")

    def industry_year_change(self) -> DataFrame:
        if not kt.exists(self.spark, self.industry_path):
            return self.spark.createDataFrame([], INDUSTRY_SCHEMA)
        return kt.read_live(self.spark, self.industry_path, ["industry", "year"]).select(
            "industry", F.col("year").cast("int").alias("year"), "open_sum", "close_sum",
            "row_count", "industry_change_pct")


def _latest_schema():
    from pyspark.sql import types as T
    fields = [f for f in PRICE_UPDATES.fields if f.name in LATEST_COLUMNS]
    by_name = {f.name: f for f in fields}
    return T.StructType([by_name[c] for c in LATEST_COLUMNS])


# The final state of the feed stream stated in SQL over a ``price_updates`` view
# and a ``stock_list`` view (DuckDB dialect): the last message per ticker and day.
_LAST_UPSERTS_SQL = """
last AS (
  SELECT ticker, date,
         arg_max(struct_pack(action := action, open := open, close := close,
                             adj_close := adj_close, low := low, high := high, volume := volume,
                             received_at := received_at, update_id := update_id),
                 struct_pack(t := received_at, u := update_id)) AS m
  FROM price_updates GROUP BY ticker, date),
latest AS (
  SELECT ticker, date, m.open AS open, m.close AS close, m.adj_close AS adj_close, m.low AS low,
         m.high AS high, m.volume AS volume, m.received_at AS received_at,
         m.update_id AS update_id
  FROM last WHERE m.action = 'upsert')"""

STREAM_LATEST_PRICES_SQL = "WITH " + _LAST_UPSERTS_SQL + "\nSELECT * FROM latest\n"

STREAM_TICKER_YEAR_STATS_SQL = "WITH " + _LAST_UPSERTS_SQL + """,
g AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year,
         min(CASE WHEN close IS NOT NULL THEN struct_pack(d := date, c := close) END) AS f,
         max(CASE WHEN close IS NOT NULL THEN struct_pack(d := date, c := close) END) AS l,
         min(low) AS min_price, max(high) AS max_price,
         avg(CAST(volume AS DECIMAL(38,0))) AS v
  FROM latest GROUP BY ALL)
SELECT ticker, year,
       CASE WHEN f.c = 0 THEN NULL
            ELSE round((CAST(l.c AS DECIMAL(38,18)) - CAST(f.c AS DECIMAL(38,18))) * 100
                       / CAST(f.c AS DECIMAL(38,18)), 1) + 0.0 END AS price_change_pct,
       min_price, max_price, round(v, 1) + 0.0 AS avg_volume
FROM g
"""


def _industry_sql() -> str:
    from tickerlens.operators.prepare import _clean_sql, _missing_sql

    industries = (f"SELECT DISTINCT {_clean_sql('ticker')} AS ticker, "
                  f"{_missing_sql(_clean_sql('industry'))} AS industry FROM stock_list")
    return "WITH " + _LAST_UPSERTS_SQL + f""",
ind AS (SELECT * FROM ({industries}) WHERE industry IS NOT NULL)
SELECT industry, CAST(year(date) AS INTEGER) AS year,
       CAST(sum(CAST(open AS DECIMAL(38,18))) AS DOUBLE) AS open_sum,
       CAST(sum(CAST(close AS DECIMAL(38,18))) AS DOUBLE) AS close_sum,
       count(*) AS row_count,
       CASE WHEN sum(CAST(open AS DECIMAL(38,18))) = 0 THEN NULL
            ELSE round((sum(CAST(close AS DECIMAL(38,18))) - sum(CAST(open AS DECIMAL(38,18))))
                       * 100 / sum(CAST(open AS DECIMAL(38,18))), 1) + 0.0 END
         AS industry_change_pct
FROM latest JOIN ind USING (ticker)
GROUP BY ALL
"""


STREAM_INDUSTRY_YEAR_CHANGE_SQL = _industry_sql()
