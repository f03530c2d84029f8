"""A ticker holding a third of all rows changes nothing about correctness."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import duck_rows, rows_of
from tickerlens.operators import industries, tickers, trends
from tickerlens.plans import queries as q
from tickerlens.sources import tables


def test_hot_ticker(spark, sf001, tmp_path):
    quotes = tables.daily_quotes(spark, sf001)
    hot = quotes.groupBy("ticker").count().orderBy(F.col("count").desc(), "ticker").first()[0]
    hot_rows = quotes.where(F.col("ticker") == hot)
    copies = max(1, quotes.count() // (2 * hot_rows.count()))
    # made-up skew: the busiest ticker's rows repeated until they are a third of the table
    skewed = quotes.unionByName(
        hot_rows.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("_k"))
    folder = str(tmp_path)
    skewed.write.parquet(f"{folder}/daily_quotes.parquet")
    total = spark.read.parquet(f"{folder}/daily_quotes.parquet")
    share = total.where(F.col("ticker") == hot).count() / total.count()
    assert share > 0.3
    for query, sql in ((q.ticker_year_stats, tickers.TICKER_YEAR_STATS_SQL),
                       (q.industry_report, industries.INDUSTRY_REPORT_SQL),
                       (q.change_buckets, trends.CHANGE_BUCKETS_SQL)):
        _, expected = duck_rows(sql, folder, ["daily_quotes"])
        assert rows_of(query(spark, folder)) == expected
