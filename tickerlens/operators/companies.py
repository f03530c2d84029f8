"""Which tickers belong to one company: share classes, renamed symbols and shared names.

Tickers and names form a graph with a link for each row of the company list, and a
company is everything that hangs together.  The graph is contracted in rounds.
Each round puts its nodes in an order drawn anew, and every node joins the first of
its neighbours and itself.  That leaves a fraction of the nodes whatever the
graph's shape, so long chains take few rounds as well as large groups do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.functions import clean_text
from tickerlens.operators.industries import present
from tickerlens.operators.prepare import COMPANIES_SQL, clean_companies
from tickerlens.session import checkpoint_root


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``part`` for every node of ``links`` (text columns ``a`` and ``b``).

    Two nodes have the same ``part``, one of its own nodes, when a path joins them.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b")
    links = links.union(links.select("b", "a")).distinct().checkpoint()
    parts, step = links.select(F.col("a").alias("node"), F.col("a").alias("part")).distinct(), 0
    while not links.isEmpty():
        step += 1

        def ranked(name: str, number: int = step) -> Column:
            return F.struct(F.xxhash64(name, F.lit(number)).alias("order"), F.col(name).alias("node"))

        joined = links.groupBy("a").agg(F.min(ranked("b")).alias("first")).select(
            "a", F.least("first", ranked("a"))["node"].alias("to")).checkpoint()
        parts = parts.join(joined, parts["part"] == joined["a"], "left").select(
            "node", F.coalesce("to", "part").alias("part")).checkpoint()
        halfway = links.join(joined, "a").select(F.col("b").alias("a"), F.col("to").alias("from"))
        links = halfway.join(joined, "a").select(F.col("from").alias("a"), F.col("to").alias("b")).where(
            "a <> b").distinct().checkpoint()
    return parts


def company_groups(companies: DataFrame) -> DataFrame:
    """One row per company: ``company_id`` (its smallest ticker), ``tickers``, ``names`` and ``industries``.

    Texts are cleaned first.  Two tickers belong together when they share a name,
    also through further tickers and names.  A missing name links nothing.  The
    lists are ascending and hold each value once; a row without a ticker is left out.
    """
    rows = clean_companies(companies).where("ticker IS NOT NULL").select("ticker", "name", "industry").distinct()
    # A ticker and a name can be the same text, so each kind of node gets a prefix.
    ticker, name = F.concat(F.lit("t"), "ticker"), F.concat(F.lit("n"), "name")
    parts = connected(rows.where("name IS NOT NULL").select(ticker.alias("a"), name.alias("b")))
    grouped = rows.join(parts, ticker == F.col("node"), "left").groupBy(F.coalesce("part", ticker).alias("part"))

    def values(column: str) -> Column:
        return F.sort_array(F.collect_set(column))

    return grouped.agg(F.min("ticker").alias("company_id"), values("ticker").alias("tickers"),
                       values("name").alias("names"), values("industry").alias("industries")).drop("part")


def companies_per_industry(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Per industry of the quotes: distinct ``tickers``, and the ``companies`` behind them.

    A ticker that the company list lacks counts as a company of its own.
    """
    members = company_groups(companies).select("company_id", F.explode("tickers").alias("member"))
    traded = quotes.where(present("industry")).select("industry", clean_text("ticker").alias("ticker")).distinct()
    known = traded.join(members, F.col("ticker") == F.col("member"), "left")
    return known.groupBy("industry").agg(F.count("ticker").alias("tickers"),
                                         F.countDistinct(F.coalesce("company_id", "ticker")).alias("companies"))


# The companies in SQL (DuckDB dialect): every ticker with all that it reaches, step by step.
COMPANY_GROUPS_SQL = f"""
WITH RECURSIVE listed AS (SELECT DISTINCT ticker, name, industry FROM ({COMPANIES_SQL}) WHERE ticker IS NOT NULL),
near AS (SELECT DISTINCT a.ticker AS a, b.ticker AS b FROM listed a JOIN listed b USING (name)),
reached AS (
  SELECT DISTINCT ticker AS a, ticker AS b FROM listed
  UNION
  SELECT r.a, n.b FROM reached r JOIN near n ON r.b = n.a),
company AS (SELECT a AS ticker, min(b) AS company_id FROM reached GROUP BY a)
SELECT company_id, list_sort(list(DISTINCT ticker)) AS tickers,
       coalesce(list_sort(list(DISTINCT name) FILTER (name IS NOT NULL)), []) AS names,
       coalesce(list_sort(list(DISTINCT industry) FILTER (industry IS NOT NULL)), []) AS industries
FROM listed JOIN company USING (ticker) GROUP BY company_id
"""
COMPANIES_PER_INDUSTRY_SQL = f"""
WITH members AS (SELECT company_id, unnest(tickers) AS ticker FROM ({COMPANY_GROUPS_SQL}))
SELECT industry, count(DISTINCT q.ticker) AS tickers, count(DISTINCT coalesce(company_id, q.ticker)) AS companies
FROM daily_quotes q LEFT JOIN members m ON q.ticker = m.ticker
WHERE industry <> '' GROUP BY industry
"""
