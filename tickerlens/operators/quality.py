"""A quality gate for merged quotes: which rows are faulty, and why.

Conflicting rows are found by fingerprints.  One aggregation per ticker and date
keeps the smallest and largest fingerprint of its rows; where they differ, the rows
do.  Only those ticker-days are joined back, so rows are never gathered by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.schemas import QUOTE_COLUMNS

KEY = ["ticker", "date"]
NUMBERS = ["open", "close", "low", "high", "volume"]


def _fingerprint(columns: list[str], seed: int) -> Column:
    """A hash of the values and of which ones are null (the hash alone skips nulls)."""
    return F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns])


def conflicting_days(quotes: DataFrame) -> DataFrame:
    """The tickers and dates whose rows differ in any other column; a null equals a null."""
    others = [c for c in QUOTE_COLUMNS if c not in KEY]
    prints = quotes.select(*KEY, _fingerprint(others, 1).alias("a"), _fingerprint(others, 2).alias("b"))
    spans = prints.groupBy(*KEY).agg(F.min("a").alias("a0"), F.max("a").alias("a1"),
                                     F.min("b").alias("b0"), F.max("b").alias("b1"))
    return spans.where("a0 <> a1 or b0 <> b1").select(*KEY)


def with_reasons(quotes: DataFrame) -> DataFrame:
    """Every row with ``reasons``, the rules it breaks in ascending order; none for a sound row.

    * ``conflict``: another row has the same ticker and date but differs elsewhere
    * ``missing``: a price or the volume is null
    * ``range``: low is above high, or open or close lies outside both
    """
    conflicts = conflicting_days(quotes).withColumn("conflict", F.lit(True))
    low, high = F.col("low"), F.col("high")
    outside = [low > high, *[(F.col(c) < low) | (F.col(c) > high) for c in ("open", "close")]]
    broken = {
        "conflict": F.col("conflict"),
        "missing": F.greatest(*[F.col(c).isNull() for c in NUMBERS]),
        "range": F.greatest(*[F.coalesce(test, F.lit(False)) for test in outside]),
    }
    reasons = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in sorted(broken.items())]))
    return quotes.join(conflicts, KEY, "left").select(*QUOTE_COLUMNS, reasons.alias("reasons"))


def faulty_quotes(checked: DataFrame) -> DataFrame:
    """The rows that break a rule, with their reasons."""
    return checked.where(F.size("reasons") > 0)


def sound_quotes(checked: DataFrame) -> DataFrame:
    """The rows that break no rule, with the columns of the quotes."""
    return checked.where(F.size("reasons") == 0).select(*QUOTE_COLUMNS)


# The faulty rows in SQL over a ``daily_quotes`` view (DuckDB dialect).
FAULTY_QUOTES_SQL = """
WITH conflicts AS (
  SELECT ticker, date, true AS conflict FROM (SELECT DISTINCT * FROM daily_quotes)
  GROUP BY ticker, date HAVING count(*) > 1)
SELECT * FROM (
  SELECT ticker, open, close, low, high, volume, date, name, sector, industry,
         list_filter([CASE WHEN conflict THEN 'conflict' END,
                      CASE WHEN open IS NULL OR close IS NULL OR low IS NULL OR high IS NULL
                             OR volume IS NULL THEN 'missing' END,
                      CASE WHEN low > high OR open NOT BETWEEN low AND high
                             OR close NOT BETWEEN low AND high OR open < low OR open > high
                             OR close < low OR close > high THEN 'range' END],
                     lambda r: r IS NOT NULL) AS reasons
  FROM daily_quotes LEFT JOIN conflicts USING (ticker, date))
WHERE len(reasons) > 0
"""
