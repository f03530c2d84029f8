"""Read the stock tables from a folder of Parquet files.

Each table is stored as ``<folder>/<name>.parquet`` (a file or a folder of
part files).  Reads are lazy: Catalyst prunes columns and pushes filters into
the Parquet scan of whatever the caller selects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

DAILY_QUOTES = "daily_quotes"
STOCK_PRICES = "stock_prices"
STOCK_LIST = "stock_list"
PRICE_UPDATES = "price_updates"
QUOTE_LINES = "quote_lines"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def stream_path(folder: str, name: str) -> str:
    """The table's path for a file stream, whether it is one file or a folder of them.

    A stream takes a single file only by a pattern, so the last letter is one.
    """
    return table_path(folder, name)[:-1] + "[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def daily_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Merged quote history: ticker, prices, volume, date and company fields."""
    return read_table(spark, folder, DAILY_QUOTES)


def stock_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Raw price file: ticker, open, close, adj_close, low, high, volume, date."""
    return read_table(spark, folder, STOCK_PRICES)


def stock_list(spark: SparkSession, folder: str) -> DataFrame:
    """Raw company list: ticker, exchange, name, sector, industry."""
    return read_table(spark, folder, STOCK_LIST)


def price_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Price feed messages (upserts and deletes) with arrival times."""
    return read_table(spark, folder, PRICE_UPDATES)


def quote_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV lines of merged quote files: file_name, line_no, line."""
    return read_table(spark, folder, QUOTE_LINES)
