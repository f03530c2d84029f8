"""Catalog tables: declare with a fixed schema, overwrite, replace, drop.

Tables are declared with an explicit location, so their files outlive the
session and a later session (or a catalog that was reset) finds them again
instead of colliding with a left-over managed folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                 fmt: str = "parquet") -> None:
    """Declare ``name`` with ``schema`` at ``location`` unless it already exists."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt} LOCATION '{location}'")


def overwrite_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Replace the content of the declared table ``name`` with ``df`` (by column name)."""
    columns = spark.table(name).columns
    df.select(*columns).write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def save_table(df: DataFrame, name: str, location: str, mode: str = "overwrite") -> DataFrame:
    """``CREATE TABLE AS SELECT`` at ``location``; ``mode`` is ``overwrite``
    (replace an older table), ``ignore`` or ``error``."""
    df.write.mode(mode).option("path", location).saveAsTable(name)
    spark = df.sparkSession
    spark.catalog.refreshTable(name)
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def register_views(**frames: DataFrame) -> None:
    """Name DataFrames as temporary views so SQL (with CTEs) can query them."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
