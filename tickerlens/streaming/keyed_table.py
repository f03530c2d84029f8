"""A Parquet table of keyed rows that only ever grows, one partition per micro-batch.

A batch writes the new state of the keys it changes into a partition of its own and
touches no other.  A reader takes, for each key, the row that comes last in a given
order.  A stop in the middle of a write can therefore damage only the batch being
written, and Structured Streaming processes that batch again: its partition is then
replaced as a whole.  Rows are never removed; a removal is a row that is not live.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.sources.files import parquet_exists

LIVE, BATCH = "_live", "_batch"


def exists(spark: SparkSession, path: str) -> bool:
    return parquet_exists(spark, path)


def append(path: str, changes: DataFrame, batch_id: int) -> None:
    """Write ``changes`` (rows with a boolean ``_live`` column) as the partition of one batch."""
    (changes.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str] = (BATCH,)) -> DataFrame:
    """The last row of each key, live or not, found in one aggregation with map-side combine."""
    others = [c for c in rows.columns if c not in keys and c not in order]
    last = rows.groupBy(*keys).agg(F.max(F.struct(*order, *others)).alias("_last"))
    return last.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in (*others, *order)])


def read_live(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current rows of the table by batch, removed ones left out."""
    return newest(spark.read.parquet(path), keys).where(LIVE).drop(LIVE, BATCH)
