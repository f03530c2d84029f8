"""Streaming ingest of raw quote CSV lines.

Lines are validated as they arrive (the same column rules as the batch
parser).  Each micro-batch writes its valid rows and its rejects into a
partition named by the batch id; a replayed batch overwrites its own
partition, so a restart neither loses nor duplicates rows.  Lines whose
(file_name, line_no) an earlier batch already stored are skipped, so a file
delivered twice is ingested once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators.quote_lines import checked_lines, rejected_rows, typed_rows
from tickerlens.schemas import QUOTE_LINES
from tickerlens.session import checkpoint_root
from tickerlens.streaming import keyed_table as kt

BATCH = "batch_id"
ROW_SCHEMA = ("file_name string, line_no bigint, ticker string, open double, close double, "
              "low double, high double, volume bigint, date date, name string, sector string, "
              "industry string")
REJECT_SCHEMA = "file_name string, line_no bigint, line string, reason string"
KEY = ["file_name", "line_no"]


class LineIngest:
    """Validated quote rows and quarantined lines kept below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows_path = f"{root}/quotes"
        self.rejects_path = f"{root}/rejects"
        self.checkpoint = f"{root}/_checkpoint"

    def _earlier_keys(self, path: str, batch_id: int, files: DataFrame) -> DataFrame | None:
        if not kt.exists(self.spark, path):
            return None
        stored = self.spark.read.parquet(path).where(F.col(BATCH) != batch_id)
        return stored.join(files, "file_name", "left_semi").select(*KEY)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.dropDuplicates(KEY)
        files = lines.select("file_name").distinct()
        for path in (self.rows_path, self.rejects_path):
            earlier = self._earlier_keys(path, batch_id, files)
            if earlier is not None:
                lines = lines.join(earlier, KEY, "left_anti")
        checkpoint_root(self.spark)
        checked = checked_lines(lines).checkpoint(eager=True)
        for frame, path in ((typed_rows(checked), self.rows_path),
                            (rejected_rows(checked), self.rejects_path)):
            (frame.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))

    def start(self, source_dir: str, pattern: str = "*.parquet", once: bool = True,
              files_per_batch: int | None = None):
        reader = self.spark.readStream.schema(QUOTE_LINES).option("pathGlobFilter", pattern)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (reader.parquet(source_dir).writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if once else writer.trigger(
            processingTime="1 minute")
        return writer.start()

    def run_available(self, source_dir: str, pattern: str = "*.parquet",
                      files_per_batch: int | None = None) -> None:
        self.start(source_dir, pattern, True, files_per_batch).awaitTermination()

    def rows(self) -> DataFrame:
        """The typed rows appended so far."""
        if not kt.exists(self.spark, self.rows_path):
            return self.spark.createDataFrame([], ROW_SCHEMA)
        return self.spark.read.parquet(self.rows_path).drop(BATCH)

    def rejects(self) -> DataFrame:
        """The quarantined lines so far, with reasons."""
        if not kt.exists(self.spark, self.rejects_path):
            return self.spark.createDataFrame([], REJECT_SCHEMA)
        return self.spark.read.parquet(self.rejects_path).drop(BATCH)
