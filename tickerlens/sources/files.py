"""CSV and text sinks and sources.

CSV uses RFC 4180 quoting: a field holding a comma or quote is quoted with
inner quotes doubled; null is an empty field and ``''`` a quoted empty
string.  Output is a folder of part files written in parallel; a single file
is produced only on request, through one task.  Writers refuse to replace an
existing folder unless the caller passes ``mode='overwrite'``.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.functions import plain_number
from tickerlens.schemas import QUOTES

#: Rows of one CSV file.  Text may hold line breaks, so a file is read by one task.
FILE_ROWS = 1_000_000

# Writing: null is an empty field and '' a quoted empty string.
CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
                     "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false"}
# Reading: an unquoted empty field is null and a quoted empty field is ''.  The
# null marker is set to a character that never occurs in text, because with
# the default marker the reader would turn both kinds of empty field into null.
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "\u0000",
                    "emptyValue": "", "multiLine": "true"}


def _plain(df: DataFrame) -> DataFrame:
    """Doubles as plain-notation text, so no value is written with an exponent."""
    return df.withColumns({f.name: plain_number(f.name) for f in df.schema.fields
                           if isinstance(f.dataType, (T.DoubleType, T.FloatType))})


def parquet_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a readable Parquet dataset (on any file system)."""
    from pyspark.sql.utils import AnalysisException

    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header to the folder ``path``."""
    out = _plain(df)
    writer = out.coalesce(1).write if single_file else out.write.option("maxRecordsPerFile", FILE_ROWS)
    writer.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header; typed by ``schema`` or inferred when none is given."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column string DataFrame as text files, one line per row."""
    lines.write.mode(mode).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def _cells(line: Column) -> Column:
    """The column names in a header line, without quotes, outer space or a byte-order mark."""
    return F.transform(F.split(F.regexp_replace(line, "^\ufeff", ""), ","),
                       lambda cell: F.regexp_replace(cell, r'^[\s"]+|[\s"]+$', ""))


def _files_by_header(spark: SparkSession, path: str, names: list[str]) -> list[list[str]]:
    """The CSV files below ``path``, grouped by their header line.

    A header is a line that names all columns.  This reads the lines as plain
    text; only file names reach the Spark driver, which lists them anyway.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
    wanted = F.array(*map(F.lit, names))
    headers = lines.where(F.contains("value", F.lit(names[0])) & (F.size(F.array_except(wanted, _cells(F.col("value")))) == 0))
    found = headers.groupBy(F.array_join(_cells(F.col("value")), ",").alias("header")).agg(
        F.sort_array(F.collect_set("file")).alias("files")).orderBy("header").collect()
    if not found:
        raise ValueError(f"no CSV file in {path} has a header that names {', '.join(names)}")
    return [[unquote(file) for file in row["files"]] for row in found]


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the CSV file or files at ``path`` into ``schema``.

    Columns are bound by the header of each file, whatever their order, and
    further columns are left out.  Values are read as text and cast with
    ``try_cast``, so a malformed number or date becomes null instead of failing
    the job.  A whole number may be written as ``123.0``; what is no whole number
    becomes null.  An empty field is null and a quoted empty one ``''``.
    """
    def typed(name: str, kind: T.DataType) -> Column:
        if isinstance(kind, T.LongType):
            return F.regexp_replace(name, r"\.0*$", "").try_cast("long").alias(name)
        return F.col(name).alias(name) if isinstance(kind, T.StringType) else F.col(name).try_cast(kind).alias(name)

    groups = _files_by_header(spark, path, schema.fieldNames())
    parts = []
    for group in groups:
        # Files with one and the same header need no list of names.
        raw = spark.read.options(**CSV_READ_OPTIONS).csv(path if len(groups) == 1 else group)
        named = raw.toDF(*[name.strip(' \t"\ufeff') for name in raw.columns])
        parts.append(named.select(*[typed(field.name, field.dataType) for field in schema.fields]))
    return reduce(DataFrame.unionByName, parts)


def read_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Read merged quote CSV files into the quotes schema (see :func:`read_typed_csv`)."""
    return read_typed_csv(spark, path, QUOTES)
