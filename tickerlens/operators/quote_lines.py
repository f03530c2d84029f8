"""Validate raw merged-quote CSV lines and type the valid ones.

Lines are split with Spark's own CSV parser (``from_csv``), which reads quoted
fields with doubled inner quotes; empty fields come back as null and are
treated as empty text.  The parser counts the fields as well: a marker is added
as one more field, and it must come back in the place after the last one.  Every rule is a column expression, so the whole
check runs in the JVM with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.functions import strip_space

HEADER = "ticker,open,close,low,high,volume,date,name,sector,industry"
FIELDS = ["ticker", "open", "close", "low", "high", "volume", "date", "name", "sector",
          "industry"]
# Text that stands for a missing number.
NULL_LIKE = ("", "N/A", "NaN", "null")
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGRAL = r"^[+-]?[0-9]+(\.0*)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_MARKER = "\u0001"
_CSV_SCHEMA = ", ".join(f"f{i} string" for i in range(len(FIELDS) + 1))
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Reject reasons, in the order the rules are checked; a line gets the first it breaks.
REASONS = ("field_count", "ticker", "number", "volume", "date")


def normalise_lines(lines: DataFrame) -> DataFrame:
    """Drop one trailing carriage return, and a byte-order mark on line 1."""
    text = F.regexp_replace("line", "\r\\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    return lines.withColumn("line", text)


def _fields() -> dict[str, Column]:
    return {name: F.coalesce(F.col(f"_f.f{i}"), F.lit("")) for i, name in enumerate(FIELDS)}


def _null_like(c: Column) -> Column:
    return c.isin(*NULL_LIKE)


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank, non-header line with its parsed fields and the first
    rule it breaks (``reason`` is null for a valid line).

    Each stage's values come out of a generator (``inline``), which Catalyst
    does not fold into later projections, so every line is normalised and
    parsed once however many rules read its fields.
    """
    kept = normalise_lines(lines)
    kept = kept.select("file_name", "line_no", F.inline(F.array(F.struct(F.col("line")))))
    kept = kept.where((strip_space("line") != "") & (F.col("line") != HEADER))
    parsed = kept.select("file_name", "line_no", "line", F.inline(F.array(F.struct(
        F.from_csv(F.concat("line", F.lit("," + _MARKER)), _CSV_SCHEMA, _CSV_OPTIONS).alias("_f")))))
    f = _fields()
    with_ticker = parsed.select("*", F.inline(F.array(F.struct(
        strip_space(f["ticker"]).alias("_ticker")))))
    ticker = F.col("_ticker")
    bad_number = F.lit(False)
    for name in ("open", "close", "low", "high"):
        ok = _null_like(f[name]) | f[name].rlike(_DECIMAL)
        bad_number = bad_number | ~ok
    volume_ok = _null_like(f["volume"]) | (
        f["volume"].rlike(_INTEGRAL)
        & F.regexp_replace(f["volume"], r"\.0*$", "").try_cast("long").isNotNull())
    date_ok = f["date"].rlike(_DATE) & F.try_to_date(f["date"], "yyyy-MM-dd").isNotNull()
    reason = (F.when(~F.col(f"_f.f{len(FIELDS)}").eqNullSafe(F.lit(_MARKER)), "field_count")
              .when(ticker == "", "ticker")
              .when(bad_number, "number")
              .when(~volume_ok, "volume")
              .when(~date_ok, "date"))
    return with_ticker.withColumn("reason", reason)


def _number(c: Column, type_name: str) -> Column:
    return F.when(_null_like(c), F.lit(None).cast(type_name)).otherwise(c.try_cast(type_name))


def typed_rows(checked: DataFrame) -> DataFrame:
    """Typed quote rows of the valid lines."""
    valid = checked.where(F.col("reason").isNull())
    f = _fields()
    volume = F.when(_null_like(f["volume"]), F.lit(None).cast("long")).otherwise(
        F.regexp_replace(f["volume"], r"\.0*$", "").try_cast("long"))
    return valid.select(
        "file_name", "line_no",
        F.col("_ticker").alias("ticker"),
        _number(f["open"], "double").alias("open"),
        _number(f["close"], "double").alias("close"),
        _number(f["low"], "double").alias("low"),
        _number(f["high"], "double").alias("high"),
        volume.alias("volume"),
        F.to_date(f["date"], "yyyy-MM-dd").alias("date"),
        *[F.nullif(f[n], F.lit("")).alias(n) for n in ("name", "sector", "industry")])


def rejected_rows(checked: DataFrame) -> DataFrame:
    """The invalid lines with the first rule each breaks."""
    return checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line",
                                                              "reason")


def parse_quote_lines(lines: DataFrame) -> DataFrame:
    """Typed rows for the valid lines of ``file_name, line_no, line`` input."""
    return typed_rows(checked_lines(lines))


def quote_line_rejects(lines: DataFrame) -> DataFrame:
    """The rejected lines of ``file_name, line_no, line`` input, with reasons."""
    return rejected_rows(checked_lines(lines))
