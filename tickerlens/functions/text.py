"""Text cleaning and rendering expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it: Unicode White_Space plus
# the four information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_OUTER_WS = rf"(?U)^{_WS}+|{_WS}+\z"
_OUTER_QUOTES = r'^"+|"+\z'

# Values that mean "missing" in the raw company list.
MISSING_TEXT = ("", "N/A")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(_c(col), _OUTER_WS, "")


def clean_text(col: Column | str) -> Column:
    """Strip outer white space, then all outer double quotes, then delete every comma.

    There is no second trim, so ``'" BETA "'`` becomes ``' BETA '``; null stays null.
    """
    stripped = strip_space(col)
    unquoted = F.regexp_replace(stripped, _OUTER_QUOTES, "")
    return F.regexp_replace(unquoted, ",", "")


def missing_to_null(col: Column | str, missing: tuple[str, ...] = MISSING_TEXT) -> Column:
    """Null where the text is one of the ``missing`` markers."""
    c = _c(col)
    return F.when(c.isin(*missing), F.lit(None).cast("string")).otherwise(c)


def label_missing(col: Column | str, label: str = "NA") -> Column:
    """Replace a null or empty value with ``label``."""
    return F.coalesce(F.nullif(_c(col), F.lit("")), F.lit(label))


def plain_number(col: Column | str, null_text: str | None = None) -> Column:
    """A double written in plain notation with the shortest digits Spark gives it.

    Spark writes doubles with round-trip digits but switches to exponent
    notation (``d.dddE±n``) outside ``[1e-3, 1e7)``; those are rewritten by
    moving the decimal point in the digit string, so no value is converted
    again.  At least one decimal is kept (``13.0``).
    """
    short = _c(col).cast("string")
    pattern = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(short, pattern, 1)
    digits = F.concat(F.regexp_extract(short, pattern, 2), F.regexp_extract(short, pattern, 3))
    point = F.regexp_extract(short, pattern, 4).cast("int") + 1
    size = F.length(digits)
    whole = F.when(point >= size, F.concat(digits, F.repeat(F.lit("0"), point - size))) \
        .when(point <= 0, F.lit("0")) \
        .otherwise(F.substring(digits, 1, point))
    fraction = F.when(point >= size, F.lit("")) \
        .when(point <= 0, F.concat(F.repeat(F.lit("0"), -point), digits)) \
        .otherwise(F.substring(digits, point + 1, size))
    fraction = F.regexp_replace(fraction, r"0+\z", "")
    fraction = F.when(fraction == "", F.lit("0")).otherwise(fraction)
    expanded = F.concat(sign, whole, F.lit("."), fraction)
    text = F.when(F.instr(short, "E") > 0, expanded).otherwise(short)
    if null_text is not None:
        text = F.coalesce(text, F.lit(null_text))
    return text
