"""Exact arithmetic for sums, ratios and means.

Prices arrive as doubles.  Summing doubles depends on the order of the
additions, and a rounded change is a grouping key in the trend reports, so
sums are taken over ``decimal(38,18)`` values, which are exact and
order-independent.  Ratios are taken between whole numbers and rounded half
away from zero, so no intermediate rounding can move a value across a boundary.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type for exact sums of prices, and for whole numbers.
EXACT = "decimal(38,18)"
WHOLE = "decimal(38,0)"
# Sums from 1e15 on are compared by 12 decimals instead of 18, so that their ratio
# can be scaled.  A double of that size holds no more than one decimal.
LARGE, DROPPED = Decimal(10 ** 33), 10 ** 6


def exact(col: Column | str) -> Column:
    """The value as an exact decimal, ready for order-independent sums.

    A price of 1e20 or more does not fit and counts as missing.
    """
    return (F.col(col) if isinstance(col, str) else col).try_cast(EXACT)


def _whole(value: Column) -> Column:
    """A ``decimal(38,18)`` value times 10**18, as a whole number.

    The parts before and after the point are scaled by themselves, because the
    type of a product would leave no room for all digits of both.
    """
    scale = F.lit(10 ** 18).cast("decimal(19,0)")
    after = value % F.lit(1).cast("decimal(1,0)")
    before = (value - after).cast("decimal(20,0)")
    return (before * scale).cast(WHOLE) + (after.cast("decimal(18,18)") * scale).cast(WHOLE)


def round_ratio(num: Column, den: Column, scale: int = 1, on_zero: str = "null") -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, as a double.

    Both inputs are whole numbers.  When ``den`` is zero the result is null, or
    ``0.0`` with ``on_zero='zero'``; otherwise it is null when either is null.
    """
    factor = 10 ** scale
    twice = F.nullif(F.abs(den).cast(WHOLE) * F.lit(2), F.lit(0).cast(WHOLE)).cast(WHOLE)
    # units = floor(|num| * factor / |den| + 1/2)
    total = (F.abs(num).cast(WHOLE) * F.lit(2 * factor)).cast(WHOLE) + F.abs(den).cast(WHOLE)
    units = ((total - total % twice).cast(WHOLE) / twice).cast("double")
    magnitude = units / F.lit(float(factor))
    negative = (num < 0) != (den < 0)
    value = F.when(negative & (units != 0), -magnitude).otherwise(magnitude)
    zero = F.lit(0.0) if on_zero == "zero" else F.lit(None).cast("double")
    return F.when(den == 0, zero).when(den.isNotNull() & num.isNotNull(), value)


def pct_change(start: Column, end: Column, scale: int = 1, on_zero: str = "null") -> Column:
    """``(end - start) / start x 100`` rounded half away from zero, as a double."""
    s = _whole(start.try_cast(EXACT))
    e = _whole(end.try_cast(EXACT))
    large = F.greatest(F.abs(s), F.abs(e)) >= F.lit(LARGE)
    unit = F.lit(DROPPED).cast("decimal(7,0)")
    s, e = (F.when(large, ((x - x % unit) / unit).cast(WHOLE)).otherwise(x) for x in (s, e))
    return round_ratio((e - s).cast(WHOLE) * F.lit(100), s, scale, on_zero)


def rounded_mean(total: Column, count: Column, scale: int = 1) -> Column:
    """``total / count`` rounded half away from zero; null when ``count`` is 0."""
    return round_ratio(total.cast("decimal(38,0)"), count.cast("decimal(38,0)"), scale)
