"""A bit table of fixed size that says which keys may be in a set.

It is small enough to send to every worker however large the set is, and lets
tasks leave out most rows before a join or a shuffle.  It never leaves out a
key of the set; the few others that pass are sorted out by what comes next.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a table (16 MB).
BITS = 1 << 27


def bit_table(keys: DataFrame, column: str) -> np.ndarray:
    """The table of the integers in ``column``, put together by Spark."""
    bit = F.pmod(F.col(column).cast("long"), F.lit(BITS))
    found = (keys.where(F.col(column).isNotNull()).select(bit.alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow())
    table = np.zeros(BITS // 64, np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def in_table(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each integer may be among the keys of the table."""
    bit = np.mod(keys.astype(np.int64), BITS)
    return ((table[bit >> 6] >> (bit & 63).astype(np.uint64)) & np.uint64(1)).astype(bool)
