"""Exact-size uniform samples without replacement, all sizes in two scans.

For each sample every row gets a seeded uniform key, and the ``n`` rows with the
smallest keys are the sample.  So each row, repeats counted separately, is equally
likely, sizes are exact, and the same seed gives the same sample over the same input.

The first scan counts keys by their leading bits, for all samples at once.  These
counts tell up to which keys the rows surely belong to a sample, and how many more
come from the one range of keys that the sample ends in.  The second scan picks the
rows; only that range, a tiny share of the input, is ranked.
"""

from __future__ import annotations

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of keys that are counted, as bits, and tasks that share the sure rows.
RANGE_BITS, SPREAD = 16, 256
_PLACE, _PICK = "_sample_place", "_sample_pick"


def _placed(df: DataFrame) -> DataFrame:
    """Add the row's place: its file within the table, and its place in that file.

    That place does not depend on how the file is split among tasks, nor on where
    the table is stored.  Rows that come from no file are told apart by their
    partition and place in it.
    """
    path = F.col("_metadata.file_path")
    in_table = F.regexp_extract(path, r"((?:[^/=]+=[^/]*/)*[^/]+)$", 1)
    place = F.struct(in_table.alias("file"), F.col("_metadata.row_index").alias("row"), path.alias("path"))
    try:
        df.select(place)
    except AnalysisException:
        none = F.lit("")
        place = F.struct(none.alias("file"), F.monotonically_increasing_id().alias("row"), none.alias("path"))
    return df.withColumn(_PLACE, place)


def _key(seed: int) -> Column:
    return F.xxhash64(f"{_PLACE}.file", f"{_PLACE}.row", F.lit(seed))


def _range(key: Column) -> Column:
    """The number of the range that a key lies in, from 0."""
    return F.shiftright(key, 64 - RANGE_BITS) + (1 << (RANGE_BITS - 1))


def _samples(df: DataFrame, wanted: list[tuple[int, int]]) -> DataFrame:
    """Samples of the wanted (size, seed) pairs, each row with the number of its sample in ``_PICK``."""
    placed = _placed(df)
    numbered = F.explode(F.array(*[F.struct(F.lit(i).alias("sample"), _range(_key(seed)).alias("range"))
                                   for i, (_, seed) in enumerate(wanted)]))
    counts = placed.select(numbered.alias("k")).groupBy("k.sample", "k.range").count().toArrow()
    sample, at, count = (counts[name].to_numpy() for name in ("sample", "range", "count"))
    picks = []
    for i, (size, seed) in enumerate(wanted):
        seen = np.bincount(at[sample == i], count[sample == i], 1 << RANGE_BITS).astype(np.int64)
        last = int(np.searchsorted(np.cumsum(seen), size))
        left = int(size - seen[:last].sum())
        key = _key(seed)
        picks.append(F.when(_range(key) <= last, F.struct(
            F.lit(i).alias("sample"), (_range(key) == last).alias("ranked"), key.alias("key"), F.lit(left).alias("left"))))
    picked = placed.select("*", F.explode(F.array_compact(F.array(*picks))).alias(_PICK))
    share = F.when(F.col(f"{_PICK}.ranked"), F.lit(-1)).otherwise(F.pmod(F.col(f"{_PICK}.key"), F.lit(SPREAD)))
    order = Window.partitionBy(f"{_PICK}.sample", share).orderBy(f"{_PICK}.key", f"{_PLACE}.path", f"{_PLACE}.row")
    return (picked.withColumn("_sample_rank", F.row_number().over(order))
            .where(~F.col(f"{_PICK}.ranked") | (F.col("_sample_rank") <= F.col(f"{_PICK}.left"))))


def sample_exact(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, count)`` rows of ``df``, drawn uniformly without replacement."""
    return _samples(df, [(n, seed)]).select(*df.columns)


def sample_sizes(df: DataFrame, sizes: list[int], seed: int = 42) -> DataFrame:
    """One independent exact sample per size, tagged with ``sample_size``."""
    # each size gets its own seed (spaced by a prime), so sizes are independent
    chosen = _samples(df, [(n, seed + 7919 * (i + 1)) for i, n in enumerate(sizes)])
    size = F.element_at(F.array(*[F.lit(n) for n in sizes]), F.col(f"{_PICK}.sample") + 1)
    return chosen.select(size.cast("int").alias("sample_size"), *df.columns)
