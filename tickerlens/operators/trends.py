"""Job 3: industries (or tickers) whose yearly changes matched over consecutive years.

Matching on equal values is an equivalence relation, so over a given span of
years the industries that match are exactly those with the same sequence of
values -- their *signature*.  Instead of comparing industries pairwise, each
industry emits the signature of every span starting at each of its years
(at most Y(Y+1)/2 short rows for Y years), and a ``groupBy`` on
``(first year, signature)`` forms every group at once.  Windows over the
yearly changes are partitioned by industry and hold at most one row per year;
the other windows run over group rows (the spans of one member set, or the
buckets of one year), never over daily rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions import exact
from tickerlens.operators.industries import change_of, present
from tickerlens.operators.tickers import year_of
from tickerlens.session import checkpoint_root

TREND_FIRST_YEAR = 2000
GRID_LAST_YEAR = 2018


def yearly_changes(quotes: DataFrame, key: str = "industry", scale: int = 1,
                   first_year: int | None = TREND_FIRST_YEAR,
                   last_year: int | None = None) -> DataFrame:
    """Per ``key`` and year, the summed-close over summed-open change.

    Rows are limited by date literals, which reach the Parquet scan as pushed
    filters; for ``key='industry'`` rows with a null or empty industry are
    left out.  Columns: ``key, year, change_pct`` (null when the open sum is 0).
    """
    q = quotes
    if first_year is not None:
        q = q.where(F.col("date") >= F.lit(_dt.date(first_year, 1, 1)))
    if last_year is not None:
        q = q.where(F.col("date") <= F.lit(_dt.date(last_year, 12, 31)))
    if key == "industry":
        q = q.where(present("industry"))
    agg = q.groupBy(key, year_of().alias("year")).agg(
        F.try_sum(exact("open")).alias("open_sum"), F.try_sum(exact("close")).alias("close_sum"))
    return agg.select(key, "year", change_of(scale=scale).alias("change_pct"))


def _run_tails(changes: DataFrame, key: str) -> DataFrame:
    """Each known change with the values from its year to the end of its run of
    consecutive years (``tail``)."""
    known = changes.where(F.col("change_pct").isNotNull())
    by_key = Window.partitionBy(key).orderBy("year")
    known = known.withColumn("_run", F.col("year") - F.row_number().over(by_key))
    to_end = (Window.partitionBy(key, "_run").orderBy("year")
              .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return known.select(key, "year", F.collect_list("change_pct").over(to_end).alias("tail"))


def span_groups(changes: DataFrame, key: str = "industry", min_years: int = 3,
                max_years: int | None = None, min_members: int = 2) -> DataFrame:
    """Every span of at least ``min_years`` consecutive years and every set of at
    least ``min_members`` keys sharing one signature over it.

    Columns: ``first_year, last_year, signature, members`` (ascending).  Members
    are all keys with that signature, so a group is never a strict subset of
    the keys matching over its span.
    """
    groups = _spans(changes, key, min_years, max_years).groupBy("first_year", "signature").agg(
        F.sort_array(F.collect_list(key)).alias("members"))
    groups = groups.where(F.size("members") >= min_members)
    return groups.withColumn("last_year", F.col("first_year") + F.size("signature") - 1)


def _spans(changes: DataFrame, key: str, min_years: int, max_years: int | None) -> DataFrame:
    """Each key with its changes over every span of known consecutive years."""
    tails = _run_tails(changes, key).where(F.size("tail") >= min_years)
    upper = F.size("tail") if max_years is None else F.least(F.size("tail"), F.lit(max_years))
    spans = tails.select(key, "year", "tail",
                         F.explode(F.sequence(F.lit(min_years), upper)).alias("_len"))
    return spans.select(key, F.col("year").alias("first_year"),
                        F.slice("tail", 1, F.col("_len")).alias("signature"))


def _trend(first_year: Column, signature: Column) -> Column:
    return F.transform(signature, lambda v, i: F.struct(
        (first_year + i).cast("int").alias("year"), v.alias("change_pct")))


def _finish(groups: DataFrame, members_name: str) -> DataFrame:
    return groups.select(
        F.col("members").alias(members_name),
        F.col("first_year").cast("int").alias("first_year"),
        F.col("last_year").cast("int").alias("last_year"),
        _trend(F.col("first_year"), F.col("signature")).alias("trend"))


def trend_groups(changes: DataFrame, key: str = "industry", min_years: int = 3,
                 min_members: int = 2, mode: str = "maximal",
                 members_name: str = "industries") -> DataFrame:
    """Groups of keys whose changes were equal over consecutive years.

    ``mode='maximal'``: every set of keys that are exactly the keys sharing a
    run of at least ``min_years`` years, unless a longer run with the same
    members contains it.  ``mode='greedy'``: from each (year, change) shared by
    ``min_members`` keys, follow the lowest shared change of the next year
    while at least ``min_members`` keys remain, keep paths of ``min_years`` or
    more, and drop a path whose members and years lie within another's.
    """
    if mode == "maximal":
        groups = drop_subsumed(span_groups(changes, key, min_years, None, min_members))
    elif mode == "greedy":
        groups = _greedy_paths(changes, key, min_years, min_members)
    else:
        raise ValueError(f"mode must be 'maximal' or 'greedy', not {mode!r}")
    return _finish(groups, members_name)


def large_trend_groups(changes: DataFrame, key: str = "ticker", min_years: int = 3, min_members: int = 2,
                       members_name: str = "tickers") -> DataFrame:
    """The maximal groups of :func:`trend_groups`, for keys that may match by the million.

    Keys that never change match over every span of years, and all but the longest
    such span is dropped again.  So groups are first formed without their members: a
    count and two hashes, combined in any order, stand for the set.  Lists are made
    only for the groups that are reported.
    """
    checkpoint_root(changes.sparkSession)
    spans = _spans(changes.checkpoint(), key, min_years, None)
    marks = ["_size", "_print1", "_print2"]
    groups = spans.groupBy("first_year", "signature").agg(
        F.count("*").alias("_size"), *[F.bit_xor(F.xxhash64(F.lit(i), key)).alias(f"_print{i}") for i in (1, 2)])
    groups = groups.where(F.col("_size") >= min_members).withColumn(
        "last_year", F.col("first_year") + F.size("signature") - 1)
    reported = drop_subsumed(groups, marks).drop(*marks)
    members = spans.join(reported, ["first_year", "signature"]).groupBy("first_year", "last_year", "signature").agg(
        F.sort_array(F.collect_list(key)).alias("members"))
    return _finish(members, members_name)


def drop_subsumed(groups: DataFrame, members: Sequence[str] = ("members",)) -> DataFrame:
    """Keep each group unless a longer span with the same members contains it.

    A longer span can only lose members, so a group can only be contained by a
    group with the same members: keep the latest end per (members, start), then
    the earliest start per (members, end).  Both steps are windows over the
    spans of one member set, so a single placement by members serves them.
    ``members`` names the columns that tell member sets apart.
    """
    by_members = groups.repartition(*members)
    same_start = Window.partitionBy(*members, "first_year")
    latest = by_members.withColumn("_end", F.max("last_year").over(same_start)) \
        .where(F.col("last_year") == F.col("_end")).drop("_end")
    same_end = Window.partitionBy(*members, "last_year")
    return latest.withColumn("_start", F.min("first_year").over(same_end)) \
        .where(F.col("first_year") == F.col("_start")).drop("_start")


def _greedy_paths(changes: DataFrame, key: str, min_years: int, min_members: int) -> DataFrame:
    # Every shared prefix (any length); the greedy path from a bucket (year,
    # value) is the one whose signature, with +infinity appended, is smallest.
    groups = span_groups(changes, key, 1, None, min_members)
    padded = F.concat(F.col("signature"), F.array(F.lit(float("inf"))))
    paths = groups.groupBy("first_year", F.col("signature")[0].alias("_v0")).agg(
        F.min(F.struct(padded.alias("_p"), "signature", "members", "last_year")).alias("_g"))
    paths = paths.select("first_year", "_v0", "_g.signature", "_g.members", "_g.last_year")
    paths = paths.where(F.col("last_year") - F.col("first_year") + 1 >= min_years)

    # A path is contained in another only if the other passes through the
    # bucket the first starts from.  Every path emits its start bucket and the
    # buckets it passes through; one aggregation per bucket then holds the path
    # starting there and all paths passing through it, and the subset test is
    # a higher-order function on that row -- no join, no pairs of rows.
    tagged = paths.select("first_year", "signature", "members", "last_year",
                          F.posexplode("signature").alias("_pos", "_value"))
    path = F.struct("first_year", "signature", "members", "last_year")
    outer = F.struct(F.col("members").alias("m"), F.col("last_year").alias("l"))
    per_bucket = tagged.groupBy((F.col("first_year") + F.col("_pos")).alias("_y"),
                                F.col("_value").alias("_v")).agg(
        F.max(F.when(F.col("_pos") == 0, path)).alias("_path"),
        F.collect_list(F.when(F.col("_pos") > 0, outer)).alias("_outer"))
    starts = per_bucket.where(F.col("_path").isNotNull())
    contained = F.exists("_outer", lambda o: (o["l"] >= F.col("_path.last_year")) & (
        F.size(F.array_except(F.col("_path.members"), o["m"])) == 0))
    return starts.where(~contained).select("_path.*")


def trend_windows(changes: DataFrame, key: str = "industry", length: int = 3,
                  min_members: int = 2) -> DataFrame:
    """For every window of ``length`` consecutive years, each set of at least
    ``min_members`` keys with equal changes in all of its years."""
    groups = span_groups(changes, key, length, length, min_members)
    return groups.select(F.col("first_year").cast("int").alias("first_year"),
                         F.col("members").alias("industries"),
                         F.col("signature").alias("changes"))


def trend_windows_gaps(changes: DataFrame, key: str = "industry") -> DataFrame:
    """Matches over three adjacent *shared* years of a pair, bridging gaps.

    For a pair, three of its shared years y1 < y2 < y3 are adjacent when no
    other year in (y1, y3) has a change for both.  Each key lists every triple
    of its own years with the values and the list of its other years inside
    (y1, y3).  Keys with equal (years, values) form a candidate set; a key
    belongs to the merged match when some other key of the set has a list
    disjoint from its own.  Lists are compared once each, not per pair of keys.
    """
    pts = changes.where(F.col("change_pct").isNotNull()).groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("year", "change_pct"))).alias("pts"))
    pts = pts.where(F.size("pts") >= 3)
    n = F.size("pts")
    triples = F.flatten(F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.flatten(
        F.transform(F.sequence(i + 1, n - 2), lambda j: F.transform(
            F.sequence(j + 1, n - 1), lambda k: F.struct(i.alias("i"), j.alias("j"), k.alias("k")))))))
    rows = pts.select(key, "pts", F.explode(triples).alias("t"))
    a = F.col("pts")[F.col("t.i")]
    b = F.col("pts")[F.col("t.j")]
    c = F.col("pts")[F.col("t.k")]
    rows = rows.select(
        key, "pts",
        F.array(a["year"], b["year"], c["year"]).alias("years"),
        F.array(a["change_pct"], b["change_pct"], c["change_pct"]).alias("changes"))
    y1, y2, y3 = F.col("years")[0], F.col("years")[1], F.col("years")[2]
    inside = F.filter("pts", lambda p: (p["year"] > y1) & (p["year"] < y3) & (p["year"] != y2))
    others = F.transform(inside, lambda p: p["year"])
    rows = rows.select(key, "years", "changes", others.alias("others"))
    by_others = rows.groupBy("years", "changes", "others").agg(
        F.count(F.lit(1)).alias("n"), F.collect_list(key).alias("members"))
    per_match = by_others.groupBy("years", "changes").agg(
        F.collect_list(F.struct("others", "n", "members")).alias("_lists"))

    def fits(m: Column) -> Column:
        return F.exists("_lists", lambda o: ~F.arrays_overlap(m["others"], o["others"])
                        & ((m["others"] != o["others"]) | (m["n"] >= 2)))
    members = F.flatten(F.transform(F.filter("_lists", fits), lambda m: m["members"]))
    out = per_match.select("years", "changes", F.sort_array(members).alias("industries"))
    return out.where(F.size("industries") > 0)


def trend_pairs(changes: DataFrame, key: str = "industry") -> DataFrame:
    """Ordered pairs of different keys with equal changes in three consecutive years.

    Groups come from the signature grouping; the pairs are the output itself,
    expanded only inside groups that match.
    """
    groups = span_groups(changes, key, 3, 3, 2)
    one = groups.select("first_year", "signature", "members",
                        F.explode("members").alias("industry1"))
    both = one.select("first_year", "signature", "industry1",
                      F.explode("members").alias("industry2"))
    both = both.where(F.col("industry1") != F.col("industry2"))
    s = F.col("signature")
    y = F.col("first_year").cast("int")
    return both.select(
        "industry1", "industry2",
        y.alias("year1"), s[0].alias("percentage_change1"),
        (y + 1).alias("year2"), s[1].alias("percentage_change2"),
        (y + 2).alias("year3"), s[2].alias("percentage_change3"))


def densify_years(changes: DataFrame, key: str = "industry", first: int = TREND_FIRST_YEAR,
                  last: int = GRID_LAST_YEAR) -> DataFrame:
    """Every key crossed with every year ``first..last``; null where it has no data.

    The grid is generated per key from its own collected (year, change) map,
    so no cross join or second shuffle of the changes is needed.
    """
    per_key = changes.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("year", "change_pct"))).alias("_by_year"))
    grid = per_key.select(key, "_by_year",
                          F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year"))
    return grid.select(key, F.col("year").cast("int").alias("year"),
                       F.try_element_at("_by_year", F.col("year")).alias("industry_change_pct"))


def change_buckets(changes: DataFrame, key: str = "industry", min_members: int = 2) -> DataFrame:
    """Each (year, change) held by at least ``min_members`` keys, with those keys."""
    buckets = changes.where(F.col("change_pct").isNotNull()).groupBy("year", "change_pct").agg(
        F.sort_array(F.collect_list(key)).alias("industries"))
    return buckets.where(F.size("industries") >= min_members).select(
        F.col("year").cast("int").alias("year"), "change_pct", "industries")


def change_buckets_by_year(buckets: DataFrame) -> DataFrame:
    """The buckets nested to one row per year, ascending by change."""
    return buckets.groupBy("year").agg(
        F.sort_array(F.collect_list(F.struct("change_pct", "industries"))).alias("buckets"))


def bucket_lookahead(buckets: DataFrame) -> DataFrame:
    """Each bucket with the next two buckets in (year, change) order.

    The buckets are nested to one row per year, and each year looks ahead to the
    first buckets of the next two years with any.  Only those rows, one per year,
    are ordered as a whole.
    """
    years = buckets.groupBy("year").agg(
        F.sort_array(F.collect_list(F.struct("year", "change_pct", "industries"))).alias("_own"))
    by_year = Window.orderBy("year")
    later = [F.slice(F.lead("_own", n).over(by_year), 1, 2) for n in (1, 2)]
    ahead = years.select("_own", F.flatten(F.array_compact(F.array("_own", *later))).alias("_all"))
    rows = ahead.select(F.posexplode("_own").alias("_at", "_b"), "_all").select(
        "_b.*", F.get("_all", F.col("_at") + 1).alias("_n1"), F.get("_all", F.col("_at") + 2).alias("_n2"))
    return rows.select("year", "change_pct", "industries", *[
        F.col(f"_n{n}.{c}").alias(f"{name}_{c}")
        for n, name in ((1, "next"), (2, "next2")) for c in ("year", "change_pct", "industries")])


def trend_lines(groups: DataFrame, members: str = "industries") -> DataFrame:
    """``[A, B]: [2000: 1.0, 2001: 2.0, 2002: 3.0]`` per group."""
    pairs = F.transform("trend", lambda t: F.concat(
        t["year"].cast("string"), F.lit(": "), F.format_string("%.1f", t["change_pct"])))
    line = F.concat(F.lit("["), F.array_join(members, ", "), F.lit("]: ["),
                    F.array_join(pairs, ", "), F.lit("]"))
    return groups.select(line.alias("line"))


def window_lines(windows: DataFrame) -> DataFrame:
    """``{A, B, C}: 2000:1.0%, 2001:2.0%, 2002:3.0%`` per window."""
    parts = F.transform("changes", lambda v, i: F.concat(
        (F.col("first_year") + i).cast("string"), F.lit(":"), F.format_string("%.1f", v),
        F.lit("%")))
    line = F.concat(F.lit("{"), F.array_join("industries", ", "), F.lit("}: "),
                    F.array_join(parts, ", "))
    return windows.select(line.alias("line"))


# Yearly industry changes since 2000, shared by the trend statements below
# (DuckDB dialect, over a ``daily_quotes`` view).
_CHANGES_SQL = """
changes AS (
  SELECT industry, CAST(year(date) AS INTEGER) AS year,
         CASE WHEN sum(CAST(open AS DECIMAL(38,18))) = 0 THEN NULL
              ELSE round((sum(CAST(close AS DECIMAL(38,18))) - sum(CAST(open AS DECIMAL(38,18))))
                         * 100 / sum(CAST(open AS DECIMAL(38,18))), {scale}) + 0.0 END AS change_pct
  FROM daily_quotes
  WHERE date >= DATE '2000-01-01' AND industry IS NOT NULL AND industry <> ''
  GROUP BY ALL)"""

CHANGE_BUCKETS_SQL = "WITH " + _CHANGES_SQL.format(scale=1) + """
SELECT year, change_pct, list_sort(list(industry)) AS industries
FROM changes WHERE change_pct IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

DENSIFY_YEARS_SQL = "WITH " + _CHANGES_SQL.format(scale=2) + """,
years AS (SELECT CAST(range AS INTEGER) AS year FROM range(2000, 2019)),
keys AS (SELECT DISTINCT industry FROM changes)
SELECT keys.industry, years.year, changes.change_pct AS industry_change_pct
FROM keys CROSS JOIN years LEFT JOIN changes USING (industry, year)
"""

TREND_WINDOWS_SQL = "WITH " + _CHANGES_SQL.format(scale=1) + """,
w AS (
  SELECT a.industry, a.year AS first_year, [a.change_pct, b.change_pct, c.change_pct] AS changes
  FROM changes a
  JOIN changes b ON b.industry = a.industry AND b.year = a.year + 1
  JOIN changes c ON c.industry = a.industry AND c.year = a.year + 2
  WHERE a.change_pct IS NOT NULL AND b.change_pct IS NOT NULL AND c.change_pct IS NOT NULL)
SELECT first_year, list_sort(list(industry)) AS industries, changes
FROM w GROUP BY first_year, changes HAVING count(*) >= 2
"""

TREND_PAIRS_SQL = "WITH " + _CHANGES_SQL.format(scale=2).replace(
    "date >= DATE '2000-01-01'", "date >= DATE '2000-01-01' AND date <= DATE '2018-12-31'") + """,
m AS (
  SELECT a.industry AS industry1, b.industry AS industry2, a.year, a.change_pct
  FROM changes a JOIN changes b
    ON a.year = b.year AND a.change_pct = b.change_pct AND a.industry <> b.industry)
SELECT m1.industry1, m1.industry2, m1.year AS year1, m1.change_pct AS percentage_change1,
       m2.year AS year2, m2.change_pct AS percentage_change2,
       m3.year AS year3, m3.change_pct AS percentage_change3
FROM m m1
JOIN m m2 ON m2.industry1 = m1.industry1 AND m2.industry2 = m1.industry2 AND m2.year = m1.year + 1
JOIN m m3 ON m3.industry1 = m1.industry1 AND m3.industry2 = m1.industry2 AND m3.year = m1.year + 2
"""

TREND_WINDOWS_TEXT_SQL = f"""
SELECT '{{' || array_to_string(industries, ', ') || '}}: '
       || CAST(first_year AS VARCHAR) || ':' || printf('%.1f', changes[1]) || '%, '
       || CAST(first_year + 1 AS VARCHAR) || ':' || printf('%.1f', changes[2]) || '%, '
       || CAST(first_year + 2 AS VARCHAR) || ':' || printf('%.1f', changes[3]) || '%' AS line
FROM ({TREND_WINDOWS_SQL})
"""

BUCKET_LOOKAHEAD_SQL = f"""
SELECT year, change_pct, industries,
       lead(year, 1) OVER w AS next_year, lead(change_pct, 1) OVER w AS next_change_pct,
       lead(industries, 1) OVER w AS next_industries,
       lead(year, 2) OVER w AS next2_year, lead(change_pct, 2) OVER w AS next2_change_pct,
       lead(industries, 2) OVER w AS next2_industries
FROM ({CHANGE_BUCKETS_SQL})
WINDOW w AS (ORDER BY year, change_pct)
"""


def _groups_sql(key: str, members: str, industry_filter: bool) -> str:
    """Maximal trend groups in SQL: every span inside a run of consecutive
    years, grouped by signature, minus groups a longer span with the same
    members contains."""
    changes = _CHANGES_SQL.format(scale=1).replace("industry", key)
    if not industry_filter:
        changes = changes.replace(f" AND {key} IS NOT NULL AND {key} <> ''", "")
    return "WITH " + changes + f""",
runs AS (
  SELECT {key}, year, change_pct, year - row_number() OVER (PARTITION BY {key} ORDER BY year) AS run
  FROM changes WHERE change_pct IS NOT NULL),
spans AS (
  SELECT a.{key}, a.year AS first_year, b.year AS last_year,
         list(x.change_pct ORDER BY x.year) AS signature
  FROM runs a
  JOIN runs b ON b.{key} = a.{key} AND b.run = a.run AND b.year >= a.year + 2
  JOIN runs x ON x.{key} = a.{key} AND x.run = a.run AND x.year BETWEEN a.year AND b.year
  GROUP BY a.{key}, a.year, b.year),
groups AS (
  SELECT first_year, last_year, signature, list_sort(list({key})) AS members
  FROM spans GROUP BY first_year, last_year, signature HAVING count(*) >= 2)
SELECT members AS {members}, first_year, last_year,
       list_transform(range(len(signature)), lambda i: struct_pack(
           year := CAST(first_year + i AS INTEGER), change_pct := signature[i + 1])) AS trend
FROM groups g
WHERE NOT EXISTS (
  SELECT 1 FROM groups o
  WHERE o.members = g.members AND o.first_year <= g.first_year AND o.last_year >= g.last_year
    AND (o.first_year < g.first_year OR o.last_year > g.last_year))
"""


TREND_GROUPS_SQL = _groups_sql("industry", "industries", True)
TICKER_TREND_GROUPS_SQL = _groups_sql("ticker", "tickers", False)
TREND_TEXT_SQL = f"""
SELECT '[' || array_to_string(industries, ', ') || ']: ['
       || array_to_string(list_transform(trend, lambda t: CAST(t.year AS VARCHAR) || ': '
                                          || printf('%.1f', t.change_pct)), ', ') || ']' AS line
FROM ({TREND_GROUPS_SQL})
"""

CHANGE_BUCKETS_BY_YEAR_SQL = f"""
SELECT year, list(struct_pack(change_pct := change_pct, industries := industries)
                  ORDER BY change_pct) AS buckets
FROM ({CHANGE_BUCKETS_SQL}) GROUP BY year
"""

# Gap-bridging matches stated pairwise in SQL: each pair's shared years in
# order, three adjacent entries with equal values, members merged per match.
TREND_WINDOWS_GAPS_SQL = "WITH " + _CHANGES_SQL.format(scale=1) + """,
c AS (SELECT industry, year, change_pct FROM changes WHERE change_pct IS NOT NULL),
pairs AS (
  SELECT a.industry AS i1, b.industry AS i2, a.year, a.change_pct AS v1, b.change_pct AS v2
  FROM c a JOIN c b ON a.year = b.year AND a.industry < b.industry),
seq AS (
  SELECT i1, i2, year, v1, v2,
         lead(year, 1) OVER w AS y2, lead(year, 2) OVER w AS y3,
         lead(v1, 1) OVER w AS a2, lead(v1, 2) OVER w AS a3,
         lead(v2, 1) OVER w AS b2, lead(v2, 2) OVER w AS b3
  FROM pairs WINDOW w AS (PARTITION BY i1, i2 ORDER BY year)),
m AS (
  SELECT [year, y2, y3] AS years, [v1, a2, a3] AS changes, i1, i2
  FROM seq WHERE y3 IS NOT NULL AND v1 = v2 AND a2 = b2 AND a3 = b3)
SELECT years, changes, list_sort(list(DISTINCT industry)) AS industries
FROM (SELECT years, changes, i1 AS industry FROM m UNION ALL SELECT years, changes, i2 FROM m)
GROUP BY years, changes
"""
