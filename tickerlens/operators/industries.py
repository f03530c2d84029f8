"""Job 2: per industry and year change, best-performing and most-traded ticker.

The "change" here is the summed daily closes over the summed daily opens of
every row in the group, ``(close_sum - open_sum) / open_sum x 100``, with the
sums taken exactly.  The daily rows are scanned and aggregated once, down to
one row per industry, year, ticker and sector; every later step (ticker
changes, leaders, industry sums, the set of sectors) works on that small
aggregate, so the plan has a single shuffle of partially combined daily data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions import exact, label_missing, pct_change
from tickerlens.operators.tickers import year_of


def present(col: str) -> Column:
    """True where the text column is neither null nor empty."""
    return F.col(col).isNotNull() & (F.col(col) != "")


def select_industries(quotes: DataFrame, missing: str = "drop") -> DataFrame:
    """Rows with a known industry (``missing='drop'``), or every row with a null
    or empty industry and sector labelled ``'NA'`` (``missing='label'``)."""
    if missing == "drop":
        return quotes.where(present("industry"))
    if missing == "label":
        return quotes.withColumns({"industry": label_missing("industry"),
                                   "sector": label_missing("sector")})
    raise ValueError(f"missing must be 'drop' or 'label', not {missing!r}")


def change_of(open_sum: str = "open_sum", close_sum: str = "close_sum", scale: int = 1,
              on_zero: str = "null") -> Column:
    """Summed-close over summed-open change, rounded half away from zero."""
    o = F.col(open_sum)
    return pct_change(o, F.col(close_sum), scale, on_zero)


def _sums() -> list[Column]:
    """Exact open and close sums, volume sum and count, and the row count."""
    return [F.try_sum(exact("open")).alias("open_sum"),
            F.try_sum(exact("close")).alias("close_sum"),
            F.sum("volume").alias("volume_sum"),
            F.count("volume").alias("volume_count"),
            F.count(F.lit(1)).alias("row_count")]


def _resum() -> list[Column]:
    return [F.sum("open_sum").alias("open_sum"), F.sum("close_sum").alias("close_sum"),
            F.sum("volume_sum").alias("volume_sum"), F.sum("volume_count").alias("volume_count"),
            F.sum("row_count").alias("row_count")]


def industry_year_change(quotes: DataFrame, scale: int = 1, missing: str = "drop",
                         on_zero: str = "null") -> DataFrame:
    """Per industry and year: exact open, close and volume sums, row count and change."""
    q = select_industries(quotes, missing)
    agg = q.groupBy("industry", year_of().alias("year")).agg(*_sums())
    return agg.select(
        "industry", "year",
        F.col("open_sum").cast("double").alias("open_sum"),
        F.col("close_sum").cast("double").alias("close_sum"),
        "volume_sum", "row_count",
        change_of(scale=scale, on_zero=on_zero).alias("industry_change_pct"),
    )


def sector_year_change(quotes: DataFrame, scale: int = 1) -> DataFrame:
    """Per sector and year: exact sums, rows, distinct tickers and the change.

    Tickers are counted by a first aggregation per sector, year and ticker, so
    the distinct count needs no expansion of the daily rows.
    """
    per_ticker = quotes.where(present("sector")).groupBy(
        "sector", year_of().alias("year"), "ticker").agg(*_sums())
    agg = per_ticker.groupBy("sector", "year").agg(
        F.sum("open_sum").alias("open_sum"), F.sum("close_sum").alias("close_sum"),
        F.sum("row_count").alias("row_count"), F.count(F.lit(1)).alias("ticker_count"))
    return agg.select(
        "sector", "year",
        F.col("open_sum").cast("double").alias("open_sum"),
        F.col("close_sum").cast("double").alias("close_sum"),
        "row_count", "ticker_count",
        change_of(scale=scale).alias("sector_change_pct"),
    )


def base_activity(quotes: DataFrame, missing: str = "drop") -> DataFrame:
    """The one aggregation over daily rows: sums per industry, year, ticker and sector."""
    q = select_industries(quotes, missing)
    return q.groupBy("industry", year_of().alias("year"), "ticker", "sector").agg(*_sums())


def _with_ticker_measures(df: DataFrame, on_zero: str) -> DataFrame:
    return df.withColumns({
        "ticker_change_pct": change_of(on_zero=on_zero),
        "avg_volume": F.when(F.col("volume_count") > 0,
                             F.col("volume_sum").cast("double") / F.col("volume_count")),
    })


def ticker_activity(quotes: DataFrame, missing: str = "drop", on_zero: str = "null") -> DataFrame:
    """Per industry, year and ticker: exact sums, row count, mean volume and change,
    in one aggregation over the daily rows."""
    q = select_industries(quotes, missing)
    agg = q.groupBy("industry", year_of().alias("year"), "ticker").agg(*_sums())
    return _with_ticker_measures(agg, on_zero)


def ticker_year_activity(quotes: DataFrame, missing: str = "drop", on_zero: str = "null") -> DataFrame:
    """Per industry, year and ticker: sums, mean volume and the ticker's change."""
    return ticker_activity(quotes, missing, on_zero).select(
        "industry", "year", "ticker",
        F.col("open_sum").cast("double").alias("open_sum"),
        F.col("close_sum").cast("double").alias("close_sum"),
        "volume_sum", "row_count", "avg_volume", "ticker_change_pct",
    )


def _arg_max(measure: str, label: str = "ticker") -> Column:
    """Struct (neg measure, label) whose minimum names the leader: the highest
    measure, ties to the smallest label, null measures never winning."""
    return F.min(F.when(F.col(measure).isNotNull(),
                        F.struct((-F.col(measure)).alias("m"), F.col(label).alias("t"))))


def _volume_measure(volume: str) -> str:
    measure = {"sum": "volume_sum", "avg": "avg_volume"}.get(volume)
    if measure is None:
        raise ValueError(f"volume must be 'sum' or 'avg', not {volume!r}")
    return measure


def _leader_columns(top: Column, vol: Column) -> list[Column]:
    return [top["t"].alias("top_ticker"), (-top["m"]).alias("top_ticker_change_pct"),
            vol["t"].alias("volume_ticker"), (-vol["m"]).alias("max_volume")]


def _leaders(per_ticker: DataFrame, keys: Sequence[str], volume: str) -> DataFrame:
    agg = per_ticker.groupBy(*keys).agg(_arg_max("ticker_change_pct").alias("_top"),
                                        _arg_max(_volume_measure(volume)).alias("_vol"))
    return agg.select(*keys, *_leader_columns(F.col("_top"), F.col("_vol")))


def top_gainer(quotes: DataFrame) -> DataFrame:
    """Per industry and year, the ticker with the highest rounded change, and that change."""
    return _leaders(ticker_activity(quotes), ["industry", "year"], "sum").select(
        "industry", "year", "top_ticker", "top_ticker_change_pct")


def volume_leader(quotes: DataFrame) -> DataFrame:
    """Per industry and year, the ticker with the highest total volume, and that total."""
    return _leaders(ticker_activity(quotes), ["industry", "year"], "sum").select(
        "industry", "year", "volume_ticker", "max_volume")


def industry_report(quotes: DataFrame, volume: str = "sum", missing: str = "drop",
                    grain: str = "industry", on_zero: str = "null") -> DataFrame:
    """Job 2 report: one row per sector, industry and year.

    ``grain='industry'``: every measure per industry and year, repeated for
    each distinct sector value seen on that industry-year's rows (null is a
    value).  ``grain='sector'``: every measure per sector, industry and year.
    ``grain='mixed'``: the change per sector, industry and year, the leaders per
    industry and year.  ``volume`` ranks the volume leader by total (``'sum'``)
    or mean daily volume (``'avg'``); ``missing`` and ``on_zero`` are as in
    :func:`select_industries` and :func:`change_of`.

    The plan is one chain with a single scan: daily rows are summed per
    industry, year, ticker and sector; tickers are summed over their sectors
    (keeping each sector's share); per sector the shares are summed and the
    best tickers taken; a window over the few sector rows of each
    industry-year then gives industry-wide sums and leaders.
    """
    if grain not in ("industry", "sector", "mixed"):
        raise ValueError(f"grain must be 'industry', 'sector' or 'mixed', not {grain!r}")
    measure = _volume_measure(volume)
    sector_keys = ["sector", "industry", "year"]
    # The daily rows shuffle once, pre-aggregated, on all four keys.  What is
    # left is one row per ticker and sector; placing it by industry and year
    # serves every later aggregation and the window without another shuffle.
    base = base_activity(quotes, missing).repartition("industry", "year")
    if grain == "sector":
        rows = _with_ticker_measures(base, on_zero).withColumns(
            {"_open": F.col("open_sum"), "_close": F.col("close_sum")})
    else:
        share = F.struct("sector", F.col("open_sum").alias("o"), F.col("close_sum").alias("c"))
        per_ticker = base.groupBy("industry", "year", "ticker").agg(
            *_resum(), F.collect_list(share).alias("_shares"))
        rows = _with_ticker_measures(per_ticker, on_zero).select(
            "industry", "year", "ticker", "ticker_change_pct", measure,
            F.explode("_shares").alias("_s"))
        rows = rows.select("industry", "year", "ticker", "ticker_change_pct", measure,
                           F.col("_s.sector").alias("sector"), F.col("_s.o").alias("_open"),
                           F.col("_s.c").alias("_close"))
    per_sector = rows.groupBy(*sector_keys).agg(
        F.sum("_open").alias("open_sum"), F.sum("_close").alias("close_sum"),
        _arg_max("ticker_change_pct").alias("_top"), _arg_max(measure).alias("_vol"))
    top, vol = F.col("_top"), F.col("_vol")
    if grain != "sector":
        industry_year = Window.partitionBy("industry", "year")
        top, vol = F.min(top).over(industry_year), F.min(vol).over(industry_year)
        if grain == "industry":
            per_sector = per_sector.withColumns({
                "open_sum": F.sum("open_sum").over(industry_year),
                "close_sum": F.sum("close_sum").over(industry_year)})
    return per_sector.select(
        *sector_keys, change_of(on_zero=on_zero).alias("industry_change_pct"),
        *_leader_columns(top, vol))


def report_order(report: DataFrame) -> DataFrame:
    """The published order: sector, industry, change descending, then year."""
    return report.orderBy(F.col("sector").asc_nulls_first(), F.col("industry").asc_nulls_first(),
                          F.col("industry_change_pct").desc_nulls_last(), F.col("year").asc())


def top_rows(report: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` report rows in published order (a top-k, not a full sort)."""
    return report_order(report).limit(n)


def _quoted(c: Column) -> Column:
    return F.coalesce(F.concat(F.lit("'"), c, F.lit("'")), F.lit("None"))


def _decimal1(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("None")).otherwise(F.format_string("%.1f", c))


def _integer(c: Column) -> Column:
    return F.coalesce(c.cast("decimal(38,0)").cast("string"), F.lit("None"))


def report_lines(report: DataFrame) -> DataFrame:
    """Each report record as one text line:
    ``('SECTOR', 'INDUSTRY', YEAR, CHANGE, ('TOP', CHANGE), ('VOLUME', MAX))``."""
    line = F.concat(
        F.lit("("), _quoted(F.col("sector")), F.lit(", "), _quoted(F.col("industry")), F.lit(", "),
        _integer(F.col("year")), F.lit(", "), _decimal1(F.col("industry_change_pct")), F.lit(", ("),
        _quoted(F.col("top_ticker")), F.lit(", "), _decimal1(F.col("top_ticker_change_pct")),
        F.lit("), ("), _quoted(F.col("volume_ticker")), F.lit(", "), _integer(F.col("max_volume")),
        F.lit("))"))
    return report.select(line.alias("line"))


def sector_tree(report: DataFrame) -> DataFrame:
    """Sector, then its industries ascending, then their years by change descending.

    Years are ordered by a sort key (null change last, change descending, year
    ascending) placed in front of each element and dropped after sorting.
    """
    year_fields = ["year", "industry_change_pct", "top_ticker", "top_ticker_change_pct",
                   "volume_ticker", "max_volume"]
    keyed = F.struct(
        F.col("industry_change_pct").isNull().alias("k0"),
        (-F.col("industry_change_pct")).alias("k1"),
        F.col("year").alias("k2"),
        F.struct(*[F.col(c) for c in year_fields]).alias("v"))
    per_industry = report.groupBy("sector", "industry").agg(
        F.transform(F.sort_array(F.collect_list(keyed)), lambda s: s["v"]).alias("years"))
    return per_industry.groupBy("sector").agg(
        F.sort_array(F.collect_list(F.struct("industry", "years"))).alias("industries"))


def sector_blocks(tree: DataFrame) -> DataFrame:
    """Each sector of the tree as one indented text: its industries, and their years with all figures."""
    def year_line(y: Column) -> Column:
        fields = {"variation": _decimal1(y["industry_change_pct"]), "max_ticker": _quoted(y["top_ticker"]),
                  "max_increment": _decimal1(y["top_ticker_change_pct"]),
                  "ticker_max_volume": _quoted(y["volume_ticker"]), "max_volume": _integer(y["max_volume"])}
        shown = [part for name, text in fields.items() for part in (F.lit(f", '{name}': "), text)][1:]
        return F.concat(F.lit(" " * 14), _integer(y["year"]), F.lit(": {'variation': "), *shown, F.lit("}"))

    def industry_lines(i: Column) -> Column:
        head = F.concat(F.lit("     Name industry: "), F.coalesce(i["industry"], F.lit("None")), F.lit("\t"))
        return F.concat(F.array(head), F.transform(i["years"], year_line))

    head = F.concat(F.lit("Sector: "), F.coalesce("sector", F.lit("None")), F.lit("\t"))
    lines = F.concat(F.array(head), F.flatten(F.transform("industries", industry_lines)))
    return tree.select("sector", F.array_join(lines, "\n").alias("text"))


# Industry-year change stated in SQL over a ``daily_quotes`` view (DuckDB dialect).
INDUSTRY_YEAR_CHANGE_SQL = """
SELECT industry, CAST(year(date) AS INTEGER) AS year,
       CAST(sum(CAST(open AS DECIMAL(38,18))) AS DOUBLE) AS open_sum,
       CAST(sum(CAST(close AS DECIMAL(38,18))) AS DOUBLE) AS close_sum,
       CAST(sum(volume) AS BIGINT) AS volume_sum, count(*) AS row_count,
       CASE WHEN sum(CAST(open AS DECIMAL(38,18))) = 0 THEN NULL
            ELSE round((sum(CAST(close AS DECIMAL(38,18))) - sum(CAST(open AS DECIMAL(38,18))))
                       * 100 / sum(CAST(open AS DECIMAL(38,18))), 1) + 0.0 END
         AS industry_change_pct
FROM daily_quotes WHERE industry IS NOT NULL AND industry <> ''
GROUP BY ALL
"""

# Job 2 report stated in SQL over a ``daily_quotes`` view (DuckDB dialect).
INDUSTRY_REPORT_SQL = """
WITH q AS (
  SELECT *, CAST(year(date) AS INTEGER) AS year,
         CAST(open AS DECIMAL(38,18)) AS o, CAST(close AS DECIMAL(38,18)) AS c
  FROM daily_quotes WHERE industry IS NOT NULL AND industry <> ''),
ind AS (
  SELECT industry, year,
         CASE WHEN sum(o) = 0 THEN NULL ELSE round((sum(c) - sum(o)) * 100 / sum(o), 1) + 0.0 END
           AS industry_change_pct
  FROM q GROUP BY ALL),
tk AS (
  SELECT industry, year, ticker, sum(volume) AS vol,
         CASE WHEN sum(o) = 0 THEN NULL ELSE round((sum(c) - sum(o)) * 100 / sum(o), 1) + 0.0 END
           AS chg
  FROM q GROUP BY ALL),
top AS (
  SELECT industry, year, arg_min(ticker, struct_pack(m := -chg, t := ticker)) AS top_ticker,
         max(chg) AS top_ticker_change_pct
  FROM tk WHERE chg IS NOT NULL GROUP BY ALL),
vol AS (
  SELECT industry, year, arg_min(ticker, struct_pack(m := -vol, t := ticker)) AS volume_ticker,
         CAST(max(vol) AS BIGINT) AS max_volume
  FROM tk WHERE vol IS NOT NULL GROUP BY ALL),
sec AS (SELECT DISTINCT industry, year, sector FROM q)
SELECT sec.sector, ind.industry, ind.year, industry_change_pct, top_ticker, top_ticker_change_pct,
       volume_ticker, max_volume
FROM ind JOIN sec USING (industry, year)
LEFT JOIN top USING (industry, year) LEFT JOIN vol USING (industry, year)
"""

# Sector-year change stated in SQL over a ``daily_quotes`` view (DuckDB dialect).
SECTOR_YEAR_CHANGE_SQL = """
SELECT sector, CAST(year(date) AS INTEGER) AS year,
       CAST(sum(CAST(open AS DECIMAL(38,18))) AS DOUBLE) AS open_sum,
       CAST(sum(CAST(close AS DECIMAL(38,18))) AS DOUBLE) AS close_sum,
       count(*) AS row_count, count(DISTINCT ticker) AS ticker_count,
       CASE WHEN sum(CAST(open AS DECIMAL(38,18))) = 0 THEN NULL
            ELSE round((sum(CAST(close AS DECIMAL(38,18))) - sum(CAST(open AS DECIMAL(38,18))))
                       * 100 / sum(CAST(open AS DECIMAL(38,18))), 1) + 0.0 END
         AS sector_change_pct
FROM daily_quotes WHERE sector IS NOT NULL AND sector <> ''
GROUP BY ALL
"""


def report_sql(source: str, volume: str = "sum", missing: str = "drop", grain: str = "industry",
                on_zero: str = "null") -> str:
    """The job 2 report stated in SQL (DuckDB dialect) over the view ``source``."""
    zero = "0.0" if on_zero == "zero" else "NULL"

    def change(o: str, c: str) -> str:
        return (f"CASE WHEN sum({o}) = 0 THEN {zero} "
                f"ELSE round((sum({c}) - sum({o})) * 100 / sum({o}), 1) + 0.0 END")

    if missing == "drop":
        rows = f"SELECT * FROM {source} WHERE industry IS NOT NULL AND industry <> ''"
    else:
        rows = (f"SELECT * REPLACE (CASE WHEN industry IS NULL OR industry = '' THEN 'NA' "
                f"ELSE industry END AS industry, CASE WHEN sector IS NULL OR sector = '' "
                f"THEN 'NA' ELSE sector END AS sector) FROM {source}")
    change_keys = "industry, year" if grain == "industry" else "sector, industry, year"
    leader_keys = "sector, industry, year" if grain == "sector" else "industry, year"
    measure = "vol" if volume == "sum" else "avg_vol"
    max_volume = "CAST(max(vol) AS BIGINT)" if volume == "sum" else "max(avg_vol)"
    on = " AND ".join(f"r.{k} IS NOT DISTINCT FROM {{t}}.{k}" for k in leader_keys.split(", "))
    on_change = " AND ".join(f"r.{k} IS NOT DISTINCT FROM chg.{k}" for k in change_keys.split(", "))
    base_rows = ("SELECT DISTINCT sector, industry, year FROM q" if grain == "industry"
                 else "SELECT sector, industry, year FROM chg")
    return f"""
WITH q AS (
  SELECT *, CAST(year(date) AS INTEGER) AS year,
         CAST(open AS DECIMAL(38,18)) AS o, CAST(close AS DECIMAL(38,18)) AS c
  FROM ({rows})),
chg AS (SELECT {change_keys}, {change('o', 'c')} AS industry_change_pct FROM q GROUP BY ALL),
tk AS (
  SELECT {leader_keys}, ticker, sum(volume) AS vol, avg(volume) AS avg_vol, {change('o', 'c')} AS chg
  FROM q GROUP BY ALL),
top AS (
  SELECT {leader_keys}, arg_min(ticker, struct_pack(m := -chg, t := ticker)) AS top_ticker,
         max(chg) AS top_ticker_change_pct
  FROM tk WHERE chg IS NOT NULL GROUP BY ALL),
vol AS (
  SELECT {leader_keys}, arg_min(ticker, struct_pack(m := -{measure}, t := ticker)) AS volume_ticker,
         {max_volume} AS max_volume
  FROM tk WHERE {measure} IS NOT NULL GROUP BY ALL),
r AS ({base_rows})
SELECT r.sector, r.industry, r.year, chg.industry_change_pct, top.top_ticker,
       top.top_ticker_change_pct, vol.volume_ticker, vol.max_volume
FROM r JOIN chg ON {on_change}
LEFT JOIN top ON {on.format(t='top')} LEFT JOIN vol ON {on.format(t='vol')}
"""


# The report variants stated in SQL over a ``daily_quotes`` view (DuckDB dialect).
INDUSTRY_REPORT_AVG_VOLUME_SQL = report_sql("daily_quotes", volume="avg")
INDUSTRY_REPORT_LABELED_SQL = report_sql("daily_quotes", missing="label")
INDUSTRY_REPORT_BY_SECTOR_SQL = report_sql("daily_quotes", grain="sector")
INDUSTRY_REPORT_ZERO_CHANGE_SQL = report_sql("daily_quotes", on_zero="zero")
INDUSTRY_REPORT_MIXED_GRAIN_SQL = report_sql("daily_quotes", volume="avg", grain="mixed")
INDUSTRY_REPORT_TOP10_SQL = f"""
SELECT * FROM ({report_sql("daily_quotes")})
ORDER BY sector ASC NULLS FIRST, industry ASC, industry_change_pct DESC NULLS LAST, year ASC
LIMIT 10
"""
INDUSTRY_REPORT_TEXT_SQL = f"""
SELECT '(' || coalesce('''' || sector || '''', 'None') || ', '
       || coalesce('''' || industry || '''', 'None') || ', ' || CAST(year AS VARCHAR) || ', '
       || coalesce(printf('%.1f', industry_change_pct), 'None') || ', ('
       || coalesce('''' || top_ticker || '''', 'None') || ', '
       || coalesce(printf('%.1f', top_ticker_change_pct), 'None') || '), ('
       || coalesce('''' || volume_ticker || '''', 'None') || ', '
       || coalesce(CAST(max_volume AS VARCHAR), 'None') || '))' AS line
FROM ({report_sql("daily_quotes")})
"""

# Per industry, year and ticker activity stated in SQL over a ``daily_quotes`` view.
TICKER_YEAR_ACTIVITY_SQL = """
SELECT industry, CAST(year(date) AS INTEGER) AS year, ticker,
       CAST(sum(CAST(open AS DECIMAL(38,18))) AS DOUBLE) AS open_sum,
       CAST(sum(CAST(close AS DECIMAL(38,18))) AS DOUBLE) AS close_sum,
       CAST(sum(volume) AS BIGINT) AS volume_sum, count(*) AS row_count,
       avg(volume) AS avg_volume,
       CASE WHEN sum(CAST(open AS DECIMAL(38,18))) = 0 THEN NULL
            ELSE round((sum(CAST(close AS DECIMAL(38,18))) - sum(CAST(open AS DECIMAL(38,18))))
                       * 100 / sum(CAST(open AS DECIMAL(38,18))), 1) + 0.0 END AS ticker_change_pct
FROM daily_quotes WHERE industry IS NOT NULL AND industry <> ''
GROUP BY ALL
"""

TOP_GAINER_SQL = f"""
SELECT DISTINCT industry, year, top_ticker, top_ticker_change_pct
FROM ({report_sql("daily_quotes")})
"""

VOLUME_LEADER_SQL = f"""
SELECT DISTINCT industry, year, volume_ticker, max_volume
FROM ({report_sql("daily_quotes")})
"""

SECTOR_TREE_SQL = f"""
WITH r AS ({report_sql("daily_quotes")}),
y AS (
  SELECT sector, industry,
         list(struct_pack(year := year, industry_change_pct := industry_change_pct,
                          top_ticker := top_ticker, top_ticker_change_pct := top_ticker_change_pct,
                          volume_ticker := volume_ticker, max_volume := max_volume)
              ORDER BY industry_change_pct DESC NULLS LAST, year) AS years
  FROM r GROUP BY sector, industry)
SELECT sector, list(struct_pack(industry := industry, years := years) ORDER BY industry) AS industries
FROM y GROUP BY sector
"""
