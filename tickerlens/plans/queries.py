"""Named queries: each takes a session and the folder holding the stock tables
and returns the result DataFrame, lazily, over the whole tables."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tickerlens.operators import companies, history, quality, risk, signals, versions
from tickerlens.operators import industries as ind
from tickerlens.operators import profile as prof
from tickerlens.operators import quote_lines as ql
from tickerlens.operators import sampling
from tickerlens.operators import tickers as tk
from tickerlens.operators import trends as tr
from tickerlens.operators import updates as upd
from tickerlens.plans import jobs
from tickerlens.session import work_path
from tickerlens.sources import catalog, files, tables
from tickerlens.streaming.feed import FeedPipeline
from tickerlens.streaming.ingest import LineIngest

# -- job 1: ticker statistics -------------------------------------------------

def ticker_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1: per ticker, name and year, first-to-last close change, price range and mean volume."""
    return tk.ticker_year_stats(tables.daily_quotes(spark, data_dir))


def ticker_year_stats_raw_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1 with the mean volume left unrounded."""
    return tk.ticker_year_stats(tables.daily_quotes(spark, data_dir), volume_scale=None)


def ticker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1 nested: one row per ticker and name with its years as an array."""
    return tk.ticker_history(ticker_year_stats(spark, data_dir))


def ticker_history_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1 nested: one row per ticker and name with its years in a map keyed by year."""
    return tk.ticker_history_map(ticker_year_stats(spark, data_dir))


def ticker_history_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1 as text: each ticker's years rendered as one value."""
    return tk.ticker_history_text(ticker_year_stats(spark, data_dir))


def first_last_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last trading day with a known close per ticker and year, and those closes."""
    return tk.first_last_close(tables.daily_quotes(spark, data_dir))


def daily_with_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily row with its ticker-year low, high and mean volume alongside."""
    return tk.daily_with_year_stats(tables.daily_quotes(spark, data_dir))


def lookup_ticker(spark: SparkSession, data_dir: str, ticker: str | None = None) -> DataFrame:
    """Statistics of ``ticker``; by default the first ticker of the quotes in code-point order."""
    quotes = tables.daily_quotes(spark, data_dir)
    if ticker is None:
        first = quotes.selectExpr("min(ticker) AS t").first()
        ticker = first["t"] if first and first["t"] is not None else ""
    return tk.lookup_ticker(quotes, ticker)


# -- job 2: industry report ---------------------------------------------------

def industry_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per industry and year: exact sums, rows and the summed-close over summed-open change."""
    return ind.industry_year_change(tables.daily_quotes(spark, data_dir))


def ticker_year_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per industry, year and ticker: sums, mean volume and the ticker's change."""
    return ind.ticker_year_activity(tables.daily_quotes(spark, data_dir))


def top_gainer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per industry and year, the ticker with the highest rounded change."""
    return ind.top_gainer(tables.daily_quotes(spark, data_dir))


def volume_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per industry and year, the ticker with the highest total volume."""
    return ind.volume_leader(tables.daily_quotes(spark, data_dir))


def industry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2: change, top gainer and volume leader per industry and year, one row per sector."""
    return ind.industry_report(tables.daily_quotes(spark, data_dir))


def industry_report_avg_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2 with the volume leader ranked by mean daily volume."""
    return ind.industry_report(tables.daily_quotes(spark, data_dir), volume="avg")


def industry_report_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2 keeping rows without an industry under the label NA."""
    return ind.industry_report(tables.daily_quotes(spark, data_dir), missing="label")


def industry_report_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2 with every measure computed per sector, industry and year."""
    return ind.industry_report(tables.daily_quotes(spark, data_dir), grain="sector")


def industry_report_zero_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2 with a zero open sum giving a change of 0.0 instead of null."""
    return ind.industry_report(tables.daily_quotes(spark, data_dir), on_zero="zero")


def industry_report_mixed_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2 with the change per sector and the leaders per industry, volume by mean."""
    return ind.industry_report(tables.daily_quotes(spark, data_dir), grain="mixed", volume="avg")


def industry_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2 records as text lines in the published order."""
    return ind.report_lines(ind.report_order(industry_report(spark, data_dir)))


def sector_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2 nested: sector, its industries, their years by descending change."""
    return ind.sector_tree(industry_report(spark, data_dir))


def industry_report_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten rows of the industry report in its published order."""
    return ind.top_rows(industry_report(spark, data_dir), 10)


def sector_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and year: exact sums, rows, distinct tickers and the change."""
    return ind.sector_year_change(tables.daily_quotes(spark, data_dir))


# -- job 3: shared trends -----------------------------------------------------

def _changes(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    """Yearly summed-close over summed-open changes of the quotes."""
    return tr.yearly_changes(tables.daily_quotes(spark, data_dir), **kwargs)


def trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 3: maximal groups of industries with equal yearly changes over three or more years."""
    return tr.trend_groups(_changes(spark, data_dir))


def trend_groups_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 3 following only the lowest-change branch when a group splits."""
    return tr.trend_groups(_changes(spark, data_dir), mode="greedy")


def ticker_trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 3 applied to tickers instead of industries."""
    return tr.large_trend_groups(_changes(spark, data_dir, key="ticker"))


def trend_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every three-year window with the sets of industries equal in all three years."""
    return tr.trend_windows(_changes(spark, data_dir))


def trend_windows_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-year matches over each pair's shared years, bridging missing years."""
    return tr.trend_windows_gaps(_changes(spark, data_dir))


def trend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered industry pairs with equal two-decimal changes in three consecutive years."""
    return tr.trend_pairs(_changes(spark, data_dir, scale=2, last_year=tr.GRID_LAST_YEAR))


def densify_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every industry crossed with the years 2000 to 2018, two-decimal change or null."""
    return tr.densify_years(_changes(spark, data_dir, scale=2))


def change_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year and rounded change shared by at least two industries."""
    return tr.change_buckets(_changes(spark, data_dir))


def change_buckets_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change buckets nested to one row per year."""
    return tr.change_buckets_by_year(change_buckets(spark, data_dir))


def bucket_lookahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change bucket with the next two in year-then-change order."""
    return tr.bucket_lookahead(change_buckets(spark, data_dir))


def trend_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend groups as text lines."""
    return tr.trend_lines(trend_groups(spark, data_dir))


def trend_windows_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend windows as text lines."""
    return tr.window_lines(trend_windows(spark, data_dir))


# -- preparation and profiling ------------------------------------------------


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, present and missing counts of every column of the raw inputs."""
    return prof.column_profile(tables.stock_prices(spark, data_dir), "stock_prices").unionByName(
        prof.column_profile(tables.stock_list(spark, data_dir), "stock_list"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min, exact quartiles and max of the raw price columns."""
    return prof.describe_numeric(tables.stock_prices(spark, data_dir))


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric summary with sketch-based quartiles, for very large inputs."""
    return prof.describe_numeric_approx(tables.stock_prices(spark, data_dir))


def describe_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct values and most frequent value of each company-list column."""
    return prof.describe_strings(tables.stock_list(spark, data_dir))


def key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct tickers of each input and of the pruned company list."""
    return prof.key_summary(spark, tables.stock_prices(spark, data_dir),
                            tables.stock_list(spark, data_dir),
                            tables.daily_quotes(spark, data_dir))


def tickers_per_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickers per industry."""
    return prof.tickers_per_industry(tables.daily_quotes(spark, data_dir))


def approx_tickers_per_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickers per industry from a HyperLogLog++ sketch."""
    return prof.approx_tickers_per_industry(tables.daily_quotes(spark, data_dir))


def industries_in_several_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industries whose rows carry more than one sector."""
    return prof.industries_in_several_sectors(tables.daily_quotes(spark, data_dir))


# Sample sizes drawn from the raw price file and from the merged quotes.
PRICE_SAMPLE_SIZES = [10_000, 100_000, 1_000_000]
QUOTE_SAMPLE_SIZES = [1_000, 10_000, 100_000, 1_000_000]


def sample_prices(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Exact-size random samples of the raw prices (10k, 100k, 1M rows)."""
    prices = tables.stock_prices(spark, data_dir).drop("adj_close")
    return sampling.sample_sizes(prices, PRICE_SAMPLE_SIZES, seed)


# -- raw lines and the price feed -------------------------------------------------

def parse_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the valid raw quote CSV lines."""
    return ql.parse_quote_lines(tables.quote_lines(spark, data_dir))


def quote_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invalid raw quote CSV lines with the first rule each breaks."""
    return ql.quote_line_rejects(tables.quote_lines(spark, data_dir))


def apply_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price table after the feed's upserts and deletes are merged in."""
    return upd.apply_price_updates(tables.stock_prices(spark, data_dir),
                                   tables.price_updates(spark, data_dir))


def refreshed_ticker_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1 per ticker and year over the refreshed price table."""
    return tk.ticker_year_stats(apply_price_updates(spark, data_dir), keys=["ticker"])


# -- outputs through sinks --------------------------------------------------------

# Version of the layout of stream state and resumable outputs; a new layout
# starts from fresh folders instead of resuming from state it cannot read.
STATE_LAYOUT = "layout-2"


def _run_folder(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A stable folder below the shared working folder for one input folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    full = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    digest = hashlib.sha1(full.encode()).hexdigest()[:12]
    return work_path(spark, STATE_LAYOUT, *parts, digest)


def ticker_year_stats_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly ticker statistics written as CSV in the order of ticker and year (a
    new folder per call) and read back with their schema."""
    report = ticker_year_stats(spark, data_dir)
    path = os.path.join(_run_folder(spark, data_dir, "ticker_year_stats_csv"), uuid.uuid4().hex)
    files.write_csv(report.orderBy("ticker", "year"), path)
    return files.read_csv(spark, path, report.schema)


def ticker_history_text_table(spark: SparkSession, data_dir: str,
                              table: str = "tickerlens_ticker_history") -> DataFrame:
    """Per-ticker history text saved as a catalog table, replacing an older one."""
    return catalog.save_table(ticker_history_text(spark, data_dir), table,
                              _run_folder(spark, data_dir, "tables", table))


def trend_pairs_table(spark: SparkSession, data_dir: str,
                      table: str = "tickerlens_trend_pairs") -> DataFrame:
    """The trend pairs saved as a catalog table, replacing an older one."""
    return catalog.save_table(trend_pairs(spark, data_dir), table,
                              _run_folder(spark, data_dir, "tables", table))


# -- streams ----------------------------------------------------------------------

def _feed(spark: SparkSession, data_dir: str) -> FeedPipeline:
    """Run the feed stream over everything available, resuming its checkpoint.

    The state belongs to the input as it is: after a file was replaced, the
    stream starts anew.
    """
    state = jobs.input_state(spark, data_dir, tables.PRICE_UPDATES, tables.STOCK_LIST)
    pipeline = FeedPipeline(spark, _run_folder(spark, data_dir, "feed", state.replace(":", "_")),
                            companies=tables.stock_list(spark, data_dir))
    pipeline.run_available(tables.stream_path(data_dir, tables.PRICE_UPDATES))
    return pipeline


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed streamed into a keyed table of latest prices per ticker and day."""
    return _feed(spark, data_dir).latest()


def stream_ticker_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1 kept current by the feed stream."""
    return _feed(spark, data_dir).ticker_year_stats()


def stream_industry_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry-year change kept current by the feed stream."""
    return _feed(spark, data_dir).industry_year_change()


def stream_quote_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw quote lines streamed into a typed table, rejects quarantined."""
    state = jobs.input_state(spark, data_dir, tables.QUOTE_LINES)
    ingest = LineIngest(spark, _run_folder(spark, data_dir, "ingest", state.replace(":", "_")))
    ingest.run_available(tables.stream_path(data_dir, tables.QUOTE_LINES))
    return ingest.rows()


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every step of the end-to-end run, resumed in a stable output folder."""
    return jobs.run_all_reports(spark, data_dir, _run_folder(spark, data_dir, "all_reports"))


# -- compositions -------------------------------------------------------------------


# -- history, quality and risk --------------------------------------------------------

def full_quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full merged history, one row per ticker and day: delivered quotes, replaced
    by the feed-corrected price table where that has the day."""
    path = jobs.full_history_job(spark, data_dir, _run_folder(spark, data_dir, "full_history"))
    return tables.daily_quotes(spark, path)


def quarantine_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged quotes that a report should not use, each with every rule it breaks."""
    return quality.faulty_quotes(quality.with_reasons(tables.daily_quotes(spark, data_dir)))


def ticker_year_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and year, how much the close varies and its deepest fall from a peak."""
    return risk.ticker_year_risk(tables.daily_quotes(spark, data_dir))


def industry_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two industries, the correlation of their monthly changes since 2000."""
    return risk.industry_correlations(tables.daily_quotes(spark, data_dir))


def industry_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A daily index per industry: how its stocks' closes developed over the years."""
    return signals.industry_index(tables.daily_quotes(spark, data_dir))


def crossover_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """What buying and selling on the crossing of 50- and 200-day averages returned."""
    return signals.crossover_trades(tables.daily_quotes(spark, data_dir))


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The companies of the company list, each with all its tickers, names and industries."""
    return companies.company_groups(tables.stock_list(spark, data_dir))


def companies_per_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tickers trade in each industry, and how many companies are behind them."""
    return companies.companies_per_industry(tables.daily_quotes(spark, data_dir), tables.stock_list(spark, data_dir))


def price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version a price has had through the feed, and when it was valid."""
    return versions.price_versions(tables.stock_prices(spark, data_dir), tables.price_updates(spark, data_dir))


def restated_ticker_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly ticker statistics that the feed changes, old and new side by side."""
    return versions.restated_ticker_years(tables.stock_prices(spark, data_dir), tables.price_updates(spark, data_dir))


def sector_tree_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sector tree of job 2 as one indented text per sector."""
    return ind.sector_blocks(sector_tree(spark, data_dir))


def catalog_reports(spark: SparkSession, data_dir: str, database: str = "tickerlens") -> DataFrame:
    """The merged quotes and three reports saved as catalog tables, and what was saved."""
    return jobs.catalog_reports_job(spark, data_dir, database, _run_folder(spark, data_dir, "catalog", database))


# Statements of the sink and composition queries above in SQL (DuckDB dialect):
# a CSV round trip and a table load return the rows they were given.
INDUSTRY_REPORT_CSV_SQL = ind.INDUSTRY_REPORT_SQL
LOAD_QUOTES_TABLE_SQL = """
SELECT ticker, open, close, low, high, volume, date, name, sector, industry FROM daily_quotes
"""
