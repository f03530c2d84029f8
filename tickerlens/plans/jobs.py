"""Batch jobs that read input folders and write their outputs.

Each job takes the folder of input tables and an output folder.  Outputs are
written as folders of part files by many tasks; nothing is collected to the
driver.  A job refuses to replace an existing output unless the caller asks
for ``mode='overwrite'``.  :func:`run_all_reports` runs preparation and the
three reports in order, each step into a fresh attempt folder, and records
each finished step in a marker file, so a restarted run skips the steps
already written and resumes with the first unfinished one without removing
anything.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators import companies, history, quality, signals, versions
from tickerlens.operators import industries as ind
from tickerlens.operators import prepare as prep
from tickerlens.operators import profile as prof
from tickerlens.operators import quote_lines as ql
from tickerlens.operators import sampling
from tickerlens.operators import tickers as tk
from tickerlens.operators import trends as tr
from tickerlens.operators import updates as upd
from tickerlens.schemas import COMPANIES, PRICES, QUOTE_COLUMNS, QUOTES
from tickerlens.session import checkpoint_root
from tickerlens.sources import catalog, files, tables


def ticker_stats_job(spark: SparkSession, input_dir: str, output_dir: str,
        mode: str = "errorifexists") -> str:
    """Job 1 over the merged quotes, written as CSV ordered by ticker and year."""
    stats = tk.ticker_year_stats(tables.daily_quotes(spark, input_dir))
    path = os.path.join(output_dir, "ticker_year_stats")
    files.write_csv(stats.orderBy("ticker", "year"), path, mode=mode)
    return path


def industry_report_job(spark: SparkSession, input_dir: str, output_dir: str,
        mode: str = "errorifexists") -> str:
    """Job 2 over the merged quotes, written as CSV in the published order."""
    report = ind.report_order(ind.industry_report(tables.daily_quotes(spark, input_dir)))
    path = os.path.join(output_dir, "industry_report")
    files.write_csv(report, path, mode=mode)
    return path


def trend_groups_job(spark: SparkSession, input_dir: str, output_dir: str,
        mode: str = "errorifexists") -> str:
    """Job 3 over the merged quotes: trend groups as Parquet plus their text lines."""
    groups = tr.trend_groups(tr.yearly_changes(tables.daily_quotes(spark, input_dir)))
    path = os.path.join(output_dir, "trend_groups")
    groups.write.mode(mode).parquet(path)
    files.write_lines(tr.trend_lines(spark.read.parquet(path)), path + "_text", mode=mode)
    return path


def prepare_job(spark: SparkSession, input_dir: str, output_dir: str,
        mode: str = "errorifexists") -> str:
    """Clean and join the raw price file and company list; write all three outputs
    and the distinct company tickers before and after pruning."""
    prices = tables.stock_prices(spark, input_dir)
    companies = tables.stock_list(spark, input_dir)
    out = prep.prepare(prices, companies)
    out.prices.write.mode(mode).parquet(os.path.join(output_dir, "prices"))
    out.companies.write.mode(mode).parquet(os.path.join(output_dir, "companies"))
    path = os.path.join(output_dir, "quotes")
    out.quotes.write.mode(mode).parquet(path)
    before = prep.clean_strings(companies).select(F.countDistinct("ticker")).first()[0]
    after = spark.read.parquet(os.path.join(output_dir, "companies")) \
        .select(F.countDistinct("ticker")).first()[0]
    counts = spark.createDataFrame([(before, after)], "before bigint, after bigint")
    counts.write.mode(mode).json(os.path.join(output_dir, "company_ticker_counts"))
    return path


def industry_report_text_job(spark: SparkSession, input_dir: str, output_dir: str,
        mode: str = "errorifexists") -> str:
    """Job 2 as text lines, one per record, in the published order."""
    report = ind.report_order(ind.industry_report(tables.daily_quotes(spark, input_dir)))
    path = os.path.join(output_dir, "industry_report_text")
    files.write_lines(ind.report_lines(report), path, mode=mode)
    return path


def trend_windows_text_job(spark: SparkSession, input_dir: str, output_dir: str,
        mode: str = "errorifexists") -> str:
    """Three-year trend windows as text lines, one per matching window."""
    windows = tr.trend_windows(tr.yearly_changes(tables.daily_quotes(spark, input_dir)))
    path = os.path.join(output_dir, "trend_windows_text")
    files.write_lines(tr.window_lines(windows.orderBy("first_year", "industries")), path,
                      mode=mode)
    return path


def tickers_per_industry_job(spark: SparkSession, input_dir: str, output_dir: str,
        mode: str = "errorifexists") -> str:
    """Distinct tickers per industry, as CSV ordered by industry."""
    path = os.path.join(output_dir, "tickers_per_industry")
    files.write_csv(prof.tickers_per_industry(tables.daily_quotes(spark, input_dir)), path, mode=mode)
    return path


def sample_job(spark: SparkSession, input_dir: str, output_dir: str,
               mode: str = "errorifexists", seed: int = 42) -> str:
    """Exact-size samples of the raw prices (without adj_close) and of the quotes,
    one single CSV file per sample size."""
    checkpoint_root(spark)
    sources = [("prices", tables.stock_prices(spark, input_dir).drop("adj_close"),
                [10_000, 100_000, 1_000_000]),
               ("quotes", tables.daily_quotes(spark, input_dir).select(*QUOTE_COLUMNS),
                [1_000, 10_000, 100_000, 1_000_000])]
    for name, df, sizes in sources:
        chosen = sampling.sample_sizes(df, sizes, seed).checkpoint()
        for n in sizes:
            sample = chosen.where(F.col("sample_size") == n).drop("sample_size")
            files.write_csv(sample, os.path.join(output_dir, f"{name}_sample_{n}"), single_file=True,
                            mode=mode)
    return output_dir


def ingest_lines_job(spark: SparkSession, input_dir: str, output_dir: str,
        mode: str = "errorifexists") -> str:
    """Validate raw quote lines: typed rows for valid lines, rejects with reasons.

    The validated lines are checkpointed once, so both outputs come from one
    validation and every non-blank, non-header line lands in exactly one.
    """
    checkpoint_root(spark)
    checked = ql.checked_lines(tables.quote_lines(spark, input_dir)).checkpoint(eager=True)
    path = os.path.join(output_dir, "quotes")
    ql.typed_rows(checked).write.mode(mode).parquet(path)
    ql.rejected_rows(checked).write.mode(mode).parquet(os.path.join(output_dir, "rejects"))
    return path


def apply_updates_job(spark: SparkSession, input_dir: str, output_dir: str,
                      mode: str = "errorifexists") -> str:
    """Merge the price feed into the price table and write it as a new version.

    Versions are folders ``v<N>``; the new one is written completely before it
    is appended to the ``_versions`` list, so readers of
    :func:`current_version` never see a partial table.  Applying the same feed
    to the same base again gives the same content.
    """
    merged = upd.apply_price_updates(tables.stock_prices(spark, input_dir),
                                     tables.price_updates(spark, input_dir))
    return publish_version(merged, output_dir, mode=mode)


def publish_version(df: DataFrame, output_dir: str, table: str | None = None, mode: str = "errorifexists") -> str:
    """Write ``df`` as the next version below ``output_dir`` and return the version's folder.

    With ``table`` the folder holds the rows as a table of that name, so that it
    can be the input folder of other jobs.
    """
    spark = df.sparkSession
    listed = os.path.join(output_dir, "_versions")
    last = (spark.read.parquet(listed).agg(F.max("version")).first()[0]
            if files.parquet_exists(spark, listed) else 0)
    path = os.path.join(output_dir, f"v{last + 1}")
    df.write.mode(mode).parquet(tables.table_path(path, table) if table else path)
    spark.createDataFrame([(last + 1, path)], "version int, path string") \
        .write.mode("append").parquet(listed)
    return path


def current_version(spark: SparkSession, output_dir: str) -> str | None:
    """The newest complete version written by :func:`publish_version`."""
    listed = os.path.join(output_dir, "_versions")
    if not files.parquet_exists(spark, listed):
        return None
    return spark.read.parquet(listed).orderBy(F.col("version").desc()).first()["path"]


def load_quotes_table_job(spark: SparkSession, input_dir: str, table: str, location: str) -> str:
    """Declare the quotes table if missing and overwrite it with the delivered quotes."""
    catalog.create_table(spark, table, QUOTES, location)
    catalog.overwrite_table(spark, table, tables.daily_quotes(spark, input_dir))
    return table


def reports_from_csv_job(spark: SparkSession, prices_csv: str, companies_csv: str, output_dir: str,
                         mode: str = "errorifexists") -> str:
    """Preparation and the three reports on CSV files: a raw price file and a company list.

    The merged quotes are written as CSV with a header, and the reports are computed
    from those files.  Columns are bound by each file's own header.
    """
    merged = prep.prepare_quotes(files.read_typed_csv(spark, prices_csv, PRICES),
                                 files.read_typed_csv(spark, companies_csv, COMPANIES))
    path = os.path.join(output_dir, "quotes")
    files.write_csv(merged, path, mode=mode)
    quotes = files.read_quotes(spark, path)
    stats = tk.ticker_year_stats(quotes).orderBy("ticker", "year")
    files.write_csv(stats, os.path.join(output_dir, "ticker_year_stats"), mode=mode)
    report = os.path.join(output_dir, "industry_report")
    files.write_csv(ind.report_order(ind.industry_report(quotes)), report, mode=mode)
    groups = os.path.join(output_dir, "trend_groups")
    tr.trend_groups(tr.yearly_changes(quotes)).write.mode(mode).parquet(groups)
    files.write_lines(tr.trend_lines(spark.read.parquet(groups)), groups + "_text", mode=mode)
    return report


def full_history_job(spark: SparkSession, input_dir: str, output_dir: str, mode: str = "errorifexists") -> str:
    """Publish the full quote history as a new version whose folder the three report jobs can read."""
    merged = history.full_quote_history(*(read(spark, input_dir) for read in (
        tables.daily_quotes, tables.stock_prices, tables.price_updates, tables.stock_list)))
    return publish_version(merged, output_dir, tables.DAILY_QUOTES, mode)


def price_versions_job(spark: SparkSession, input_dir: str, output_dir: str, mode: str = "errorifexists") -> str:
    """Write every version that a price has had, for :func:`prices_at_job`."""
    path = os.path.join(output_dir, "price_versions")
    versions.price_versions(tables.stock_prices(spark, input_dir),
                            tables.price_updates(spark, input_dir)).write.mode(mode).parquet(path)
    return path


def prices_at_job(spark: SparkSession, versions_path: str, moment: str) -> DataFrame:
    """The price table as it stood at a moment (ISO 8601; UTC unless it names an offset)."""
    at = dt.datetime.fromisoformat(moment)
    at = at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)
    return versions.prices_at(spark.read.parquet(versions_path), at)


def quarantine_job(spark: SparkSession, input_dir: str, output_dir: str, mode: str = "errorifexists") -> str:
    """Split the merged quotes: faulty rows with their reasons, and sound rows as a table of quotes.

    The checked rows are checkpointed once, so both outputs come from one check
    and every input row lands in exactly one of them.
    """
    checkpoint_root(spark)
    checked = quality.with_reasons(tables.daily_quotes(spark, input_dir)).checkpoint()
    quality.faulty_quotes(checked).write.mode(mode).parquet(os.path.join(output_dir, "faulty"))
    path = os.path.join(output_dir, "sound")
    quality.sound_quotes(checked).write.mode(mode).parquet(tables.table_path(path, tables.DAILY_QUOTES))
    return path


def sector_tree_text_job(spark: SparkSession, input_dir: str, output_dir: str, mode: str = "errorifexists") -> str:
    """The sector tree as text files, one indented block of lines per sector."""
    tree = ind.sector_tree(ind.industry_report(tables.daily_quotes(spark, input_dir)))
    path = os.path.join(output_dir, "sector_tree_text")
    files.write_lines(ind.sector_blocks(tree).select("text"), path, mode=mode)
    return path


def industry_index_job(spark: SparkSession, input_dir: str, output_dir: str, mode: str = "errorifexists") -> str:
    """The daily index of every industry over the merged quotes."""
    path = os.path.join(output_dir, "industry_index")
    signals.industry_index(tables.daily_quotes(spark, input_dir)).write.mode(mode).parquet(path)
    return path


def crossover_trades_job(spark: SparkSession, input_dir: str, output_dir: str, mode: str = "errorifexists") -> str:
    """The purchases that crossing averages would have made on the merged quotes."""
    path = os.path.join(output_dir, "crossover_trades")
    signals.crossover_trades(tables.daily_quotes(spark, input_dir)).write.mode(mode).parquet(path)
    return path


def company_groups_job(spark: SparkSession, input_dir: str, output_dir: str, mode: str = "errorifexists") -> str:
    """The companies behind the tickers of the company list."""
    path = os.path.join(output_dir, "company_groups")
    companies.company_groups(tables.stock_list(spark, input_dir)).write.mode(mode).parquet(path)
    return path


def catalog_reports_job(spark: SparkSession, input_dir: str, database: str, location: str) -> DataFrame:
    """Load the merged quotes into the catalog, save three reports on them as tables, and list all four.

    The tables lie in a database of their own and replace older ones of their
    names.  Returns ``table_name``, ``column_names`` and ``row_count``.  A report
    without rows is saved as an empty table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    load_quotes_table_job(spark, input_dir, f"{database}.quotes", os.path.join(location, "quotes"))
    quotes = spark.table(f"{database}.quotes")
    reports = {
        "ticker_history_text": tk.ticker_history_text(tk.ticker_year_stats(quotes)),
        "industry_report_mixed_grain": ind.industry_report(quotes, grain="mixed", volume="avg"),
        "trend_pairs": tr.trend_pairs(tr.yearly_changes(quotes, scale=2, last_year=tr.GRID_LAST_YEAR)),
    }
    for name, report in reports.items():
        catalog.save_table(report, f"{database}.{name}", os.path.join(location, name))
    saved = [(name, spark.table(f"{database}.{name}")) for name in ("quotes", *reports)]
    return spark.createDataFrame([(name, table.columns, table.count()) for name, table in saved],
                                 "table_name string, column_names array<string>, row_count long")


STEPS = [("prepare", prepare_job), ("ticker_year_stats", ticker_stats_job),
         ("industry_report", industry_report_job), ("trend_groups", trend_groups_job)]
MARKER = "_steps_done"


MARKER_SCHEMA = "step string, output string, inputs string"


def input_state(spark: SparkSession, input_dir: str, *names: str) -> str:
    """A digest of the names, sizes and times of the files of some tables."""
    paths = [tables.table_path(input_dir, name) for name in names]
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    row = found.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{row[0]}:{row[1]}"


def _done(spark: SparkSession, output_dir: str, inputs: str) -> dict[str, str]:
    """The steps finished on these inputs, with their outputs."""
    marker = os.path.join(output_dir, MARKER)
    if not files.parquet_exists(spark, marker):
        return {}
    steps = spark.read.schema(MARKER_SCHEMA).parquet(marker).where(F.col("inputs") == inputs)
    return {r["step"]: r["output"] for r in steps.collect()}


def run_all_reports(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Run every step not yet finished; return one row per step with its output.

    Each step writes into a new ``<step>/attempt-<id>`` folder, so an attempt
    cut short by a failure is left in place, never removed or overwritten.
    A finished step is appended to the ``_steps_done`` list (a few rows, read
    back on restart), which names the attempt that finished and the state of the
    input files, so changed inputs start a new run.  All state goes
    through Spark, so the output folder may be on any shared file system.
    """
    inputs = input_state(spark, input_dir, tables.STOCK_PRICES, tables.STOCK_LIST, tables.DAILY_QUOTES)
    done = _done(spark, output_dir, inputs)
    for name, job in STEPS:
        if name in done:
            continue
        attempt = os.path.join(output_dir, name, f"attempt-{uuid.uuid4().hex[:12]}")
        done[name] = job(spark, input_dir, attempt)
        spark.createDataFrame([(name, done[name], inputs)], MARKER_SCHEMA) \
            .write.mode("append").parquet(os.path.join(output_dir, MARKER))
    return spark.createDataFrame([(n, done[n]) for n, _ in STEPS], "step string, output string")
