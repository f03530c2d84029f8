"""Command line: ``python -m tickerlens.cli JOB INPUT_DIR OUTPUT_DIR``.

JOB is one of ``prepare``, ``ticker-stats``, ``industry-report``,
``industry-report-text``, ``trend-groups``, ``trend-windows-text``,
``tickers-per-industry``, ``samples``, ``ingest-lines``, ``apply-updates``,
``full-history``, ``quarantine``, ``price-versions``, ``sector-tree-text``,
``industry-index``, ``crossover-trades``, ``company-groups`` or ``all`` (resumable).

``load-quotes-table INPUT_DIR TABLE`` declares and overwrites a catalog table,
``catalog-reports INPUT_DIR DATABASE`` saves the quotes and three reports as tables,
``prices-at VERSIONS OUTPUT --moment TIME`` writes the prices as they stood then,
and ``reports-from-csv PRICES_CSV OUTPUT_DIR --companies COMPANIES_CSV`` runs
preparation and the three reports on CSV files.
"""

from __future__ import annotations

import argparse

from tickerlens.plans import jobs
from tickerlens.session import build_session, work_path

JOBS = {
    "prepare": jobs.prepare_job,
    "ticker-stats": jobs.ticker_stats_job,
    "industry-report": jobs.industry_report_job,
    "trend-groups": jobs.trend_groups_job,
    "industry-report-text": jobs.industry_report_text_job,
    "trend-windows-text": jobs.trend_windows_text_job,
    "tickers-per-industry": jobs.tickers_per_industry_job,
    "samples": jobs.sample_job,
    "ingest-lines": jobs.ingest_lines_job,
    "apply-updates": jobs.apply_updates_job,
    "full-history": jobs.full_history_job,
    "quarantine": jobs.quarantine_job,
    "price-versions": jobs.price_versions_job,
    "sector-tree-text": jobs.sector_tree_text_job,
    "industry-index": jobs.industry_index_job,
    "crossover-trades": jobs.crossover_trades_job,
    "company-groups": jobs.company_groups_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickerlens")
    parser.add_argument("job", choices=[*JOBS, "all", "load-quotes-table", "catalog-reports", "reports-from-csv",
                                        "prices-at"])
    parser.add_argument("input_path", help="folder holding the input tables (CSV files of prices for "
                                           "reports-from-csv)")
    parser.add_argument("output_path", help="folder for the outputs (a table name for "
                                            "load-quotes-table, a database for catalog-reports)")
    parser.add_argument("--companies", help="CSV files of the company list for reports-from-csv")
    parser.add_argument("--moment", help="time for prices-at, such as 2018-07-01T12:00")
    parser.add_argument("--location", help="folder of the catalog tables")
    parser.add_argument("--overwrite", action="store_true",
                        help="replace outputs that already exist (default: refuse)")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == "load-quotes-table":
        location = args.location or work_path(spark, "tables", args.output_path)
        print(jobs.load_quotes_table_job(spark, args.input_path, args.output_path, location))
    elif args.job == "catalog-reports":
        location = args.location or work_path(spark, "tables", args.output_path)
        jobs.catalog_reports_job(spark, args.input_path, args.output_path, location).show(truncate=False)
    elif args.job == "prices-at":
        if not args.moment:
            parser.error("prices-at needs --moment")
        mode = "overwrite" if args.overwrite else "errorifexists"
        jobs.prices_at_job(spark, args.input_path, args.moment).write.mode(mode).parquet(args.output_path)
    elif args.job == "reports-from-csv":
        if not args.companies:
            parser.error("reports-from-csv needs --companies")
        mode = "overwrite" if args.overwrite else "errorifexists"
        print(jobs.reports_from_csv_job(spark, args.input_path, args.companies, args.output_path, mode=mode))
    elif args.job == "all":
        jobs.run_all_reports(spark, args.input_path, args.output_path).show(truncate=False)
    else:
        mode = "overwrite" if args.overwrite else "errorifexists"
        print(JOBS[args.job](spark, args.input_path, args.output_path, mode=mode))


if __name__ == "__main__":
    main()
