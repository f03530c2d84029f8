"""Batch job entry points write complete, re-readable outputs."""

from __future__ import annotations

import os
import shutil

import pytest

from tests.helpers import rows_of
from tickerlens.cli import main
from tickerlens.operators import quote_lines as ql
from tickerlens.plans import jobs
from tickerlens.plans import queries as q
from tickerlens.sources import files, tables


def test_job_outputs(spark, sf0001, tmp_path):
    out = str(tmp_path)
    report = files.read_lines(spark, jobs.industry_report_text_job(spark, sf0001, out))
    assert report.count() == q.industry_report(spark, sf0001).count()
    stats = files.read_csv(spark, jobs.ticker_stats_job(spark, sf0001, out))
    assert stats.count() == q.ticker_year_stats(spark, sf0001).count()
    jobs.sample_job(spark, sf0001, out)
    n = tables.stock_prices(spark, sf0001).count()
    sample_dir = os.path.join(out, "prices_sample_10000")
    assert len([p for p in os.listdir(sample_dir) if p.endswith(".csv")]) == 1
    assert files.read_csv(spark, sample_dir).count() == min(n, 10_000)
    rows = spark.read.parquet(jobs.ingest_lines_job(spark, sf0001, out))
    lines = tables.quote_lines(spark, sf0001)
    assert rows_of(rows) == rows_of(ql.parse_quote_lines(lines))


def test_apply_updates_versions(spark, sf0001, tmp_path):
    out = str(tmp_path / "prices")
    assert jobs.current_version(spark, out) is None
    first = jobs.apply_updates_job(spark, sf0001, out)
    second = jobs.apply_updates_job(spark, sf0001, out)
    assert jobs.current_version(spark, out) == second != first
    assert second.endswith("v2")
    assert rows_of(spark.read.parquet(first)) == rows_of(spark.read.parquet(second))


def test_run_all_resumes(spark, sf0001, tmp_path):
    out = str(tmp_path / "all")
    # a cut-short attempt of the second step is left behind by a failed run
    stale = tmp_path / "all" / "ticker_year_stats" / "attempt-old" / "ticker_year_stats"
    os.makedirs(stale)
    first = {r["step"]: r["output"] for r in jobs.run_all_reports(spark, sf0001, out).collect()}
    assert "attempt-old" not in first["ticker_year_stats"]
    assert stale.is_dir()
    stamp = os.path.getmtime(first["industry_report"])
    again = {r["step"]: r["output"] for r in jobs.run_all_reports(spark, sf0001, out).collect()}
    assert first == again
    assert os.path.getmtime(first["industry_report"]) == stamp


def test_run_all_notices_changed_inputs(spark, sf0001, tmp_path):
    for name in ("stock_prices", "stock_list", "daily_quotes"):
        shutil.copyfile(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    out = str(tmp_path / "all")
    first = jobs.run_all_reports(spark, str(tmp_path), out).collect()
    os.utime(tmp_path / "daily_quotes.parquet", (1e9, 1e9))
    again = jobs.run_all_reports(spark, str(tmp_path), out).collect()
    assert all(a["output"] != b["output"] for a, b in zip(first, again, strict=True))


def test_jobs_refuse_to_replace_outputs(spark, sf0001, tmp_path):
    jobs.tickers_per_industry_job(spark, sf0001, str(tmp_path))
    with pytest.raises(Exception):
        jobs.tickers_per_industry_job(spark, sf0001, str(tmp_path))
    jobs.tickers_per_industry_job(spark, sf0001, str(tmp_path), mode="overwrite")


def test_cli_runs_a_job(spark, sf0001, tmp_path):
    main(["tickers-per-industry", sf0001, str(tmp_path)])
    back = files.read_csv(spark, str(tmp_path / "tickers_per_industry"))
    assert back.count() == q.tickers_per_industry(spark, sf0001).count()
