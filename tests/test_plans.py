"""Plan shape: no Python evaluation, and one scan of the quotes per report."""

from __future__ import annotations

import pytest

from tickerlens.operators.trends import yearly_changes
from tickerlens.plans import queries as q

BATCH_QUERIES = [
    q.ticker_year_stats, q.ticker_history_text, q.first_last_close, q.daily_with_year_stats,
    q.industry_report, q.industry_report_mixed_grain, q.sector_tree, q.industry_report_top10,
    q.trend_groups, q.trend_groups_greedy, q.trend_windows_gaps, q.trend_pairs, q.densify_years,
    q.bucket_lookahead, q.describe_numeric, q.describe_strings,
    q.parse_quote_lines, q.apply_price_updates,
]
SINGLE_SCAN = [q.ticker_year_stats, q.industry_report, q.industry_report_by_sector,
               q.industry_report_mixed_grain, q.industry_report_avg_volume, q.trend_groups,
               q.trend_groups_greedy, q.trend_windows_gaps]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf0001, query, capsys):
    plan = _plan(query(spark, sf0001), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("query", SINGLE_SCAN, ids=lambda f: f.__name__)
def test_reports_scan_the_quotes_once(spark, sf0001, query, capsys):
    df = query(spark, sf0001)
    df.collect()
    final = _plan(df, capsys).split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in final
    assert final.count("FileScan parquet") == 1
    assert "Join" not in final


def test_ticker_groups_scan_the_quotes_once(spark, sf0001, capsys):
    quotes = q.tables.daily_quotes(spark, sf0001)
    changes = _plan(yearly_changes(quotes, key="ticker"), capsys)
    assert changes.count("FileScan parquet") == 1 and "Join" not in changes
    # All that follows starts from the yearly changes, which are checkpointed.
    assert "FileScan parquet" not in _plan(q.ticker_trend_groups(spark, sf0001), capsys)
