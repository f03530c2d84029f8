"""Queries without SQL, on real tables: nested forms round-trip to their flat
rows, text parses back, and trend searches match brute-force models."""

from __future__ import annotations

import itertools
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of
from tests.test_trends import brute_greedy, brute_maximal
from tickerlens.operators import trends as tr
from tickerlens.plans import queries as q
from tickerlens.sources import tables

FOLDERS = [f for f in ("sf0.01", "odd")
           if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], f))]


@pytest.fixture(params=FOLDERS)
def sf001(request):
    """Each table folder with real rows: the sf0.01 scale and the copy with odd rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_ticker_history_round_trips(spark, sf001):
    stats = q.ticker_year_stats(spark, sf001)
    nested = q.ticker_history(spark, sf001)
    flat = nested.select("ticker", "name", F.inline("history"))
    assert rows_of(flat.select(*stats.columns)) == rows_of(stats)
    for r in nested.collect():
        years = [h["year"] for h in r["history"]]
        assert years == sorted(years)
    by_map = q.ticker_history_map(spark, sf001).select(
        "ticker", "name", F.explode("by_year").alias("year", "s")).select(
        "ticker", "name", "year", "s.*")
    assert rows_of(by_map) == rows_of(stats)


def test_sector_tree_round_trips(spark, sf001):
    report = q.industry_report(spark, sf001)
    tree = q.sector_tree(spark, sf001)
    flat = tree.select("sector", F.inline("industries")).select(
        "sector", "industry", F.inline("years"))
    assert rows_of(flat.select(*report.columns)) == rows_of(report)
    for r in tree.collect():
        names = [i["industry"] for i in r["industries"]]
        assert names == sorted(names)
        for i in r["industries"]:
            keys = [(y["industry_change_pct"] is None, -(y["industry_change_pct"] or 0), y["year"])
                    for y in i["years"]]
            assert keys == sorted(keys)


def test_buckets_by_year_round_trip(spark, sf001):
    nested = q.change_buckets_by_year(spark, sf001)
    flat = nested.select("year", F.inline("buckets"))
    assert rows_of(flat) == rows_of(q.change_buckets(spark, sf001))


def test_trend_text_parses_back(spark, sf001):
    groups = {(tuple(r["industries"]), tuple((t["year"], t["change_pct"]) for t in r["trend"]))
              for r in q.trend_groups(spark, sf001).collect()}
    parsed = set()
    for r in q.trend_text(spark, sf001).collect():
        m = re.fullmatch(r"\[(.*)\]: \[(.*)\]", r["line"])
        members = tuple(m.group(1).split(", "))
        trend = tuple((int(y), float(c)) for y, c in
                      (p.split(": ") for p in m.group(2).split(", ")))
        parsed.add((members, trend))
    assert parsed == groups


def _panel(spark, folder, key):
    changes = tr.yearly_changes(tables.daily_quotes(spark, folder), key=key).collect()
    first = min(r["year"] for r in changes)
    last = max(r["year"] for r in changes)
    panel = {}
    for r in changes:
        panel.setdefault(r[key], [None] * (last - first + 1))[r["year"] - first] = r["change_pct"]
    return panel, first


def _groups(df, members):
    return sorted((tuple(r[members]), r["first_year"], r["last_year"]) for r in df.collect())


def test_trend_searches_match_models_on_real_changes(spark, sf001):
    panel, first = _panel(spark, sf001, "industry")
    assert _groups(q.trend_groups(spark, sf001), "industries") == brute_maximal(panel, first)
    assert _groups(q.trend_groups_greedy(spark, sf001), "industries") == brute_greedy(panel, first)
    tickers, first_t = _panel(spark, sf001, "ticker")
    assert _groups(q.ticker_trend_groups(spark, sf001), "tickers") == brute_maximal(tickers, first_t)


def test_gap_windows_match_pairwise_model_on_real_changes(spark, sf001):
    panel, first = _panel(spark, sf001, "industry")
    years = len(next(iter(panel.values())))
    merged = {}
    for a, b in itertools.combinations(sorted(panel), 2):
        shared = [i for i in range(years) if panel[a][i] is not None and panel[b][i] is not None]
        for x, y, z in zip(shared, shared[1:], shared[2:]):
            if all(panel[a][i] == panel[b][i] for i in (x, y, z)):
                key = ((first + x, first + y, first + z), tuple(panel[a][i] for i in (x, y, z)))
                merged.setdefault(key, set()).update((a, b))
    got = sorted((tuple(r["years"]), tuple(r["changes"]), tuple(r["industries"]))
                 for r in q.trend_windows_gaps(spark, sf001).collect())
    assert got == sorted((k[0], k[1], tuple(sorted(v))) for k, v in merged.items())
