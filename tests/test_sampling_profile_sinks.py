"""Sampling laws, profile statistics against numpy, and sink round trips."""

from __future__ import annotations

import numpy as np

from tests.helpers import rows_of
from tickerlens.operators import industries as ind
from tickerlens.operators import profile as prof
from tickerlens.operators import sampling
from tickerlens.plans import queries as q
from tickerlens.sources import files, tables


def test_sample_sizes_and_laws(spark, sf001):
    prices = tables.stock_prices(spark, sf001).drop("adj_close")
    total = prices.count()
    a = sampling.sample_exact(prices, 500, 11)
    b = sampling.sample_exact(prices, 500, 11)
    assert a.count() == 500
    assert rows_of(a) == rows_of(b)
    assert a.exceptAll(prices).count() == 0
    assert sampling.sample_exact(prices, total + 5, 3).count() == total
    sizes = {r[0]: r[1] for r in sampling.sample_sizes(prices, [10, 100]).groupBy(
        "sample_size").count().collect()}
    assert sizes == {10: 10, 100: 100}


def test_describe_numeric_matches_numpy(spark, sf001):
    prices = tables.stock_prices(spark, sf001)
    got = {r["column_name"]: r for r in prof.describe_numeric(prices).collect()}
    pdf = prices.toPandas()
    for col in ["open", "close", "adj_close", "low", "high", "volume"]:
        values = pdf[col].dropna().to_numpy(dtype=float)
        row = got[col]
        assert row["count"] == len(values)
        assert np.isclose(row["mean"], values.mean())
        assert np.isclose(row["stddev"], values.std(ddof=1))
        for name, p in (("p25", 25), ("p50", 50), ("p75", 75)):
            assert np.isclose(row[name], np.percentile(values, p)), (col, name)


def test_describe_numeric_approx_rank_bound(spark, sf001):
    prices = tables.stock_prices(spark, sf001)
    got = {r["column_name"]: r for r in prof.describe_numeric_approx(prices).collect()}
    pdf = prices.toPandas()
    for col in ["open", "volume"]:
        values = np.sort(pdf[col].dropna().to_numpy(dtype=float))
        n = len(values)
        for name, qv in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            v = got[col][name]
            assert v in values
            ranks = np.nonzero(values == v)[0]
            assert np.min(np.abs(ranks - qv * n)) <= 0.01 * n


def test_report_text_lines_round_trip(spark, sf001, tmp_path):
    lines = ind.report_lines(q.industry_report(spark, sf001))
    path = str(tmp_path / "lines")
    files.write_lines(lines, path)
    assert rows_of(files.read_lines(spark, path)) == rows_of(lines)


def test_profiles_count_every_row(spark, sf001):
    profile = {(r[0], r[1]): r for r in q.column_profile(spark, sf001).collect()}
    n = tables.stock_prices(spark, sf001).count()
    assert all(r["non_null"] + r["null_count"] == n for k, r in profile.items()
               if k[0] == "stock_prices")
    approx = {r[0]: r[1] for r in q.approx_tickers_per_industry(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in q.tickers_per_industry(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
