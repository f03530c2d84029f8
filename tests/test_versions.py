"""Prices at earlier moments and restated years against the merged tables themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import rows_of
from tickerlens.operators import tickers, updates, versions
from tickerlens.plans import jobs
from tickerlens.plans import queries as q
from tickerlens.sources import tables


def test_prices_at_a_moment_are_those_merged_from_the_messages_by_then(spark, sf001, tmp_path):
    prices, feed = tables.stock_prices(spark, sf001), tables.price_updates(spark, sf001)
    path = jobs.price_versions_job(spark, sf001, str(tmp_path))
    for moment in ("2018-01-01", "2018-07-15T12:00", "2018-09-30T23:59:59+02:00", "2030-01-01"):
        at = dt.datetime.fromisoformat(moment)
        at = at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)
        merged = updates.apply_price_updates(prices, feed.where(F.col("received_at") <= F.lit(at)))
        found = jobs.prices_at_job(spark, path, moment)
        assert rows_of(found) == rows_of(merged.select(*found.columns))


def test_restated_years_compare_both_tables(spark, sf001):
    prices, feed = tables.stock_prices(spark, sf001), tables.price_updates(spark, sf001)
    old, new = versions.base_prices(prices), updates.apply_price_updates(prices, feed)
    stats = {side: {(r.ticker, r.year): tuple(r)[2:] for r in tickers.ticker_year_stats(df, keys=["ticker"]).collect()}
             for side, df in (("old", old), ("new", new))}
    days = {side: {(r.ticker, r.date): (r.open, r.close, r.low, r.high, r.volume) for r in df.collect()}
            for side, df in (("old", old), ("new", new))}
    expected: dict[tuple, list[int]] = {}
    for ticker, date in days["old"].keys() | days["new"].keys():
        before, after = (days[side].get((ticker, date)) for side in ("old", "new"))
        if before != after:
            counts = expected.setdefault((ticker, date.year), [0, 0, 0])
            counts[0 if before is None else 1 if after is None else 2] += 1
    found = q.restated_ticker_years(spark, sf001).collect()
    assert {(r.ticker, r.year): [r.days_added, r.days_removed, r.days_revised] for r in found} == expected
    assert {sum(c[i] > 0 for c in expected.values()) > 0 for i in (0, 2)} == {True}
    for r in found:
        for side, names in (("old", versions.STATS), ("new", versions.STATS)):
            shown = tuple(r[f"{side}_{name}"] for name in names)
            assert shown == stats[side].get((r.ticker, r.year), (None,) * 4)
    assert versions.restated_ticker_years(prices, feed.limit(0)).count() == 0
