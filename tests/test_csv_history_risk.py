"""Reports on CSV files, the full history, the quality gate, risk and co-movement.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from tests.helpers import rows_of
from tickerlens.operators import history, industries, quality, risk
from tickerlens.plans import jobs
from tickerlens.plans import queries as q
from tickerlens.sources import files, tables

DAY = dt.date(2011, 3, 1)


def test_history_is_published_once_more_without_change(spark, sf0001, tmp_path):
    first, second = (jobs.full_history_job(spark, sf0001, str(tmp_path)) for _ in range(2))
    assert jobs.current_version(spark, str(tmp_path)) == second != first
    assert rows_of(tables.daily_quotes(spark, first)) == rows_of(tables.daily_quotes(spark, second))
    assert q.ticker_year_stats(spark, second).count() > 0
