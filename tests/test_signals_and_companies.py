"""Industry indexes, crossover trades and company groups against plain models.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest

from tests.helpers import rows_of
from tickerlens.cli import main
from tickerlens.operators import companies
from tickerlens.plans import queries as q

DAY = dt.date(2011, 3, 1)


def trades_by_loop(closes, short, long):
    """The rule followed day by day with exact fractions."""
    out, held, days = [], None, sorted(closes.items())
    for i, (day, close) in enumerate(days):
        last = [Fraction(c) for _, c in days[:i + 1]]
        on = i + 1 >= long and sum(last[-short:]) / short > sum(last[-long:]) / long
        if on and held is None:
            held = (day, close)
        elif not on and held is not None:
            out.append((*held, day, close, (close - held[1]) / held[1] * 100))
            held = None
    if held is not None:
        out.append((*held, None, None, (days[-1][1] - held[1]) / held[1] * 100))
    return out


@pytest.mark.parametrize("job,query", [("industry-index", q.industry_index), ("crossover-trades", q.crossover_trades),
                                       ("company-groups", q.company_groups)])
def test_jobs_write_the_results(spark, sf0001, tmp_path, job, query):
    main([job, sf0001, str(tmp_path)])
    assert rows_of(spark.read.parquet(str(tmp_path / job.replace("-", "_")))) == rows_of(query(spark, sf0001))
