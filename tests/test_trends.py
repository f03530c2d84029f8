"""Job 3 on a hand-made changes table, and against brute force on random panels."""

from __future__ import annotations

import itertools
import random

import pytest

from tickerlens.operators import trends as tr

# Made-up yearly changes; None means no row for that year.
PANEL = {
    "A": [1.0, 2.0, 3.0, 4.0, 9.0],
    "B": [1.0, 2.0, 3.0, 4.0, 8.0],
    "C": [1.0, 2.0, 3.0, 5.0, 7.0],
    "D": [1.0, 6.0, 6.0, 0.0, 1.5],
    "E": [1.0, 6.0, 6.0, 0.5, 2.5],
    "G": [7.0, None, 7.0, 7.0, None],
    "H": [7.0, None, 7.0, 7.0, None],
}


def changes_df(spark, panel, first=2000):
    rows = [(k, first + i, v) for k, vals in panel.items() for i, v in enumerate(vals) if v is not None]
    return spark.createDataFrame(rows, "industry string, year int, change_pct double")


def groups_of(df):
    return sorted((tuple(r["industries"]), r["first_year"], r["last_year"]) for r in df.collect())


def test_maximal_groups(spark):
    got = groups_of(tr.trend_groups(changes_df(spark, PANEL)))
    assert got == [(("A", "B"), 2000, 2003), (("A", "B", "C"), 2000, 2002), (("D", "E"), 2000, 2002)]


def test_greedy_groups(spark):
    got = groups_of(tr.trend_groups(changes_df(spark, PANEL), mode="greedy"))
    assert got == [(("A", "B"), 2000, 2003)]


def test_windows_and_gaps(spark):
    c = changes_df(spark, PANEL)
    windows = sorted((r["first_year"], tuple(r["industries"])) for r in tr.trend_windows(c).collect())
    assert windows == [(2000, ("A", "B", "C")), (2000, ("D", "E")), (2001, ("A", "B"))]
    gaps = sorted((tuple(r["years"]), tuple(r["industries"])) for r in tr.trend_windows_gaps(c).collect())
    assert gaps == [((2000, 2001, 2002), ("A", "B", "C")), ((2000, 2001, 2002), ("D", "E")),
                    ((2000, 2002, 2003), ("G", "H")), ((2001, 2002, 2003), ("A", "B"))]


def test_pairs_buckets_grid(spark):
    c = changes_df(spark, PANEL)
    assert tr.trend_pairs(c).count() == 10
    buckets = sorted((r["year"], r["change_pct"]) for r in tr.change_buckets(c).collect())
    assert [y for y, _ in buckets] == [2000, 2000, 2001, 2001, 2002, 2002, 2002, 2003, 2003]
    grid = tr.densify_years(c, first=2000, last=2004)
    assert grid.count() == 35
    assert grid.where("industry_change_pct IS NULL").count() == 4


def test_lookahead_order(spark):
    c = changes_df(spark, PANEL)
    rows = sorted(tr.bucket_lookahead(tr.change_buckets(c)).collect(),
                  key=lambda r: (r["year"], r["change_pct"]))
    for here, nxt, nxt2 in zip(rows, rows[1:] + [None], rows[2:] + [None, None]):
        assert here["next_year"] == (nxt["year"] if nxt else None)
        assert here["next_change_pct"] == (nxt["change_pct"] if nxt else None)
        assert here["next2_change_pct"] == (nxt2["change_pct"] if nxt2 else None)


def brute_maximal(panel, first=2000, min_years=3):
    years = max(len(v) for v in panel.values())
    found = set()
    for s in range(years):
        for e in range(s + min_years - 1, years):
            sigs = {}
            for k, vals in panel.items():
                span = vals[s:e + 1]
                if len(span) == e - s + 1 and all(v is not None for v in span):
                    sigs.setdefault(tuple(span), []).append(k)
            for members in sigs.values():
                if len(members) >= 2:
                    found.add((tuple(sorted(members)), first + s, first + e))
    return sorted(g for g in found if not any(
        o != g and o[0] == g[0] and o[1] <= g[1] and o[2] >= g[2] for o in found))


def brute_greedy(panel, first=2000, min_years=3):
    years = max(len(v) for v in panel.values())
    value = {(k, first + i): v for k, vals in panel.items() for i, v in enumerate(vals) if v is not None}
    cands = []
    for y in range(first, first + years):
        for v in sorted({value[(k, y)] for k in panel if (k, y) in value}):
            members = [k for k in panel if value.get((k, y)) == v]
            if len(members) < 2:
                continue
            last = y
            while True:
                parts = {}
                for k in members:
                    if (k, last + 1) in value:
                        parts.setdefault(value[(k, last + 1)], []).append(k)
                big = [p for p in sorted(parts) if len(parts[p]) >= 2]
                if not big:
                    break
                members = parts[big[0]]
                last += 1
            if last - y + 1 >= min_years:
                cands.append((tuple(sorted(members)), y, last))
    return sorted(c for c in cands if not any(
        o != c and set(c[0]) <= set(o[0]) and o[1] <= c[1] and c[2] <= o[2] for o in cands))


@pytest.mark.parametrize("seed", range(4))
def test_random_panels_match_brute_force(spark, seed):
    rng = random.Random(seed)
    panel = {}
    for i in range(12):
        panel[f"K{i:02d}"] = [rng.choice([None, 0.0, 0.1, 0.2]) if rng.random() < 0.9 else None
                              for _ in range(8)]
    c = changes_df(spark, panel)
    assert groups_of(tr.trend_groups(c)) == brute_maximal(panel)
    assert groups_of(tr.trend_groups(c, mode="greedy")) == brute_greedy(panel)
    windows = sorted((r["first_year"], tuple(r["industries"])) for r in tr.trend_windows(c).collect())
    expected = sorted({(g[1], g[0]) for g in _all_windows(panel)})
    assert windows == expected


def _all_windows(panel, first=2000):
    years = max(len(v) for v in panel.values())
    for s in range(years - 2):
        sigs = {}
        for k, vals in panel.items():
            span = vals[s:s + 3]
            if len(span) == 3 and all(v is not None for v in span):
                sigs.setdefault(tuple(span), []).append(k)
        for members in sigs.values():
            if len(members) >= 2:
                yield tuple(sorted(members)), first + s


def test_gaps_against_pairwise_model(spark):
    rng = random.Random(7)
    panel = {f"K{i}": [rng.choice([None, 0.0, 0.1]) for _ in range(7)] for i in range(9)}
    c = changes_df(spark, panel)
    got = sorted((tuple(r["years"]), tuple(r["changes"]), tuple(r["industries"]))
                 for r in tr.trend_windows_gaps(c).collect())
    merged = {}
    for a, b in itertools.combinations(sorted(panel), 2):
        shared = [i for i in range(7) if panel[a][i] is not None and panel[b][i] is not None]
        for x, y, z in zip(shared, shared[1:], shared[2:]):
            if all(panel[a][i] == panel[b][i] for i in (x, y, z)):
                key = ((2000 + x, 2000 + y, 2000 + z), tuple(panel[a][i] for i in (x, y, z)))
                merged.setdefault(key, set()).update((a, b))
    assert got == sorted((k[0], k[1], tuple(sorted(v))) for k, v in merged.items())
