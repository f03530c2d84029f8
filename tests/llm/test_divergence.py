"""Divergence of sources against the same sums over plain dictionaries.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tickerlens.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, n long, term string, tile string"


def plain(rows: list[tuple], least: int = 3, top: int = 200) -> set[tuple]:
    docs = [(lang or "", source or "", [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]) for text, lang, source in rows]
    out = set()
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        in_docs = Counter(w for d in own for w in set(d[2]))
        kept = [w for w, n in in_docs.items() if n >= least]

        def share(texts: list[list[str]], kept: list[str] = kept) -> tuple[Counter, dict[str, int]]:
            n = Counter(w for words in texts for w in words)
            return n, {w: 1 + 10**9 * (n[w] + 1) // (sum(n[k] for k in kept) + len(kept)) for w in kept}

        _, whole = share([d[2] for d in own])
        groups = {s: share([d[2] for d in own if d[1] == s]) for s in {d[1] for d in own}}
        for source, (n, p) in groups.items():
            pairs = [(-sum((p[w] - q[w]) ** 2 // q[w] for w in kept), o.encode()) for o, (_, q) in groups.items() if o != source]
            terms = [(-((p[w] - whole[w]) ** 2 // whole[w]), w.encode()) for w in kept if n[w] and p[w] > whole[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = [*"Ab ab éa É ß a-b x1y ÀÀ zz q".split(), *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300))]
    made = [(" ".join(rng.choice(words[:rng.choice([12, 310])]) for _ in range(rng.randint(0, 40))),
             rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "é", None, "", "c"])) for _ in range(300)]
    return [*made, *made[:20], (None, "en", "silent"), ("", "fr", "only"), ("...", "es", "a"), ("1 2", "es", "b"),
            ("long " * 50_000, "en", "a")]


@pytest.mark.parametrize(("block", "tile", "merged"), [(1 << 15, 32, 1 << 21), (16, 2, 50)])
def test_equals_plain_sums(spark, rows, monkeypatch, block, tile, merged):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    monkeypatch.setattr(divergence, "TILE_SOURCES", tile)
    docs = spark.createDataFrame([(i, *row, 5, "x", "y") for i, row in enumerate(rows)], SCHEMA).repartition(3)
    parts = divergence.summed
    monkeypatch.setattr(divergence, "summed", lambda batches: parts(batches, merged))
    found = [tuple(r) for r in divergence.audit(docs, top_terms=20).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(rows, top=20)


def test_empty_table(spark):
    assert divergence.audit(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_subtrees_are_one_node_and_pairs_of_nodes_are_visited_once():
    leaves = np.zeros((3, 1024), np.int64)
    leaves[0, 5], leaves[1, 900] = 7, 7
    trees = divergence.SharedTrees(leaves)
    assert all(len(left) <= 3 for _, left, _ in trees.levels)
    pair, a, b, times = trees.meet(0, np.array([1, 2]))
    seen = {(int(p), int(trees.counts[x]), int(trees.counts[y])): int(n) for p, x, y, n in zip(pair, a, b, times, strict=True)}
    assert seen == {(0, 0, 0): 1022, (0, 7, 0): 1, (0, 0, 7): 1, (1, 0, 0): 1023, (1, 7, 0): 1}
