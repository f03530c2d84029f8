"""Cross-entropy difference against the same models in plain Python.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tickerlens.llm.lm_score import PRIOR, score

COMMON = "the of and a to in is it".split()


def text(seed: int, words: list[str]) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(COMMON if rng.random() < 0.5 else words) for _ in range(rng.randint(1, 60)))


def model(texts: list[str], frequent: list[str], vocabulary: set[str], scale_to: float | None):
    """A function that gives the loss of a word (by its class) after another one."""
    start, other = "<start>", "<other>"
    pairs, words = Counter(), Counter()
    for one in texts:
        before = start
        for word in one.lower().split():
            kind = word if word in frequent else other
            pairs[before, kind] += 1
            words[word] += 1
            before = kind
    total = sum(pairs.values())
    scale = 1 if scale_to is None else scale_to / max(total, 1)
    classes = [*frequent, other, start]
    single = {c: 1 + scale * sum(n for (_, b), n in pairs.items() if b == c) for c in classes}
    whole = sum(single.values())
    ahead = {c: scale * sum(n for (a, _), n in pairs.items() if a == c) for c in classes}
    rare = vocabulary - set(frequent)
    in_rare = scale * sum(words[w] for w in rare)

    def loss(before: str, word: str) -> float:
        kind = word if word in frequent else other
        p = (scale * pairs[before, kind] + PRIOR * single[kind] / whole) / (ahead[before] + PRIOR)
        if kind == other:
            p *= (scale * words[word] + 1) / (in_rare + len(rare))
        return -math.log(p)

    return total, loss


@pytest.mark.parametrize("sent_words", [0, 12, 1000])
def test_scores_are_those_of_plain_models(spark, sent_words):
    good, bad = [f"good{i}" for i in range(30)], [f"bad{i}" for i in range(30)]
    texts = {i: text(i, good if i < 20 else bad) for i in range(40)} | {40: None, 41: " ", 42: "The THE unseen"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    targets = docs.where("doc_id < 20").select("doc_id")
    found = {r.doc_id: r for r in score(docs, targets.union(targets), classes=5, sent_words=sent_words).collect()}

    every = [t or "" for t in texts.values()]
    counts = Counter(w for t in every for w in t.lower().split())
    least = sorted(counts.values(), reverse=True)[4]
    frequent = [w for w, n in counts.items() if n >= least]
    assert len(frequent) == 5, "the test's texts must not leave the most frequent words open"
    size, target = model(every[:20], frequent, set(counts), None)
    _, background = model(every, frequent, set(counts), size)
    assert set(found) == set(texts)
    for doc, one in texts.items():
        words = (one or "").lower().split()
        before = ["<start>", *(w if w in frequent else "<other>" for w in words)]
        expected = [sum(map(m, before, words)) / max(len(words), 1) for m in (target, background)]
        row = found[doc]
        assert row.n_words == len(words)
        assert [row.target_loss, row.background_loss] == pytest.approx(expected, abs=1e-4)
        assert row.score == pytest.approx(expected[0] - expected[1], abs=1e-4)
    assert max(found[i].score for i in range(20)) < min(found[i].score for i in range(20, 40) if found[i].n_words > 5)


def test_without_targets_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [r.score for r in score(docs, docs.limit(0)).collect()] == pytest.approx([0, 0], abs=1e-6)
    assert score(docs.limit(0), docs).count() == 0
