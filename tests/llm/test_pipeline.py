"""The stages of the corpus pipeline as a chain, on small corpora made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": "the and ing tion er on re".split(), "de": "sch ung keit der ein für über".split()}


def prose(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    made = [(i, prose(rng, lang := rng.choice(["en", "de"]), rng.randint(40, 120)), lang, f"s{i % 3}") for i in range(90)]
    copies = [(100 + i, made[i][1] + " end", made[i][2], "s0") for i in range(5)]
    foreign = [(200, " ".join("жзиклмнопрст"[i % 9:i % 9 + 4] for i in range(80)), None, "s1"), (201, "12 34", None, "s1"),
               (202, None, None, None)]
    return [(i, t, lang, s, len(t or "")) for i, t, lang, s in (*made, *copies, *foreign)]


def run(spark, rows, folder) -> dict:
    """Rows that each stage returns, by its name."""
    docs = spark.createDataFrame(rows, SCHEMA)
    out = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(folder)).write.parquet(str(folder / name))
        docs = spark.read.parquet(str(folder / name))
        out[name] = docs.collect()
    return out


def test_each_stage_takes_effect(spark, rows, tmp_path):
    found = run(spark, rows, tmp_path)
    ids = {name: Counter(r.doc_id for r in kept) for name, kept in found.items()}
    assert set(ids["language"]) == {r[0] for r in rows} - {200, 201, 202}
    assert ids["lines"] == ids["language"]
    groups = [{i, 100 + i} for i in range(5)]
    assert all(len(group & set(ids["near copies"])) == 1 for group in groups)
    assert set(range(5, 90)) <= set(ids["near copies"])
    assert set(ids["mix"]) <= set(ids["near copies"]) and max(ids["mix"].values()) == 2
    assert set(ids["pack"]) == set(ids["mix"])
    tokens = Counter()
    for piece in found["pack"]:
        tokens[piece.doc_id] += piece.length
    totals = {r.doc_id: r.doc_tokens for r in found["pack"]}
    assert tokens == {i: totals[i] * n for i, n in ids["mix"].items()}


def test_without_labels_and_without_rows(spark, rows, tmp_path):
    bare = [(i, t, None, s, n) for i, t, _, s, n in rows[:40]]
    assert {r.doc_id for r in run(spark, bare, tmp_path / "bare")["language"]} == {r[0] for r in bare}
    assert not any(run(spark, [], tmp_path / "none").values())


def python_steps(plan) -> int:
    """The most Python steps that stand in one task of a plan: those with no shuffle between them."""
    most = 0

    def open_steps(node) -> int:
        nonlocal most
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return open_steps(node.executedPlan())
        children = node.children()
        below = [open_steps(children.apply(i)) for i in range(children.size())]
        steps = (max if name == "Union" else sum)([0, *below]) + any(x in name for x in ("Arrow", "Pandas", "Python"))
        most = max(most, steps)
        return 0 if "Exchange" in name else steps

    open_steps(plan)
    return most


def test_a_task_holds_one_python_worker(spark, rows, tmp_path, monkeypatch):
    frame, found = type(spark.range(0)), []

    def checkpoint(self, *args, kept=frame.checkpoint, **options):
        found.append(python_steps(self._jdf.queryExecution().executedPlan()))
        return kept(self, *args, **options)

    monkeypatch.setattr(frame, "checkpoint", checkpoint)
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    steps = {}
    for name, stage in corpus_pipeline.STAGES:
        found.clear()
        result = stage(spark, docs, str(tmp_path))
        steps[name] = max([*found, python_steps(result._jdf.queryExecution().executedPlan())])
        result.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    assert steps == dict.fromkeys(steps, 1)
