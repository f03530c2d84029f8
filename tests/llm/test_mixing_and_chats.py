"""Targets of a mix, and chat records of uncommon layouts.  All texts are made up for the tests."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from tickerlens.llm import queries
from tickerlens.llm.chat_format import format_chats, read_chat
from tickerlens.llm.mixing import mix, mix_plan


def test_sources_meet_their_targets(spark, sf001):
    plan = queries.mixed_sources(spark, sf001)
    assert plan.where("taken > 2 * size or taken < 0").count() == 0
    sums = plan.groupBy("target", "source_size").agg(F.sum("taken").alias("taken")).collect()
    assert len(sums) == 20
    assert max(abs(r.taken - r.target) / r.target for r in sums) < 0.02


def test_mix_of_odd_sources(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.choice([0, 1, 5, 400]), rng.choice(["a", None, "b"]), "x", 1) for i in range(300)]
    rows += [(900, None, "empty", "x", 1), (901, "one", "single", "x", 1), (902, "w " * 200_000, "a", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, at string, copies int")
    plan = {r.doc_id: r for r in mix_plan(docs).collect()}
    assert plan.keys() == {r[0] for r in rows}
    assert plan == {r.doc_id: r for r in mix_plan(docs.repartition(5)).collect()}
    assert sorted(r.doc_id for r in mix(docs).collect()) == sorted(i for i, r in plan.items() for _ in range(r.copies))
    assert mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("record", "turns"), [
    ({"messages": [{"role": "user", "content": "a"}, "x"]}, [("user", "a"), ("", "x")]),
    ({"system": "s", "messages": [{"role": "user", "content": "a"}]}, [("system", "s"), ("user", "a")]),
    ({"messages": [{"role": "user", "content": [{"type": "text", "text": "a"}, {"type": "text", "text": "b"}]}]},
     [("user", "a\nb")]),
    ({"messages": [{"role": "user", "content": "a"}], "prompt": "p", "id": 3}, [("user", "a")]),
    ({"messages": []}, None), ({"messages": 3}, None), ([], None),
])
def test_uncommon_records_have_defined_results(spark, record, turns):
    row = format_chats(spark.createDataFrame([(1, json.dumps(record))], "conv_id long, record string")).first()
    assert (row.formatted if turns is None else read_chat(row.formatted)) == turns
