"""Personal data in invented texts: no name, number or address here belongs to anyone."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from tickerlens.llm import personal_data
from tickerlens.llm.personal_data import KINDS, base_spans, find_personal_data, luhn, probabilities

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
PIECES = ["@", ".", "a", "b.c", "1", "23", "+", "-", " ", "(", ")", "4111 1111 1111 1111", "255", "x@y.z", "é", "%", "300.", "\n"]


def plain(text: str) -> list[str]:
    out = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in match[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                out.append(f"{kind}:{match.start()}:{match.end()}")
    return out


def test_fixed_patterns_equal_plain_regular_expressions():
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 14)))
        assert [f"{KINDS[kind]}:{start}:{end}" for kind, start, end in base_spans(text)] == plain(text)


@pytest.mark.parametrize("piece", ["a", "1", "1.", "a@", "@a.", "+1 ", "Aa ", "1 ", "4111111111111111 ", "a@b.cc "])
def test_long_texts_take_time_in_proportion(piece):
    text, began = piece * (400_000 // len(piece)), time.process_time()
    personal_data.scan(text)
    assert time.process_time() - began < 20


@pytest.fixture(scope="module")
def letters():
    """Notes with titled names and phone numbers, among texts with capitalised headings and prices."""
    rng = random.Random(1)
    names = ["Mr Adam Quill", "Dr. Berta Moss", "Frau Carla Fenn", "Señora Dina Roble"]
    rows = []
    for i in range(400):
        phone = f"({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"
        rows.append((i, rng.choice([f"please contact {rng.choice(names)} by mail x{i}@example.org or phone {phone} soon",
                                    f"the Annual Report has version {rng.randint(100, 999)} 4567 890 in it",
                                    f"see the Green Valley and order {rng.randint(1000, 9999)}-4567 today"])))
    return rows


def test_learned_spans_are_names_and_numbers_near_contact_words(spark, letters):
    docs = spark.createDataFrame(letters, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    for doc, text in letters:
        spans = [(kind, text[int(a):int(b)]) for kind, a, b in (s.split(":") for s in found[doc].learned)]
        if text.startswith("please"):
            assert [kind for kind, _ in spans] == ["local_phone", "name"]
            assert spans[1][1] in text and "555-" in spans[0][1]
        else:
            assert spans == []
        assert found[doc].base == plain(text)
        assert found[doc].n_email == text.count("@")


def test_reliable_labelers_are_told_from_noise():
    rng = np.random.default_rng(2)
    truth = rng.random(5000) < 0.4
    codes = []
    for is_true in truth:
        votes = [(1 if is_true else 2) if rng.random() < right else (2 if is_true else 1) for right in (0.95, 0.9, 0.85, 0.5)]
        code = 7
        for vote in (*votes, 0):
            code = code << 2 | vote
        codes.append(code << 3)
    distinct, place, counts = np.unique(codes, return_inverse=True, return_counts=True)
    likely, right = probabilities(distinct, counts)
    assert ((likely[place] > 0.5) == truth).mean() > 0.95
    assert right[:, 0].min() > 0.9 and 0.4 < right[:, 3].min() <= right[:, 3].max() < 0.6


def test_odd_rows(spark):
    schema = "doc_id long, text string, base string, more string"
    rows = [(1, None, "", ""), (2, "", "", ""), (3, "a@b.cd", "", ""), (3, "a@b.cd", "", ""), (None, "1.2.3.4", "", "")]
    found = find_personal_data(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r.doc_id), r.base, r.learned, r.n_email, r.n_ip) for r in found) == [
        ("1", [], [], 0, 0), ("2", [], [], 0, 0), ("3", ["email:0:6"], [], 1, 0), ("3", ["email:0:6"], [], 1, 0),
        ("None", ["ip:0:7"], [], 0, 1)]
    assert find_personal_data(spark.createDataFrame([], schema)).count() == 0
