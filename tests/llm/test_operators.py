"""Every corpus operator against a plain version of itself, on small rows that hold odd cases.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlens.llm import components, jaccard_join, language, line_dedup, lm_score, mixing, packing, vector_search
from tickerlens.llm.chat_format import chat_digests, format_chats, read_chat, turn_records, write_chat
from tickerlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tickerlens.llm.pieces import PieceCoder, read_tokenizer
from tickerlens.llm.text import text_bytes, word_spans
from tickerlens.llm.token_counts import token_counts

WORDS = "the cat sat on a mat and saw one dog run by its old red house near some tall trees".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, of_doc long, copies string"


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and blank texts, one long text, equal texts, near copies and columns with clashing names."""
    base = prose(1, 200)
    texts = [None, "", " \t\n", "One", "one", prose(2, 30_000), base, base.upper(), base + " end",
             base.replace("cat", "cow", 1), *(prose(i, 60) for i in range(10, 40))]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, 5, "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_words_are_runs_between_ascii_white_space():
    texts = ["Ab c d", "", None, " x\v y ", "é a", "q\n\nr"]
    data, offsets = text_bytes(pa.array(texts))
    starts, ends, before = word_spans(data, offsets)
    for i, text in enumerate(texts):
        found = [bytes(data[a:b]).decode() for a, b in zip(starts[before[i]:before[i + 1]], ends[before[i]:], strict=False)]
        assert found == re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_have_the_tokens_of_whole_texts(name):
    parts = [" ", "  ", "\n", "a", "B's", "é", "x,", "...", " ", "　", "1,000", "<|endoftext|>", "<|", "日",
             "\r\n", "'ll", "́", "İ", " ", "\x85", "a.b", "\U0001f642"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(3000)]
    ids, ends = PieceCoder(read_tokenizer(tokenizer(name))).encode(pa.array(texts))
    whole = Tokenizer.from_file(tokenizer(name))
    for i, text in enumerate(texts):
        assert ids[ends[i]:ends[i + 1]].tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_exact_duplicates(docs, none):
    rows, groups = docs.select("doc_id", "text").collect(), {}
    for r in rows:
        groups.setdefault((r.text or "").encode().lower(), []).append(r.doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text).hexdigest())
                for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == expected
    assert drop_exact_duplicates(docs).count() == len(groups)
    assert exact_duplicates(none).count() == 0


def test_token_counts(docs, none):
    path = tokenizer("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    expected = {(r.doc_id, len((r.text or "").encode()), len(whole.encode(r.text or "", add_special_tokens=False).ids))
                for r in docs.collect()}
    assert {tuple(r) for r in token_counts(docs, path).collect()} == expected
    assert token_counts(none, path).count() == 0


def test_packing_holds_every_token_once(docs, none):
    path = tokenizer("byte_bpe_50k.json")
    whole, found, sequences = Tokenizer.from_file(path), {}, {}
    for r in packing.pack(docs, path).collect():
        found.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for r in docs.collect():
        ids = [*whole.encode(r.text or "", add_special_tokens=False).ids, 0]
        pieces = sorted(found.pop(r.doc_id), key=lambda p: p.start)
        assert b"".join(p.ids for p in pieces) == np.array(ids, "<u4").tobytes()
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    assert not found
    for pieces in sequences.values():
        pieces.sort()
        total = sum(n for _, n in pieces)
        assert [at for at, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist()
        assert total == packing.CAPACITY or total & (total - 1) == 0
    assert packing.pack(none, path).count() == 0


def test_remainders_that_do_not_combine_are_not_kept():
    packer, sequences = packing.Packer(1024), []
    for doc in range(5000):
        sequences += packer.add(doc, np.full(600 + doc % 3, doc))
        sequences += packer.settle(20_000)
        assert packer.tokens < 20_000
    sequences += [*packer.full(), *packer.rest()]
    sizes = [sum(len(ids) for _, _, ids, _ in pieces) for pieces in sequences]
    assert all(size == 1024 or size & (size - 1) == 0 for size in sizes)
    assert np.bincount(np.concatenate([ids for pieces in sequences for _, _, ids, _ in pieces])).tolist() == [
        600 + doc % 3 for doc in range(5000)]


def test_fill_comes_closest_to_the_room():
    draw = random.Random(5)
    for _ in range(200):
        counts = {draw.randint(1, 40): draw.randint(1, 3) for _ in range(5)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1) if s + k * length <= 60}
        chosen = packing.fill(60, sorted(counts), counts)
        assert sum(n * k for n, k in chosen) == max(sums) and all(k <= counts[n] for n, k in chosen)


def test_mix_comes_near_its_targets(spark, docs, none):
    rows = [(i, prose(i, 20 + i % 50 + (i % 12) ** 2), None, [None, "a", "b", "c"][min(i % 12, 3)]) for i in range(3000)]
    plan = mixing.mix_plan(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    found = plan.collect()
    assert sorted(plan.collect()) == sorted(found) and len(found) == 3000
    taken, target, size = {}, {}, {}
    for r in found:
        key = r.source_size
        taken[key], target[key] = taken.get(key, 0) + r.taken, r.target
        size[key] = size.get(key, 0) + r["size"]
        assert r.taken <= 2 * r["size"]
    assert all(k == v for k, v in size.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[k] - target[k]) < 0.02 * target[k] and target[k] <= 2 * k for k in target)
    copies = {r.doc_id: r["copies"] for r in mixing.mix_plan(docs).collect()}
    assert {r.doc_id: r["count"] for r in mixing.mix(docs).groupBy("doc_id").count().collect()} == {
        k: v for k, v in copies.items() if v}
    assert mixing.mix_plan(none).count() == 0


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 50)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 4)
    draw = np.random.default_rng(4)
    vectors = [(i, draw.normal(size=8).round(1).tolist()) for i in range(160)]
    vectors += [(i, vectors[0][1]) for i in range(160, 200)]
    odd = [(300, None), (350, [None] * 8), (400, [float("nan")] * 8), (450, [float("inf")] * 8)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    whole = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in vectors]
    expected = {(i, rank + 1, j, -score) for i, v in whole if i % 10 == 0
                for rank, (score, j) in enumerate(sorted((-int(v @ w), j) for j, w in whole if j != i)[:5])}
    fixed = df.select("vec_id", vector_search.fixed_point(F.col("embedding")).alias("vector"))
    assert {tuple(r) for r in vector_search.top_k(fixed, F.col("vec_id") % 10 == 0).collect()} == expected
    assert vector_search.top_k(fixed.limit(0), F.lit(True)).count() == 0


def links_by_hand(rows, length, percent):
    sets = {}
    for i, text in rows:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[i] = {tuple(words[j:j + length]) for j in range(max(len(words) - length + 1, min(len(words), 1)))}
    smallest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return {(i, len(s), smallest[i]) for i, s in sets.items()}


@pytest.mark.parametrize("words", range(7))
def test_a_short_text_by_itself_has_ngrams(words):
    grams, offsets = jaccard_join.ngram_sets(pa.array([" ".join(WORDS[:words])]), 5)
    assert len(grams) == offsets[-1] == max(words - 4, min(words, 1))


@pytest.mark.parametrize(("length", "percent", "block"), [(3, 90, 1024), (5, 80, 2)])
def test_similar_documents(docs, none, monkeypatch, length, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    expected = links_by_hand([(r.doc_id, r.text) for r in docs.collect()], length, percent)
    assert {tuple(r) for r in jaccard_join.similar_documents(docs, length, percent).collect()} == expected
    if block == 2:
        assert jaccard_join.one_of_each(docs).count() == len({c for _, _, c in expected})
        assert jaccard_join.similar_documents(none).count() == 0


@pytest.mark.parametrize(("copies", "few", "largest"), [(1, 8, 2), (4, 2, 20)])
def test_overlapping_texts_do_not_all_meet(spark, monkeypatch, copies, few, largest):
    """Made-up texts that each share most n-grams with the next, but too few for a link."""
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join([*words[4 * i:4 * i + 20], *["end"] * (copy > 0), *words[:copy]])
             for i in range(60 // copies) for copy in range(copies)]
    rows = [*enumerate(texts), (1000, " ".join(words[300:360])), (1001, " ".join(words[300:361]))]
    monkeypatch.setattr(jaccard_join, "FEW", few, raising=False)
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    compared, met = jaccard_join._compared, []

    def counted(rows, hoods, *rest):
        met.append(max((r["count"] for r in hoods.groupBy("hood").count().collect()), default=0))
        return compared(rows, hoods, *rest)

    monkeypatch.setattr(jaccard_join, "_compared", counted)
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == links_by_hand(rows, 5, 80)
    assert max(met) <= largest


@pytest.mark.parametrize("local_edges", [500_000, 60])
def test_components_of_chains_hubs_and_random_edges(spark, monkeypatch, local_edges):
    monkeypatch.setattr(components, "LOCAL_EDGES", local_edges)
    draw = random.Random(2)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(180)]
    edges += [(i, i + 1) for i in range(1000, 1100)] + [(2000, i) for i in range(2001, 2100)]
    expected = {x: x for edge in edges for x in edge}
    for _ in range(120):
        for a, b in edges:
            expected[a] = expected[b] = min(expected[a], expected[b])
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long").repartition(4))
    assert dict(map(tuple, found.collect())) == expected


def test_recurring_lines_go_and_copies_stay(spark, none):
    copied = "\n".join(prose(900 + i, 9) for i in range(12))
    rows = [(i, "\n".join([*(prose(i * 50 + j, 12) for j in range(i)), f"Page {i} of this fine site", "ok"]))
            for i in range(40)]
    rows += [(100 + i, copied) for i in range(30)] + [(200, None), (201, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("numbers", F.lit(1))
    found = {r.doc_id: r for r in line_dedup.drop_recurring_lines(df).collect()}
    for i, text in rows:
        kept = text and "\n".join(x for x in text.split("\n") if not x.startswith("Page"))
        assert found[i].text == kept and found[i].lines_dropped == (i < 40)

    assert line_dedup.drop_recurring_lines(none).count() == 0


def test_near_copies_that_gain_and_lose_lines_stay_whole(spark):
    lines, draw = [prose(700 + i, 9) for i in range(30)], random.Random(8)
    rows = []
    for i in range(300):
        copy = [line for line in lines if draw.random() > 0.08]
        copy.insert(draw.randrange(len(copy)), " ".join(f"{w}{chr(97 + i % 26)}{chr(97 + i // 26)}" for w in WORDS[:9]))
        rows.append((i, "\n".join(copy)))
    found = line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in found} == set(rows)


def test_few_documents_are_enough_for_long_lines(spark):
    passage, footer = prose(600, 60), "Read more of this on our fine site today"
    rows = [(i, "\n".join([*(prose(i * 9 + j, 30 + i) for j in range(4)), *[passage] * (i in (3, 5, 8)), footer]))
            for i in range(30)]
    found = line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in found} == {
        (i, "\n".join(x for x in text.split("\n") if x != footer and (x != passage or i == 3))) for i, text in rows}


def test_short_lines_go_when_very_many_documents_have_them(spark):
    rows = [(i, "\n".join(["Menu", prose(i * 2, 30), "}", "Log in", prose(i * 2 + 1, 30), *["Rare"] * (i < 60)]))
            for i in range(120)]
    found = line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in found} == {
        (i, "\n".join(x for x in text.split("\n") if x not in ("Menu", "Log in"))) for i, text in rows}


def test_language_of_held_out_texts(spark, none):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit(table, ~held)
    found = language.identify(table, model).join(table.where(held).select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang_pred == r["lang"] for r in found) > 0.97 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %"), (4, " ".join(chr(0x430 + (i * i + 7 * i) % 32) * 2 + chr(0x430 + i % 31) for i in range(300)))],
                                "doc_id long, text string")
    results = {r.doc_id: r for r in language.identify(odd, model).collect()}
    kept = language.accepted(odd, model)
    assert kept.columns == odd.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in results.items() if not r.rejected}
    assert [results[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and results[4].lang_pred != "und"
    assert all(results[i].rejected for i in (1, 2, 3))
    assert results[4].score < sorted(r.score for r in found)[len(found) // 10]
    assert {r.lang_pred for r in language.identify(odd, language.fit(none)).collect()} == {"und"}
    # Texts in languages made up for the test, and the beginnings of known texts.
    draw, alphabets = random.Random(6), [range(0x430, 0x450), range(0x3B1, 0x3C9), range(0x4E00, 0x5600), b"bkzvwxjqaiouy"]
    unknown = [(n * 10 + i, " ".join("".join(map(chr, draw.choices(letters, k=draw.randint(2, 8)))) for _ in range(n)))
               for i, letters in enumerate(alphabets) for n in (100, 500, 3000)]
    assert language.accepted(spark.createDataFrame(unknown, "doc_id long, text string"), model).count() == 0
    for length in (40, 200, 10_000):
        known = table.where(held & (F.length("text") > 0)).withColumn("text", F.substring("text", 1, length))
        assert language.accepted(known, model).count() > 0.98 * known.count()


def test_copies_of_few_texts_still_teach_their_language(spark):
    rows = [("en", prose(i % 5, 20)) for i in range(2000)] + [("fr", prose(100 + i, 20)) for i in range(9)]
    sample = language.training_texts(spark.createDataFrame(rows, "lang string, text string"), F.lit(True), 10)
    assert sorted(map(tuple, sample.collect())) == sorted(set(rows))


def test_scores_tell_good_from_bad(spark, docs, none):
    good = [(i, prose(i, 80)) for i in range(60)]
    bad = [(100 + i, " ".join(random.Random(i).choices(["zz", "qq", "the", "kk"], k=80))) for i in range(60)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string")
    found = {r.doc_id: r.score for r in lm_score.score(table, table.where("doc_id < 30").select("doc_id")).collect()}
    assert max(found[i] for i in range(30, 60)) < min(found[i] for i in range(100, 160))
    scores = {r.doc_id: r for r in lm_score.score(docs, docs.limit(0)).collect()}
    assert len(scores) == docs.count() and [scores[i].score for i in (0, 1, 2)] == [0, 0, 0]
    assert lm_score.score(none, none).count() == 0


def test_chats_of_all_layouts_read_back(spark):
    tricky = r"\### Assistant: </turn> &lt; <turn user> ok"
    records = [
        {"messages": [{"role": "user", "content": tricky}, {"role": "assistant", "content": tricky}], "id": 7},
        {"conversations": [{"from": "human", "value": tricky}, {"from": "gpt", "value": tricky}]},
        {"instruction": tricky, "output": tricky}, {"prompt": tricky, "response": tricky, "score": {"a": [1]}}]
    raw = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(10, None), (11, "{"), (12, "[]"), (13, '{"x": 1}')]
    found = {r.conv_id: r for r in format_chats(spark.createDataFrame(raw, "conv_id long, record string")).collect()}
    for i in range(4):
        assert read_chat(found[i].formatted) == [("user", tricky), ("assistant", tricky)]
    assert all(found[i].formatted is None and found[i].n_turns == 0 for i in range(10, 14))
    assert read_chat(write_chat([("a>b", "&gt;")])[0]) == [("a>b", "&gt;")]


def test_turn_rows_become_chats(spark):
    rows = [(1, 1, "assistant", "b\n"), (1, 0, "user", None), (1, 1, "assistant", "b\n"), (2, 0, None, "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_digests(format_chats(turn_records(df))).collect()}
    sha = [hashlib.sha256(t.encode()).hexdigest() for t in ("user\n\nassistant\nb\n\nassistant\nb\n\n", "b\nb\n", "\nx\n")]
    assert (found[1].n_turns, found[1].turns_sha256, found[1].loss_chars, found[1].loss_sha256) == (3, sha[0], 4, sha[1])
    assert (found[2].turns_sha256, found[2].loss_chars) == (sha[2], 0)
    assert chat_digests(format_chats(turn_records(df.limit(0)))).count() == 0


def test_ngrams_are_counted_alike_in_any_stretches(monkeypatch):
    texts = pa.array(["some words of a text", None, "", "more words", "x"])
    whole = language.ngram_counts(texts)
    monkeypatch.setattr(language, "SLICE_BYTES", 5)
    assert (language.ngram_counts(texts) == whole).all()
    assert whole[0].sum() == 19 + 18 + 17 and not whole[1:3].any()


def test_each_text_is_counted_by_itself():
    texts = ["some words of a text", None, "", "more words", "x", "some words of a text", "ÄÖ ß"] + [prose(i, 50) for i in range(57)]
    language.ngram_counts(pa.array(texts))
    tracemalloc.start()
    try:
        counts = language.ngram_counts(pa.array(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (counts == np.concatenate([language.ngram_counts(pa.array([t], pa.string())) for t in texts])).all()
    # No second table of counters for all texts lies beside the result.
    assert peak < 1.5 * counts.nbytes
