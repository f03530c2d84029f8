"""Find personal data in texts: fixed patterns, and further spans learned by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, payment cards and
international phone numbers.  Looser patterns propose other candidates: names,
account numbers, national phone numbers and addresses written out in words.
No one has labelled these.  Instead, five simple labelers (form, checksum, word
lists, the words before, and other personal data nearby) each vote yes or no or
abstain on every candidate of the corpus.  Expectation-maximisation estimates how
reliable each labeler is and thereby how likely each candidate is personal.  A
logistic classifier learns from these probabilities and decides on the candidates.

Votes and features of a candidate are one small integer.  The models need only
how often each integer occurs, so all candidates count, and what reaches the
Spark driver has a fixed bound.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.text import slices
from tickerlens.session import checkpoint_root

#: Kinds of the fixed patterns, and kinds that the classifier decides on.
BASE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("written_email", "local_phone", "account", "name")
KINDS = BASE_KINDS + LEARNED_KINDS

# Possessive quantifiers keep each search linear in the text's length.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WRITTEN = re.compile(r"""(?:\ ?[(\[]\ ?(?:at|arobase|arroba)\ ?[)\]]\ ?[A-Za-z0-9-]{1,63}
    (?:(?:\.|\ ?[(\[]\ ?(?:dot|punkt|point|punto)\ ?[)\]]\ ?|\ (?:dot|punkt|point|punto)\ )[A-Za-z0-9-]{2,63}){1,4}
    |\ (?:at|arobase|arroba)\ [A-Za-z0-9-]{1,63}(?:\ (?:dot|punkt|point|punto)\ [A-Za-z0-9-]{2,63}){1,4})""", re.VERBOSE)
_LOCAL_PHONE = re.compile(r"(?<![0-9+.,/-])(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ ./-])[0-9]{3,4}(?:[ .-][0-9]{2,5}){0,2}(?![0-9])")
_NAME = re.compile(r"(?<!\w)[A-ZÀ-Þ][a-zß-ÿ]{0,14}\.?(?: [A-ZÀ-Þ][a-zß-ÿ'-]{1,24}){1,3}(?!\w)")

#: Word lists of the labelers, in lower case.
TITLES = frozenset("mr mrs ms miss dr prof sir herr frau monsieur madame mme mlle señor señora sr sra don doña".split())
GIVEN_NAMES = frozenset("""anna anne antonio carlos carmen charles claudia daniel david elena elizabeth emma françois hans
    isabel jacques james jean jennifer john jorge josé juan julia karl laura linda louis lucía luis maria marie mary michael
    miguel mohammed nicole olivia patricia paul pedro peter pierre robert sarah sofía sophie stefan susan thomas ursula
    william wolfgang""".split())
DOMAIN_ENDINGS = frozenset("com org net edu gov io info biz de fr es uk us eu ch at it nl be ca au mx ar".split())
CONTACT_WORDS = re.compile(r"\b(?:tel|telefon|telephone|téléphone|teléfono|phone|call|mobile|móvil|handy|fax|e-?mail|mail|correo"
                           r"|courriel|contact|kontakt|contacto|account|konto|cuenta|compte|card|karte|tarjeta|carte|iban|name"
                           r"|nom|nombre|signed|sincerely|regards)\b", re.IGNORECASE)
OTHER_NUMBERS = re.compile(r"(?:\b(?:version|release|isbn|issn|page|section|figure|table|seite|página|doi|serial|order)\b|[$€£#§=])"
                           r"[^0-9]{0,12}$", re.IGNORECASE)

YES, NO = 1, 2
#: Each labeler's vote takes two bits of a code, then come the kind and the features.
LABELERS = ("form", "checksum", "word lists", "words before", "neighbours")
FEATURES = ("long", "separated", "starts a line")
#: The prior belief in the labelers: as if so many votes had been seen, this share of them right.
PRIOR_VOTES, PRIOR_RIGHT = 20.0, 0.8


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit that payment cards use."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Kind, start and end of what the fixed patterns find, by kind, then start.

    Matches of one kind don't overlap; those of different kinds may.
    """
    end = 0
    for match in _DOMAIN.finditer(text):
        start = end + len(text[end:match.start()].rstrip(_LOCAL))
        if start < match.start():
            end = match.end()
            yield 0, start, end
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            yield 1, *match.span()
    for match in _DIGITS.finditer(text):
        if match.end() - match.start() >= 16 and 16 <= len(digits := digits_of(match[0])) <= 19 and luhn(digits):
            yield 2, *match.span()
    for match in _PHONE.finditer(text):
        if 8 <= len(digits_of(match[0])) <= 15:
            yield 3, *match.span()


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """Kind, start and end of what may be personal data by looser patterns, by kind, then start."""
    for match in _WRITTEN.finditer(text):
        before = text[max(0, match.start() - 64):match.start()]
        start = match.start() - len(before) + len(before.rstrip(_LOCAL))
        if start < match.start():
            yield 4, start, match.end()
    for match in _LOCAL_PHONE.finditer(text):
        if 7 <= len(digits_of(match[0])) <= 13:
            yield 5, *match.span()
    for match in _DIGITS.finditer(text):
        if match.end() - match.start() >= 12 and 12 <= len(digits_of(match[0])) <= 19:
            yield 6, *match.span()
    for match in _NAME.finditer(text):
        yield 7, *match.span()


def code(text: str, kind: int, start: int, end: int, near: bool) -> int:
    """The votes on a candidate, its kind and its features, as one integer."""
    found, before = text[start:end], text[max(0, start - 40):start]
    digits, words = digits_of(found), [w.strip(".'") for w in found.lower().split()]
    votes = [0] * len(LABELERS)
    if kind < len(BASE_KINDS):
        votes[0] = YES
    elif kind == 5:
        votes[0] = YES if len(digits) >= 9 else 0
    elif kind == 6:
        votes[0] = YES if len(digits) in (15, 16) else NO
    if kind in (2, 6):
        votes[1] = YES if luhn(digits) else NO
    if kind in (0, 4):
        votes[2] = YES if re.split(r"[^a-z0-9]+", found.lower().rstrip(")]"))[-1] in DOMAIN_ENDINGS else NO
    elif kind == 7:
        votes[2] = YES if words[0] in TITLES or words[0] in GIVEN_NAMES else NO
    votes[3] = NO if OTHER_NUMBERS.search(before) else YES if CONTACT_WORDS.search(before) else 0
    votes[4] = YES if near else 0
    features = (end - start > 16, any(c in " -./(" for c in found), not before or before[-1] == "\n")
    out = kind
    for value, bits in (*((vote, 2) for vote in votes), *((int(feature), 1) for feature in features)):
        out = out << bits | value
    return out


def decode(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kinds, votes and features of codes."""
    features = np.stack([codes >> shift & 1 for shift in reversed(range(len(FEATURES)))], axis=1)
    rest = codes >> len(FEATURES)
    votes = np.stack([rest >> 2 * shift & 3 for shift in reversed(range(len(LABELERS)))], axis=1)
    return rest >> 2 * len(LABELERS), votes, features


def scan(text: str) -> tuple[list[str], list[int], list[str], list[int]]:
    """Base spans and other candidates of a text, each with its codes.

    Candidates that overlap a base span or an earlier candidate are left out.
    """
    base = list(base_spans(text))
    taken = sorted((start, end) for _, start, end in base)
    taken = [(start, end) for (start, end), reach in zip(taken, accumulate((0, *(e for _, e in taken)), max), strict=False)
             if end > reach]
    more = []
    for kind, start, end in candidates(text):
        at = bisect_left(taken, (start, end))
        if (at == 0 or taken[at - 1][1] <= start) and (at == len(taken) or end <= taken[at][0]):
            taken.insert(at, (start, end))
            more.append((kind, start, end))
    starts = np.array(sorted(start for _, start, _ in base), np.int64)

    def coded(spans: list[tuple[int, int, int]], own: int) -> list[int]:
        near = [np.searchsorted(starts, end + 100) - np.searchsorted(starts, start - 100) > own for _, start, end in spans]
        return [code(text, *span, bool(close)) for span, close in zip(spans, near, strict=True)]

    def written(spans: list[tuple[int, int, int]]) -> list[str]:
        return [f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans]

    return written(base), coded(base, 1), written(more), coded(more, 0)


def probabilities(codes: np.ndarray, counts: np.ndarray, steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """How likely a candidate of each code is personal data, and how reliable the labelers are.

    The second result has, for each labeler, the share of its votes that are
    right on personal data and on other text.  A candidate without any vote
    for it is never counted as likely.
    """
    kinds, votes, _ = decode(codes)
    yes, no = votes == YES, votes == NO
    likely = (yes.sum(axis=1) + 0.5) / (yes.sum(axis=1) + no.sum(axis=1) + 1)
    right = np.full((2, len(LABELERS)), PRIOR_RIGHT)
    for _ in range(steps):
        for truth, (weight, agree) in enumerate(((likely * counts, yes), ((1 - likely) * counts, no))):
            cast = (weight[:, None] * (yes | no)).sum(axis=0)
            right[truth] = ((weight[:, None] * agree).sum(axis=0) + PRIOR_VOTES * PRIOR_RIGHT) / (cast + PRIOR_VOTES)
        odds = yes @ np.log(right[0] / (1 - right[1])) + no @ np.log((1 - right[0]) / right[1])
        share = np.bincount(kinds, likely * counts, len(KINDS)) + 1
        share /= np.bincount(kinds, counts, len(KINDS)) + 2
        likely = 1 / (1 + np.exp(-odds - np.log(share / (1 - share))[kinds]))
        likely = np.where(yes.any(axis=1), likely, np.minimum(likely, 0.01))
    return likely, right


def design(codes: np.ndarray) -> np.ndarray:
    """The classifier's inputs: the kind, who voted how, and the features."""
    kinds, votes, features = decode(codes)
    return np.hstack([np.eye(len(KINDS))[kinds], votes == YES, votes == NO, features]).astype(float)


def fit_classifier(codes: np.ndarray, likely: np.ndarray, counts: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression on the probabilities, by Newton's method."""
    inputs = design(codes)
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (counts * (likely - p)) - weights
        curve = (inputs * (counts * p * (1 - p))[:, None]).T @ inputs + np.eye(len(weights))
        weights += np.clip(np.linalg.solve(curve, slope), -4, 4)
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in every text of ``docs``, which has ``doc_id`` and ``text``.

    Returns one row for each row: ``doc_id``, ``base`` and ``learned`` (arrays of
    ``kind:start:end``, in code points, the end exclusive, by kind and start) and
    the number of base spans of each kind, as ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone``.  Learned spans never overlap base ones.  A null text has none,
    like an empty one.  On an empty table nothing is learned and nothing returned.
    """
    checkpoint_root(docs.sparkSession)
    lists = ("base", "base_codes", "more", "more_codes")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = list(zip(*(scan(text or "") for text in part.column("text").to_pylist()), strict=True))
            kinds = [pa.list_(pa.string()), pa.list_(pa.int32())] * 2
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(found, kinds, strict=True))],
                ["doc_id", *lists])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        find, f"doc_id {id_type}, base array<string>, base_codes array<int>, more array<string>, more_codes array<int>",
    ).checkpoint()
    seen = (found.select(F.explode(F.concat("base_codes", "more_codes")).alias("code")).groupBy("code")
            .agg(F.count("*").alias("n")).orderBy("code").collect())
    codes, counts = (np.array([row[name] for row in seen], np.int64) for name in ("code", "n"))
    accepted: list[int] = []
    if len(codes):
        likely, _ = probabilities(codes, counts)
        accepted = codes[design(codes) @ fit_classifier(codes, likely, counts) > 0].tolist()
    personal = F.filter(F.arrays_zip("more", "more_codes"),
                        lambda x: F.array_contains(F.lit(accepted).cast("array<int>"), x["more_codes"]))

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda x: x.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", "base", F.transform(personal, lambda x: x["more"]).alias("learned"),
                        *map(number, BASE_KINDS))
