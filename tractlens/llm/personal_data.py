"""Personal data in texts: fixed patterns and a semi-Markov random field.

Mail addresses, network addresses, card and phone numbers are found by
patterns. They come in more shapes than those, so a semi-Markov conditional
random field reads the surroundings of every digit and ``@``: features of
whole spans score each candidate segment, and dynamic programming over
segments of bounded length chooses borders and kinds together. What it finds
beside the patterns' spans is added to them.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm import read_texts
from tractlens.llm.spans import gaps_between

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Words with a digit or ``@``, and those of digits and signs next to them.
AREA = re.compile(r"(?:[+(]\S*\s)?(?:\S*[0-9@]\S*)(?: \S*[0-9@]\S*)*")
MARK, OPENING = re.compile(r"[0-9@]"), re.compile(r"[+(]")
ATOM = re.compile(r"[^\W\d_]+|[0-9]+|\s|.", re.DOTALL)
#: Atoms (runs of letters or digits, single signs) in the longest segment, and
#: its characters: mail addresses can't be longer.
LONGEST, LONGEST_CHARS = 16, 320
#: Digits of the shortest entity without ``@``.
LEAST_DIGITS = 7
#: Score by which a segment must beat its atoms being ordinary text.
MARGIN = 2.0
#: Made-up examples that the field is trained on, and passes over them.
EXAMPLES, PASSES, RATE = 400, 15, 0.3
FEATURES = 16


def luhn(digits: str) -> bool:
    values = [int(d) for d in digits[::-1]]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the patterns' finds, by kind and start."""
    spans, end = [], 0
    if "@" in text:
        at = text.find("@")
        while at >= 0:
            start = at
            while start > end and text[start - 1] in LOCAL:
                start -= 1
            m = DOMAIN.match(text, at) if start < at else None
            if m:
                spans.append((start, m.end(), "email"))
                end = m.end()
            at = text.find("@", max(at + 1, end))
    spans += [(*m.span(), "ip") for m in IP.finditer(text) if _is_ip(m[0])]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append((*m.span(), "card"))
    if "+" in text:
        spans += [(*m.span(), "phone") for m in PHONE.finditer(text)
                  if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


@lru_cache(maxsize=100_000)
def span_features(span: str, before: str, after: str) -> tuple[int, ...] | None:
    """Numbers of the features that hold for a whole span; None if it can't
    be an entity. ``before`` and ``after`` are the characters beside it."""
    if span[0].isspace() or span[-1].isspace():
        return None
    digits = sum(c.isdigit() for c in span)
    if digits < LEAST_DIGITS and "@" not in span:
        return None
    compact = re.sub(r"[^0-9]", "", span)
    numeric = re.fullmatch(r"[+(]?[0-9][0-9 ().-]*", span) is not None
    return tuple(i for i, holds in enumerate((
        True,
        re.fullmatch(r"[\w.%+-]+ ?@ ?[\w-]+( ?\. ?[\w-]+)+", span) is not None,
        re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", span) is not None and _is_ip(span),
        numeric and 16 <= digits <= 19,
        13 <= digits <= 19 and luhn(compact),
        numeric and 8 <= digits <= 15,
        numeric and digits == 10,
        span[0] == "+",
        re.match(r"\+?[0-9]* ?\([0-9]{2,4}\)", span) is not None,
        len(re.findall(r"[0-9]+", span)) in (3, 4),
        len(re.findall(r"[0-9]+", span)) > 5,
        numeric and re.search(r"[^0-9]", span) is None,
        before.isalnum() or before in "+(-.@" and before != "",
        after.isalnum() or after in "-@" and after != "",
        re.search(r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]:[0-9]", span) is not None,
        not numeric and "@" not in span)) if holds)


def areas(text: str) -> Iterator[re.Match]:
    """All matches of ``AREA``. Starting from each digit or ``@``, its word and
    the word before are looked at once, so that time grows with the text and
    not with the square of its longest word."""
    end = 0
    while mark := MARK.search(text, end):
        start = _word_start(text, mark.start(), end)
        if start > end:
            before = _word_start(text, start - 1, end)
            opening = OPENING.search(text, before, start - 1)
            start = opening.start() if opening else start
        match = AREA.match(text, start)
        yield match
        end = match.end()


def _word_start(text: str, at: int, least: int) -> int:
    while at > least and not text[at - 1].isspace():
        at -= 1
    return at


def _segments(area: str) -> tuple[int, list[tuple[int, int, tuple[int, ...]]]]:
    """Number of atoms, and all candidate segments by atom."""
    atoms = ATOM.findall(area)
    n, found = len(atoms), []
    edges = [0, *accumulate(map(len, atoms))]
    digits = [0, *accumulate(sum(map(str.isdigit, a)) for a in atoms)]
    ats = [0, *accumulate(a == "@" for a in atoms)]
    for j in range(1, n + 1):
        for i in range(max(0, j - LONGEST), j):
            s, e = edges[i], edges[j]
            if e - s <= LONGEST_CHARS and (digits[j] - digits[i] >= LEAST_DIGITS or ats[j] > ats[i]):
                features = span_features(area[s:e], area[s - 1:s], area[e:e + 1])
                if features:
                    found.append((i, j, features))
    return n, found


def _examples(seed: int = 11) -> list[tuple[str, int, int, str | None]]:
    """Made-up lines with one entity or none: text, start, end and kind."""
    rng = random.Random(seed)

    def d(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    def card() -> str:
        body = "4" + d(14)
        body += next(x for x in "0123456789" if luhn(body + x))
        return rng.choice(("", " ", "-")).join(body[i:i + 4] for i in range(0, 16, 4))

    def word() -> str:
        return "".join(rng.choices("abdeilmnorst", k=rng.randint(2, 8)))

    makers = (
        ("email", lambda: f"{word()}{rng.choice(('.', '_', ''))}{word()}@{word()}.{word()[:3]}"),
        ("ip", lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4))),
        ("card", card),
        ("phone", lambda: rng.choice(("+1 ({}) {}-{}", "({}) {}-{}", "+44 {} {} {}", "{}-{}-{}"))
         .format(d(3), d(3), d(4))),
        (None, lambda: rng.choice((d(rng.randint(1, 24)), f"20{d(2)}-0{rng.randint(1, 9)}-1{d(1)}",
                                   f"{d(3)},{d(3)},{d(3)}", f"{d(1)}.{d(2)}.{d(5)}", f"@{word()}",
                                   f"{word()}{d(9)}", f"{d(2)}:{d(2)}:{d(2)}.{d(4)}",
                                   " ".join(d(2) for _ in range(rng.randint(4, 12)))))))
    out = []
    for i in range(EXAMPLES):
        kind, make = makers[i % 5]
        entity, lead, tail = make(), f"{word()}{d(1)} ", rng.choice((".", ",", "", f" {d(2)}"))
        out.append((lead + entity + tail, len(lead), len(lead) + len(entity), kind))
    return out


def _forward(n: int, segments: list, scores: np.ndarray, total) -> list[float]:
    """``total`` (sum or maximum, in logs) over all ways to cut the first
    atoms into segments and ordinary atoms, which score 0."""
    ways: list[list[float]] = [[] for _ in range(n + 1)]
    best, at = [0.0], 0
    for j in range(1, n + 1):
        ways[j].append(best[j - 1])
        while at < len(segments) and segments[at][1] == j:
            ways[j] += (best[segments[at][0]] + scores[at]).tolist()
            at += 1
        best.append(total(ways[j]))
    return best


@lru_cache(maxsize=1)
def train() -> np.ndarray:
    """Weights by kind and feature that maximise the conditional likelihood
    of the examples' segmentations, by stochastic gradient ascent."""
    weights = np.zeros((len(KINDS), FEATURES))
    data = []
    for text, start, end, kind in _examples():
        n, segments = _segments(text)
        edges = [m.start() for m in ATOM.finditer(text)] + [len(text)]
        truth = next((k for k, (i, j, _) in enumerate(segments)
                      if kind and (edges[i], edges[j]) == (start, end)), None)
        on = np.zeros((len(segments), FEATURES))
        for k, (_, _, features) in enumerate(segments):
            on[k, list(features)] = 1
        mirror = sorted(((n - j, n - i, k) for k, (i, j, _) in enumerate(segments)),
                        key=lambda x: x[1])
        data.append((n, segments, mirror, on, truth, kind))
    for step in range(PASSES):
        for n, segments, mirror, on, truth, kind in data:
            if not segments:
                continue
            scores = on @ weights.T
            ahead = _forward(n, segments, scores, np.logaddexp.reduce)
            behind = _forward(n, mirror, scores[[k for _, _, k in mirror]], np.logaddexp.reduce)
            outer = np.array([ahead[i] + behind[n - j] for i, j, _ in segments]) - ahead[n]
            wrong = -np.exp(scores + outer[:, None])
            if truth is not None:
                wrong[truth, KINDS.index(kind)] += 1
            weights += RATE / (1 + step) * (wrong.T @ on - 0.002 * weights)
    return weights


def field_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, str]]:
    """The best segmentation's entities around all digits and ``@``."""
    found, kinds = [], {}
    for m in areas(text):
        area = m[0]
        if "@" not in area and sum(map(str.isdigit, area)) < LEAST_DIGITS:
            continue
        n, segments = _segments(area)
        if not segments:
            continue
        best, back, at = [0.0], [None], 0
        for j in range(1, n + 1):
            top, way = best[j - 1], None
            while at < len(segments) and segments[at][1] == j:
                i, _, features = segments[at]
                if features not in kinds:
                    scores = weights[:, features].sum(axis=1)
                    kinds[features] = int(scores.argmax()), float(scores.max())
                k, score = kinds[features]
                if best[i] + score - MARGIN > top:
                    top, way = best[i] + score - MARGIN, (i, k)
                at += 1
            best.append(top)
            back.append(way)
        edges, j = [a.start() for a in ATOM.finditer(area)] + [len(area)], n
        while j:
            if back[j] is None:
                j -= 1
            else:
                i, k = back[j]
                found.append((m.start() + edges[i], m.start() + edges[j], KINDS[k]))
                j = i
    return found


def find_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, str]]:
    """All spans by kind and start: the patterns' and, where they overlap
    none of those, the field's."""
    base = pattern_spans(text)
    free = gaps_between(base)
    more = [s for s in field_spans(text, weights) if free(s[0], s[1])]
    return sorted(base + more, key=lambda s: (KINDS.index(s[2]), s[0]))


def personal_spans(text: Column | str, weights: np.ndarray | None = None) -> Column:
    """``array<struct<start, end, kind, fixed>>`` of each text, by kind and
    start; positions count code points, ``end`` is exclusive, and ``fixed``
    marks the patterns' finds. A null or empty text has none."""
    weights = train() if weights is None else weights

    @F.pandas_udf("array<struct<start:long,end:long,kind:string,fixed:boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts.fillna(""):
            base = set(pattern_spans(t))
            out.append([{"start": s, "end": e, "kind": k, "fixed": (s, e, k) in base}
                        for s, e, k in find_spans(t, weights)])
        return pd.Series(out, dtype=object)
    return find(text)


def redacted(text: Column | str, weights: np.ndarray | None = None) -> Column:
    """Each text with its personal data replaced by the kind in angle
    brackets; overlapping spans become one. A null text stays null."""
    weights = train() if weights is None else weights

    def redact(text: str | None) -> str | None:
        if text is None:
            return None
        out, end = [], 0
        for s, e, kind in sorted(find_spans(text, weights)):
            if s >= end:
                out += [text[end:s], f"<{kind}>"]
            end = max(end, e)
        return "".join(out) + text[end:]

    @F.pandas_udf("string")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(redact, na_action=None)
        span_features.cache_clear()  # the worker goes on to other stages
    return replace(text)


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a
    digest of those that the patterns find."""
    documents = read_texts(spark, root)
    found = documents.select("doc_id", personal_spans("text").alias("s"))
    fixed = F.filter("s", lambda s: s["fixed"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS],
                        F.sha2(joined(fixed), 256).alias("base_sha256"),
                        joined(F.col("s")).alias("spans"))
