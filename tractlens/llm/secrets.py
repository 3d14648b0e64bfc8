"""Search for secrets in texts: fixed patterns, and random-looking strings.

Passwords behind a telling name, cloud access keys and long hexadecimal
strings follow patterns. Other keys have none but look random: two Markov
models of characters, one of random strings and one of ordinary identifiers,
are compared by their log-likelihood ratio.
"""

from __future__ import annotations

import random
import re
import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm import read_texts
from tractlens.llm.spans import gaps_between

#: What the patterns find, by kind, and the length from which a find counts.
#: The length of an assignment is that of the assigned value.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")

#: Strings that may be keys: long runs that hold a letter and a digit.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
#: Mean log-likelihood ratio per character from which a string is random.
THRESHOLD = 0.7
#: Documents whose words teach what ordinary identifiers look like, and the
#: characters taken from each, anywhere in it; and the random strings drawn.
SAMPLE_TEXTS, SAMPLE_CHARS, RANDOM_STRINGS = 500, 4000, 4000

_CODE = np.full(0x110000, len(ALPHABET), np.int64)
_CODE[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))


def random_strings(count: int = RANDOM_STRINGS, seed: int = 7) -> list[str]:
    """Strings as key generators draw them, from their usual alphabets."""
    rng = random.Random(seed)
    alphabets = (ALPHABET[:64], ALPHABET[:62], string.ascii_lowercase + string.digits,
                 string.ascii_uppercase + string.digits, "0123456789abcdef")
    return ["".join(rng.choices(alphabets[i % 5], k=rng.randint(20, 48))) for i in range(count)]


def ordinary_identifiers(words: list[str], seed: int = 7) -> list[str]:
    """Identifiers as people write them: words joined in the usual ways, some
    with a number."""
    rng, made = random.Random(seed), []
    for i in range(0, len(words) - 3, 3):
        three = words[i:i + 3]
        made += ["_".join(three), "-".join(three), "".join(w.capitalize() for w in three),
                 "/".join(three), "_".join(three).upper(), three[0] + str(rng.randint(0, 2030))]
    return words + made


def transition_logs(strings: list[str]) -> np.ndarray:
    """Log-probabilities of each character after each other one."""
    n = len(ALPHABET) + 1
    counts = np.full((n, n), 0.5)
    codes = _CODE[np.frombuffer("\n".join(strings).encode("utf-32-le"), np.uint32)]
    np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def likelihood_ratios(ordinary: list[str]) -> np.ndarray:
    """Log-ratio of the two models for each pair of characters."""
    return transition_logs(random_strings()) - transition_logs(ordinary_identifiers(ordinary))


def learn_ratios(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Train both models. Ordinary words come from a sample of distinct
    documents without pattern finds, of fixed size and drawn by a hash of the
    text, so copies of a text count once. An empty table leaves that model
    uniform."""
    rows = documents.select(F.col(text).alias("text")).dropna() \
        .withColumn("h", F.xxhash64("text"))
    distinct = rows.agg(F.approx_count_distinct("h")).first()[0]
    draw = F.pmod("h", F.lit(1 << 30)) / (1 << 30)
    spare = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0))
    sample = (rows.where(draw * max(distinct, 1) < 4 * SAMPLE_TEXTS)
              .select("h", F.substring("text", F.pmod(F.shiftright("h", 30), spare + 1).cast("int") + 1,
                                       F.lit(SAMPLE_CHARS)).alias("text"))
              .distinct().orderBy("h", "text").limit(SAMPLE_TEXTS))
    texts = [r["text"] for r in sample.collect()]
    return likelihood_ratios([w for t in texts if not pattern_spans(t)
                              for w in re.findall(r"[A-Za-z]+", t)])


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all finds of the patterns."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=_order)


def _order(span: tuple[int, int, str]) -> tuple:
    return span[0], KINDS.index(span[2]), span[1]


def random_spans(text: str, ratios: np.ndarray,
                 taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Strings that are likelier random than ordinary and overlap no span of
    ``taken``."""
    found, free = [], gaps_between(taken)
    for m in CANDIDATE.finditer(text):
        s, e = m.span()
        if re.search(r"[0-9]", m[0]) and re.search(r"[A-Za-z]", m[0]) \
                and free(s, e):
            codes = _CODE[[ord(c) for c in m[0]]]
            if ratios[codes[:-1], codes[1:]].mean() > THRESHOLD:
                found.append((s, e, "random"))
    return found


def secret_spans(text: Column | str, ratios: np.ndarray) -> Column:
    """``array<struct<start, end, kind>>`` of each text, in rising order;
    positions count code points and ``end`` is exclusive. Spans of the
    patterns may overlap each other. A null or empty text has none."""
    @F.pandas_udf("array<struct<start:long,end:long,kind:string>>")
    def find(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts.fillna(""):
            spans = pattern_spans(t)
            spans = sorted(spans + random_spans(t, ratios, spans), key=_order)
            out.append([{"start": s, "end": e, "kind": k} for s, e, k in spans])
        return pd.Series(out, dtype=object)
    return find(text)


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, one comma apart."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _of_kind(kind: str) -> Column:
    return F.filter("s", lambda span: span["kind"] == kind)


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of
    those that the patterns find."""
    documents = read_texts(spark, root)
    found = documents.select("doc_id", secret_spans("text", learn_ratios(documents)).alias("s"))
    count = {k: F.size(_of_kind(k)).cast("long").alias(f"n_{k}")
             for k in KINDS}
    fixed = F.filter("s", lambda x: x["kind"] != "random")
    return found.select("doc_id", count["assign"], count["access"], count["hex"],
                        F.sha2(joined(fixed), 256).alias("base_sha256"),
                        joined(F.col("s")).alias("spans"), count["random"])
