"""Toxicity of texts, from a lexicon that labelled texts teach.

The lexicon holds words, and beginnings of words, that toxic texts use and
clean ones don't. It is kept as a trie, and words are matched with the trie and
a Levenshtein automaton at once, so misspelled terms are found too. A term
inside quotation marks counts little, unless the words around it are abusive as
well. What a text's finds amount to is weighed by logistic regression.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm import read_texts
from tractlens.llm.words import shingle_sets, text_bytes, word_hashes

#: Labelled texts that teach the lexicon, at most: toxic ones and clean ones.
TOXIC_TEXTS, CLEAN_TEXTS = 5_000, 15_000
#: A term is in this many toxic texts, in this share of them, and this many
#: times as often in them as in clean texts.
MIN_TEXTS, MIN_SHARE, MIN_RATIO = 4, 0.01, 25
#: A text in quotation marks is on one line and no longer than this.
_QUOTES = re.compile("\"[^\"\n]{1,300}\"|“[^”\n]{1,300}”|«[^»\n]{1,300}»|„[^“”\n]{1,300}[“”]")
#: What a quoted term counts, and one quoted near others that are not quoted.
QUOTED, QUOTED_AMID_ABUSE = 0.2, 0.6
#: Characters on both sides that are the context of a term.
WINDOW = 60

#: Letters and digits, with signs inside that may stand for letters.
_WORDS = re.compile(r"[^\W_]+(?:[*!@$]+[^\W_]+)*")
_MIN_STEM, _MAX_TERM, _END = 3, 40, "\n"
_KNOWN_WORDS = 300_000
#: Weights before any text is seen: constant, terms, misspelled terms, share
#: of terms among the words. Labels move them.
_PRIOR = np.array([-3.0, 4.0, 4.0, 1.0])


class Model(NamedTuple):
    """Terms (those that end a word end with a line break), words that only
    look like terms, terms that are not matched loosely, and the weights."""
    terms: tuple[str, ...]
    ordinary: frozenset
    strict: frozenset
    weights: tuple[float, ...]


def errors_allowed(term: str) -> int:
    """Letters that may differ: none in short terms, two in long ones."""
    size = len(term.rstrip(_END))
    return 0 if size < 5 else 1 if size < 9 else 2


class LexiconAutomaton:
    """A trie of terms that is walked with many words at a time.

    For each number of errors, a word has a bit per place; it is set if the
    letters up to there match the walk so far with no more errors. These are
    the states of the word's Levenshtein automaton.
    """

    def __init__(self, terms: tuple[str, ...]) -> None:
        self.terms = terms
        self.next: list[dict[str, int]] = [{}]
        self.ends: list[list[int]] = [[]]
        for i, term in enumerate(terms):
            node = 0
            for letter in term.rstrip(_END):
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.ends.append([])
                node = self.next[node][letter]
            self.ends[node].append(i)
        self.width = max((len(t) for t in terms), default=0) + 3

    def match(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The closest term of each word (-1: none) and its errors."""
        best, errors = np.full(len(words), -1), np.full(len(words), 9)
        if not words or not self.terms:
            return best, errors
        codes = np.array([w[:self.width] for w in words], f"U{self.width}").view(np.uint32).reshape(len(words), -1)
        size = np.fromiter(map(len, words), np.int64, len(words))
        whole = np.where(size <= self.width, np.uint64(1) << size.clip(max=63).astype(np.uint64), np.uint64(0))
        inside = (np.uint64(2) << size.clip(max=self.width).astype(np.uint64)) - np.uint64(1)
        place = np.uint64(1) << np.arange(codes.shape[1], dtype=np.uint64)
        letters = {c for node in self.next for c in node}
        same = {c: np.where(codes == ord(c), place, np.uint64(0)).sum(axis=1, dtype=np.uint64) for c in letters}
        one = np.uint64(1)
        start = [np.full(len(words), (2 << e) - 1, np.uint64) & inside for e in range(3)]
        todo = [(0, np.arange(len(words)), start)]
        while todo:
            node, rows, states = todo.pop()
            for i in self.ends[node]:
                goal = whole[rows] if self.terms[i].endswith(_END) else inside[rows]
                for e in range(errors_allowed(self.terms[i]) + 1):
                    found = rows[(states[e] & goal) != 0]
                    found = found[errors[found] > e]
                    best[found], errors[found] = i, e
            for letter, child in self.next[node].items():
                hit, new = same[letter][rows], []
                for e in range(3):
                    state = (states[e] & hit) << one
                    if e:  # a letter too many in the term, a wrong one, or a missing one
                        state |= states[e - 1] | (states[e - 1] << one) | (new[e - 1] << one)
                    new.append(state & inside[rows])
                alive = new[2] != 0
                if alive.any():
                    todo.append((child, rows[alive], [state[alive] for state in new]))
        return best, errors


class Finder:
    """Finds terms in texts and keeps what it learnt about words."""

    def __init__(self, model: Model) -> None:
        self.model, self.automaton = model, LexiconAutomaton(model.terms)
        self.seen: set[str] = set()
        self.hits: dict[str, tuple[int, int]] = {}

    def _look_up(self, words: set[str]) -> None:
        if len(self.seen) > _KNOWN_WORDS:
            self.seen, self.hits = set(), {}
            # words of the current texts are looked up again below
        new = list(words - self.seen)
        for word, term, errors in zip(new, *(a.tolist() for a in self.automaton.match(new))):
            if term >= 0 and (not errors or (term not in self.model.strict and word not in self.model.ordinary)):
                self.hits[word] = term, errors
        self.seen.update(new)

    def finds(self, texts: list[str | None]) -> list[tuple[int, list[tuple[str, int, int, float]]]]:
        """For each text, its number of words and its finds: word, term,
        errors and context score."""
        lower = [(t or "").lower() for t in texts]
        words = [_WORDS.findall(t) for t in lower]
        sets = [set(w) for w in words]
        self._look_up(set().union(*sets))
        return [(len(w), self._in_context(t) if not self.hits.keys().isdisjoint(s) else [])
                for t, w, s in zip(lower, words, sets)]

    def _in_context(self, text: str) -> list[tuple[str, int, int, float]]:
        found = [(m.start(), m[0]) for m in _WORDS.finditer(text) if m[0] in self.hits]
        quotes = [m.span() for m in _QUOTES.finditer(text)]
        opened = [s for s, _ in quotes]

        def quoted(at: int) -> bool:
            k = bisect_right(opened, at) - 1
            return k >= 0 and at < quotes[k][1]
        free = [at for at, _ in found if not quoted(at)]
        out = []
        for at, word in found:
            score = 1.0
            if quoted(at):
                k = bisect_right(free, at - WINDOW)
                score = QUOTED_AMID_ABUSE if k < len(free) and free[k] < at + WINDOW else QUOTED
            out.append((word, *self.hits[word], score))
        return out


def features(n_words: int, exact: float, loose: float) -> list[float]:
    return [1.0, np.log1p(exact), np.log1p(loose), np.log1p(100 * (exact + loose) / max(n_words, 1))]


def _prefix_counts(batches):
    """How many toxic and clean texts have each beginning of a word."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(*(batch.column(i).to_pylist() for i in range(2))):
            words = {w[:_MAX_TERM] + _END for w in _WORDS.findall(text.lower()) if len(w) >= _MIN_STEM}
            counts[toxic].update({w[:k] for w in words for k in range(_MIN_STEM, len(w) + 1)})
    for toxic in (0, 1):
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts[toxic].keys(), pa.string()), pa.array([toxic] * len(counts[toxic]), pa.int32()),
             pa.array(counts[toxic].values(), pa.int64())], ["term", "toxic", "n"])


def choose_terms(texts: dict[str, int]) -> tuple[str, ...]:
    """Terms from the numbers of toxic texts of all telling beginnings. The
    shortest ones count, made longer as long as nearly all their texts go on
    in the same way."""
    longer: dict[str, list[str]] = {}
    for term in texts:
        longer.setdefault(term[:-1], []).append(term)
    chosen = []
    for term in texts:
        if term[:-1] not in texts:
            while more := [t for t in longer.get(term, []) if texts[t] >= 0.9 * texts[term]]:
                term = more[0]
            chosen.append(term)
    return tuple(sorted(chosen))


def _likelihood(rows: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-rows.clip(-30, 30)))


def _fit(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression, drawn to the prior weights: Newton's method, with
    steps cut in half until they improve the fit."""
    def loss(weights: np.ndarray) -> float:
        z = rows @ weights
        return float(np.logaddexp(0, z).sum() - labels @ z + ((weights - _PRIOR) ** 2).sum() / 2)
    weights = _PRIOR.copy()
    for _ in range(50):
        p = _likelihood(rows @ weights)
        slope = rows.T @ (p - labels) + (weights - _PRIOR)
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights -= step
    return weights


def _copy_keys(batches):
    """Add two keys that near copies share, but for few: a text's smallest
    and largest hash of three words in a row."""
    for batch in batches:
        hashes, _, _, start = word_hashes(*text_bytes(batch.column("text")))
        sets, first = shingle_sets(hashes, start, 3)
        sets, some = np.append(sets, np.uint64(0)).astype(np.int64), np.diff(first) > 0
        keys = [pa.array(sets[np.where(some, at, len(sets) - 1)]) for at in (first[:-1], first[1:] - 1)]
        yield pa.RecordBatch.from_arrays([*keys, *batch.columns], ["low", "high", *batch.schema.names])


def learn(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic") -> Model:
    """Learn from a sample of the labelled documents: up to ``TOXIC_TEXTS``
    and ``CLEAN_TEXTS`` rows, drawn by a hash of their key. Near copies of
    a text count once, or their rare words would look telling. Null labels and texts teach nothing; without toxic texts
    the lexicon is empty."""
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).dropna()
    drawn = [known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("key"), "key").limit(rows)
             for toxic, rows in ((1, TOXIC_TEXTS), (0, CLEAN_TEXTS))]
    # at most 20,000 keys, so they go to the texts
    sample = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        F.broadcast(drawn[0].union(drawn[1])), "key").where("text is not null")
    sample = sample.select("text", "toxic").mapInArrow(_copy_keys, "low long, high long, text string, toxic int")
    for copies in ("low", "high"):
        sample = sample.groupBy(copies).agg(F.min(F.struct(F.xxhash64("text").alias("h"), "text", "toxic",
                                                           F.col("high").alias("next"))).alias("t")) \
            .select("t.text", "t.toxic", F.col("t.next").alias("high"))
    sample = sample.select("text", "toxic").checkpoint()
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)

    def of(value: int) -> Column:
        return F.sum(F.when(F.col("toxic") == value, F.col("n")).otherwise(0))
    counts = sample.mapInArrow(_prefix_counts, "term string, toxic int, n long").groupBy("term").agg(
        of(1).alias("toxic"), of(0).alias("clean"))
    telling = counts.where((F.col("toxic") >= max(MIN_TEXTS, MIN_SHARE * toxic)) & (
        F.col("toxic") / max(toxic, 1) >= MIN_RATIO * (F.col("clean") + 0.5) / (clean + 1)))
    terms = choose_terms({r["term"]: r["toxic"] for r in telling.collect()})
    first = Model(terms, frozenset(), frozenset(), ())

    def finds(batches):
        finder = Finder(first)
        for batch in batches:
            found = finder.finds(batch.column("text").to_pylist())
            totals = [Counter() for _ in found]
            for total, (_, hits) in zip(totals, found):
                for word, term, errors, score in hits:
                    total[(word if errors else "", term)] += score
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([[{"word": w, "term": t, "score": s} for (w, t), s in total.items()] for total in totals],
                          pa.list_(pa.struct([("word", pa.string()), ("term", pa.int64()),
                                              ("score", pa.float64())])))], ["toxic", "n_words", "finds"])
    rows = sample.mapInArrow(finds, "toxic int, n_words long, "
                             "finds array<struct<word string, term long, score double>>").collect()
    ordinary, alike = set(), Counter()
    for row in rows:
        if not row["toxic"]:
            new = {(f["word"], f["term"]) for f in row["finds"] if f["word"] and f["word"] not in ordinary}
            ordinary.update(word for word, _ in new)
            alike.update(term for _, term in new)
    # many ordinary words look like such a term, and unseen ones will too
    strict = frozenset(term for term, n in alike.items() if n >= 3)
    table = []
    for row in rows:
        exact = sum(f["score"] for f in row["finds"] if not f["word"])
        loose = sum(f["score"] for f in row["finds"]
                    if f["word"] and f["word"] not in ordinary and f["term"] not in strict)
        table.append(features(row["n_words"], exact, loose))
    weights = _fit(np.array(table), np.array([r["toxic"] for r in rows])) if rows else _PRIOR
    return Model(terms, frozenset(ordinary), strict, tuple(weights.tolist()))


@lru_cache(maxsize=1)
def _finder(model: Model) -> Finder:
    return Finder(model)


def toxicity(text: str | Column, model: Model) -> Column:
    """``struct<score, terms>``: how likely a text is toxic (0 to 1), and the
    words in it that are terms or misspelled ones, each once. Nulls and
    texts without words get the score of a text without finds."""
    @F.pandas_udf("score double, terms array<string>")
    def score(texts: pd.Series) -> pd.DataFrame:
        finder, rows, terms = _finder(model), [], []
        for at in range(0, len(texts), 100):
            for n_words, hits in finder.finds(texts.iloc[at:at + 100].tolist()):
                rows.append(features(n_words, sum(h[3] for h in hits if not h[2]),
                                     sum(h[3] for h in hits if h[2])))
                terms.append(sorted({h[0] for h in hits}))
        rows = np.array(rows).reshape(-1, len(_PRIOR))
        return pd.DataFrame({"score": _likelihood(rows @ np.array(model.weights)), "terms": terms})
    return score(F.col(text) if isinstance(text, str) else text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a model that four fifths of the labelled ones
    teach; ``held_out`` marks the documents of the other fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = read_texts(spark, root)
    model = learn(documents, spark.read.parquet(f"{root}/labels.parquet").where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("t")).select(
        "doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.terms")
