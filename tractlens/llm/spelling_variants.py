"""Groups of spelling variants: words that differ by one letter.

Each word is a point whose coordinates count its letters. One inserted,
deleted or replaced letter changes the counts by two at most, so near words are
near points. A k-d tree over a sample of the words cuts space into shards; a
word is sent to its own shard and to those within reach. In a shard, further
trees, one per word length, find the points within reach of each word, and the
order of letters decides.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.llm.words import slices
from tractlens.session import shared_dir

#: Words of one shard, which bounds the memory of a task.
SHARD_WORDS = 50_000
#: Words that the tree of shards is built from, per shard.
SAMPLE_PER_SHARD = 64

_COUNTER_WORDS = 400_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_AXES = 32  # a letter each, and six that the other letters share
_LEAF = 64
_BLOCK = 4_000_000


def lower_ascii(text: str) -> str:
    """The text with A to Z in lower case and all else as it was."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).decode("utf-8", "surrogatepass")


def count_words(documents: DataFrame, text: str = "text", min_chars: int = 5,
                min_count: int = 3) -> DataFrame:
    """``word, n``: runs of Latin letters of ``min_chars`` or more that occur
    ``min_count`` times or more in all texts. Only A to Z are put in lower
    case. Nulls and texts without letters have no words."""
    runs = re.compile("[a-zÀ-ÿ]{%d,}" % min_chars).findall

    def rows(counts):
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()),
                                           pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches):
        counts = Counter()
        for whole in batches:
            for batch in slices(whole, "text"):
                counts.update(runs(lower_ascii("\n".join(t for t in batch.column("text").to_pylist() if t))))
                if len(counts) > _COUNTER_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)
    return documents.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word has the letter of each axis."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    axis = np.where((codes >= 97) & (codes <= 122), codes - 97, 26 + codes % 6)
    return np.bincount(np.repeat(np.arange(len(words)), size) * _AXES + axis,
                       minlength=len(words) * _AXES).reshape(-1, _AXES).astype(np.int32)


class LetterTree:
    """A k-d tree over letter counts, whose leaves are numbered."""

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        axis, cut, child, leaf, leaves = [-1], [0], [0], [0], 0
        todo = [(0, np.arange(len(points)))]
        self.own = np.zeros(len(points), np.int64)
        while todo:
            node, rows = todo.pop()
            split = self._split(points[rows]) if len(rows) > leaf_size else None
            if split is None:
                leaf[node], leaves = leaves, leaves + 1
                self.own[rows] = leaf[node]
                continue
            axis[node], cut[node], child[node] = *split, len(axis)
            for values, new in ((axis, -1), (cut, 0), (child, 0), (leaf, 0)):
                values += [new, new]
            right = points[rows, split[0]] > split[1]
            todo += [(child[node], rows[~right]), (child[node] + 1, rows[right])]
        self.axis, self.cut, self.child, self.leaf = map(np.array, (axis, cut, child, leaf))
        self.leaves = leaves

    @staticmethod
    def _split(points: np.ndarray) -> tuple[int, int] | None:
        """The axis and count that divide the points most evenly."""
        share = np.stack([(points > c).mean(axis=0) for c in range(3)])
        cut, axis = np.unravel_index(np.abs(share - 0.5).argmin(), share.shape)
        return (int(axis), int(cut)) if 0 < share[cut, axis] < 1 else None

    def within_reach(self, points: np.ndarray, more: int, fewer: int) -> tuple[np.ndarray, np.ndarray]:
        """Each point with all leaves whose box can hold words that have
        ``more`` other letters and lack ``fewer`` of its own."""
        row = np.arange(len(points))
        node, up, down = np.zeros(len(row), np.int64), np.full(len(row), more), np.full(len(row), fewer)
        found = []
        while len(row):
            ends = self.axis[node] < 0
            found.append((row[ends], self.leaf[node[ends]]))
            row, node, up, down = (a[~ends] for a in (row, node, up, down))
            count, cut, child = points[row, self.axis[node]], self.cut[node], self.child[node]
            right = count > cut
            both = np.where(right, (count == cut + 1) & (down > 0), (count == cut) & (up > 0))
            row, node, up, down = (np.concatenate(pair) for pair in (
                (row, row[both]), (child + right, (child + ~right)[both]),
                (up, (up - ~right)[both]), (down, (down - right)[both])))
        return np.concatenate([r for r, _ in found]), np.concatenate([leaf for _, leaf in found])


def _signatures(counts: np.ndarray) -> np.ndarray:
    """Two bits per axis, for one letter and for two or more. Near words
    differ in two bits at most."""
    bits = np.concatenate((counts > 0, counts > 1), axis=1)
    return np.packbits(bits, axis=1).view(np.uint64)[:, 0]


def _one_letter_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one replaced letter, or by one that
    the longer ones have in addition."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    long, short = (a, b) if a.shape[1] > b.shape[1] else (b, a)
    before = np.cumprod(long[:, :-1] == short, axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    after = np.cumprod((long[:, 1:] == short)[:, ::-1], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    return before + after >= short.shape[1]


class _Length:
    """All words of one length: numbers in the shard, counts and letters."""

    def __init__(self, words: list[str], rows: np.ndarray) -> None:
        own = [words[i] for i in rows]
        self.rows, self.counts = rows, letter_counts(own)
        self.bits = _signatures(self.counts)
        self.letters = np.frombuffer("".join(own).encode("utf-32-le"), np.uint32).reshape(len(own), -1)

    def take(self, chosen: np.ndarray) -> _Length:
        part = object.__new__(_Length)
        part.rows, part.counts, part.bits, part.letters = (
            a[chosen] for a in (self.rows, self.counts, self.bits, self.letters))
        return part


def _near_pairs(queries: _Length, points: _Length, tree: LetterTree):
    """Numbers of all near words, in blocks."""
    longer = points.letters.shape[1] - queries.letters.shape[1]
    row, leaf = tree.within_reach(queries.counts, int(longer >= 0), int(longer <= 0))
    order, members = np.argsort(leaf, kind="stable"), np.argsort(tree.own, kind="stable")
    edges = np.searchsorted(leaf[order], np.arange(tree.leaves + 1))
    inside = np.searchsorted(tree.own[members], np.arange(tree.leaves + 1))
    waiting, size = [], 0

    def checked():
        q, p = (np.concatenate(side) for side in zip(*waiting))
        step = max(1, _BLOCK // queries.letters.shape[1])
        for at in range(0, len(q), step):
            a, b = q[at:at + step], p[at:at + step]
            near = _one_letter_apart(queries.letters[a], points.letters[b])
            yield queries.rows[a[near]], points.rows[b[near]]

    for k in range(tree.leaves):
        own, visitors = members[inside[k]:inside[k + 1]], row[order[edges[k]:edges[k + 1]]]
        step = max(1, _BLOCK // max(1, len(own)))
        for at in range(0, len(visitors), step):
            part = visitors[at:at + step]
            a, b = np.nonzero(np.bitwise_count(queries.bits[part][:, None] ^ points.bits[own][None]) <= 2)
            waiting.append((part[a], own[b]))
            size += len(a)
            if size * queries.letters.shape[1] > _BLOCK:
                yield from checked()
                waiting, size = [], 0
    if waiting:
        yield from checked()


def near_in_shard(words: list[str], counts: np.ndarray, own: np.ndarray):
    """For every word: how many of the shard's own words are near, and the
    most frequent of them (then the first by code points), or -1."""
    order = np.array(sorted(range(len(words)), key=lambda i: (-counts[i], words[i])), np.int64)
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    size = np.fromiter(map(len, words), np.int64, len(words))
    groups = {int(n): _Length(words, np.flatnonzero(size == n)) for n in np.unique(size) if n}
    for length, group in groups.items():
        points = group.take(own[group.rows])
        if not len(points.rows):
            continue
        tree = LetterTree(points.counts, _LEAF)
        for other in (length - 1, length, length + 1):
            if other in groups:
                for q, p in _near_pairs(groups[other], points, tree):
                    near += np.bincount(q, minlength=len(words))
                    np.minimum.at(best, q, place[p])
    return near, np.append(order, -1)[best]


def near_words(words: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``word, n_near, form_n, form``: how many words of ``words`` (``word,
    n``, each word once) are one letter away, and the most frequent of them
    (then the first by code points). Words without near ones have no row."""
    shards = -(-words.count() // shard_words)
    sample = words.select("word").orderBy(F.xxhash64("word")).limit(SAMPLE_PER_SHARD * max(1, shards)).collect()
    tree = LetterTree(letter_counts([r["word"] for r in sample]),
                      SAMPLE_PER_SHARD if shards > 1 else len(sample))

    def send(batches):
        for batch in batches:
            counts = letter_counts(batch.column("word").to_pylist())
            home = np.zeros(len(counts), np.int64)
            row, leaf = tree.within_reach(counts, 0, 0)
            home[row] = leaf
            row, leaf = tree.within_reach(counts, 1, 1)
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaf), pa.array(home[row] == leaf), batch.column("word").take(at),
                 batch.column("n").take(at)], ["shard", "own", "word", "n"])

    def search(shard):
        listed, counts = shard["word"].to_pylist(), shard["n"].to_numpy()
        near, best = near_in_shard(listed, counts, shard["own"].to_numpy())
        found = np.flatnonzero(near)
        form = pa.array(best[found])
        return pa.table({"word": shard["word"].take(pa.array(found)), "n_near": near[found],
                         "form_n": shard["n"].take(form), "form": shard["word"].take(form)})
    parts = words.select("word", F.col("n").cast("long").alias("n")).mapInArrow(
        send, "shard long, own boolean, word string, n long").repartition(tree.leaves, "shard").groupBy("shard").applyInArrow(
        search, "word string, n_near long, form_n long, form string")
    return parts.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("f")).select(
        "word", "n_near", (-F.col("f.less")).alias("form_n"), "f.form")


def spelling_variants(words: DataFrame, ratio: int = 2, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``words``
    (``word, n``, each word once; null or empty words are left out).

    The ``form`` of a word is its most frequent near word, if that is
    ``ratio`` times as frequent or more (2 at least), else null. ``root`` is
    the last of the forms of forms, or the word itself. Each step at least
    doubles the frequency, so the number of joins that follow the forms is
    known beforehand.
    """
    if ratio < 2:
        raise ValueError("forms must be at least twice as frequent as their variants")
    shared_dir(words.sparkSession)
    words = words.where("word != ''").select("word", "n").checkpoint()
    near = near_words(words, shard_words)
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *[F.when(F.col("form_n") >= ratio * F.col("n"), F.col(c)).alias(c) for c in ("form", "form_n")]
    ).checkpoint()
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    steps = math.log2(max(2, words.agg(F.max("n")).first()[0] or 0))
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")).checkpoint()
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
