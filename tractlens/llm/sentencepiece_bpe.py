"""SentencePiece BPE encoding by rounds of simultaneous merges.

Text is cut before each run of word marks, as no piece holds a mark after
another character. The distinct words of a batch lie back to back in one
array of symbols. In each round every word finds its best pair of neighbours
(one segmented minimum) and merges it, all words at once; then the array is
compacted. Rounds end when no pair is a piece. A word merges all places of
its best pair in one round unless a new pair would have come before one of
them in the sequential order; then it merges the leftmost only. Ids are
therefore those of the sequential algorithm.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm import read_texts

MARK = "▁"
NONE = np.iinfo(np.int64).max
#: Distinct words whose ids a Python worker keeps between batches.
KEPT_WORDS = 300_000
SLOT_BITS = 20
#: Characters that are encoded together.
CHUNK = 1_000_000


class _Numbered(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class PieceEncoder:
    """Encodes texts with the pieces of one model file."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = m = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = m.get_piece_size()
        ids = [i for i in range(n)
               if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))]
        pieces = {m.id_to_piece(i): i for i in ids}
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces):
            raise ValueError("a piece goes on over the start of a word")
        if m.normalize("a  b ") != f"{MARK}a{MARK}{MARK}b{MARK}" or m.normalize("ﬁ") != f"{MARK}ﬁ":
            raise ValueError("the model changes texts before it cuts them into pieces")
        self.bytes = np.array([m.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        score = np.array([m.get_score(i) for i in range(n)])
        rank = np.unique(-score, return_inverse=True)[1]
        pairs, near = {}, set()
        for piece, i in pieces.items():
            for k in range(1, len(piece)):
                near.add(ord(piece[k - 1]) << 21 | ord(piece[k]))
                a, b = pieces.get(piece[:k]), pieces.get(piece[k:])
                if a is not None and b is not None:
                    pairs[a * n + b] = i
        self.n = n
        self.keys = np.array(sorted(pairs), np.int64)
        self.into = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.rank = rank[self.into]
        # pairs by hash: the index of a pair, or of the next one to try
        self.slots = np.full((1 << SLOT_BITS) + len(self.keys), -1, np.int32)
        for i, slot in enumerate(self._slot(self.keys).tolist()):
            while self.slots[slot] >= 0:
                slot += 1
            self.slots[slot] = i
        self.near = np.array(sorted(near), np.int64)
        self.char = np.full(0x110000, -1, np.int32)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.char[ord(piece)] = i
        run = max(len(p) for p in pieces if set(p) == {MARK})
        # of a long run of marks, whole pieces can be cut off in front
        self.words = re.compile(f"{MARK}{{{run}}}(?={MARK}{{{run}}})|{MARK}*[^{MARK}]+|{MARK}+")
        self.forget()

    def forget(self) -> None:
        self.known = _Numbered()
        self.flat, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _pair(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of pairs of symbols; ``NONE`` if they are no piece."""
        key = np.where((a >= 0) & (b >= 0), a * self.n + b, -1)
        slot = self._slot(key)
        at = self.slots[slot]
        open_ = np.flatnonzero((at >= 0) & (self.keys[at] != key))
        while len(open_):
            slot[open_] += 1
            at[open_] = self.slots[slot[open_]]
            open_ = open_[(at[open_] >= 0) & (self.keys[at[open_]] != key[open_])]
        return np.where(at >= 0, self.rank[at], NONE), self.into[at]

    @staticmethod
    def _slot(key: np.ndarray) -> np.ndarray:
        return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words back to back, and each word's first id's index."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        length = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(length) - length
        # characters that never meet inside a piece part their neighbours
        apart = np.ones(len(codes), bool)
        if len(codes) > 1:
            pair = codes[:-1] << 21 | codes[1:]
            at = np.minimum(np.searchsorted(self.near, pair), len(self.near) - 1)
            apart[1:] = self.near[at] != pair
        apart[starts] = True
        symbol, origin = self.char[codes].astype(np.int64), np.arange(len(codes))
        unit = np.cumsum(apart) - 1
        done_symbol, done_origin = [], []
        # each symbol's pair with the next one
        best, into = np.full(len(symbol), NONE), np.zeros(len(symbol), np.int64)
        near = np.flatnonzero(~apart[1:])
        best[near], into[near] = self._pair(symbol[near], symbol[near + 1])
        while len(symbol):
            first = np.flatnonzero(np.concatenate(([True], unit[1:] != unit[:-1])))
            size = np.diff(np.append(first, len(unit)))
            least = np.repeat(np.minimum.reduceat(best, first), size)
            over = least == NONE
            if over.any():  # units without a pair are finished
                done_symbol.append(symbol[over])
                done_origin.append(origin[over])
                symbol, origin, unit, best, into, least = (
                    x[~over] for x in (symbol, origin, unit, best, into, least))
                if not len(symbol):
                    break
            chosen = best == least
            # of places that overlap, every second one from the left
            at = np.flatnonzero(chosen)
            lead = np.concatenate(([True], np.diff(at) != 1))
            rank = np.arange(len(at)) - np.maximum.accumulate(np.where(lead, np.arange(len(at)), 0))
            at = at[rank % 2 == 0]
            # a pair that arises and is as good as the merged one goes first
            after = symbol.copy()
            after[at] = into[at]
            left = np.maximum(at - 1, 0)
            merged_left = (at >= 2) & np.isin(at - 2, at, assume_unique=True)
            neighbour = np.where(merged_left, after[np.maximum(at - 2, 0)], symbol[left])
            same_left = (at > 0) & (unit[left] == unit[at])
            right = np.minimum(at + 2, len(symbol) - 1)
            same_right = (at + 2 < len(symbol)) & (unit[right] == unit[at])
            early = (same_left & (self._pair(neighbour, into[at])[0] <= least[at])) | \
                (same_right & (self._pair(into[at], symbol[right])[0] <= least[at]))
            if early.any():
                careful = np.isin(unit[at], unit[at[early]])
                leading = np.concatenate(([True], unit[at[1:]] != unit[at[:-1]]))
                at = at[~careful | leading]
            symbol[at] = into[at]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            symbol, origin, unit, best, into = (
                x[keep] for x in (symbol, origin, unit, best, into))
            changed = np.concatenate((at, at[at > 0] - 1))
            best[changed] = NONE
            changed = changed[changed + 1 < len(symbol)]
            changed = changed[unit[changed] == unit[changed + 1]]
            best[changed], into[changed] = self._pair(symbol[changed], symbol[changed + 1])
        symbol, origin = np.concatenate(done_symbol), np.concatenate(done_origin)
        order = np.argsort(origin)
        symbol, origin = symbol[order], origin[order]
        unknown = np.flatnonzero(symbol < 0)
        if len(unknown):  # characters without a piece become their bytes
            parts = [self.bytes[list(chr(c).encode())] for c in codes[origin[unknown]].tolist()]
            count = np.ones(len(symbol), np.int64)
            count[unknown] = [len(p) for p in parts]
            origin, symbol = np.repeat(origin, count), np.repeat(symbol, count)
            symbol[symbol < 0] = np.concatenate(parts)
        return symbol.astype(np.int32), np.append(np.searchsorted(origin, starts), len(symbol))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, with the begin and end ids."""
        if len(self.known) > KEPT_WORDS:
            self.forget()
        split = []
        for t in texts:
            words = self.words.findall((MARK + t).replace(" ", MARK)) if t else []
            split.append(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)))
        if self.known.new:
            ids, first = self.merge(self.known.new)
            self.known.new.clear()
            self.first = np.concatenate((self.first, first[1:] + len(self.flat)))
            self.flat = np.concatenate((self.flat, ids))
        begin, end = [self.model.bos_id()], [self.model.eos_id()]
        out = []
        for w in split:
            size = self.first[w + 1] - self.first[w]
            total = np.cumsum(size)
            at = np.arange(total[-1] if len(w) else 0) + np.repeat(self.first[w] - total + size, size)
            out.append(np.concatenate((begin, self.flat[at], end)).astype("<u4"))
        return out


@lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def _chunks(texts: list[str]):
    at = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= CHUNK or i == len(texts) - 1:
            yield texts[at:i + 1]
            at, size = i + 1, 0


def piece_ids(text: Column | str, model_file: str) -> Column:
    """The ids of each text as ``array<int>``, begin and end ids included.

    A null or empty text gets these two only. ``model_file`` is a path that
    executors can open, or the name of a file given to
    ``SparkContext.addFile``.
    """
    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        own = encoder(local_file(model_file))
        return pd.Series([ids.astype(np.int32) for part in _chunks(texts.fillna("").tolist())
                          for ids in own.encode(part)], dtype=object)
    return encode(text)


def pieces_and_text(text: Column | str, model_file: str) -> Column:
    """``struct<ids, decoded>``: the ids of each text and the text that they
    stand for, in one pass, which needs one Python worker per task."""
    @F.pandas_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = encoder(local_file(model_file))
        for texts in batches:
            ids = [i for part in _chunks(texts.fillna("").tolist()) for i in own.encode(part)]
            yield pd.DataFrame({"ids": pd.Series([i.astype(np.int32) for i in ids], dtype=object),
                                "decoded": pd.Series([own.model.decode(i.tolist()) for i in ids], dtype=object)})
        own.forget()  # the worker goes on to other stages
    return both(F.col(text) if isinstance(text, str) else text)


def decoded_text(ids: Column | str, model_file: str) -> Column:
    """The text that the ids stand for; null ids give an empty text."""
    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        model = encoder(local_file(model_file)).model
        return pd.Series([model.decode([] if r is None else r.tolist()) for r in rows], dtype=object)
    return decode(ids)


def local_file(name: str) -> str:
    return name if "/" in name else SparkFiles.get(name)


def ship_model(spark: SparkSession, model_file: str) -> str:
    """Give the model file to all executors; returns the name to use there."""
    spark.sparkContext.addFile(model_file)
    return model_file.rsplit("/", 1)[-1]


def _sha256(b: bytes) -> str:
    return hashlib.sha256(b).hexdigest()


def encode_documents(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number of ids and the
    digests of the ids and of the decoded text."""
    name = ship_model(spark, model_file or default_model())

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        own, rows = encoder(local_file(name)), []
        for part in _chunks(texts.fillna("").tolist()):
            for ids in own.encode(part):
                rows.append((len(ids), _sha256(ids.tobytes()),
                             _sha256(own.model.decode(ids.tolist()).encode())))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    documents = read_texts(spark, root)
    return documents.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def default_model() -> str:
    """The 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    import os

    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
