"""Removal of passages that repeat an earlier document, word for word.

A passage is a window of ``WINDOW`` words. To find windows that two documents
share, not every window is compared: anchors, sequences of ``ANCHOR`` words,
are hashed at the positions of a difference cover only, that is where the
position modulo ``PERIOD`` is in ``COVER``. Every difference modulo the period
is one between two numbers of the cover, so two equal windows at any positions
have an anchor at the same place in both. Anchors that two documents share are
then extended: only windows around them are compared as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm import read_texts
from tractlens.llm.words import PIECE, sequence_hashes, slices, text_bytes, word_hashes

WINDOW = 13
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1

#: Blocks of hashes that cross the network per shuffle partition. Each is
#: searched as a whole, so more of them need less memory.
BLOCKS_PER_PARTITION = 4
_BLOCK = "block long, hashes binary, docs binary, places binary, runs binary"


def _hashed(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the sequences of ``length`` words that texts of a window or
    more hold, the row of each and its first word's position."""
    words, _, _, first = word_hashes(*text_bytes(batch.column("text")), lower=False)
    count = np.diff(first)
    row = np.repeat(np.arange(len(count)), count)
    pos = np.arange(len(words)) - first[row]
    whole = np.flatnonzero((pos + length <= count[row]) & (count[row] >= WINDOW))
    return sequence_hashes(words, length)[whole] if len(whole) else words[:0], row[whole], pos[whole]


def _bytes(values: np.ndarray) -> bytes:
    """Values compressed by the place of their bytes, as most high ones are 0."""
    parted = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(parted.tobytes())


def _values(packed: list[bytes], dtype: type) -> np.ndarray:
    unpack, width = zstandard.ZstdDecompressor(), np.dtype(dtype).itemsize
    parts = [np.ascontiguousarray(np.frombuffer(unpack.decompress(p), np.uint8).reshape(width, -1).T)
             .view(dtype)[:, 0] for p in packed]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def _blocks(hashes: np.ndarray, docs: np.ndarray, pos: np.ndarray, settled_all: bool,
            blocks: int) -> pa.RecordBatch:
    """Blocks of the sequences of a batch, by ranges of their hashes.

    Of the documents of a batch that share a sequence, only the one with the
    smallest id needs to be compared with other batches. The others' are
    settled: they need no partner and travel as runs of positions. So a
    passage that very many documents share meets in one place once per batch,
    not once per document. With ``settled_all`` the smallest document's are
    settled as well.
    """
    order = np.lexsort((docs, hashes))
    h, d = hashes[order], docs[order]
    group = np.concatenate(([0], np.flatnonzero(h[1:] != h[:-1]) + 1)) if len(h) else np.zeros(0, int)
    size = np.diff(np.append(group, len(h)))
    later = d > np.repeat(d[group], size)
    s = order[np.repeat(d[group] < d[group + size - 1], size) if settled_all else later]
    s = s[np.lexsort((pos[s], docs[s]))]
    new = np.ones(len(s), bool)
    new[1:] = (docs[s][1:] != docs[s][:-1]) | (pos[s][1:] != pos[s][:-1] + 1)
    run = np.diff(np.append(np.flatnonzero(new), len(s)))
    s, order, h, rows = s[new], order[~later], h[~later], []
    block = ((h >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
    edges = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1], [True]))) if len(h) else []
    for low, high in zip(edges[:-1], edges[1:]):
        part = order[low:high]
        rows.append((int(block[low]), _bytes(np.diff(h[low:high], prepend=np.uint64(0))), _bytes(docs[part]),
                     _bytes(pos[part].astype(np.int32)), None))
    if len(s):
        rows.append((int(docs[s[0]] % blocks), None, _bytes(docs[s]), _bytes(pos[s].astype(np.int32)),
                     _bytes(run.astype(np.int32))))
    names = [field.split()[0] for field in _BLOCK.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), *[
        pa.array([r[k] for r in rows], pa.binary()) for k in range(1, 5)]], names)


def _shared(every_one: bool):
    """Search a block for sequences of several documents; ``every_one``
    returns the smallest document's place as well."""
    def search(table):
        rows = table.to_pydict()
        open_, done = ([i for i, h in enumerate(rows["hashes"]) if (h is None) == known] for known in (False, True))
        hashes = [np.cumsum(_values([rows["hashes"][i]], np.uint64), dtype=np.uint64) for i in open_]
        hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        docs, pos = (_values([rows[c][i] for i in open_], t) for c, t in (("docs", np.int64), ("places", np.int32)))
        order = np.lexsort((docs, hashes))
        h, d = hashes[order], docs[order]
        group = np.concatenate(([0], np.flatnonzero(h[1:] != h[:-1]) + 1)) if len(h) else np.zeros(0, int)
        size = np.diff(np.append(group, len(h)))
        found = order[np.repeat(d[group] < d[group + size - 1], size) if every_one else d > np.repeat(d[group], size)]
        settled = [_values([rows[c][i] for i in done], t)
                   for c, t in (("docs", np.int64), ("places", np.int32), ("runs", np.int32))]
        return pa.table({"doc_id": np.concatenate((docs[found], settled[0])),
                         "pos": np.concatenate((pos[found], settled[1])),
                         "run": np.concatenate((np.ones(len(found), np.int32), settled[2]))})
    return search


def _packed(batches):
    """Compress the texts, which cross the network once."""
    pack = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        texts = [pack.compress((t.as_py() or "").encode()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())],
                                         ["doc_id", "packed"])


def _unpacked(batches):
    """The texts again."""
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        texts = [unpack.decompress(t.as_py()) for t in batch.column("packed")]
        yield batch.append_column("text", pa.array(texts, pa.binary()).cast(pa.string()))


def _anchors(blocks: int):
    def hashed(batches):
        for whole in batches:
            for batch in slices(whole, "text", 4 * PIECE):
                hashes, row, pos = _hashed(batch, ANCHOR)
                cover = np.isin(pos % PERIOD, COVER)
                # anchors only choose windows, so 48 bits of their hashes will do
                yield _blocks(hashes[cover] & ~np.uint64(0xFFFF), batch.column("doc_id").to_numpy()[row[cover]],
                              pos[cover], True, blocks)
    return hashed


def _windows(blocks: int):
    def hashed(batches):
        for whole in _unpacked(b.filter(b.column("starts").is_valid()) for b in batches):
            for batch in slices(whole, "text", 4 * PIECE):
                hashes, row, pos = _hashed(batch, WINDOW)
                first = np.searchsorted(row, np.arange(batch.num_rows + 1))
                near = np.zeros(len(hashes) + 1, np.int64)
                for r, (starts, runs) in enumerate(zip(batch.column("starts"), batch.column("runs"))):
                    # windows that hold a shared anchor
                    a, b = starts.values.to_numpy(), runs.values.to_numpy()
                    n = first[r + 1] - first[r]
                    np.add.at(near, first[r] + np.clip(a - PERIOD + 1, 0, n), 1)
                    np.add.at(near, first[r] + np.clip(a + b, 0, n), -1)
                near = np.cumsum(near[:-1]) > 0
                yield _blocks(hashes[near], batch.column("doc_id").to_numpy()[row[near]], pos[near], False, blocks)
    return hashed


def _kept(batches):
    for whole in _unpacked(batches):
        for batch in slices(whole, "text"):
            out = []
            for text, starts, runs in zip(batch.column("text"), batch.column("starts"),
                                          batch.column("runs")):
                words = (text.as_py() or "").encode().split()
                n = len(words)
                if starts.is_valid:
                    gone = np.zeros(n + 1, np.int64)
                    a, b = starts.values.to_numpy(), runs.values.to_numpy()
                    np.add.at(gone, a, 1)
                    np.add.at(gone, a + b + WINDOW - 1, -1)
                    words = [w for w, g in zip(words, np.cumsum(gone).tolist()) if g <= 0]
                out.append((n, n - len(words), b" ".join(words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _, _ in out], pa.int64()),
                 pa.array([g for _, g, _ in out], pa.int64()),
                 pa.array([t for _, _, t in out], pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])


def _by_document(rows: DataFrame) -> DataFrame:
    return rows.groupBy("doc_id").agg(F.collect_list(F.struct("pos", "run")).alias("found")).select(
        "doc_id", F.col("found.pos").alias("starts"), F.col("found.run").alias("runs"))


def remove_repeated(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``documents``.

    Each word goes that lies in a window of words which a document with a
    smaller id has as well; what is left is joined by single spaces. All
    windows are judged on the whole input. A null or empty text has no words.
    Rows of one id count as one document and must have one text. Rows
    without an id lose nothing and cost others nothing.
    """
    own = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    known = own.where("doc_id is not null")
    blocks = BLOCKS_PER_PARTITION * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def found(rows: DataFrame, every_one: bool) -> DataFrame:
        return rows.groupBy("block").applyInArrow(_shared(every_one), "doc_id long, pos int, run int")
    anchors = found(known.mapInArrow(_anchors(blocks), _BLOCK), True)
    # the texts are dealt out by id once, for both joins
    dealt = known.mapInArrow(_packed, "doc_id long, packed binary").repartition("doc_id")
    windows = found(dealt.join(_by_document(anchors), "doc_id", "left").mapInArrow(_windows(blocks), _BLOCK), False)
    schema = "doc_id long, n_words long, n_removed long, kept string"
    nothing = F.lit(None).cast("array<int>")
    return dealt.join(_by_document(windows), "doc_id", "left").mapInArrow(_kept, schema).union(
        own.where("doc_id is null").mapInArrow(_packed, "doc_id long, packed binary").withColumns({"starts": nothing, "runs": nothing})
        .mapInArrow(_kept, schema))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words and removed words of every document, and a digest of the rest."""
    kept = remove_repeated(read_texts(spark, root))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
