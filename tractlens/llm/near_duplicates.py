"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents with equal sets of word shingles form one class; a class is searched
once. Every class gets a MinHash signature. Several orders sort the classes by
different parts of it; each is a tree of a forest, laid out flat. Neighbours in an order
share the longest prefix that exists there, so the depth of the comparison
follows the density of the region: among many similar classes neighbours share
long prefixes, elsewhere short ones. Neighbours are candidates, and full
shingle sets decide. The search runs twice: the first time every class is
compared with its likeliest neighbour only, which joins most copies; the second
time only neighbours that are still apart are compared.

Where more classes share a prefix than an order compares, as many documents of one
template do, classes between two near copies can hide them from each other. Such
crowded classes that are still apart are looked up by their rarest shingles, which
finds every similar pair among them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractlens.llm import read_texts
from tractlens.llm.components import components
from tractlens.llm.words import mix, shingle_sets, slices, text_bytes, word_hashes
from tractlens.session import shared_dir

#: Sorted orders, and values of the signature that each of them compares.
ORDERS, DEPTH = 24, 12
#: Shortest common prefix of a candidate pair. Of two documents of similarity
#: 0.8, one order misses half at this depth, and all orders one in 10 million.
LEAST_PREFIX = 3
HASHES = 128
#: Standard deviations by which two signatures may fall short of the wanted
#: similarity. At five, one pair in 3 million at the very limit is missed.
TOLERANCE = 5
#: Rows of an order after each row that are its neighbours. Longer runs of rows
#: with a common prefix are crowds, whose members are looked up by shingles.
REACH = 4

_MULTIPLY = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_ADD = mix(np.arange(1001, HASHES + 1001, dtype=np.uint64))
#: The parts of the signature in each order.
_PARTS = np.array([np.random.default_rng(i).permutation(HASHES)[:DEPTH] for i in range(ORDERS)])


def signatures(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values of each set, a row per set; all sets hold something."""
    out = np.empty((len(first) - 1, HASHES), ">u4")
    for k in range(HASHES):
        hashed = ((sets ^ _ADD[k]) * _MULTIPLY[k]) >> np.uint64(32)
        out[:, k] = np.minimum.reduceat(hashed, first[:-1])
    return out


def _sets(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, _, _, first = word_hashes(*text_bytes(batch.column("text")))
    return shingle_sets(hashes, first, words)


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as bytes."""
    width = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def sketches(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, k1, k2, signature``; the two keys are a checksum
    of the set, null like the signature if the set is empty."""
    def sketch(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                sets, first = _sets(batch, words)
                size = np.diff(first)
                full = np.flatnonzero(size)
                at = np.append(first[:-1][full], len(sets))
                keys = [np.add.reduceat(mix(sets ^ np.uint64(s)), at[:-1]).view(np.int64)
                        if len(full) else np.zeros(0, np.int64) for s in (0, 0x5851F42D4C957F2D)]
                where = np.full(len(size), -1)
                where[full] = np.arange(len(full))
                take = pa.array(where, mask=where < 0)
                signature = _binary(signatures(sets, at)) if len(full) else pa.array([], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(size.astype(np.int64)),
                     *[pa.array(k).take(take) for k in keys], signature.take(take)],
                    ["doc_id", "n_shingles", "k1", "k2", "signature"])
    return documents.mapInArrow(
        sketch, "doc_id long, n_shingles long, k1 long, k2 long, signature binary")


def _two_bits(rows: np.ndarray) -> np.ndarray:
    """The last two bits of each value of the signatures, packed."""
    bits = np.stack((rows & 1, rows >> 1 & 1), axis=2).astype(np.uint8)
    return np.packbits(bits.reshape(len(rows), -1), axis=1)


def _least_equal(similarity: float) -> float:
    """Values of two packed signatures that agree at least; of different
    values, one in four agrees by chance."""
    p = similarity + (1 - similarity) / 4
    return HASHES * p - TOLERANCE * (HASHES * p * (1 - p)) ** 0.5


def candidates(classes: DataFrame, similarity: float, reach: int = REACH) -> DataFrame:
    """Neighbours ``a < b`` in any order that are of different components, and
    the number of ``orders`` that show them, for ``doc_id, component, signature``.

    Neighbours whose whole signatures speak against the ``similarity`` are
    left out. Rows carry two bits of each value for that. Rows with a ``run``
    and no ``b`` name the members ``a`` of each run of rows with a common
    prefix that is too long for all its pairs to be neighbours. Orders are cut
    into ranges that sort in parallel; a run that a cut may part is named too.
    """
    def keys(batches):
        for batch in batches:
            if batch.num_rows:
                rows = np.frombuffer(b"".join(batch.column("signature").to_pylist()), ">u4") \
                    .reshape(-1, HASHES)
                packed = _binary(_two_bits(rows))
                for order, parts in enumerate(_PARTS):
                    key = np.concatenate((np.full((len(rows), 1), order), rows[:, parts]), axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id"), batch.column("component"),
                         _binary(key.astype(">u2")), packed], ["doc_id", "component", "key", "packed"])

    def members(ids, runs, chosen):
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[chosen, 0]), pa.nulls(int(chosen.sum()), pa.int64()), pa.array(runs[chosen])],
            ["a", "b", "run"])

    def neighbours(batches):
        last_id, last_key = np.zeros((0, 2), np.int64), np.zeros((0, DEPTH + 1), ">u2")
        last_packed, keep = np.zeros((0, HASHES // 32), np.uint64), reach + 1
        for batch in batches:
            if batch.num_rows:
                rows = np.frombuffer(b"".join(batch.column("key").to_pylist()), ">u2")
                key = np.concatenate((last_key, rows.reshape(-1, DEPTH + 1)))
                ids = np.concatenate((last_id, np.stack(
                    [batch.column(c).to_numpy() for c in ("doc_id", "component")], axis=1)))
                packed = np.frombuffer(b"".join(batch.column("packed").to_pylist()), np.uint64)
                packed = np.concatenate((last_packed, packed.reshape(-1, HASHES // 32)))
                for step in range(1, min(reach, len(ids) - 1) + 1):
                    shared = np.cumprod(key[step:] == key[:-step], axis=1).sum(axis=1) - 1
                    apart = ids[step:, 1] != ids[:-step, 1]
                    # pairs of rows of the last batch have been seen
                    near = np.flatnonzero((shared >= LEAST_PREFIX) & apart)
                    near = near[near + step >= len(last_id)]
                    differ = packed[near] ^ packed[near + step]
                    differ = (differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)
                    near = near[HASHES - np.bitwise_count(differ).sum(axis=1, dtype=int) >= least]
                    pair = np.sort(np.stack((ids[near, 0], ids[near + step, 0])), axis=0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(pair[0]), pa.array(pair[1]), pa.nulls(len(near), pa.int64())],
                        ["a", "b", "run"])
                runs = _runs(key)
                long = np.zeros(len(ids), bool)
                beyond = runs[keep:] == runs[:-keep]
                for step in range(keep + 1 if len(beyond) else 0):
                    long[step:step + len(beyond)] |= beyond
                if not len(last_id):
                    long[:keep] |= runs[:keep] == runs[0]
                yield members(ids, runs, long)
                last_id, last_key, last_packed = ids[-keep:], key[-keep:], packed[-keep:]
        if len(last_id):
            runs = _runs(last_key)
            yield members(last_id, runs, runs == runs[-1])

    least = _least_equal(similarity)
    ranges = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (classes.mapInArrow(keys, "doc_id long, component long, key binary, packed binary")
               .repartitionByRange(ranges, "key", "doc_id").sortWithinPartitions("key", "doc_id"))
    return ordered.mapInArrow(neighbours, "a long, b long, run long").where(
        "a < b or run is not null").groupBy("a", "b", "run").agg(F.count("*").alias("orders"))


def _runs(key: np.ndarray) -> np.ndarray:
    """A number for the order and the shortest common prefix of each row."""
    return mix(np.ascontiguousarray(key[:, :LEAST_PREFIX + 1]).view(np.uint64)[:, 0]).view(np.int64)


def crowded(members: DataFrame) -> DataFrame:
    """``doc_id, component`` of the members ``run, doc_id, component`` of runs
    that hold several components."""
    mixed = members.groupBy("run").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("run")
    return members.join(mixed, "run", "left_semi").select("doc_id", "component").distinct()


def crowd_pairs(rows: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a < b`` of different components among ``rows`` (``doc_id,
    component``), with every pair that is similar enough.

    All sets are put in one order, rare shingles first. Two similar sets share
    so many shingles that the first shared one has at least as many after it,
    in both sets. So only the first shingles of each set are looked up, and
    documents of one template meet only where their own words agree. Shingles
    of a single component come before all others, as they show no pair.
    """
    percent = round(similarity * 10_000)

    def unpack(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                shingles = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.int64)
                row = pa.array(np.repeat(np.arange(batch.num_rows), batch.column("n").to_numpy()))
                names = ["doc_id", "component", "set", "n"]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).take(row) for c in names], pa.array(shingles)], [*names, "shingle"])

    # rows of one id may have different texts, so the set is part of the key
    held = sets.join(rows, "doc_id").select(
        "doc_id", "component", F.xxhash64("shingles").alias("set"), "n", "shingles").mapInArrow(
        unpack, "doc_id long, component long, set long, n long, shingle long").checkpoint()
    shared = held.groupBy("shingle", "component").agg(F.count("*").alias("rows")).groupBy("shingle").agg(
        F.sum("rows").alias("all"), F.max(F.struct("rows", "component")).alias("most")).where(
        "most.rows < all").select("shingle", "all", F.col("most.component").alias("main"))
    # shingles of the set from this one on, itself included
    left = F.row_number().over(Window.partitionBy("doc_id", "set").orderBy(F.desc("all"), F.desc("shingle")))
    first = held.join(shared, "shingle").withColumn("left", left).where(
        F.col("left") * 10_000 >= percent * F.col("n")).select(
        "shingle", "doc_id", "component", "n", "left", "main").checkpoint()
    # the smaller set of a pair has even more shingles left in proportion
    small = first.where(F.col("left") * (10_000 + percent) >= 2 * percent * F.col("n"))

    def met(x, y):
        x, y = x.alias("x"), y.alias("y")
        return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                      & (F.col("x.n") <= F.col("y.n")) & (F.least("x.left", "y.left") * (10_000 + percent)
                                                          >= percent * (F.col("x.n") + F.col("y.n")))).select(
            F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
    # the members of a shingle's largest component need no comparison with each other
    return met(small.where("component != main"), first).union(
        met(small.where("component = main"), first.where("component != main"))).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def compare(batches):
        percent = round(similarity * 10_000)
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(10_000 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"), F.col("n").alias("nx"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"), F.col("n").alias("ny"))
    # sets of too different size can't be similar, which needs no comparison
    sized = pairs.join(left.drop("x"), "a").join(right.drop("y"), "b").where(
        F.least("nx", "ny") >= similarity * F.greatest("nx", "ny") - 1e-9).select("a", "b")
    return sized.join(left, "a").join(right, "b").select("a", "b", "x", "y") \
        .mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles (A-Z in lower case) is at least ``similarity``.
    ``component_id`` is the smallest id that a document is linked with over
    any number of steps, itself included. A document of fewer words has one
    shingle, its whole text; one without words, or a null text, has none and
    is alone. Rows of one id count as copies of one document. Rows without an
    id keep a null component.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    own = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketched = sketches(own, words).checkpoint()
    classes = sketched.where("k1 is not null and doc_id is not null").groupBy("k1", "k2").agg(
        F.min("doc_id").alias("class"), F.min("signature").alias("signature")).checkpoint()

    def shingles(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                sets, first = _sets(batch, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.diff(first)),
                     pa.LargeBinaryArray.from_buffers(
                         pa.large_binary(), len(first) - 1,
                         [None, pa.py_buffer(first * 8), pa.py_buffer(sets)]).cast(pa.binary())],
                    ["doc_id", "n", "shingles"])

    def sets(wanted):
        return own.join(wanted, "doc_id").mapInArrow(
            shingles, "doc_id long, n long, shingles binary").checkpoint()

    def linked(pairs):
        pairs = pairs.select("a", "b").checkpoint()
        return confirmed(pairs, sets(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()),
                         similarity).checkpoint()

    alone = classes.select(F.col("class").alias("doc_id"), "signature")

    def grouped(joined):
        return alone.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id"))

    links = linked(candidates(alone.withColumn("component", F.col("doc_id")), similarity, reach=1)
                   .where("b is not null").groupBy("b").agg(F.max(F.struct("orders", -F.col("a"))).alias("best"))
                   .select((-F.col("best.col2")).alias("a"), "b"))
    found = candidates(grouped(components(links)), similarity).checkpoint()
    links = links.union(linked(found.where("b is not null")))
    final = components(links)
    now = grouped(final).select("doc_id", "component")
    rows = crowded(found.where("b is null").select("run", F.col("a").alias("doc_id")).join(now, "doc_id")).checkpoint()
    if not rows.isEmpty():
        held = sets(rows.select("doc_id").distinct())
        more = confirmed(crowd_pairs(rows, held, similarity).checkpoint(), held, similarity).checkpoint()
        if not more.isEmpty():
            final = components(links.union(more))
    groups = classes.join(final, F.col("class") == F.col("node"), "left").select(
        "k1", "k2", F.coalesce("component", "class").alias("component"))
    return sketched.drop("signature").join(groups, ["k1", "k2"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all documents, on three-word shingles that agree in
    85 of 100; of each component the smallest id is kept."""
    documents = read_texts(spark, root)
    return near_duplicates(documents, words=3, similarity=0.85).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
