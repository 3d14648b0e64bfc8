"""Operators that compare documents, against brute force on made-up texts."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import one_of_each
from tractlens.llm.components import components
from tractlens.llm.decontamination import find_items, without_items
from tractlens.llm.fingerprints import fingerprints, likeness
from tractlens.llm.near_duplicates import crowd_pairs, near_duplicates
from tractlens.llm.repeated_passages import remove_repeated


def _texts(seed=1):
    """Texts with copies, edited copies and shared passages, and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    passage = rng.choices(words, k=40)
    texts = [rng.choices(words, k=rng.randint(1, 120)) for _ in range(60)]
    for i in range(0, 60, 3):
        copy = list(texts[i])
        copy[rng.randrange(len(copy))] = "new"
        texts += [copy, texts[i][:20] + passage + texts[i][20:]]
    return [" ".join(t) for t in texts] + [None, "", " \n", "one", "One", "a b", "x " * 3000]


def _documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn(
        "hash", F.lit("an extra column")).repartition(3)


def _sets(text, n):
    w = (text or "").lower().split()
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())


def test_near_duplicates_equal_brute_force(spark):
    texts = _texts()
    sets, group = [_sets(t, 3) for t in texts], list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = near_duplicates(_documents(spark, texts), words=3, similarity=0.85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert near_duplicates(_documents(spark, texts).limit(0)).count() == 0


def test_near_duplicates_in_a_crowd_of_one_template(spark):
    """All texts agree in 0.833, and only each text and its copy in 0.859."""
    words, texts = [f"w{i}" for i in range(200)], []
    for i in range(1500):
        for copy in (0, 1):
            text = list(words)
            for slot in range(6):
                text[10 + 30 * slot] = f"s{slot}n{i}" + "c" * (copy and slot > 0)
            texts.append(" ".join(text))
    rows = near_duplicates(_documents(spark, texts), words=3, similarity=0.85).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i - i % 2 for i in range(len(texts))}


def test_members_of_a_crowd_meet_only_where_their_own_words_agree(spark):
    """400 sets share 90 of 100 shingles; every fourth has a copy that differs in five."""
    sets, own = [], iter(range(1000, 10 ** 6))
    for i in range(400):
        sets.append({*range(90), *(next(own) for _ in range(10))})
        if i % 4 == 0:
            sets.append({*sorted(sets[-1])[:95], *(next(own) for _ in range(5))})
    near = {(a, b) for b in range(len(sets)) for a in range(b)
            if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])}
    held = spark.createDataFrame([(i, len(s), bytearray(np.array(sorted(s), np.uint64).tobytes()))
                                  for i, s in enumerate(sets)], "doc_id long, n long, shingles binary")
    rows = held.select("doc_id", F.col("doc_id").alias("component"))
    assert len(near) == 100
    assert {tuple(r) for r in crowd_pairs(rows, held, 0.9).collect()} == near


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {
        *((i, 1) for i in range(1, 61)), (100, 100), (101, 100)}


def test_repeated_passages_equal_brute_force(spark):
    texts, seen, expected = _texts(), set(), {}
    for i, text in enumerate(texts):
        w = (text or "").split()
        windows, gone = [tuple(w[k:k + 13]) for k in range(len(w) - 12)], set()
        for k, window in enumerate(windows):
            gone |= set(range(k, k + 13)) if window in seen else set()
        seen |= set(windows)
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    rows = remove_repeated(_documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in rows} == expected
    assert remove_repeated(_documents(spark, texts).limit(0)).count() == 0


def test_items_in_long_documents(spark):
    rng = random.Random(4)
    filler = [f"f{i}" for i in range(500)]
    items = [" ".join(rng.choices([f"b{i}" for i in range(200)], k=k)) for k in (8, 20, 45)]
    half = " ".join(items[2].split()[:20])
    texts = [" ".join(rng.choices(filler, k=3000) + [t.upper() + ","] + rng.choices(filler, k=50))
             for t in (*items, half, "nothing")] + [None, ""]
    documents = _documents(spark, texts)
    known = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id long, text string")
    assert {(r[0], r[1]) for r in find_items(documents, known).collect()} == {(0, 0), (1, 1), (2, 2)}
    kept = without_items(documents, known)
    assert kept.columns == documents.columns and {r[0] for r in kept.collect()} == {3, 4, 5, 6}
    assert find_items(documents, known.limit(0)).count() == 0


def test_fingerprints_estimate_weighted_jaccard(spark):
    texts = _texts()
    made = fingerprints(_documents(spark, texts), ["doc_id"])
    pairs = made.alias("a").join(made.alias("b"), F.col("a.doc_id") < F.col("b.doc_id")).select(
        "a.doc_id", "b.doc_id", likeness("a.samples", "b.samples")).collect()
    errors = []
    for a, b, near in pairs:
        x, y = (Counter((texts[i] or "").split() or [""]) for i in (a, b))
        errors.append(near - sum((x & y).values()) / sum((x | y).values()))
        assert near == 1 or x != y
    assert abs(sum(errors) / len(errors)) < 0.02 and max(map(abs, errors)) < 0.5


def test_fingerprints_standard_error(spark):
    """Two texts of a pair share 20 of 40 words."""
    texts = [" ".join([f"p{i}s{k}" for k in range(20)] + [f"p{i}{side}{k}" for k in range(10)])
             for i in range(500) for side in "ab"]
    made = fingerprints(_documents(spark, texts), ["doc_id"])
    near = made.alias("a").join(made.alias("b"), (F.col("a.doc_id") + 1 == F.col("b.doc_id"))
                                & (F.col("a.doc_id") % 2 == 0)).select(likeness("a.samples", "b.samples"))
    errors = [r[0] - 0.5 for r in near.collect()]
    assert len(errors) == 500 and (sum(e * e for e in errors) / 500) ** 0.5 < 0.08


def test_documents_without_id_stay(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, "g h")]
    kept = one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(str, (r["doc_id"] for r in kept.collect()))) == ["1", "None", "None"]


def test_items_found_in_a_late_batch_only(spark):
    """Batches without finds and batches with some form one partition."""
    item = "these seven words make up one item"
    texts = ["nothing to see here at all"] * 3500 + [f"before {item} after"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for kind in ("int", "string"):
        items = spark.createDataFrame([(7, item)], "item_id int, text string").select(
            F.col("item_id").cast(kind).alias("item_id"), "text")
        found = find_items(docs, items)
        assert found.schema["item_id"].dataType.simpleString() == kind
        assert [(r["doc_id"], str(r["item_id"])) for r in found.collect()] == [(3500, "7")]
        assert find_items(docs, items.limit(0)).count() == 0
