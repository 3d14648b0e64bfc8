"""Near words, forms and roots against all pairs of small made-up word lists."""

import random
import re
from collections import Counter

import pytest

from tractlens.llm.spelling_variants import count_words, spelling_variants


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) < len(b):
        a, b = b, a
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def _plain(counts):
    form, rows = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if _near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
        rows[word] = [n, len(near)]
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (form[word], root, *rows[word], counts.get(form[word]))
    return rows


def _found(rows):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


@pytest.mark.parametrize("letters, shard_words", [("ab", 40), ("abcdé", 30), ("aàáâbcdefg", 10_000)])
def test_variants_equal_all_pairs(spark, letters, shard_words):
    rng = random.Random(len(letters))
    words = {"".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(400)}
    words |= {"x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499, "straße", "strasse", "日本語", "日本"}
    counts = {w: rng.choice([1, 2, 3, 5, 8, 20, 60, 1000]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n int").repartition(3)
    assert _found(spelling_variants(table, shard_words=shard_words).collect()) == _plain(counts)


def test_words_of_texts(spark):
    texts = ["Straße STRASSE strasse", None, "", "ÉCOLE école école", "a-b_c abc1abc", "abc " * 5000,
             "word" * 2000 + " end", "naïve Naïve Ānaïve"]
    plain = Counter()
    for text in texts * 2:
        plain.update(w.translate({i: i + 32 for i in range(65, 91)})
                     for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    table = spark.createDataFrame([(t, 1) for t in texts * 2], "text string, word int")
    found = count_words(table, min_chars=3, min_count=3).collect()
    assert dict(map(tuple, found)) == {w: n for w, n in plain.items() if n >= 3 and len(w) >= 3}


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling_variants(empty).count() == 0
    odd = spark.createDataFrame([(None, 4), ("", 9), ("one", 2)], "word string, n long")
    assert _found(spelling_variants(odd).collect()) == {"one": (None, "one", 2, 0, None)}
