"""Toxicity scores on texts that are made up for the tests, insults included."""

import random

import pytest

from tractlens.llm import toxicity as T

TERMS = ("abc\n", "hello", "hollow\n", "snurkelface\n", "çédille\n")


def _errors(term, word):
    """Fewest edits between a term and a word, or any beginning of the word
    if the term is one."""
    whole, term = term.endswith("\n"), term.rstrip("\n")
    row = list(range(len(word) + 1))
    for i, a in enumerate(term, 1):
        new = [i]
        for j, b in enumerate(word, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return row[-1] if whole else min(row)


def test_automaton_equals_edit_distance():
    rng = random.Random(3)
    words = ["", "a", "hello" * 50, "snurkelface" + "x" * 90]
    for _ in range(3000):
        word = list(rng.choice(TERMS).rstrip("\n") + rng.choice(["", "", "ing"]))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(word))
            word[at:at + rng.randint(0, 1)] = rng.choice(["", "l", "é", "1", "ab"])
        words.append("".join(word))
    term, errors = T.LexiconAutomaton(TERMS).match(words)
    for word, t, e in zip(words, term, errors):
        least = min((_errors(x, word), i) for i, x in enumerate(TERMS)
                    if _errors(x, word) <= T.errors_allowed(x)) if any(
            _errors(x, word) <= T.errors_allowed(x) for x in TERMS) else (9, -1)
        assert e == least[0] and (t < 0) == (least[1] < 0), word
    assert T.LexiconAutomaton(()).match(["a"])[0].tolist() == [-1]


def test_quoted_terms_count_less_unless_abuse_is_near():
    finder = T.Finder(T.Model(("snurkel\n",), frozenset(), frozenset(), ()))
    far = " and" * 40
    texts = ['you snurkel', f'they wrote "you snurkel" {far}', 'snurkel, "such a snurkel"', "sn*rkel sn\nurkel", None]
    found = [[(h[2], h[3]) for h in hits] for _, hits in finder.finds(texts)]
    assert found == [[(0, 1.0)], [(0, T.QUOTED)], [(0, 1.0), (0, T.QUOTED_AMID_ABUSE)], [(1, 1.0)], []]


@pytest.fixture(scope="module")
def corpus():
    """Clean texts, and toxic ones with made-up insults or words that begin
    alike; one toxic text has very many near copies."""
    rng = random.Random(5)
    syllables = ["ba", "ne", "ti", "lor", "mi", "sand", "ge", "oro"]
    rows = []
    for i in range(900):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(20, 80))]
        if i % 5 == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(
                    ["snurkel", "Blorfhead", "grimbo" + rng.choice(syllables) + rng.choice(syllables)])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    copy = " ".join(f"rare{k}" for k in range(60))
    rows += [(1000 + i, f"{copy} snurkel {i}", 1) for i in range(300)]
    return rows + [(2000, None, 1), (2001, "", 0), (2002, "snurkel", None)]


def test_lexicon_is_learnt_and_finds_unseen_texts(spark, corpus):
    table = spark.createDataFrame(corpus, "doc_id long, text string, toxic int").repartition(4)
    model = T.learn(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert {"snurkel\n", "blorfhead\n"} <= set(model.terms) and "grimbo" in model.terms
    assert not any(t.startswith("rare") for t in model.terms)
    new = [("a", "ba neti snurkel lor blorfhead", True), ("b", "ba neti snurkle lor bl0rfhead mi", True),
           ("c", "ti grimbooroge mi grimbosand", True), ("d", "ba neti lor sand " * 30_000, False),
           ("e", None, False), ("f", "", False), ("g", "日本語 !?", False), ("a", "ba neti snurkel lor blorfhead", True)]
    rows = spark.createDataFrame(new, "score string, text string, toxic boolean").withColumn(
        "t", T.toxicity("text", model)).collect()
    assert [r["t"]["score"] >= 0.5 for r in rows] == [r["toxic"] for r in rows]
    assert rows[0]["t"]["terms"] == ["blorfhead", "snurkel"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "one text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = T.learn(docs, labels)
    assert model.terms == ()
    assert docs.select(T.toxicity("text", model).alias("t")).first()["t"]["score"] < 0.5
    assert docs.limit(0).select(T.toxicity("text", model)).count() == 0
