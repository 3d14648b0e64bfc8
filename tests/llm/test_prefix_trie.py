"""The trie of conversations, against a plain one on made-up chat turns."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tractlens.llm.prefix_trie import gathered, prefix_trie

TURNS = "conv_id long, turns array<struct<role string, text string>>"


def _plain_trie(conversations):
    members = {}
    for conv_id, turns in conversations:
        turns = [(role or "", text or "") for role, text in turns or []]
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append((conv_id, len(turns)))
    children = {node: [m for m in members if len(m) == len(node) + 1 and m[:-1] == node] for node in members}

    def totals(node):
        leaves, saved = int(not children[node]), 0
        if node:
            saved = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
        for child in children[node]:
            more = totals(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved
    rows = []
    for node, own in members.items():
        ends = sorted(c for c, n in own if n == len(node))
        rows.append((min(own)[0], len(node), min(members[node[:-1]])[0] if node else None, len(own),
                     len(children[node]), *totals(node),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def _conversations(seed):
    """Few different turns, so openings are shared; one conversation is in a
    third of the rows, some have no turns, and one is long."""
    rng = random.Random(seed)
    words = ["", "hi", "hi there", "a b\tc", "ok\x0b", " ", "é è"]
    rows = [(i, [(rng.choice(["user", "assistant", None]), rng.choice([*words, None]))
                 for _ in range(rng.choice([0, 1, 2, 3, 4, 5]))]) for i in rng.sample(range(-50, 1000), 150)]
    same = [("user", "hello again"), ("assistant", "hello")]
    rows += [(2000 + i, same) for i in range(75)]
    return rows + [(5000, [("user", f"turn {i}") for i in range(300)]), (5001, None)]


@pytest.mark.parametrize("shard_turns, partitions", [(1, 3), (40, 5), (100_000, 1), (7, 40)])
def test_trie_equals_a_plain_one(spark, shard_turns, partitions):
    rows = _conversations(shard_turns)
    found = prefix_trie(spark.createDataFrame(rows, TURNS).withColumn("node", F.lit("an extra column")),
                        shard_turns, partitions).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == _plain_trie(rows)


def test_trie_of_few_and_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
    assert prefix_trie(spark.createDataFrame([(None, [("user", "a")])], TURNS)).count() == 0
    assert [r[:7] for r in prefix_trie(spark.createDataFrame([(3, [])], TURNS)).collect()] == [
        (3, 0, None, 1, 0, 1, 0)]


def test_turns_are_gathered_in_order(spark):
    turns = spark.createDataFrame([(1, 2, "user", "c"), (1, None, "user", None), (1, 0, None, "b"),
                                   (1, 2, "assistant", "c"), (1, 2, "user", "c")],
                                  "conv_id long, turn long, role string, text string")
    assert [tuple(t) for t in gathered(turns).first()["turns"]] == [
        ("user", ""), ("", "b"), ("assistant", "c"), ("user", "c"), ("user", "c")]
