"""Prefix trie of conversations: which openings do conversations share?

A node of the trie is a sequence of turns with which at least one conversation
starts; its subtree holds all longer openings. The trie tells how many
conversations share an opening and how many words a model would read less
often if shared openings were read once.

Conversations are sorted by their turns and cut into ranges, the shards, so
that shared openings lie side by side and no opening, however common, fills a
task. A shard puts its conversations into a ternary search tree. Only nodes on
the way to a shard's first or last conversation can have members in the
neighbouring shards too. These few are merged in rounds over ever more shards.
"""

from __future__ import annotations

import hashlib
from array import array

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.session import shared_dir

#: Turns in a shard, which bounds the memory of a task.
SHARD_TURNS = 200_000
#: Neighbouring parts whose shared nodes meet in one task of a round.
FAN_IN = 16

_ID = 16  # bytes of a turn's or node's digest
ROOT = bytes(_ID)
_PART = ("part int, place long, at_start boolean, at_end boolean, node binary, parent binary, depth long, "
         "words long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "parent_conv_id long, ids binary, ends_sha256 string, places array<long>")
_FIELDS = [field.split()[0] for field in _PART.split(", ")]
_TYPES = {"int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(),
          "string": pa.string(), "array<long>": pa.list_(pa.int64())}
_SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in map(str.split, _PART.split(", "))])
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def gathered(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
             text: str = "text") -> DataFrame:
    """``conv_id, turns``: the turns of each conversation as an array of
    ``struct<role, text>``, in the order of ``turn`` (null first), then role
    and text. A null role or text counts as empty."""
    one = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                   F.coalesce(text, F.lit("")).alias("text"))
    return turns.groupBy(F.col(conversation).alias("conv_id")).agg(
        F.transform(F.sort_array(F.collect_list(one)),
                    lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _digest(turn: Column) -> Column:
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256),
                       1, 2 * _ID)


class TernaryTree:
    """Sequences of turn numbers. Each tree node stands for one opening; its
    siblings, the other turns after the same opening, form a binary tree."""

    def __init__(self) -> None:
        self.turn, self.low, self.high, self.next = (array("q", [-1]) for _ in range(4))
        self.parent, self.depth, self.words = array("q", [-1]), array("q", [0]), array("q", [0])

    def insert(self, turns: list[int], words: list[int]) -> list[int]:
        """The nodes on the way to the end of a sequence, the root first."""
        at, path = 0, [0]
        for turn, count in zip(turns, words):
            link, of = self.next, at
            while (child := link[of]) > 0 and self.turn[child] != turn:
                link, of = (self.low if turn < self.turn[child] else self.high), child
            if child <= 0:
                child = link[of] = len(self.turn)
                for values, value in ((self.turn, turn), (self.low, -1), (self.high, -1), (self.next, -1),
                                      (self.parent, at), (self.depth, self.depth[at] + 1),
                                      (self.words, count)):
                    values.append(value)
            at = child
            path.append(at)
        return path


def _middle_first(n: int):
    """All of ``range(n)``, the middle before both halves, so that sorted
    sequences give balanced trees."""
    spans = [(0, n)]
    while spans:
        low, high = spans.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(low, middle), (middle + 1, high)]


def _close(nodes: list[dict], stay_open) -> None:
    """Add what each finished node knows to its parent, children first.
    ``nodes`` lists parents before their children."""
    at = {row["node"]: row for row in nodes}
    for row in reversed(nodes):
        if stay_open(row):
            continue
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
        above = at.get(row["parent"])
        if above is not None:
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_tokens"] += row["saved_tokens"]
            row["parent_conv_id"] = None if stay_open(above) else above["conv_id"]


def _shard_nodes(part: int, place: int, keys: list[bytes], words: list[list[int]],
                 ids: list[int]) -> list[dict]:
    """All nodes of the conversations of one shard, which are in order."""
    firsts = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]] + [len(keys)]
    cut = [[keys[i][j:j + _ID] for j in range(0, len(keys[i]), _ID)] for i in firsts[:-1]]
    names = sorted({turn for turns in cut for turn in turns})
    number = {name: i for i, name in enumerate(names)}
    tree, ends = TernaryTree(), {}
    edges = {0: [], len(cut) - 1: []}
    for i in _middle_first(len(cut)):
        path = tree.insert([number[turn] for turn in cut[i]], words[firsts[i]])
        ends[path[-1]] = ids[firsts[i]:firsts[i + 1]]
        if i in edges:
            edges[i] = path
    start, end = set(edges[0]), set(edges[len(cut) - 1])
    rows, digests = [], [ROOT]
    for k in range(len(tree.turn)):
        if k:
            digests.append(hashlib.sha256(digests[tree.parent[k]] + names[tree.turn[k]]).digest()[:_ID])
        own = ends.get(k, [])
        rows.append(dict(
            part=part, place=place, at_start=k in start, at_end=k in end, node=digests[k],
            parent=digests[tree.parent[k]] if k else None, depth=tree.depth[k], words=tree.words[k],
            conv_id=own[0] if own else None, n_convs=len(own), n_children=0, n_leaves=0, saved_tokens=0,
            parent_conv_id=None, ids=None, ends_sha256=None, places=None))
        text = ",".join(map(str, own)).encode()
        if k in start or k in end:
            rows[k]["ids"], rows[k]["places"] = text or None, [place]
        else:
            rows[k]["ends_sha256"] = hashlib.sha256(text).hexdigest()
    for k in range(len(rows) - 1, 0, -1):  # a parent's number is below its children's
        above, row = rows[tree.parent[k]], rows[k]
        above["n_convs"] += row["n_convs"]
        above["conv_id"] = row["conv_id"] if above["conv_id"] is None else min(above["conv_id"], row["conv_id"])
    _close(rows, lambda row: row["at_start"] or row["at_end"])
    return rows


def _merged(rows: list[dict], last_round: bool) -> list[dict]:
    """Unite the rows of each node. Nodes that reach the outer shards' edges
    stay open, unless there are no further shards."""
    first, last = min(r["place"] for r in rows), max(r["place"] for r in rows)
    nodes: dict[bytes, dict] = {}
    for row in sorted(rows, key=lambda r: (r["depth"], r["place"])):
        start = row["at_start"] and row["place"] == first and not last_round
        end = row["at_end"] and row["place"] == last and not last_round
        known = nodes.setdefault(row["node"], row)
        if known is row:
            row["at_start"], row["at_end"] = start, end
            continue
        known["at_start"] |= start
        known["at_end"] |= end
        known["conv_id"] = min(known["conv_id"], row["conv_id"])
        known["places"] += row["places"]
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            known[name] += row[name]
    out = list(nodes.values())
    _close(out, lambda row: row["at_start"] or row["at_end"])
    return out


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)


def _shards(shard_turns: int):
    """Cut a sorted partition into shards and return the nodes of each."""
    def nodes(batches):
        part, place, size = TaskContext.get().partitionId(), 0, 0
        keys, words, ids = [], [], []
        for batch in batches:
            for key, counts, own in zip(*(batch.column(i).to_pylist() for i in range(3))):
                keys.append(key)
                words.append(counts)
                ids.append(own)
                size += 1 + len(counts)
                if size >= shard_turns:
                    yield _batch(_shard_nodes(part, (part << 32) + place, keys, words, ids))
                    keys, words, ids, size, place = [], [], [], 0, place + 1
        if keys:
            yield _batch(_shard_nodes(part, (part << 32) + place, keys, words, ids))
    return nodes


def _merge_round(last: bool):
    def merge(table):
        return pa.Table.from_batches([_batch(_merged(table.to_pylist(), last))])
    return merge


def _end_digests(batches):
    """Digest the ids of each node, which come in order, one row at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if own != node:
                done += [(node, digest.hexdigest())] if digest else []
                node, digest = own, hashlib.sha256(ids)
            else:
                digest.update(b"," + ids)
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()),
                                          pa.array([d for _, d in done], pa.string())], ["end", "digest"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()),
                                          pa.array([digest.hexdigest()], pa.string())], ["end", "digest"])


def prefix_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS,
                partitions: int | None = None) -> DataFrame:
    """One row per opening that any conversation has, the empty one included.

    ``conversations`` has one row per conversation: ``conv_id`` (a whole
    number, in one row only) and ``turns``, an array of ``struct<role,
    text>``. Conversations without turns, or with null turns, belong to the
    root alone; rows without ``conv_id`` are left out, and a null role or text
    counts as empty. Other columns are ignored. No conversation, no row.

    * ``conv_id``: the smallest member, a conversation that starts so;
      with ``depth`` it names the node
    * ``parent_conv_id``: the same of the node one turn shorter, null for
      the root
    * ``n_convs``, ``n_children``, ``n_leaves``: members, openings one turn
      longer, and openings below that nothing continues
    * ``saved_tokens``: words that need not be read again below and at this
      node, if each opening is read once
    * ``ends_sha256``: digest of the ids, joined by commas, of the
      conversations that end here
    """
    spark = conversations.sparkSession
    shared_dir(spark)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    rows = conversations.where("conv_id is not null").select(
        F.unhex(F.array_join(F.transform(turns, _digest), "")).alias("key"),
        F.transform(turns, lambda t: F.regexp_count(F.coalesce(t["text"], F.lit("")),
                                                    F.lit(r"[^\x20\x09-\x0D]+")).cast("long")).alias("words"),
        F.col("conv_id").cast("long").alias("id"))
    nodes = rows.repartitionByRange(partitions, "key", "id").sortWithinPartitions("key", "id").mapInArrow(
        _shards(shard_turns), _PART).checkpoint()

    shared = nodes.where("at_start or at_end")
    digests = shared.where("ids is not null").select("node", "ids", "place").repartition("node") \
        .sortWithinPartitions("node", "place").select("node", "ids") \
        .mapInArrow(_end_digests, "end binary, digest string")
    open_nodes, finished, width = shared.withColumn("ids", F.lit(None).cast("binary")), [], 1
    while width < partitions or not finished:
        width *= FAN_IN
        merged = open_nodes.groupBy(F.floor(F.col("part") / width)).applyInArrow(
            _merge_round(width >= partitions), _PART).checkpoint()
        finished.append(merged.where("not at_start and not at_end"))
        open_nodes = merged.where("at_start or at_end")
    late = finished[0]
    for more in finished[1:]:
        late = late.union(more)
    late = late.join(digests, F.col("node") == F.col("end"), "left").withColumn(
        "ends_sha256", F.coalesce("digest", F.lit(_NO_ENDS))).select(*_FIELDS)

    every = nodes.where("not at_start and not at_end").union(late)
    known = every.where("parent_conv_id is not null or parent is null")
    # by shard and node, as a common opening has members in very many shards
    above = late.select(F.explode("places").alias("place"), F.col("node").alias("parent"),
                        F.col("conv_id").alias("_above"))
    rest = every.where("parent_conv_id is null and parent is not null").join(
        above, ["place", "parent"]).withColumn("parent_conv_id", F.col("_above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               "ends_sha256"]
    return known.select(columns).union(rest.select(columns))
