"""Chat formatting with a loss mask, in Spark expressions only.

A conversation becomes one string. Neighbouring turns of one role share a
block::

    <turn role=user>first text<next>second text</turn>
    <turn role=assistant>answer</turn>

``&``, ``<`` and ``>`` inside roles and texts are written as ``&amp;``,
``&lt;`` and ``&gt;``. So no text can look like a mark, and everything can be
read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, ROLE_END, NEXT, CLOSE = "<turn role=", ">", "<next>", "</turn>\n"


def escaped(text: Column) -> Column:
    for plain, code in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in ((">", "&gt;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text",
                         learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted``, and ``segments``, the same
    string cut into ``struct<text, learn>``, where ``learn`` marks what a
    model is to learn (the texts of ``learn_role``).

    Turns stand in the order of ``turn``, then role and text; one without a
    number comes first, and repeated rows all stay. A null role or text
    counts as empty. Rows without a conversation form one of their own. The
    turns of a conversation meet in one row, as its string does, so the size
    of a conversation is bounded by that of a string.
    """
    listed = turns.groupBy(F.col(conversation).alias(conversation)).agg(F.sort_array(F.collect_list(
        F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                 F.coalesce(F.col(text), F.lit("")).alias("text")))).alias("_turns"))
    # turns at which a block begins, and one past the last turn
    starts = F.expr("""filter(sequence(1, size(_turns) + 1), i -> i = 1 or i > size(_turns)
                       or _turns[i - 1].role != _turns[i - 2].role)""")
    blocks = F.expr("""transform(slice(_starts, 1, size(_starts) - 1), (s, k) ->
                       struct(_turns[s - 1].role as role,
                              slice(_turns.text, s, _starts[k + 1] - s) as texts))""")

    def segments(block: Column) -> Column:
        def piece(t: Column, learn: Column) -> Column:
            return F.struct(t.alias("text"), learn.alias("learn"))
        no = F.lit(False)
        texts = F.flatten(F.transform(block["texts"], lambda t, k: F.array(
            piece(F.when(k > 0, F.lit(NEXT)).otherwise(F.lit("")), no),
            piece(escaped(t), block["role"] == learn_role))))
        head = piece(F.concat(F.lit(OPEN), escaped(block["role"]), F.lit(ROLE_END)), no)
        return F.concat(F.array(head), texts, F.array(piece(F.lit(CLOSE), no)))

    return (listed.withColumn("_starts", starts).withColumn("_blocks", blocks)
            .select(conversation, F.filter(F.flatten(F.transform("_blocks", segments)),
                                           lambda s: s["text"] != "").alias("segments"))
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string, as ``array<struct<role, text>>``."""
    blocks = F.filter(F.split(formatted, CLOSE), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(F.replace(block, F.lit(OPEN), F.lit("")), ROLE_END, 1)
        body = F.substr(block, F.lit(len(OPEN) + 2) + F.length(role))
        return F.transform(F.split(body, NEXT), lambda t: F.struct(
            unescaped(role).alias("role"), unescaped(t).alias("text")))
    return F.flatten(F.transform(blocks, turns))


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    learnt = F.filter(segments, lambda s: s["learn"])
    return unescaped(F.array_join(F.transform(learnt, lambda s: s["text"]), ""))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what can be read back."""
    read = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"),
        learnt_text(F.col("segments")).alias("learnt"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"),
                       F.sha2(F.col("learnt"), 256).alias("loss_sha256"), "formatted_chars")
