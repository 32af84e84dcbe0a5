"""Training conversations from reply trees, with built-in column functions only.

A message's replies form a tree.  Every path from the first message to one
without replies is a possible conversation; the best ones are written in one
template, with the spans that count for the training loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.storage import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    r"""Text in which no marker can occur: a backslash is doubled, ``<|`` becomes ``<\|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """Rows (leaf, message_id, distance) for every message on the way from a leaf to its root.

    ``messages`` has message_id (unique) and parent_id.  A message whose
    parent is missing is a root.  Messages whose parents form a circle, and all
    that reply to them, have no root and are on no path.

    Each round joins the table of ancestors with itself and so doubles the
    distance it spans, until no message has an ancestor that far up.  Where a
    round loses no message, those that remain climb for ever: they hang on a
    circle.  So the rounds grow with the logarithm of the longest conversation.
    """
    ids = messages.select(F.col("message_id").alias("up"))
    jump = messages.select("message_id", F.col("parent_id").alias("up")).join(ids, "up", "left_semi").select("message_id", "up")
    jumps = [stored(jump, "parents")]
    left, before = jumps[0].count(), -1
    while left and left != before:
        jump = jumps[-1]
        further = jump.join(jump.select(F.col("message_id").alias("up"), F.col("up").alias("next")), "up").select("message_id", F.col("next").alias("up"))
        jumps.append(stored(further, "ancestors"))
        left, before = jumps[-1].count(), left
    endless = jumps.pop()
    leaves = messages.select("message_id").join(jumps[0].select(F.col("up").alias("message_id")) if jumps else endless, "message_id", "left_anti")
    leaves = leaves.join(endless.select("message_id"), "message_id", "left_anti")
    paths = leaves.select(F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("distance"))
    for turn, jump in enumerate(jumps):
        further = paths.join(jump, "message_id").select("leaf", F.col("up").alias("message_id"), (F.col("distance") + 2**turn).alias("distance"))
        paths = stored(paths.unionByName(further), "paths")
    return paths


def formatted(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best conversations of each conv_id: conv_id, leaf, n_turns, formatted, loss_spans.

    ``messages`` has conv_id, message_id, parent_id, role, text and score.
    Branches rank by the sum of their scores, then by the least leaf.  A null
    role, text or score reads as empty or 0; a null conv_id is a conversation
    of its own.  loss_spans are the places (start, end) of assistant texts in
    ``formatted``, in characters.
    """
    turns = reply_paths(messages).join(messages.select("message_id", "conv_id", "role", "text", "score"), "message_id")
    role, text = escaped(F.coalesce("role", F.lit(""))), escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(TURN), role, F.lit(TEXT))
    turns = turns.select("conv_id", "leaf", "distance", "score", "role", F.concat(head, text, F.lit(END)).alias("piece"), F.length(head).alias("ahead"), F.length(text).alias("size"))

    scores = turns.groupBy("conv_id", "leaf").agg(F.sum(F.coalesce("score", F.lit(0))).alias("total"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("total"), "leaf"))
    best = scores.withColumn("place", place).where(F.col("place") <= branches).select("leaf")

    before = Window.partitionBy("leaf").orderBy(F.desc("distance")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.col("ahead")
    turns = turns.join(best, "leaf").withColumn("start", start)
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct("start", (F.col("start") + F.col("size")).alias("end")))
    rows = turns.groupBy("leaf").agg(F.first("conv_id").alias("conv_id"), F.sort_array(F.collect_list(F.struct((-F.col("distance")).alias("at"), "piece", span.alias("span")))).alias("t"))
    spans = F.filter(F.transform("t", lambda t: t["span"]), lambda s: s.isNotNull())
    return rows.select("conv_id", "leaf", F.size("t").cast("long").alias("n_turns"), F.array_join(F.transform("t", lambda t: t["piece"]), "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    parts = F.filter(F.split(formatted, r"<\|turn\|>", -1), lambda p: p != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, TEXT, 1)
        at = F.length(role) + len(TEXT)
        return F.struct(unescaped(role).alias("role"), unescaped(F.substring(part, at + 1, F.length(part) - at - len(END))).alias("text"))

    return F.transform(parts, turn)


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def linear_messages(turns: DataFrame) -> DataFrame:
    """Messages of a table of turns (conv_id, turn, role, text): each replies to the one before.

    Equal turn numbers follow in the order of role and text.
    """
    rows = stored(turns.select("conv_id", "turn", "role", "text").withColumn("message_id", F.monotonically_increasing_id()), "messages")
    before = F.lag("message_id").over(Window.partitionBy("conv_id").orderBy("turn", "role", "text", "message_id"))
    return stored(rows.withColumns({"parent_id": before, "score": F.lit(0.0)}), "replies")
