"""Conversations for training, from trees of replies.

A tree's root-to-leaf paths are enumerated with self-joins that double the
distance each time, so their number grows with the logarithm of the longest
path. Leaves are ranked by the score summed along their path, and each chosen path
is formatted as one conversation in which control strings inside the messages
are escaped, reversibly. Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.tables import stored

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
#: Turns that are gathered in one piece before the pieces of a conversation are joined.
PIECE = 256


def escaped(text: Column) -> Column:
    """``text`` without control strings: ``<|`` becomes ``<\\|``, and every such mark gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def threads(turns: DataFrame) -> DataFrame:
    """Linear conversations ``(conv_id, turn, role, text)`` as reply trees: each row answers the one before it.

    Rows go by ``turn``, rows with equal turns by role and text. Long
    conversations are numbered in ranges of turns.
    """
    rows = turns.select(F.col("conv_id").alias("tree_id"), "turn", "role", "text",
                        F.floor(F.coalesce("turn", F.lit(-1)) / 1024).alias("range"))
    before = Window.partitionBy("tree_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = rows.groupBy("tree_id", "range").agg(F.count("*").alias("n")).select(
        "tree_id", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    nth = F.row_number().over(Window.partitionBy("tree_id", "range").orderBy("turn", "role", "text"))
    place = F.col("shift") + F.col("nth")
    return rows.withColumn("nth", nth).join(shifts, ["tree_id", "range"]).select(
        "tree_id", place.alias("message_id"), F.when(place > 1, place - 1).alias("parent_id"), "role", "text",
        F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``(tree_id, leaf_id, message_id, place)`` for the ``branches`` best leaves of each tree.

    A path's score is the sum of its messages' scores, null counting as 0; ties
    go to the smaller leaf. ``place`` counts from the leaf (0) to the root. A
    message whose parent is missing starts a tree's path; messages that
    answer each other in a circle have no root and are left out.
    """
    nodes = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("gain"))
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("there")).distinct()
    hop = stored(nodes.join(known, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", F.when(F.col("there"), F.col("parent_id")).alias("up"), "gain"), "hops")
    parents = hop.select("tree_id", F.col("up").alias("message_id"))
    leaves, total, hops = hop.join(parents, ["tree_id", "message_id"], "left_anti"), hop.count(), []
    # After k rounds ``up`` is the ancestor 2^k messages above, or null, and ``gain`` the score of all below it.
    while 2 ** len(hops) <= total and not hop.where("up is not null").isEmpty():
        hops.append(hop.where("up is not null").select("tree_id", F.col("message_id"), "up"))
        above = hop.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"),
                           F.col("gain").alias("more"))
        further = hop.where("up is not null").join(above, ["tree_id", "up"]).select(
            "tree_id", "message_id", F.col("next").alias("up"), (F.col("gain") + F.col("more")).alias("gain"))
        hop = stored(hop.where("up is null").select("tree_id", "message_id", "up", "gain").union(further), "hops")
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("gain"), "message_id"))
    ends = leaves.select("tree_id", "message_id").join(hop.where("up is null"), ["tree_id", "message_id"])
    paths = stored(ends.withColumn("rank", rank).where(F.col("rank") <= branches).select(
        "tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("place")), "paths")
    # Every distance is a sum of different powers of two, so each ancestor is reached once.
    for k in range(len(hops) - 1, -1, -1):
        further = paths.join(hops[k], ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("up").alias("message_id"), F.col("place") + 2 ** k)
        paths = stored(paths.union(further), "paths")
    return paths


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``(tree_id, leaf_id, segments, formatted)`` for the best paths of the trees in ``messages``.

    ``messages`` holds ``tree_id, message_id, parent_id, role, text, score``;
    ids are unique within a tree. ``formatted`` is the conversation and
    ``segments`` the same text as ``(text, loss)`` parts, ``loss`` marking what
    assistants say. Null roles and texts count as empty.
    """
    paths = best_paths(messages, branches)
    said = messages.select("tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
    role = F.regexp_replace(escaped(F.col("role")), "\n", LINE)
    turn = F.array(
        F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escaped(F.col("text")).alias("text"), (F.col("role") == "assistant").alias("loss")),
        F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))
    keys = ["tree_id", "leaf_id"]
    pieces = (paths.join(said, ["tree_id", "message_id"])
              .groupBy(*keys, F.floor(-F.col("place") / PIECE).alias("piece"))
              .agg(F.sort_array(F.collect_list(F.struct((-F.col("place")).alias("at"), turn.alias("turn")))).alias("x"))
              .select(*keys, "piece", F.flatten("x.turn").alias("segments")))
    whole = pieces.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("piece", "segments"))).alias("x"))
    return whole.select(*keys, F.flatten("x.segments").alias("segments")).withColumn(
        "formatted", F.array_join("segments.text", ""))


def read_back(formatted: Column) -> Column:
    """The ``(role, text)`` turns of a formatted conversation, unescaped."""
    turns = F.split(formatted, r"<\|im_start\|>")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 2 - len(END))
        return F.struct(unescaped(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"),
                        unescaped(text).alias("text"))

    return F.transform(F.slice(turns, 2, F.size(turns)), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations and digest what can be read back from the result.

    ``turns_sha256`` covers role and text of every turn, each followed by a
    line end; ``loss_chars`` and ``loss_sha256`` the text under the loss mask.
    Rows without a ``conv_id`` form one conversation.
    """
    # Within a struct, which is never null itself, a null id joins like any other.
    made = format_conversations(threads(turns.withColumn("conv_id", F.struct("conv_id"))))
    told = made.select("tree_id.conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                       read_back(F.col("formatted")).alias("turns"), F.array_join(F.transform(
                           F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "").alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return told.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(lines, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
