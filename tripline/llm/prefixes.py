"""The tree of shared beginnings of conversations, found by peeling off last turns.

A conversation is a path of turn digests, and equal paths are merged first.
The paths are dealt out in sorted order, so that all conversations with the same
beginning lie side by side, and each task peels its share piece by piece: from
the deepest turn up, conversations that end at a depth join the nodes that
survived from below, every node loses its last turn, and equal ones merge again. A node
is counted when it is found, and all it has to tell its parent are four sums.

Only the nodes above a piece's first and last path can reach into other pieces.
What is known of them goes on as one or two rows for the whole piece, and these rows
are peeled in the same way until one piece holds them all.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.llm.tables import stored

DIGEST = 16
#: Conversation ids that are gathered in one piece of text.
IDS = 4096
#: Copies of each parent's id, over which its children are dealt to look it up.
SHARES = 16
#: What is known of a node apart from the part of its subtree that is still open.
PARTS = T.StructType([T.StructField(c, T.LongType()) for c in (
    "depth", "n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens")] + [T.StructField("ends", T.StringType())])
OPEN = T.StructType([T.StructField("path", T.BinaryType()), T.StructField("words", T.ArrayType(T.IntegerType())),
                     T.StructField("parts", T.ArrayType(PARTS))])
NODE = T.StructType([T.StructField(c, T.LongType()) for c in (
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")] + [
        T.StructField("ends_sha256", T.StringType()), T.StructField("key", T.BinaryType()),
        T.StructField("parent_key", T.BinaryType())])
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``(conv_id, path, words)``: 16 bytes and the number of words for each turn, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    said = turns.select("conv_id", F.struct(F.col("turn"), digest.alias("digest"), F.regexp_count(
        text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("said"))
    paths = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    path = F.aggregate("said.digest", F.lit(b""), lambda all_, one: F.concat(all_, one))
    known = conversations.select("conv_id").union(turns.select("conv_id")).where("conv_id is not null").distinct()
    return known.join(paths, "conv_id", "left").select(
        "conv_id", F.coalesce(path, F.lit(b"")).alias("path"), F.coalesce("said.words", F.array()).alias("words"))


def _arrow(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, _arrow(f.dataType)) for f in kind])
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow(kind.elementType))
    return {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(),
            T.BinaryType: pa.binary()}[type(kind)]


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows ``(path, words, n, least, ids)`` as one open row per path, with a digest of all its ids."""
    def closed() -> dict:
        path, words, n, least, ids = now
        return {"path": path, "words": words, "parts": [{
            "depth": len(path) // DIGEST, "n_convs": n, "conv_id": least, "n_children": 0, "n_leaves": 0,
            "saved_tokens": 0, "ends": ids.hexdigest()}]}

    now = None
    for batch in batches:
        out = []
        for path, words, n, least, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if now and now[0] == path:
                now[2:4] = now[2] + n, min(now[3], least)
                now[4].update(b"," + ids.encode())
            else:
                out += [closed()] if now else []
                now = [path, words, n, least, hashlib.sha256(ids.encode())]
        yield pa.RecordBatch.from_pylist(out, pa.schema(_arrow(OPEN)))
    if now:
        yield pa.RecordBatch.from_pylist([closed()], pa.schema(_arrow(OPEN)))


def _keys(path: bytes) -> list[bytes]:
    """A key for each beginning of a path, the empty one first."""
    running, keys = hashlib.blake2b(digest_size=DIGEST), []
    for at in range(0, len(path) + 1, DIGEST):
        keys.append(running.digest())
        running.update(path[at:at + DIGEST])
    return keys


def peel(rows: list[dict], last: bool, named: bool) -> tuple[list[dict], list[dict]]:
    """The finished nodes of sorted open ``rows``, and open rows for nodes that may reach into other pieces.

    ``last`` tells that there are no other pieces, ``named`` that earlier
    results may look these nodes up as parents.
    """
    keys = [_keys(row["path"]) for row in rows]
    parts = defaultdict(list)
    for at, row in enumerate(rows):
        for part in row["parts"]:
            parts[part["depth"]].append((at, part))
    edges = [] if last else sorted({0, len(rows) - 1})
    reaching = {key for at in edges for key in keys[at]}
    finished, left, survivors = [], {}, []
    for depth in range(max(map(len, keys)) - 1, -1, -1):
        nodes: dict[bytes, dict] = {}
        for at, part in parts[depth] + survivors:
            node = nodes.setdefault(keys[at][depth], {
                "at": at, "depth": depth, "n_convs": 0, "conv_id": part["conv_id"], "n_children": 0, "n_leaves": 0,
                "saved_tokens": 0, "ends": None, "below": []})
            for count in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[count] += part[count]
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            node["ends"] = part["ends"] or node["ends"]
            if "node" in part:
                node["below"].append(part["node"])
        survivors = []
        for key, node in nodes.items():
            if key in reaching:
                left[key] = node
                for child in node["below"]:
                    child["parent_key"] = key
                continue
            for child in node["below"]:
                child["parent_conv_id"] = node["conv_id"]
            if depth:
                node["saved_tokens"] += (node["n_convs"] - 1) * rows[node["at"]]["words"][depth - 1]
            node["n_leaves"] = node["n_leaves"] or 1
            found = {c: node[c] for c in ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")}
            found |= {"ends_sha256": node["ends"] or NO_ENDS, "key": key if named else None}
            finished.append(found)
            survivors.append((node["at"], found | {"n_children": 1, "ends": None, "node": found}))
    going_on = []
    for at in edges:
        own = [left.pop(key) for key in keys[at] if key in left]
        going_on.append(rows[at] | {"parts": [{f.name: node[f.name] for f in PARTS} for node in own]})
    return finished, going_on


def _peeled(rows: DataFrame, last: bool, named: bool) -> DataFrame:
    """``(node, open)``, one of them null, for sorted open ``rows``; each batch is a piece, or all if ``last``."""
    result = T.StructType([T.StructField("node", NODE), T.StructField("open", OPEN)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (b.to_pylist() for b in batches)
        for piece in [sum(pieces, [])] if last else pieces:
            if piece:
                finished, going_on = peel(piece, last, named)
                yield pa.RecordBatch.from_pylist([{"node": n} for n in finished] + [{"open": o} for o in going_on],
                                                 pa.schema(_arrow(result)))

    return rows.mapInArrow(run, result)


def prefix_tree(turns: DataFrame, conversations: DataFrame, last_rows: int = 4096) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    ``conversations`` lists the ids of all, also of those without turns. Turns
    go by ``turn``, null first, equal ones by a digest of role and text; null roles and texts
    count as empty and rows without a ``conv_id`` are left out. Without conversations the result is empty.

    A node has the smallest id of its members as ``conv_id``, its ``depth``, the same id of its parent, the
    numbers of its members, children and of the leaves below it, and the words that sharing
    its subtree's turns saves: for each node those of its last text, for each member but one.
    ``ends_sha256`` digests the ids of the conversations that end there, in ascending order with commas. That needs
    all ids of equal conversations in a row: they pass one task, in pieces. Up to ``last_rows`` rows are peeled at once.
    """
    copies = conversation_paths(turns, conversations).groupBy("path", F.floor(F.col("conv_id") / IDS).alias("range")).agg(
        F.first("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("least"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    rows = stored(copies, "conversation-copies").repartitionByRange("path").sortWithinPartitions("path", "range").select(
        "path", "words", "n", "least", "ids").mapInArrow(_merge_copies, OPEN)
    rows, found, last = stored(rows, "conversation-paths"), [], False
    while not last:
        n = rows.count()
        last = n <= last_rows
        dealt = rows.coalesce(1) if last else rows.repartitionByRange("path") if not found else (
            rows.repartitionByRange(-(-n // last_rows), "path"))
        done = stored(_peeled(dealt.sortWithinPartitions("path"), last, bool(found)), "conversation-nodes")
        found.append(done.where("node is not null").select("node.*"))
        rows = done.where("open is not null").select("open.*")
    nodes = reduce(DataFrame.union, found)
    share = F.pmod(F.xxhash64("conv_id", "depth"), F.lit(SHARES))
    parents = nodes.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"),
                                                    F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("_share"))
    return nodes.withColumn("_share", share).join(parents, ["parent_key", "_share"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_parent").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", "ends_sha256")
