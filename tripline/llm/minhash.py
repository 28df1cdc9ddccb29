"""Near-duplicate documents by the Jaccard similarity of their word shingles.

One hash per shingle serves a whole signature: its range is dealt into bins and
each bin keeps its least hash (one-permutation hashing). An empty bin borrows
from the first full one in a random order of its own (optimal densification),
so short texts get signatures as good as long ones. The bins form bands, and
documents that agree in a band share a bucket.

Within a bucket all members are compared with one of them, the star's centre,
so the pairs grow with the members and not with their square. Two members can
resemble each other but not the centre. Documents that are left together without
a link are therefore dealt into narrower buckets, by pairs of bands, which get
further stars around other members until a whole round finds no more links.
Every link is confirmed on the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.components import components
from tripline.llm.membership import only_listed
from tripline.llm.tables import read_table, stored

#: Two documents with a similarity of 0.85 share none of these buckets once in a million pairs.
BANDS, ROWS = 24, 5
#: Stars of each narrower bucket in every round.
STARS = 2


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles; empty without words.

    Letters A-Z are lower-cased and ASCII white space separates words. A text
    with fewer words has one shingle, the whole sequence.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    joined = b" ".join(parts)
    ends = [e + i for i, e in enumerate(accumulate(map(len, parts)))]
    starts = [0, *(e + 1 for e in ends[:-words])]
    hashes = (xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(starts, ends[words - 1:] or ends[-1:]))
    return np.unique(np.fromiter(hashes, np.uint64, len(starts)))


@lru_cache(4)
def _orders(bins: int) -> np.ndarray:
    """For each bin, all bins in the order in which it borrows from them; the bin itself goes first."""
    order = np.argsort(np.random.default_rng(7).random((bins, bins)), axis=1)
    return np.concatenate([np.arange(bins)[:, None], order], axis=1)


def signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The least hash of each bin of a non-empty shingle set, empty bins filled from others."""
    at = ((shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))  # hashes are sorted, so each bin's first one is its least
    least, full = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    least[at[first]], full[at[first]] = shingles[first], True
    orders = _orders(bins)
    return least[orders[np.arange(bins), full[orders].argmax(axis=1)]]


def band_keys(shingles: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One bucket key per band of a non-empty shingle set."""
    odd = np.random.default_rng(11).integers(0, 2**63, (bands, rows), np.uint64) * np.uint64(2) + np.uint64(1)
    return (signature(shingles, bands * rows).reshape(bands, rows) * odd).sum(axis=1, dtype=np.uint64).view(np.int64)


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """``(doc_id, n_shingles, node, keys)``; equal sets share the ``node``, which is null without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                 pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "node", "keys"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, node binary, keys array<long>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``(node, shingles)`` for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words).view(np.int64) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                 pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "node binary, shingles array<long>")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle sets have a Jaccard similarity of at least ``percent`` hundredths."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("shingles").alias(f"of_{name}"))

    shared = F.size(F.array_intersect("of_a", "of_b"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return both.where(F.col("shared") * (100 + percent) >= F.col("total") * percent).select("a", "b")


def _stars(members: DataFrame, centres: list, percent: int) -> DataFrame:
    """Pairs of a bucket's centres with its members of other groups whose set sizes allow the similarity."""
    chosen = members.groupBy("key").agg(F.array_distinct(F.array(*centres)).alias("centres"))
    pairs = members.join(chosen.select("key", F.explode("centres").alias("c")), "key").where(
        (F.col("root") != F.col("c.root")) & (F.least("n", "c.n") * 100 >= F.greatest("n", "c.n") * percent))
    return pairs.select(F.least("node", "c.node").alias("a"), F.greatest("node", "c.node").alias("b")).distinct()


def _centre(order: Column) -> Column:
    """The member that comes first in ``order``, with the number of its shingles and its group so far."""
    return F.min_by(F.struct("node", "n", "root"), order)


def _paired(keys: str) -> Column:
    """Keys of the pairs that each band forms with the two bands after it."""
    def pair(key: Column, i: Column, step: int) -> Column:
        return F.xxhash64(i, F.lit(step), key, F.get(keys, (i + step) % F.size(keys)))

    return F.flatten(F.transform(keys, lambda key, i: F.array(*[pair(key, i, step) for step in (1, 2)])))


def _buckets(distinct: DataFrame, keys: Column) -> DataFrame:
    """``(node, least, n, key)`` for the buckets with at least two members."""
    filed = distinct.select("node", "least", "n", keys.alias("key"))
    shared = filed.groupBy("key").count().where("count > 1").select("key")
    return stored(only_listed(filed, stored(shared, "shared-buckets"), ["key"]), "bucket-members")


def _mixed(members: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members of buckets that hold several groups of linked sets, and the groups ``(node, root)``."""
    roots = stored(components(links), "similar-groups")
    state = members.join(roots.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left").select(
        "key", "node", "n", F.coalesce("root", "node").alias("root"))
    several = state.groupBy("key").agg((F.min("root") != F.max("root")).alias("mixed")).where("mixed")
    return stored(state.join(several.select("key"), "key", "left_semi"), "mixed-buckets"), roots


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 85) -> DataFrame:
    """Rows ``(doc_id, n_shingles, component_id)`` for all rows of ``docs(doc_id, text)``.

    Documents link when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths (80 or more), and
    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document itself included. Null and blank texts have no shingles and link with
    nothing. An id may repeat: its texts count as documents of their own. A null
    id is kept and never names a component. Other columns are ignored.
    """
    if percent < 80:
        raise ValueError("the bands are laid out for a similarity of 80 hundredths or more")
    signed = stored(_signed(docs, words), "shingle-signatures")
    distinct = stored(signed.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys")),
        "shingle-sets")
    members = _buckets(distinct, F.explode("keys"))

    crowd = members.select("node", F.col("least").alias("doc_id")).distinct()
    # An id with several texts brings them all; the node tells which one is meant.
    texts = only_listed(docs.select(F.col("doc_id").cast("long"), "text"), crowd, ["doc_id"])
    nameless = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is null")
    sets = stored(_sets(texts.union(nameless), words).join(crowd.select("node"), "node", "left_semi")
                  .dropDuplicates(["node"]), "full-sets")

    first = _centre(F.struct(F.col("least").isNull(), "least", "node"))
    links = stored(_similar(_stars(members.withColumn("root", F.col("node")), [first], percent), sets, percent),
                   "similar-documents")
    mixed, roots = _mixed(members, links)
    # What is still together in a bucket without a link is dealt anew by pairs of bands, which few others share.
    crowded = distinct.join(mixed.select("node").distinct(), "node", "left_semi")
    members, turn = _buckets(crowded, F.explode(_paired("keys"))), 0
    while True:
        mixed, roots = _mixed(members, links)
        centres = [_centre(F.xxhash64("node", F.lit(turn * STARS + i))) for i in range(STARS)]
        more = stored(_similar(_stars(mixed, centres, percent), sets, percent), "similar-documents")
        if more.isEmpty():
            break
        links, turn = links.union(more), turn + 1
    rooted = distinct.select("node", "least").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.select("node", "root").join(named, "root").select("node", "component_id")
    return signed.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles, its component of near-duplicates and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
