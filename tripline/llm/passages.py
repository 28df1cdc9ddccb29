"""Passages that repeat across documents, also inside otherwise different paragraphs.

Paragraphs of similar wording are found with MinHash: 24 minima over five-word
shingles in eight bands of three, so a pair at the least similarity of 0.8 shares
a band with a probability of 99.7%. Colliding paragraphs are verified by their exact
Jaccard similarity.

Equal paragraphs count as one from the start. Among those that collide, each is
compared with up to eight of its band first, which joins a large group of near copies
without comparing all its pairs. After that, only paragraphs of different groups
are compared, and only if they share one of their rarest shingles: similar paragraphs
always do, since too few of their shingles differ.

A repeated passage may stand in the middle of a long paragraph. Runs of words are
therefore compared too, beginning where a shingle's hash is the smallest within
a window: two documents that share any 50 words in a row share such a run. All
copies point to the first document that has the passage, and documents linked by
passages form clusters.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.components import components
from tripline.llm.tables import read_table, stored

SHINGLE, BANDS, ROWS = 5, 8, 3
#: Words of a compared run, and shingles among which its beginning is chosen; together at most 50 words.
RUN, WINDOW = 24, 26
#: Paragraphs and runs with less to them repeat by chance.
MIN_WORDS, MIN_DISTINCT = 30, 8
KEYS = "key long, place int, bands array<long>, doc_id long"
#: Stands where no shingle begins.
NONE = np.uint64(2 ** 64 - 1)
ODD = np.random.default_rng(5).integers(1, 2 ** 63, BANDS * ROWS + RUN + 1, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _rolled(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` words in a row."""
    n = len(words) - length + 1
    return _mixed(sum(words[i:i + n] * ODD[BANDS * ROWS + i] for i in range(length)))


def _slide(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``WINDOW`` values in a row, from those of two shorter windows."""
    span = 1
    while span < WINDOW:
        step = min(span, WINDOW - span)
        values, span = pick(values[:-step], values[step:]), span + step
    return values


def keys(texts: list[str], min_words: int = MIN_WORDS) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """Runs ``(text, hash)`` and paragraphs ``(text, line, hash, bands)``, with the texts' places in ``texts``.

    Paragraphs with equal shingles have the same hash.
    """
    gap = [0] * (SHINGLE + WINDOW)  # keeps windows of one text apart from those of the next
    words, spans, lines = list(gap), [], []
    for number, text in enumerate(texts):
        begin = len(words)
        for place, line in enumerate(text.lower().split("\n")):
            part = line.encode("utf-8", "surrogatepass").split()
            if len(part) >= min_words:
                lines.append((number, place, len(words), len(words) + len(part) - SHINGLE + 1))
            words += map(zlib.crc32, part)
        spans.append((begin, len(words)))
        words += gap
    words = np.array(words, np.uint64)
    begins, ends = np.array(spans).T
    shingles = _rolled(words, SHINGLE)
    at = np.arange(len(shingles))
    left = np.repeat(np.append(0, ends), np.diff(np.concatenate([[0], begins, [len(words)]])))[:len(at)] - at
    shingles[left < SHINGLE] = NONE
    least = np.pad(_slide(shingles, np.minimum), WINDOW - 1)
    starts = np.nonzero((_slide(least, np.maximum) == shingles) & (left >= RUN))[0]
    run = words[starts[:, None] + np.arange(RUN)]
    varied = (np.diff(np.sort(run, axis=1), axis=1) != 0).sum(axis=1) + 1 >= MIN_DISTINCT
    hashes = _mixed((run[varied] * ODD[BANDS * ROWS:BANDS * ROWS + RUN]).sum(axis=1))
    runs = np.searchsorted(begins, starts[varied], "right") - 1, hashes.view(np.int64)
    if not lines:
        return runs, (np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.int64), np.zeros((0, BANDS), np.int64))
    number, place, first, last = np.array(lines).T
    cuts = np.stack([first, last], axis=1).ravel()
    minima = np.stack([np.minimum.reduceat(_mixed(shingles * odd), cuts)[::2] for odd in ODD[:BANDS * ROWS]])
    bands = (minima.reshape(BANDS, ROWS, -1) * ODD[:ROWS, None]).sum(axis=1).T + np.arange(BANDS, dtype=np.uint64)
    whole = np.add.reduceat(_mixed(shingles * ODD[-1]), cuts)[::2]
    return runs, (number, place, whole.view(np.int64), _mixed(bands).view(np.int64))


def _found_keys(min_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(doc_id, text)`` to rows of ``KEYS``: runs have no line and no bands."""
    names, bands = ["key", "place", "bands", "doc_id"], pa.list_(pa.int64())
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            (text, key), (owner, place, whole, banded) = keys(part.column(1).to_pylist(), min_words)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.nulls(len(key), pa.int32()), pa.nulls(len(key), bands),
                                              part.column(0).take(pa.array(text))], names)
            yield pa.RecordBatch.from_arrays([pa.array(whole), pa.array(place, pa.int32()), pa.array(
                list(banded), bands), part.column(0).take(pa.array(owner))], names)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(key, line)`` to ``(key, shingles)``, the distinct hashes of the line's shingles."""
    for batch in batches:
        sets = [np.unique(_rolled(np.array([zlib.crc32(w) for w in line.as_py().lower().encode(
            "utf-8", "surrogatepass").split()], np.uint64), SHINGLE)).view(np.int64) for line in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["key", "shingles"])


def _alike(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs(a, b)`` whose shingle sets have at least this Jaccard similarity."""
    both = (pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common / (F.size("x") + F.size("y") - common) >= similarity).select("a", "b")


def rarest_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """``(key, size, shingle, after)``: the rarest shingles of each set, and how many of its shingles are less rare.

    Of ``size`` shingles a similar set can lack so many at most; one more is
    taken, so two similar sets have one of these in common. Shingles of one set
    only count among the rarest but are left out.
    """
    each = sets.select("key", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    seen = each.groupBy("shingle").agg(F.count("*").alias("seen")).where("seen > 1")
    common = each.join(seen, "shingle").groupBy("key", "size").agg(
        F.sort_array(F.collect_list(F.struct("seen", "shingle"))).alias("common"))
    taken = F.floor((1 - similarity) * F.col("size") + 1e-6) + 1 - F.col("size") + F.size("common")
    return common.select("key", "size", F.size("common").alias("others"), F.posexplode(
        F.slice("common", 1, F.greatest(taken, F.lit(0)).cast("int"))).alias("at", "found")).select(
        "key", "size", "found.shingle", (F.col("others") - F.col("at") - 1).alias("after"))


def _can_match(similarity: float) -> Column:
    """Whether two sets can be similar when all that they share is a shingle and some of those ``after`` it."""
    return F.least("after", "after2") + 1 >= similarity / (1 + similarity) * (F.col("size") + F.col("size2")) - 1e-6


def similar_paragraphs(paragraphs: DataFrame, texts: DataFrame, similarity: float,
                       min_words: int = MIN_WORDS) -> DataFrame:
    """Verified links ``(a, b)`` that connect all similar paragraphs which share a band.

    ``paragraphs(key, doc_id, place, bands)`` are different from one another;
    ``texts(doc_id, text)`` has their wording, ``place`` being the line.
    """
    banded = paragraphs.select("key", F.explode("bands").alias("band"))
    ends = banded.groupBy("band").agg(F.min("key").alias("low"), F.max("key").alias("high"), *[
        F.min_by("key", F.xxhash64("key", F.lit(i))).alias(f"p{i}") for i in range(6)]).where("low < high")
    ends = ends.select("band", F.array_distinct(F.array("low", "high", *[f"p{i}" for i in range(6)])).alias("chosen"))
    colliding = stored(banded.join(ends, "band"), "passage-bands")
    wanted = colliding.select("key").distinct().join(paragraphs, "key").select("key", "doc_id", "place")
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line")).where(
        F.length("line") >= 2 * min_words - 1)
    sets = stored(wanted.join(lines, ["doc_id", "place"]).select("key", "line")
                  .mapInArrow(_shingle_sets, "key long, shingles array<long>"), "passage-shingles")
    first = colliding.select(F.col("key").alias("a"), F.explode("chosen").alias("b")).where("a <> b")
    links = stored(_alike(first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                          sets, similarity), "passage-links")
    roots = components(links).withColumnRenamed("node", "key")
    rare = stored(rarest_shingles(sets, similarity).join(roots, "key", "left")
                  .withColumn("root", F.coalesce("root", "key")), "passage-rare-shingles")
    groups = rare.groupBy("shingle", "root").agg(F.max("after").alias("after"), F.min("size").alias("size"))
    apart = (groups.join(groups.toDF("shingle", "other", "after2", "size2"), "shingle")
             .where("root < other").where(_can_match(similarity)).select("shingle", "root", "other"))
    rest = (apart.join(rare.withColumnRenamed("key", "a"), ["shingle", "root"])
            .join(rare.select("shingle", F.col("root").alias("other"), F.col("key").alias("b"),
                              F.col("after").alias("after2"), F.col("size").alias("size2")), ["shingle", "other"])
            .where(_can_match(similarity)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return links.union(_alike(rest, sets, similarity))


def repeated_passages(docs: DataFrame, similarity: float = 0.8, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, kept_doc_id, passages, cluster_id)``: what ``doc_id`` repeats from the earlier ``kept_doc_id``.

    ``passages`` counts the runs and paragraphs in common and ``cluster_id`` is
    the smallest document that can be reached over such rows. Documents that
    repeat nothing, null and short texts, and rows without an id are absent;
    repeated rows of one document count as one.

    Paragraphs of fewer than ``min_words`` words are not compared: greetings, headings and
    other short lines stand in many documents that have nothing else in common.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).dropna()
    found = stored(texts.mapInArrow(partial(_found_keys, min_words), KEYS), "passage-keys")
    marked = found.select("key", F.col("bands").isNotNull().alias("paragraph"), "doc_id")
    shared = (marked.groupBy("key", "paragraph").agg(F.min("doc_id").alias("kept_doc_id"), F.max("doc_id").alias("m"))
              .where("m > kept_doc_id").drop("m"))
    copies = marked.join(shared, ["key", "paragraph"]).where("doc_id > kept_doc_id").distinct()
    paragraphs = stored(found.where("bands is not null").groupBy("key").agg(
        F.min(F.struct("doc_id", "place", "bands")).alias("first")).select("key", "first.*"), "passage-paragraphs")
    owner = paragraphs.select("key", "doc_id")
    # Every document of a cluster of similar paragraphs repeats its earliest one, whichever of them were compared.
    alike = components(stored(similar_paragraphs(paragraphs, texts, similarity, min_words), "similar-paragraphs"))
    members = stored(alike.withColumnRenamed("node", "key").join(owner, "key").select("root", "doc_id").distinct(),
                     "passage-clusters")
    near = members.join(members.groupBy("root").agg(F.min("doc_id").alias("kept_doc_id")), "root").where(
        "doc_id > kept_doc_id").select("doc_id", "kept_doc_id")
    pairs = stored(copies.select("doc_id", "kept_doc_id").union(near).groupBy("doc_id", "kept_doc_id").agg(
        F.count("*").alias("passages")), "passage-pairs")
    roots = components(pairs.select(F.col("doc_id").alias("a"), F.col("kept_doc_id").alias("b")))
    return pairs.join(roots.select(F.col("node").alias("doc_id"), F.col("root").alias("cluster_id")), "doc_id").select(
        "doc_id", "kept_doc_id", "passages", "cluster_id")


def documents_repeating_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents repeat from earlier documents."""
    return repeated_passages(read_table(spark, folder, "documents"))
