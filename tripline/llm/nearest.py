"""Approximate nearest neighbours over balanced posting lists.

A bounded sample is halved again and again at the median, which gives lists of
equal size; their centroids and a graph of near centroids fit in memory. Every
vector is posted to its nearest list and, when it lies near a boundary, also to
the others that are almost as near. Near centroids are found by walking the
graph. A query reads the lists whose centroids are within a ratio of the distance
to its nearest, so one that lies between many lists reads more of them. The ratio is
measured: some queries are compared with every vector, and it is chosen so that
the lists read hold enough of their true neighbours.
Long lists are read in parts, so a list of equal vectors is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.tables import read_table, stored

#: Rows of a posting list, and queries, that one task compares at a time.
PART_ROWS = 4000
#: Centroids that a walk keeps at least, and from how many of them it goes on at a time.
BEAM, STEPS = 32, 8
#: Rows that search the centroids together.
BLOCK_ROWS = 200


def _within(far: np.ndarray, ratio: float, least: float = 0.0) -> np.ndarray:
    """Which distances of each row, nearest first, are within ``ratio`` times the first, or ``least`` if that is more."""
    return far <= np.maximum(far[:, :1], least) * ratio + 1e-12


@dataclass
class Centroids:
    points: np.ndarray
    graph: np.ndarray

    @property
    def spacing(self) -> float:
        """The median distance between a centroid and its nearest other one."""
        if len(self.points) < 2:
            return 0.0
        return float(np.median(np.sqrt(((self.points - self.points[self.graph[:, 1]]) ** 2).sum(1))))

    def nearest(self, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` nearest centroids that a walk over the graph finds, and their distances, nearest first.

        Every row keeps the best centroids met so far and visits the neighbours
        of those it has not yet left from, until none is open. A distance is
        computed once for each centroid a row visits, and for no other.
        """
        n, all_points, kept = len(vectors), len(self.points), min(len(self.points), max(count, BEAM))
        seen, row = np.zeros((n, all_points), bool), np.arange(n)[:, None]
        ids, far = np.zeros((n, 0), int), np.zeros((n, 0))
        left = np.zeros((n, 0), bool)
        fresh = np.tile(np.linspace(0, all_points - 1, kept).astype(int), (n, 1))
        while True:
            fresh = np.sort(fresh, axis=1)
            new = ~seen[row, fresh]
            new[:, 1:] &= fresh[:, 1:] != fresh[:, :-1]
            at, col = np.nonzero(new)
            visited = np.full(fresh.shape, np.inf)
            visited[at, col] = np.sqrt(((vectors[at] - self.points[fresh[at, col]]) ** 2).sum(1))
            seen[at, fresh[at, col]] = True
            ids, far = np.concatenate([ids, fresh], axis=1), np.concatenate([far, visited], axis=1)
            left = np.concatenate([left, ~new], axis=1)
            best = np.argsort(far, axis=1, kind="stable")[:, :kept]
            ids, far, left = ids[row, best], far[row, best], left[row, best]
            if left.all():
                return ids[:, :count], far[:, :count]
            # The nearest open ones; a row with fewer repeats centroids it has left, whose neighbours it has seen.
            leaving = np.argsort(np.where(left, np.inf, far), axis=1, kind="stable")[:, :STEPS]
            left[row, leaving] = True
            fresh = self.graph[ids[row, leaving]].reshape(n, -1)

    def within(self, vectors: np.ndarray, ratio: float, most: int, least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """(row, centroid) of all centroids within ``ratio`` times a row's nearest distance, ``most`` per row.

        Rows whose last found centroid is still within are searched again for twice as many.
        """
        rows, count, found = np.arange(len(vectors)), min(BEAM, most, len(self.points)), []
        most = min(most, len(self.points))
        while len(rows):
            ids, far = self.nearest(vectors[rows], count)
            near = _within(far, ratio, least)
            more = near[:, -1] & (count < most)
            at, col = np.nonzero(near & ~more[:, None])
            found.append((rows[at], ids[at, col]))
            rows, count = rows[more], min(2 * count, most)
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def build_centroids(sample: np.ndarray, lists: int, neighbours: int = 12) -> Centroids:
    """Centroids of the sample's parts, halved at the median between two far points until there are ``lists`` or more.

    The graph links each with its nearest ones, and with one beyond each cut so that a walk gets from any to any.
    """
    parts = [sample]
    while len(parts) < lists and max(map(len, parts)) > 1:
        halves = []
        for part in parts:
            a = part[np.argmax(((part - part.mean(0)) ** 2).sum(1))]
            b = part[np.argmax(((part - a) ** 2).sum(1))]
            for _ in range(4):
                order = np.argsort(part @ (b - a), kind="stable")
                low, high = part[order[:len(part) // 2]], part[order[len(part) // 2:]]
                if len(low):
                    a, b = low.mean(0), high.mean(0)
            halves += [h for h in (low, high) if len(h)]
        parts = halves
    points = np.array([p.mean(0) for p in parts])
    points = points[np.sort(np.unique(points, axis=0, return_index=True)[1])]
    # Parts are in the order of their halving, so flipping one bit of a number leads across one of the cuts.
    own = np.arange(len(points))
    across = np.stack([own] + [own ^ (1 << b) for b in range(max(1, len(points) - 1).bit_length())], axis=1)
    across = np.where(across < len(points), across, own[:, None])
    graph = []
    for at in range(0, len(points), 1000):
        far = (points ** 2).sum(1) - 2 * points[at:at + 1000] @ points.T
        far[np.arange(len(far)), np.arange(at, at + len(far))] = -np.inf  # each centroid first, then its nearest
        graph.append(np.argsort(far, axis=1)[:, :min(neighbours + 1, len(points))])
    return Centroids(points, np.concatenate([np.concatenate(graph), across], axis=1))


def _posted(vectors: DataFrame, centroids, ratio: float, most: int, least: float = 0.0) -> DataFrame:
    """``(vec_id, embedding, list)`` for each list that ``Centroids.within`` selects."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                own = batch.slice(at, BLOCK_ROWS)
                rows, lists = centroids.value.within(np.stack(own.column(1).to_numpy(zero_copy_only=False)), ratio, most, least)
                taken = own.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([taken.column(0), taken.column(1), pa.array(lists)],
                                                 ["vec_id", "embedding", "list"])

    return vectors.mapInArrow(run, "vec_id long, embedding array<double>, list long")


def true_neighbours(vectors: DataFrame, ids: np.ndarray, asked: np.ndarray, k: int) -> DataFrame:
    """``(query, embedding)``: the ``k`` nearest other vectors of each row of ``asked``, by comparing with every vector."""
    sent = vectors.sparkSession.sparkContext.broadcast((ids, asked))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_ids, own = sent.value
        best = [[] for _ in own]
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                part = batch.slice(at, 10_000)
                vec_ids, data = part.column(0).to_numpy(), np.stack(part.column(1).to_numpy(zero_copy_only=False))
                far = (own ** 2).sum(1)[:, None] + (data ** 2).sum(1) - 2 * own @ data.T
                far[own_ids[:, None] == vec_ids] = np.inf
                near = np.argpartition(far, k - 1, axis=1)[:, :k] if far.shape[1] > k else np.tile(
                    np.arange(far.shape[1]), (len(own), 1))
                for q, found in enumerate(near):
                    rows = [(far[q, i], vec_ids[i], data[i]) for i in found if np.isfinite(far[q, i])]
                    best[q] = sorted(best[q] + rows, key=lambda x: x[:2])[:k]
        rows = [(q, *hit) for q, hits in enumerate(best) for hit in hits]
        if rows:
            query, far, vec_id, data = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(far), pa.array(vec_id), pa.array(
                list(data), pa.list_(pa.float64()))], ["query", "far", "vec_id", "embedding"])

    found = vectors.mapInArrow(run, "query long, far double, vec_id long, embedding array<double>")
    best = found.groupBy("query").agg(F.slice(F.array_sort(F.collect_list(F.struct("far", "vec_id", "embedding"))), 1, k)
                                      .alias("best"))
    return best.select("query", F.explode("best.embedding").alias("embedding"))


def enough_ratio(centroids: Centroids, asked: np.ndarray, truth: tuple[np.ndarray, np.ndarray], replicas: int,
                 post_ratio: float, recall: float) -> float:
    """The smallest distance ratio at which the queries ``asked`` find enough of ``truth``; infinite if none does.

    ``truth`` holds true neighbours as query numbers and vectors. The mean
    share found must exceed ``recall`` by two standard errors.
    """
    query, near = truth
    first = np.concatenate([centroids.nearest(asked[i:i + BLOCK_ROWS], 1)[1][:, 0] for i in range(0, len(asked), BLOCK_ROWS)])
    needed = np.full(len(near), np.inf)
    for i in range(0, len(near), BLOCK_ROWS):
        rows, lists = centroids.within(near[i:i + BLOCK_ROWS], post_ratio, replicas)
        of = query[rows + i]
        far = np.sqrt(((asked[of] - centroids.points[lists]) ** 2).sum(1))
        np.minimum.at(needed, rows + i, far / np.maximum(np.maximum(first[of], centroids.spacing), 1e-12))
    n = np.bincount(query, minlength=len(asked))
    for ratio in np.sort(needed)[int(recall * len(needed)):]:
        shares = np.bincount(query, needed <= ratio, len(asked))[n > 0] / n[n > 0]
        if shares.mean() - 2 * shares.std() / len(shares) ** 0.5 >= recall:
            return max(1.0, float(ratio) * (1 + 1e-9))
    return np.inf


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, list_rows: int = 200,
                       max_lists: int = 32_768, replicas: int = 4, post_ratio: float = 1.1, recall: float = 0.95,
                       measured: int = 200) -> DataFrame:
    """Each query's ``k`` nearest other vectors found: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id`` and ``embedding``; ``score`` is the Euclidean
    distance in double precision and ties go to the smaller ``vec_id``. Null,
    zero and non-finite vectors, and those whose length is not the most common
    one, take no part.

    There is a list for every ``list_rows`` vectors; beyond 360,000 vectors lists
    and their number both grow with the square root of the table, and from 10^8 on, at
    ``max_lists``, only the lists. The index learns from ten rows per list and posts every row.
    A query reads all lists within a distance ratio of its nearest: the smallest at
    which ``measured`` of the queries find the share ``recall`` of their true neighbours.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        e = F.col("embedding")
        bad = F.exists(e, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.select(F.col("vec_id").cast("long"), e.cast("array<double>").alias("embedding")).where(
            F.col("vec_id").isNotNull() & e.isNotNull() & ~bad & F.exists(e, lambda x: x != 0))

    rows = usable(vectors)
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size")
    common = sizes.first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (df.where(F.size("embedding") == common["size"]) for df in (rows, usable(queries)))
    lists = int(min(max_lists, max(1, common["n"] // max(list_rows, common["n"] ** 0.5 / 3))))
    sample_rows = max(2000, 10 * lists)
    share = min(1.0, 1.2 * sample_rows / common["n"])
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share * 1_000_000).limit(sample_rows)
    data = sample.select("embedding").toArrow().column(0).combine_chunks().flatten().to_numpy().reshape(-1, common["size"])
    if not len(data):
        data = np.array([rows.first()["embedding"]])
    centroids = spark.sparkContext.broadcast(build_centroids(data, lists))
    posted = stored(_posted(rows, centroids, post_ratio, replicas), "postings")
    ratio, tried = np.inf, asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(measured).collect()
    if tried:
        ids, points = np.array([r["vec_id"] for r in tried]), np.array([r["embedding"] for r in tried])
        truth = true_neighbours(rows, ids, points, k).collect()
        if truth:
            truth = np.array([r["query"] for r in truth]), np.array([r["embedding"] for r in truth])
            ratio = enough_ratio(centroids.value, points, truth, replicas, post_ratio, recall)
    seeking = stored(_posted(asked, centroids, ratio, lists, centroids.value.spacing), "probes")

    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).alias(name))

    # One number of parts per list, at most max_lists rows.
    split = F.broadcast(parts(posted, "vs").join(parts(seeking, "qs"), "list"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.col(own))
        return df.join(split, "list").withColumn(own, part).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))

    def compare(seek: pd.DataFrame, post: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(seek) and len(post):
            post = post.sort_values("vec_id").drop_duplicates("vec_id")
            data, ids = np.stack(post["embedding"]), post["vec_id"].to_numpy()
            for query_id, q in zip(seek["vec_id"], seek["embedding"]):
                far = np.sqrt(((data - q) ** 2).sum(1))
                far[ids == query_id] = np.inf
                for i in np.argsort(far, kind="stable")[:k]:
                    if np.isfinite(far[i]):
                        out.append((query_id, ids[i], far[i]))
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    keys = ["list", "vs", "qs"]
    near = dealt(seeking, "qs", "vs").groupBy(*keys).cogroup(dealt(posted, "vs", "qs").groupBy(*keys)).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    best = near.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, k)
                                        .alias("best"))
    return best.select("query_id", F.posexplode("best").alias("pos", "hit")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "hit.vec_id", "hit.score")


def neighbours_of_hundredth(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every vector whose id is divisible by 100, among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
