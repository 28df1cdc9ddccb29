"""K-means over integer vectors of 64 components, with exact distances from bit planes.

Components are scaled and floored to whole numbers. Bit ``p`` of all 64
components of a vector is packed into one 64-bit number, its plane ``p``. The
dot product of two vectors is then the sum, over pairs of their planes, of
``2^(p + q)`` times the bits that both planes have set; the highest plane holds
the sign and counts as negative. No rounding happens anywhere, so results don't
depend on how the vectors are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.tables import read_table, stored

COMPONENTS = 64
#: Whole numbers of up to 28 bits and a sign give distances that fit a long.
LARGEST = 1 << 27


def to_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Whole numbers of shape ``(n, 64)`` as ``(n, planes)`` packed bit planes, two's complement."""
    bits = np.stack([vectors >> p & 1 for p in range(planes)], axis=1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def from_planes(packed: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(np.ascontiguousarray(packed)[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return np.einsum("npc,p->nc", bits.astype(np.int64), weights(packed.shape[1]))


def weights(planes: int) -> np.ndarray:
    """What a bit of each plane counts."""
    return np.array([1 << p for p in range(planes - 1)] + [-(1 << planes - 1)], np.int64)


def dot(packed: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Dot products of vectors with one vector (or row by row with as many), from their planes."""
    other = np.broadcast_to(other, packed.shape)
    w, total = weights(packed.shape[1]), np.zeros(len(packed), np.int64)
    for p, a in enumerate(w):
        for q, b in enumerate(w):
            total += a * b * np.bitwise_count(packed[:, p] & other[:, q]).astype(np.int64)
    return total


def nearest(packed: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smaller one on ties, and the squared distance to it."""
    own = dot(packed, packed)
    apart = np.stack([own - 2 * dot(packed, c) + dot(c[None], c)[0] for c in centroids])
    best = apart.argmin(axis=0)
    return best, apart[best, np.arange(len(packed))]


def _planes_of(batch: pa.RecordBatch, planes: int) -> np.ndarray:
    return batch.column(batch.num_columns - 1).flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(-1, planes)


def _totals(packed: DataFrame, centroids: np.ndarray) -> list:
    """Per cluster with vectors: their number, their inertia and the sums of their components."""
    planes = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), COMPONENTS + 2), np.int64)
        for batch in batches:
            own = _planes_of(batch, planes)
            cluster, distance = nearest(own, centroids)
            for c in np.unique(cluster):
                mine = cluster == c
                sums[c] += [mine.sum(), distance[mine].sum(), *from_planes(own[mine]).sum(axis=0)]
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used.repeat(COMPONENTS + 2)),
                                          pa.array(np.tile(np.arange(COMPONENTS + 2), len(used))),
                                          pa.array(sums[used].ravel())], ["cluster", "place", "value"])

    summed = packed.select("planes").mapInArrow(run, "cluster long, place long, value long")
    return summed.groupBy("cluster", "place").agg(F.sum("value").alias("value")).collect()


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, scale: int = 64, seed: str = "1") -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for the vectors that can take part.

    ``vectors`` holds ``vec_id`` and ``embedding``. Vectors with other than 64
    components, or with null or non-finite ones, are left out; of ``scale`` times each
    component the floor counts, and one beyond 2^27 is an error. The ``k`` vectors with the
    smallest SHA-256 of ``<seed>:<vec_id>`` are the first centroids, all if there
    are fewer. Each round assigns every vector to its nearest centroid
    and moves that to the floor of its vectors' mean. Repeated rows each count; other columns are ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fit = (F.size("embedding") == COMPONENTS) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.coalesce(fit, F.lit(False))).select(F.col("vec_id").cast("long"), whole.alias("whole"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "whole").limit(k).collect()
    low, high = kept.agg(F.min(F.array_min("whole")), F.max(F.array_max("whole"))).first()
    if not first:
        return _result(kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), {})
    if max(-low, high) > LARGEST:
        raise ValueError(f"components reach from {low} to {high}; distances need whole numbers up to {LARGEST}")
    planes = int(max(~low if low < 0 else 0, high, 0)).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)
            packed = to_planes(rows, planes).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(packed), pa.list_(pa.int64()))],
                                             ["vec_id", "planes"])

    packed = stored(kept.mapInArrow(pack, "vec_id long, planes array<long>"), "bit-planes")
    centroids = np.array([r["whole"] for r in first], np.int64)
    for _ in range(rounds):
        found: dict[int, dict[int, int]] = {}
        for c, place, value in _totals(packed, to_planes(centroids, planes)):
            found.setdefault(c, {})[place] = value
        for c, values in found.items():
            centroids[c] = [values[i + 2] // values[0] for i in range(COMPONENTS)]
    last = to_planes(centroids, planes)
    inertia = {c: value for c, place, value in _totals(packed, last) if place == 1}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, distance = nearest(_planes_of(batch, planes), last)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    return _result(packed.mapInArrow(assign, "vec_id long, cluster int, distance long"),
                   {c: (value, digests[c]) for c, value in inertia.items()})


def _result(assigned: DataFrame, clusters: dict[int, tuple[int, str]]) -> DataFrame:
    """``assigned`` with what holds for each row's cluster, one constant per cluster."""
    def of(values: dict[int, object], kind: str) -> Column:
        pairs = [F.lit(x) for pair in values.items() for x in pair]
        return (F.create_map(*pairs)[F.col("cluster")] if pairs else F.lit(None)).cast(kind)

    return assigned.select("vec_id", "cluster", "distance",
                           of({c: v for c, (v, _) in clusters.items()}, "long").alias("cluster_inertia"),
                           F.lit(sum(v for v, _ in clusters.values())).cast("long").alias("inertia"),
                           of({c: d for c, (_, d) in clusters.items()}, "string").alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All usable embeddings in 16 clusters."""
    return cluster(read_table(spark, folder, "embeddings"))
