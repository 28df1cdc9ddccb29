"""Near-duplicate documents by SimHash, with Golay codes as fuzzy keys.

Two fingerprints of 64 bits link when at most three bits differ. The bits are
dealt into three segments, so those errors leave one of three cases:

* two segments agree: both their bits form the key;
* one segment agrees and another has exactly one error: the key is the first
  segment and a Golay codeword for the second;
* every segment has exactly one error: codewords of the first two form the key.

The binary Golay code has 4,096 codewords of 23 bits and every word lies within
three bits of exactly one. Where a segment has one error, one side looks up the
codewords nearest to each of its one-bit neighbours (one to six keys) and the
other side is found under its own nearest codeword. The error flips the
segment's parity, so parity tells the two sides apart and each pair meets once.
All keys are joined on equality and every candidate is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.components import components
from tripline.llm.membership import flagged
from tripline.llm.tables import read_table, stored

#: (lowest bit, bits) of the segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the code.
GENERATOR = 0xAE3
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles as an unsigned number; 0 without words.

    Letters A-Z are lower-cased and ASCII white space separates words. A bit
    is set when more than half of the shingles' XXH64 values have it,
    repeated shingles counted each time.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    if len(parts) <= words:
        return xxhash.xxh64_intdigest(joined, seed)
    ends = list(accumulate(map(len, parts)))
    ends = [e + i for i, e in enumerate(ends)]
    starts = [0, *(e + 1 for e in ends[:-words])]
    digest, n = xxhash.xxh64_intdigest, len(starts)
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, ends[words - 1:])), np.uint64, n)
    counts = np.zeros(2048, np.int64)
    for at in range(0, n, 65536):
        lanes = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += np.bincount(lanes.ravel(), minlength=2048)
    bits = (counts.reshape(8, 256) @ BYTE_BITS).ravel() * 2 > n
    return int(np.packbits(bits, bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, words: int = 3, seed: int = 42, kept: tuple[str, ...] = ()) -> DataFrame:
    """Rows ``(doc_id, bits)`` for all documents, ``bits`` being the fingerprint as a signed long.

    The text columns named in ``kept`` stand between the two.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), words, seed) for t in batch.columns[-1]), np.uint64,
                               batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(bits.view(np.int64))],
                                             ["doc_id", *kept, "bits"])

    return (docs.select(F.col("doc_id").cast("long"), *kept, F.col("text").cast("string"))
            .mapInArrow(run, ", ".join(["doc_id long", *(f"{c} string" for c in kept), "bits long"])))


@lru_cache(1)
def _codewords() -> np.ndarray:
    """For each of the 2^23 words, the number (0 to 4095) of its nearest codeword."""
    def remainder(w: np.ndarray) -> np.ndarray:
        for bit in range(22, 10, -1):
            w = np.where(w >> bit & 1, w ^ (GENERATOR << bit - 11), w)
        return w

    errors = np.array([sum(1 << b for b in c) for k in range(4) for c in combinations(range(23), k)], np.int32)
    leader = np.zeros(2048, np.int32)
    leader[remainder(errors)] = errors
    data = np.arange(4096, dtype=np.int32) << 11
    high, low = remainder(data), np.arange(2048, dtype=np.int32)
    return ((data[:, None] + low) ^ leader[high[:, None] ^ low]).ravel().__rshift__(11).astype(np.int16)


def _near(segment: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and codewords nearest to the one-bit neighbours of each row's segment, without repeats."""
    found = np.sort(_codewords()[segment[:, None] ^ (1 << np.arange(bits))], axis=1)
    new = np.ones(found.shape, bool)
    new[:, 1:] = found[:, 1:] != found[:, :-1]
    return np.nonzero(new)[0], found[new].astype(np.int64)


def fuzzy_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, key, seeks)``: what each fingerprint looks up (``seeks``) and under what it is found."""
    parts = [(bits.view(np.uint64) >> np.uint64(low) & np.uint64((1 << n) - 1)).astype(np.int64)
             for low, n in SEGMENTS]
    odd = [np.bitwise_count(p) % 2 == 1 for p in parts]
    own = [_codewords()[p].astype(np.int64) for p in parts]
    near = [_near(p, n) for p, (_, n) in zip(parts, SEGMENTS)]
    every, out = np.arange(len(bits)), []

    def add(table: int, rows: np.ndarray, key: np.ndarray, seeks: bool) -> None:
        out.append((rows, key | table << 50, np.full(len(rows), seeks)))

    for table, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
        for seeks in (True, False):
            add(table, every, parts[i] << 22 | parts[j], seeks)
    for table, (i, j) in enumerate(((0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1)), 3):
        rows, codes = near[j]
        seeks = ~odd[j][rows]
        add(table, rows[seeks], parts[i][rows[seeks]] << 12 | codes[seeks], True)
        found = every[odd[j]]
        add(table, found, parts[i][found] << 12 | own[j][found], False)
    # Every segment has one error: all three parities differ between the two sides.
    rows, codes = near[0]
    seeks = ~odd[0][rows]
    rows, codes = rows[seeks], codes[seeks]
    others, starts = near[1][1], np.searchsorted(near[1][0], np.arange(len(bits) + 1))
    times = np.diff(starts)[rows]
    at = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(starts[rows], times)
    rows, codes = np.repeat(rows, times), np.repeat(codes, times)
    parity = odd[1] * 2 + odd[2].astype(np.int64)
    add(9, rows, (codes << 12 | others[at]) << 2 | 3 - parity[rows], True)
    found = every[odd[0]]
    add(9, found, (own[0][found] << 12 | own[1][found]) << 2 | parity[found], False)
    return tuple(np.concatenate(x) for x in zip(*out))


def links(bits: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints in ``bits(bits)`` with at most ``distance`` (up to 3) differing bits.

    ``bits`` must not repeat a fingerprint; a pair may be returned more than once.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the fuzzy keys find fingerprints with at most 3 differing bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                own = batch.column(0).slice(at, 2000).to_numpy(zero_copy_only=False)
                rows, keys, seeks = fuzzy_keys(own)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own[rows]), pa.array(seeks)],
                                                 ["key", "bits", "seeks"])

    keys = stored(bits.select("bits").mapInArrow(run, "key long, bits long, seeks boolean"), "fuzzy-keys")
    seek = keys.where("seeks").select("key", F.col("bits").alias("a"))
    found = keys.where("not seeks").select("key", F.col("bits").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    exact_tables = F.col("a") < F.col("b")
    return seek.join(found, "key").where(near & (exact_tables | (F.shiftright("key", 50) > 2))).select("a", "b")


def _least_of_component(marked: DataFrame, value: Column, distance: int) -> DataFrame:
    """``(bits, least)``: the smallest ``value`` among the rows whose fingerprints can be reached from ``bits``."""
    distinct = stored(marked.groupBy("bits").agg(F.min(value).alias("least")), "distinct-fingerprints")
    roots = stored(components(links(distinct, distance)), "fingerprint-roots")
    rooted = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left") \
        .withColumn("root", F.coalesce("root", "bits"))
    named = rooted.groupBy("root").agg(F.min("least").alias("least"))
    return rooted.select("bits", "root").join(named, "root").select("bits", "least")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3, seed: int = 42) -> DataFrame:
    """Rows ``(doc_id, bits, component_id)`` for all documents.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    of at most ``distance`` bits, the document itself included. Null and blank
    texts have fingerprint 0 and link like any other. A null ``doc_id`` is
    kept but never names a component; a component of nothing else has a null
    id. Other columns are ignored.
    """
    marked = stored(with_fingerprint(docs, words, seed), "fingerprints")
    named = _least_of_component(marked, F.col("doc_id"), distance).withColumnRenamed("least", "component_id")
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that of the smallest ``doc_id``.

    An id may repeat. Its different texts count as documents of their own, the
    smallest digest going first within a group, and one of its rows with equal texts stays.
    Rows without an id all stay.
    """
    keys = ["doc_id", "digest"]
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", "text", F.coalesce(F.sha2("text", 256), F.lit("")).alias("digest"))
    marked = stored(with_fingerprint(keyed, words, seed, ("digest",)), "fingerprints")
    row = F.when(F.col("doc_id").isNotNull(), F.struct(*keys))
    first = _least_of_component(marked, row, distance)
    counted = marked.where("doc_id is not null").join(first, "bits").groupBy(*keys).agg(
        F.min(row == F.col("least")).alias("stays"), F.count("*").alias("n"))
    # Most rows are neither dropped nor repeated; they pass without a shuffle of their texts.
    others = stored(counted.where("n > 1 or not stays"), "repeated-documents")
    sorted_out = flagged(keyed, others, keys, "listed")
    maybe = sorted_out.where("listed")
    once = maybe.join(others.where("stays").select(*keys), keys).dropDuplicates(keys)
    return sorted_out.where("not listed").select("row").union(maybe.join(others, keys, "left_anti").select("row")).union(
        once.select("row")).select("row.*")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the component of near-duplicates that it belongs to."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
