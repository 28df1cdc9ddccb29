"""Near-duplicates, clusters and shared beginnings against brute force on small, odd tables."""

import hashlib
import math
import random

import numpy as np
import pytest

from tripline.llm import clustering, membership, minhash, prefixes


def shingles(text):
    words = (text or "").lower().split()
    return {" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    docs = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one TWO"), (6, "one two three four five"),
            (None, "one two three four five"), (7, "x " * 30000)]
    for group in range(6):
        words = rng.choices(vocabulary, k=rng.choice([12, 60, 150]))
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            docs.append((100 + len(docs), " ".join(copy)))
    docs.append(docs[-1])
    table = spark.createDataFrame([(i, t, "other") for i, t in docs], "doc_id long, text string, node string")
    got = sorted(((i is None, i, n, c) for i, n, c in minhash.near_duplicates(table).collect()), key=str)

    sets, root = [shingles(t) for _, t in docs], list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root = [root[b] if r == root[a] else r for r in root]
    least = {r: min((i for (i, _), q in zip(docs, root) if q == r and i is not None), default=None) for r in root}
    assert got == sorted(((i is None, i, len(s), least[r]) for (i, _), s, r in zip(docs, sets, root)), key=str)


def test_near_duplicates_of_nothing(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_only_listed_rows_are_kept_when_the_bitmap_is_full(spark):
    keys = spark.range(0, 500, 5)
    rows = spark.range(1000)
    assert {r.id for r in membership.only_listed(rows, keys, ["id"]).collect()} == set(range(0, 500, 5))
    marked = membership.flagged(rows, keys, ["id"], "there", words=1).where("there")
    assert {r.id for r in marked.collect()} >= set(range(0, 500, 5))


def expected_clusters(rows, k=16, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        for i, members in groups.items():
            centres[i] = [sum(x) // len(members) for x in zip(*members)]
    found = [(i, *near(v)) for i, v in kept]
    inertia = [sum(d for _, d, c in found if c == i) for i in range(k)]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, c, d, inertia[c], sum(inertia), digest[c]) for i, d, c in found)


@pytest.mark.parametrize("size, n", [(0.5, 120), (300.0, 40), (1.0, 5)])
def test_clusters_equal_brute_force(spark, size, n):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=64) * size).tolist()) for i in range(n)]
    rows += [(900, rows[0][1]), (901, None), (902, [1.0] * 63), (903, [None] + [1.0] * 63), (904, [math.nan] * 64),
             (905, [math.inf] + [0.0] * 63), (906, []), (907, [0.0] * 64)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int")
    assert sorted(map(tuple, clustering.cluster(table).collect())) == expected_clusters(rows)


def test_clusters_of_nothing_and_of_too_large_numbers(spark):
    kind = "vec_id long, embedding array<double>"
    assert clustering.cluster(spark.createDataFrame([(1, None)], kind)).collect() == []
    with pytest.raises(ValueError):
        clustering.cluster(spark.createDataFrame([(1, [1e12] * 64)], kind))


def test_bit_planes_hold_negative_numbers():
    rows = np.random.default_rng(1).integers(-700, 700, (50, 64))
    packed = clustering.to_planes(rows, 11)
    assert (clustering.from_planes(packed) == rows).all()
    assert (clustering.dot(packed, packed[0]) == rows @ rows[0]).all()


def expected_tree(conversations):
    members, children = {}, {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(c)
            children.setdefault(turns[:depth], set())
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
    ends = {n: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)) for n, m in members.items()}
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items())


@pytest.mark.parametrize("last_rows", [4096, 12])
def test_prefix_tree_equals_brute_force(spark, last_rows):
    # Made-up turns that share beginnings of every length.
    rng = random.Random(2)
    conversations = {c: tuple((rng.choice(["user", ""]), rng.choice(["yes", "no, not", ""]))
                              for _ in range(rng.randrange(7))) for c in range(150)}
    conversations[500] = conversations[501] = (("user", "again and again"),) * 60
    rows = [(c, t or None, r or None, x or None, 0) for c, turns in conversations.items()
            for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9" if last_rows == 12 else before)
        found = prefixes.prefix_tree(turns, ids, last_rows).fillna(-1, "parent_conv_id").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, found)) == expected_tree(conversations)


def test_prefix_tree_of_nothing_and_of_a_conversation_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefixes.prefix_tree(turns, turns.select("conv_id")).collect() == []
    only = prefixes.prefix_tree(turns, spark.createDataFrame([(3,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(3, 0, None, 1, 0, 1, 0, hashlib.sha256(b"3").hexdigest())]
