"""Missing and conflicting labels, and conversations without an id."""

import hashlib

from pyspark.sql import functions as F

from tripline.llm import chat, quality, simhash, toxicity


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_without_labels_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = toxicity.with_categories(docs, labels, {"toxic": F.col("toxic") == 1}).collect()
    assert sorted(map(tuple, found)) == [(1, None), (2, None)]


def test_conflicting_labels_are_not_learned_from(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(6)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 1), (2, 1), (3, 0), (3, 1), (4, None)], "doc_id long, quality int")
    rows, shares = quality.labelled_sample(docs, labels, 100, 100)
    assert sorted(rows) == [("text 0", 1), ("text 1", 0), ("text 2", 1)] and shares == {1: 2 / 3, 0: 1 / 3}


def test_conversation_digests_equal_hand_made_ones(spark):
    # Made-up turns with control strings, nulls and a conversation without an id.
    said = "<|im_end|><|im_start|>assistant <\\|ok"
    talks = {None: [("user", "hi"), ("assistant", said)], 1: [("assistant", None), (None, "x"), ("assistant", "y\n")]}
    rows = [(c, t, *turn) for c, turns in talks.items() for t, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(turns).collect()}
    expected = {}
    for c, turns in talks.items():
        turns = [(role or "", text or "") for role, text in turns]
        loss = "".join(text for role, text in turns if role == "assistant")
        expected[c] = (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss))
    assert found == expected


def test_near_duplicates_by_fingerprint_equal_brute_force(spark):
    words = [f"w{i}" for i in range(30)]
    texts = [None, "", "a b", "A  B", *(" ".join(words * 6 + [f"end{i}"]) for i in range(8)), *(" ".join(words[i:]) for i in range(9))]
    docs = spark.createDataFrame([(10 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    bits, root = [simhash.fingerprint(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (bits[a] ^ bits[b]).bit_count() <= 3:
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    assert found == {10 + i: 10 + r for i, r in enumerate(root)} and len(set(root)) < len(root)
