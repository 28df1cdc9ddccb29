"""Which documents a repeated passage removes, and how short it may be."""

import random

from tripline.llm import passages


def test_every_document_of_a_cluster_but_its_earliest_repeats_something(spark):
    rng = random.Random(8)
    words = [f"word{i}" for i in range(300)]
    passage = rng.choices(words, k=200)
    docs = []
    for i in range(40):  # near copies: every copy changes two words of its own
        copy = list(passage)
        for _ in range(2):
            copy[rng.randrange(200)] = f"own{i}"
        docs.append((100 + i, " ".join(copy)))
    docs += [(1, " ".join(rng.choices(words, k=200))), (2, None), (3, "")]
    found = passages.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == set(range(101, 140))
    assert {r["cluster_id"] for r in found} == {100}


def test_short_paragraphs_count_from_the_given_length_on(spark):
    line = " ".join(f"w{i}" for i in range(15))
    docs = spark.createDataFrame([(1, f"one\n{line}"), (2, f"{line}\ntwo")], "doc_id long, text string")
    assert passages.repeated_passages(docs).collect() == []
    [found] = passages.repeated_passages(docs, min_words=15).collect()
    assert (found["doc_id"], found["kept_doc_id"]) == (2, 1)
