"""Surrogates in full formats, packing against the tokenizer, and the whole corpus pipeline on odd rows."""

import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

import corpus_pipeline
from tripline.llm import packing, surrogates


@pytest.fixture(scope="module")
def tokenizer_dir(tmp_path_factory):
    """A tokenizer made up for the test: one id per byte, and one for two common letters."""
    vocabulary = {c: i + 3 for i, c in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))} | {"th": 300}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("t", "h")]))
    tokenizer.pre_tokenizer, tokenizer.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    folder = tmp_path_factory.mktemp("tokenizers")
    tokenizer.save(str(folder / "byte_bpe_50k.json"))
    return folder


def replaced(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "_id long, text string")
    rows = surrogates.replace_personal_data(docs, "key").orderBy("_id").collect()
    assert [r["_id"] for r in rows] == list(range(len(texts)))
    return [r["text"] for r in rows]


def test_blank_fields_are_no_secrets(spark):
    # Made-up fields of forms; only the last one holds a value.
    blank = ["Password: ________", "secret = ------------", "key sk_live_--------------------", "token: ....... ~~~~"]
    found = replaced(spark, [*blank, "Password: ____hunter22x"])
    assert found[:4] == blank and re.fullmatch(r"Password: ____[a-z]{6}\d\d[a-z]", found[4]) and "hunter" not in found[4]


def test_every_number_of_a_full_format_gets_another_one(spark):
    # All made-up phone numbers with four digits after the country code.
    texts = [f"+1 {n // 100:02d} {n % 100:02d}" for n in range(10_000)]
    found = replaced(spark, texts)
    assert sorted(found) == texts and all(a != b for a, b in zip(found, texts))


def test_packed_pieces_hold_the_ids_of_all_texts_without_gaps(spark, tokenizer_dir):
    rng = random.Random(1)
    texts = [None, "", " ", "the thing", "x" * 5000, "数据" * 400, *(" ".join(rng.choices(["the", "a\n", "12"], k=n)) for n in range(1, 90, 3))]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "the thing"), (None, "nobody")]
    path = str(tokenizer_dir / "byte_bpe_50k.json")
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), path, limit=256).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = sorted((i is None, i or 0, tokenizer.encode(t or "").ids + [2]) for i, t in rows)
    found, places = {}, {}
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert p["length"] == len(ids) and p["ids_crc32"] == zlib.crc32(p["ids"])
        found.setdefault((p["doc_id"] is None, p["doc_id"] or 0), {}).setdefault(p["start"], []).append(ids)
        places.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert found.pop((False, 3)) == {0: [tokenizer.encode("the thing").ids + [2]] * 2}
    assert sorted((*k, sum((v[s][0] for s in sorted(v)), [])) for k, v in found.items()) == [e for e in expected if e[1] != 3]
    for held in places.values():
        ends = [0, *(o + n for o, n in sorted(held))]
        assert [o for o, _ in sorted(held)] == ends[:-1] and ends[-1] <= 256
    assert len(places) <= 1.1 * sum(p["length"] for p in pieces) / 256 + 1


def test_pipeline_keeps_columns_and_handles_odd_rows(spark, tokenizer_dir, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", str(tokenizer_dir))
    rng, folder = random.Random(3), str(tmp_path)
    words = [a + b for a in "ba de fi go hu ka".split() for b in "ra se ti vo lun mar".split()]
    good = [" ".join(rng.choices(words, k=80)) for _ in range(12)]
    rows = [(i, t, 0.5, "d", "l", i) for i, t in enumerate(good)]
    rows += [(0, good[0], 0.5, "d", "l", 0), (0, good[11] + " more", 0.5, "d", "l", 1), (None, good[1], None, None, None, None),
             (50, None, None, None, None, None), (51, "", 0.1, "", "", 1), (52, "Password: ________ " + good[2], 1.0, "", "", 2)]
    kind = "doc_id long, text string, quality_score double, _digest string, _leaks string, _id long"
    spark.createDataFrame(rows, kind).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(12)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, good[5])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        before = {tuple(r)[:1] + tuple(r)[2:] for r in docs.collect()}
        assert {tuple(r)[:1] + tuple(r)[2:] for r in kept.collect()} <= before, name
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert packed >= {0, 1, 2, 3, 4, 6, 7, 8, 9, 10} and 5 not in packed

    nothing = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).collect() == [], name
