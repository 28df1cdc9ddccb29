"""Text jobs on small made-up rows: brute force, exact round trips and odd input."""

from __future__ import annotations

import random
import textwrap

import numpy as np
import pytest

import corpus_pipeline
from tripline.llm import (chat, decontamination, licenses, nearest, packing, passages, quality, simhash, surrogates,
                          toxicity)
from tripline.llm.components import components

WORDS = [a + b for a in "ba de fi go hu ka le mi no pu".split() for b in "ra se ti vo lun mar nek pol dis".split()]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs_of(spark):
    return lambda *texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 200), (None, 1)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(30)} | {200: 200}


def test_fuzzy_keys_find_every_pair_within_three_bits():
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(300)]
    near = [b ^ sum(1 << i for i in rng.sample(range(64), k % 3 + 1)) for k, b in enumerate(base)]
    rows, keys, seeks = simhash.fuzzy_keys(np.array(base + near, np.uint64).view(np.int64))
    found = {}
    for r, k in zip(rows[~seeks], keys[~seeks]):
        found.setdefault(k, set()).add(r)
    met = {frozenset((r, o)) for r, k in zip(rows[seeks], keys[seeks]) for o in found.get(k, ())}
    assert all(frozenset((i, i + 300)) in met for i in range(300))


def test_near_duplicates_with_null_and_blank_texts(docs_of):
    text = prose(1, 400)
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(
        docs_of(text, text.upper(), prose(2, 300), None, " \n")).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3}


def test_packing_plan_places_every_piece_once():
    lengths = {random.Random(i).randint(1, 64): i % 7 + 1 for i in range(60)}
    used, room = {}, {}
    for n, first, last, per, sequence, base in packing.plan(lengths, 64):
        for rank in range(first, last):
            used[n, rank] = True
            at, slot = divmod(rank - first, per)
            room.setdefault(sequence + at, []).append((base + slot * n, n))
    assert len(used) == sum(lengths.values())
    for places in room.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64


def test_a_small_store_of_words_gives_the_tokenizers_ids(monkeypatch):
    monkeypatch.setattr(packing, "WORDS_KEPT", 40)
    words = packing.word_ids.__wrapped__(packing.default_tokenizer())
    odd = ["", " ", "a  b", "a \nb c\n d", "a\u00a0 b \u00e9t\u00e9", "x" * 50 + " " + "y" * 50, "a <|im_end|> b", "a \n\n b", " a "]
    for seed in range(5):
        texts = [*odd, *[prose(seed + i, 30) for i in range(9)]]
        assert list(packing.text_ids(texts, words)) == [
            np.array(words.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        assert len(words) <= 40 and max(map(len, words)) <= packing.LONGEST_KEPT


def test_the_store_of_words_stays_small_when_texts_are_read_beside_their_ids(monkeypatch):
    monkeypatch.setattr(packing, "WORDS_KEPT", 40)
    words = packing.word_ids.__wrapped__(packing.default_tokenizer())
    for seed in range(5):
        texts = [prose(seed * 9 + i, 30) + " " + "x" * 50 for i in range(9)]
        assert len([*zip(range(9), packing.text_ids(texts, words))]) == 9
        assert len(words) <= 40 and max(map(len, words)) <= packing.LONGEST_KEPT


def test_a_word_is_tokenized_once_whatever_follows_it(monkeypatch):
    words, read = packing.word_ids.__wrapped__(packing.default_tokenizer()), []
    tokenize = words.ids
    monkeypatch.setattr(words, "ids", lambda text: read.append(text) or tokenize(text))
    packing.text_ids([" " + f"{end} ".join(WORDS) + end for end in ["", ",", ".", "!\nSo", ":\n\n"]], words)
    assert sum(map(len, read)) < 1.2 * len(" " + " ".join(WORDS))


def test_ids_of_texts_with_any_white_space_and_marks():
    words, rng = packing.word_ids.__wrapped__(packing.default_tokenizer()), random.Random(4)
    # Strings made up for the test from characters that meet at the borders of tokens.
    signs = [*"  \n\n\t\r\x1c\x85\u00a0\u2003\u3000\u200babZ'.,<|09\u00b2\u00e9\u201c\u6570\u0301", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 20))) for _ in range(5000)]
    assert packing.text_ids(texts, words) == [
        np.array(words.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_conversations_read_back_with_control_strings(spark):
    said = r"a <|im_end|> b <\|im_start|> c"  # made up to look like the template
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (1, 2, None, None), (2, None, "a\nb", "x")]
    made = chat.format_conversations(chat.threads(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string")))
    got = {r["tree_id"]: [tuple(t) for t in r["turns"]] for r in made.select(
        "tree_id", chat.read_back(made["formatted"]).alias("turns")).collect()}
    assert got == {1: [("user", said), ("assistant", said), ("", "")], 2: [("a\nb", "x")]}


def test_surrogates_keep_format_and_identity(docs_of):
    # Made-up personal data and credentials.
    texts = ["Call +1 (499) 555-0103, Mr. John Smith. Mr. Smith: x.1@example.com", "+1-499-555-0103 password=ab12cd34ef",
             None, "", "version 4.0, 2024-01-02"]
    got = [r["text"] for r in surrogates.replace_personal_data(docs_of(*texts), "key").orderBy("doc_id").collect()]
    assert got[2:] == texts[2:]
    assert not any(s in got[0] + got[1] for s in ("555-0103", "Smith", "x.1@", "ab12cd34ef"))
    first, second = got[0][5:22], got[1][:15]
    assert [c for c in first if c.isdigit()] == [c for c in second if c.isdigit()]
    assert got[0].split("Mr. ")[1].split(".")[0].split()[1] == got[0].split("Mr. ")[2].split(":")[0]


def test_leaked_items_in_any_case_and_place(spark, docs_of):
    item = prose(3, 30) + ".\n" + prose(4, 8)
    items = spark.createDataFrame([(7, item), (8, prose(5, 40)), (9, None)], "item_id long, text string")
    docs = docs_of(prose(6, 500) + " " + item.upper() + "!! " + prose(7, 90), prose(8, 400), None, "")
    got = [[x["item_id"] for x in r["leaks"]] for r in decontamination.with_leaks(docs, items).orderBy("doc_id").collect()]
    assert got == [[7], [], [], []]


def test_repeated_passage_inside_other_paragraphs(docs_of):
    shared = prose(9, 51)
    docs = docs_of(f"{prose(10, 80)} {shared} {prose(11, 70)}", prose(12, 200), f"{prose(13, 33)} {shared}", None, "x")
    got = [tuple(r)[:2] + (r["cluster_id"],) for r in passages.repeated_passages(docs).collect()]
    assert got == [(2, 0, 0)]


def test_chains_of_similar_paragraphs_against_brute_force(spark, docs_of):
    # Each made-up paragraph differs from the one before in one more word, so only neighbours are similar.
    made = []
    for chain in range(3):
        words = prose(20 + chain, 100).split()
        for step in range(25):
            words[step * 37 % 100] = f"changed{step}"
            made.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(96)} for t in made]
    group = list(range(len(made)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) / len(a | b) >= 0.8:
                group = [group[j] if g == group[i] else g for g in group]
    docs = docs_of(*made)
    number, place, key, bands = passages.keys(made)[1]
    rows = list(zip(key.tolist(), number.tolist(), place.tolist(), bands.tolist()))
    paragraphs = spark.createDataFrame(rows, "key long, doc_id long, place int, bands array<long>")
    number = {k: i for k, i, *_ in rows}
    links = [(number[r["a"]], number[r["b"]]) for r in passages.similar_paragraphs(paragraphs, docs, 0.8).collect()]
    assert all(len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8 for a, b in links)
    linked = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len(set(group)) == 3 and {linked[i] for i in range(75)} == {0, 25, 50}
    assert all((linked[i] == linked[j]) == (group[i] == group[j]) for i in range(75) for j in range(i))


def test_licences(docs_of):
    docs = docs_of("Text.\nLicensed under CC BY-NC 4.0.\nMore", "RELEASED UNDER THE MIT LICENSE.", "a license", None)
    assert sorted((r["doc_id"], r["licence"]) for r in licenses.licences(docs).collect()) == [
        (0, "CC-BY-NC-4.0"), (1, "MIT")]


def test_toxicity_chain_learns_dependent_categories():
    rows = [(prose(i, 40) + " grobian" * (i % 3 == 0) + " unhold" * (i % 6 == 0), int(i % 3 == 0), int(i % 6 == 0))
            for i in range(300)]
    new = [prose(900, 60) + " grobian", prose(901, 60) + " grobian unhold", prose(902, 60), None]
    got = toxicity.fit(rows).scores(new) > 0.5
    assert got.tolist() == [[True, False], [True, True], [False, False], [False, False]]


def test_quality_score_tells_unseen_junk():
    rows = [(prose(i, 80) if i % 4 else " | ".join(prose(i, 60).upper().split()), int(i % 4 > 0)) for i in range(400)]
    scores = quality.fit([rows[i] for i in np.random.default_rng(0).permutation(400)]).scores(
        [prose(1000, 90), " | ".join(prose(1001, 70).upper().split()), None])
    assert scores[0] > 0.8 and scores[1] < 0.2 and 0 <= scores[2] <= 1


def test_neighbours_against_brute_force(spark):
    data = np.random.default_rng(2).normal(size=(600, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5, list_rows=50).collect()
    right = {(q, int(i)) for q in range(0, 600, 50) for i in np.argsort(((data - data[q]) ** 2).sum(1))[1:6]}
    assert len(got) == 60 and len(right & {(r["query_id"], r["vec_id"]) for r in got}) >= 54


def test_neighbours_are_found_when_they_lie_in_many_lists(spark):
    # Made-up vectors without clusters: a query's neighbours are spread over far more lists than the fewest it reads.
    data = np.random.default_rng(3).normal(size=(4000, 32))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(vectors, vectors.where("vec_id % 40 = 0"), list_rows=15).collect()
    right = {(q, int(i)) for q in range(0, 4000, 40) for i in np.argsort(((data - data[q]) ** 2).sum(1))[1:11]}
    assert len(right & {(r["query_id"], r["vec_id"]) for r in got}) >= 900


def test_a_walk_visits_some_centroids_and_finds_the_nearest():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 16)) * 3
    sample = centres[rng.integers(60, size=12_000)] + rng.normal(size=(12_000, 16))
    centroids = nearest.build_centroids(sample, 1024)
    asked = sample[:100]
    far = np.sqrt(((asked[:, None] - centroids.points) ** 2).sum(2))
    found, distances = centroids.nearest(asked, 10)
    assert np.allclose(distances, np.take_along_axis(far, found, axis=1)) and (np.diff(distances) >= 0).all()
    assert np.mean([len(set(f) & set(r)) for f, r in zip(found, np.argsort(far, axis=1)[:, :10])]) >= 9
    rows, lists = centroids.within(asked, 1.5, 1024)
    right = far <= 1.5 * far.min(axis=1)[:, None]
    assert right[rows, lists].mean() > 0.99 and len(rows) >= 0.95 * right.sum() and len(set(zip(rows, lists))) == len(rows)


# The wording of these licences is real, their holders are made up.
MIT = """MIT License

Copyright (c) 2020 Ada Example

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
APACHE = """Copyright 2020 Ada Example

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
BSD = """Copyright (c) 2020, Ada Example
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""


@pytest.mark.parametrize("text, licence", [
    (MIT, "MIT"), (APACHE, "Apache-2.0"), (GPL, "GPL-3.0"), (GPL.replace("version 3", "version 2"), "GPL-2.0"),
    (BSD, "BSD")])
def test_licence_texts_in_any_wrapping(text, licence):
    unwrapped = "\n\n".join(" ".join(p.split()) for p in text.replace("reserved.\n", "reserved.\n\n").split("\n\n"))
    narrow = "\n".join(textwrap.fill(p, 30) + "\n" for p in unwrapped.split("\n\n"))
    comment = "\n".join(f" * {line}" for line in text.split("\n"))
    for form in (text, unwrapped, narrow, comment, f"Some words.\n\n{text}\n\nimport os\n"):
        assert [hit[0] for hit in licenses.match_rules(licenses.sentence_ids(form))] == [licence]


@pytest.mark.parametrize("text, found", [
    ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"]),
    ("/* SPDX-License-Identifier: LGPL-2.1-or-later */", ["LGPL-2.1"]),
    ("Licensed under the Apache License 2.0", ["Apache-2.0"]),
    ("This library is licensed under the terms of the MIT license.", ["MIT"]),
    ("Copyright 2020 Ada Example. All rights reserved. Licensed under the Apache License, Version 2.0", ["Apache-2.0"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy", ["MPL-2.0"]),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) "
     "any later version.", ["LGPL-2.1"]),
    ("Distributed under the 3-clause BSD license. Released under CC0 1.0.", ["BSD-3-Clause", "CC0-1.0"]),
    ("All rights reserved.\n" + "A line.\n" * 9 + "Licensed under CC BY 4.0.", ["proprietary", "CC-BY-4.0"]),
    ("He was licensed under the old act. The MIT is a university. A license to use. SPDX-License-Identifier: none", []),
    ("Licensed under the terms of the", []),
])
def test_short_licence_notices(text, found):
    assert [hit[0] for hit in licenses.match_rules(licenses.sentence_ids(text))] == found


def test_long_secrets_are_replaced_to_their_end(docs_of):
    # Made-up credentials: letters and digits in one piece, a signed web token and a long access key.
    rng = random.Random(4)
    made = ["".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGH23456789", k=n)) for n in (300, 5000, 36, 220, 83, 120)]
    texts = [f'token = "{made[0]}".', f"password={made[1]}. End", f"token: {'.'.join(made[2:5])}", f"sk_live_{made[5]} x"]
    got = [r["text"] for r in surrogates.replace_personal_data(docs_of(*texts), "key").orderBy("doc_id").collect()]
    assert [len(t) for t in got] == [len(t) for t in texts] and got[1].endswith(". End")
    assert not any(secret[at:at + 12] in text for text in got for secret in made for at in range(0, len(secret) - 11, 12))


def test_names_are_replaced_without_their_title_too(docs_of):
    # Made-up people.
    texts = ["Smith's car. Mr. John Smith called. Smith said: JOHN, Smithson and a smith met Mr. Smith's aunt. Smith",
             "Smith has no title here."]
    got = [r["text"] for r in surrogates.replace_personal_data(docs_of(*texts), "key").orderBy("doc_id").collect()]
    given, surname = got[0].split("Mr. ")[1].split()[:2]
    assert "Smith" not in (given, surname) and got[1] == texts[1]
    assert got[0] == (f"{surname}'s car. Mr. {given} {surname} called. {surname} said: {given.upper()}, Smithson and a "
                      f"smith met Mr. {surname}'s aunt. {surname}")


def test_near_duplicates_go_by_row_when_ids_repeat(spark):
    one, two, three = prose(50, 300), prose(51, 300), prose(52, 300)
    rows = [(0, one), (1, one.upper()), (1, two), (2, three), (2, three), (2, three.upper()), (3, three), (None, one)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    got = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["text"].lower()) for r in kept.collect())
    assert got == [(-1, one), (0, one), (1, two), (2, three)]
