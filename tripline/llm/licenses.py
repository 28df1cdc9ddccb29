"""Recognize licences from the sentences that state them.

Texts are cut at line breaks and punctuation, and the words of one or more pieces
in a row are looked up among known licence sentences, so a sentence is found
however its lines are wrapped, also in the comments of a program. The identifiers
found, in their order in the document, are then matched against licence rules,
longest rules first, each identifier used once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.tables import read_table

#: Licences by the identifier of a short notice, with the names that such notices give them, as words in lower case.
NAMES = {
    "mit-name": ("MIT", ["mit", "mit license", "mit licence", "expat license"]),
    "apache-2": ("Apache-2.0", ["apache 2 0", "apache license 2 0", "apache license version 2 0", "apache 2 0 license",
                                "apache software license 2 0"]),
    "gpl-3": ("GPL-3.0", ["gpl 3 0", "gplv3", "gpl v3", "gnu gpl v3", "gnu general public license version 3",
                          "gnu general public license v3 0"]),
    "gpl-2": ("GPL-2.0", ["gpl 2 0", "gplv2", "gpl v2", "gnu gpl v2", "gnu general public license version 2",
                          "gnu general public license v2 0"]),
    "lgpl-3": ("LGPL-3.0", ["lgpl 3 0", "lgplv3", "lgpl v3", "gnu lgpl v3", "gnu lesser general public license version 3"]),
    "lgpl-2.1": ("LGPL-2.1", ["lgpl 2 1", "lgplv2 1", "lgpl v2 1", "gnu lesser general public license version 2 1"]),
    "agpl-3": ("AGPL-3.0", ["agpl 3 0", "agplv3", "agpl v3", "gnu agpl v3", "gnu affero general public license version 3"]),
    "mpl-2": ("MPL-2.0", ["mpl 2 0", "mozilla public license 2 0", "mozilla public license version 2 0",
                          "mozilla public license v 2 0"]),
    "isc": ("ISC", ["isc", "isc license"]),
    "bsd-2": ("BSD-2-Clause", ["bsd 2 clause", "bsd 2 clause license", "2 clause bsd license", "simplified bsd license"]),
    "bsd-3": ("BSD-3-Clause", ["bsd 3 clause", "bsd 3 clause license", "3 clause bsd license", "new bsd license",
                               "modified bsd license"]),
    "bsd": ("BSD", ["bsd license", "bsd style license"]),
    "cc0": ("CC0-1.0", ["cc0 1 0", "cc0", "cc0 1 0 universal", "creative commons zero v1 0 universal"]),
    "cc-by-4": ("CC-BY-4.0", ["cc by 4 0", "creative commons attribution 4 0 international license"]),
    "cc-by-sa-4": ("CC-BY-SA-4.0", ["cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"]),
    "cc-by-nc-4": ("CC-BY-NC-4.0", ["cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"]),
}
#: How short notices begin, and what stands between that and the licence's name.
SUBJECTS = ["", *[f"{what} is " for what in ("it", "this code", "this file", "this library", "this package", "this program",
                                             "this project", "this software", "this work")]]
GIVEN = [f"{verb} under {terms}" for verb in ("licensed", "released", "distributed", "available")
         for terms in ("", "a ", "the ", "the terms of the ")]
#: What may follow a name in the tag "SPDX-License-Identifier".
TAG_ENDS = ["", " only", " or later"]
#: Known sentences by identifier, as words in lower case. Several sentences can share one.
SENTENCES = {
    "mit-title": ["the mit license", "mit license", "the mit license mit"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction",
                  "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction including "
                  "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                  "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                  "the following conditions"],
    "mit-notice": ["the above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the software"],
    "apache-2-header": ["licensed under the apache license version 2 0 the license"],
    "apache-2-title": ["apache license version 2 0 january 2004"],
    "apache-compliance": ["you may not use this file except in compliance with the license"],
    "gpl-3-title": ["gnu general public license version 3 29 june 2007"],
    "gpl-2-title": ["gnu general public license version 2 june 1991"],
    "lgpl-3-title": ["gnu lesser general public license version 3 29 june 2007"],
    "lgpl-2.1-title": ["gnu lesser general public license version 2 1 february 1999"],
    "agpl-3-title": ["gnu affero general public license version 3 19 november 2007"],
    "mpl-2-title": ["mozilla public license version 2 0"],
    "mpl-2-header": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "isc-title": ["isc license", "the isc license"],
    "isc-grant": [f"permission to use copy modify {both} distribute this software for any purpose with or without fee is "
                  "hereby granted provided that the above copyright notice and this permission notice appear in all copies"
                  for both in ("and", "and or")],
    "cc0-title": ["cc0 1 0 universal", "creative commons legal code cc0 1 0 universal"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met"],
    "reserved": ["all rights reserved"],
}
#: The notice of the GNU licences in the files of a program.
for key, name, version in [("gpl-3", "general", "3"), ("gpl-2", "general", "2"), ("lgpl-3", "lesser general", "3"),
                           ("lgpl-2.1", "lesser general", "2 1"), ("agpl-3", "affero general", "3")]:
    free = (f"you can redistribute it and or modify it under the terms of the gnu {name} public license as published by "
            f"the free software foundation either version {version} of the license or at your option any later version")
    SENTENCES[f"{key}-free"] = [free, *[f"this {what} is free software {free}" for what in ("program", "library")]]
for key, (_, names) in NAMES.items():
    SENTENCES[key] = [f"{subject}{given}{name}" for subject in SUBJECTS for given in GIVEN for name in names] + [
        f"spdx license identifier {name}{end}" for name in names for end in TAG_ENDS]

#: Licence and the sentence identifiers that state it, in order.
STATED = [
    ("MIT", ("mit-title", "reserved", "mit-grant", "mit-notice")),
    ("MIT", ("mit-title", "mit-grant", "mit-notice")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache-2-header", "apache-compliance")),
    ("Apache-2.0", ("apache-2", "apache-compliance")),
    ("ISC", ("isc-title", "isc-grant")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-title",)),
    ("Apache-2.0", ("apache-2-header",)),
    ("Apache-2.0", ("apache-2-title",)),
    *[(NAMES[key][0], (f"{key}-{part}",)) for key in ("gpl-3", "gpl-2", "lgpl-3", "lgpl-2.1", "agpl-3")
      for part in ("title", "free")],
    ("MPL-2.0", ("mpl-2-title",)),
    ("MPL-2.0", ("mpl-2-header",)),
    ("ISC", ("isc-title",)),
    ("ISC", ("isc-grant",)),
    ("CC0-1.0", ("cc0-title",)),
    ("BSD", ("bsd-grant",)),
    *[(licence, (key,)) for key, (licence, _) in NAMES.items()],
]
#: Longer rules win. Rights that are reserved in the line of a licence belong to it.
RULES = sorted(STATED + [(licence, ("reserved", *rule)) for licence, rule in STATED], key=lambda r: -len(r[1])) + [
    ("proprietary", ("reserved",))]
#: How many pieces may lie between reserved rights and the licence they belong to.
RESERVED_REACH = 3
PIECE_END = re.compile(r"\n+|[.!?;:](?=\W*\s)")
WORD = re.compile(r"[^\W_]+")
KNOWN = {s: k for k, own in SENTENCES.items() for s in own}
#: The beginnings of known sentences, word by word.
BEGINNINGS = {s[:m.end()] for s in KNOWN for m in WORD.finditer(s)}


def _known_from(pieces: list[str], at: int) -> tuple[int, str] | None:
    """Last piece and identifier of the longest known sentence that begins with piece ``at``."""
    words, found = [], None
    for end in range(at, len(pieces)):
        more = WORD.findall(pieces[end].lower())
        words += more
        said = " ".join(words)
        if said not in BEGINNINGS:
            break
        if more and said in KNOWN:
            found = end, KNOWN[said]
    return found


def sentence_ids(text: str) -> list[tuple[int, int, str]]:
    """``(first piece, last piece, identifier)`` of the known sentences of a text."""
    found, pieces, at = [], PIECE_END.split(text), 0
    while at < len(pieces):
        first = WORD.search(pieces[at])
        known = _known_from(pieces, at) if first and first.group().lower() in BEGINNINGS else None
        if known:
            found.append((at, *known))
            at = known[0]
        at += 1
    return found


def match_rules(found: list[tuple[int, int, str]]) -> list[tuple[str, int, int]]:
    """``(licence, first piece, last piece)`` for each rule that applies, in text order."""
    ids, used, out = [k for *_, k in found], [False] * len(found), []
    for licence, rule in RULES:
        for at in range(len(ids) - len(rule) + 1):
            span = range(at, at + len(rule))
            apart = rule[0] == "reserved" and len(rule) > 1 and found[at + 1][0] - found[at][1] > RESERVED_REACH
            if tuple(ids[at:at + len(rule)]) == rule and not apart and not any(used[i] for i in span):
                for i in span:
                    used[i] = True
                out.append((licence, found[at][0], found[span[-1]][1]))
    return sorted(out, key=lambda x: x[1:])


def licences(docs: DataFrame) -> DataFrame:
    """Rows ``(doc_id, licence, first_sentence, last_sentence)`` for every licence stated in a text.

    Null, empty and unlicensed texts give no row; repeated documents give
    repeated rows. Sentences are numbered from 0, a line break or punctuation
    mark ending each. Other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("licence", pa.string()), ("first_sentence", pa.int32()),
                        ("last_sentence", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i.as_py(), *hit) for i, t in zip(batch.column(0), batch.column(1))
                    for hit in match_rules(sentence_ids(t.as_py() or ""))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                                 schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, licence string, first_sentence int, last_sentence int")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in the documents."""
    return licences(read_table(spark, folder, "documents"))
