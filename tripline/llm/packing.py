"""Packing tokenized documents into training sequences of a fixed length, by best two fit.

A document's tokens end with an end token; only documents longer than a
sequence are cut. The packing plan needs nothing but how many pieces there are
of each length, at most as many numbers as a sequence has tokens, so one plan
covers the whole corpus at any size. Sequences are planned as patterns: fill a
sequence with the longest pieces that still fit, then exchange its shortest
piece for two others that leave a smaller gap, and use the resulting pattern
as often as the counts allow. Pieces then find their place by their rank among
all pieces of the same length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.llm.tables import read_table, stored

PIECES = "doc_id long, piece int, start long, length int, ids binary, ids_crc32 long, task int, nth long"
RUNS = pa.schema([("length", pa.int32()), ("first", pa.int64()), ("last", pa.int64()), ("per", pa.int32()),
                  ("sequence", pa.int64()), ("base", pa.int32())])
#: Words whose ids a Python worker keeps, about 70 MB. Longer words, such as whole lines of a script without
#: blanks, hardly come again and are not kept.
WORDS_KEPT, LONGEST_KEPT = 400_000, 64
#: Bytes of text whose words are looked up together, and new words in one call of the tokenizer, slow on long texts.
BYTES_AT_ONCE, WORDS_AT_ONCE = 1_500_000, 200


class WordIds(dict):
    """Token ids, as little-endian 32-bit numbers, of words, most of which begin with a blank."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.after_blank = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_blank[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True  # a blank's byte
        rule = tokenizer.pre_tokenizer
        #: Whether texts may be tokenized word by word: ``word_starts`` knows the byte-level rule alone.
        self.by_word = (type(rule).__name__ == "ByteLevel" and rule.use_regex and not rule.add_prefix_space
                        and tokenizer.normalizer is None)

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def learn(self, new: list[str]) -> None:
        """Add the ids of ``new`` words, of many at once where each is a blank and characters without white space."""
        plain = [w for w in new if w[0] == " " and w.split() == [w[1:]]]
        for at in range(0, len(plain), WORDS_AT_ONCE):
            some = plain[at:at + WORDS_AT_ONCE]
            ids = self.ids("".join(some))
            starts = (4 * np.flatnonzero(self.after_blank[np.frombuffer(ids, "<u4")])).tolist()
            if len(starts) == len(some):
                self.update(zip(some, [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)])]))
        self.update((w, self.ids(w)) for w in new if w not in self)

    def forget(self, new: list[str]) -> None:
        """Drop long words, and the later half of a full store: frequent words come early."""
        for w in new:
            if len(w) > LONGEST_KEPT:
                del self[w]
        if len(self) > WORDS_KEPT:
            early = list(islice(self.items(), WORDS_KEPT // 2))
            self.clear()
            self.update(early)


@lru_cache(1)
def word_ids(tokenizer_path: str) -> WordIds:
    """The worker's store of word ids, kept from one task to the next."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    from tokenizers import Tokenizer

    return WordIds(Tokenizer.from_file(tokenizer_path))


def word_starts(text: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 texts that follow one another, whether a word starts there.

    A byte-level tokenizer never joins characters across the start of a word:
    an ASCII letter ends a word if another ASCII character follows, and of the
    white space before other characters, the last one stands apart, a blank
    together with what follows. ``borders`` are the places where texts start.
    """
    starts = np.zeros(len(text), bool)
    letter = (text | 32) - np.uint8(97) < 26
    starts[1:] = letter[:-1] & ~letter[1:] & (text[1:] < 128)
    # No white space: visible ASCII characters, and others whose first byte begins none that is white space.
    solid = (text - np.uint8(33) < 94) | (text >= 0xC3) & (text < 0xE1) | (text >= 0xE4)
    solid[borders] = False
    after_line = solid[1:] & (text[:-1] == 10)
    starts[:-1] |= solid[1:] & (text[:-1] == 32) | after_line
    starts[1:] |= after_line
    starts[borders] = True
    return starts


def text_ids(texts: list[str], words: WordIds) -> list[bytes]:
    """Ids of each text. Every different word is looked up once."""
    parts = [t.encode() for t in texts]
    ends = np.cumsum([0, *map(len, parts)])
    data = b"".join(parts)
    starts = word_starts(np.frombuffer(data, np.uint8), ends[:-1][np.diff(ends) > 0])
    for text, a, b in zip(texts, ends.tolist(), ends[1:].tolist()):
        if not words.by_word or "<|" in text:  # may hold a special token
            starts[a + 1:b] = False
    places = np.append(np.flatnonzero(starts), len(data))
    split = pa.LargeStringArray.from_buffers(
        len(places) - 1, pa.py_buffer(places), pa.py_buffer(data)).dictionary_encode()
    different = split.dictionary.to_numpy(zero_copy_only=False).tolist()  # faster than to_pylist
    new = [w for w in different if w not in words]
    words.learn(new)
    found = [words[w] for w in different]
    words.forget(new)

    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    which = split.indices.to_numpy()
    counts = sizes[which]
    stops = np.cumsum(np.append(0, counts))
    moved = (np.cumsum(sizes) - sizes)[which] - stops[:-1]
    ids = np.frombuffer(b"".join(found), "<u4")[np.arange(stops[-1]) + np.repeat(moved, counts)]
    cuts = stops[np.searchsorted(places, ends)].tolist()
    return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


def token_pieces(docs: DataFrame, tokenizer_path: str, limit: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece with its ids, stored. ``nth`` numbers the pieces of one length within a writing task.

    A document of more than ``limit`` tokens is cut from its end into whole
    pieces, so only its first piece may be shorter. A null text is empty.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, task = word_ids(tokenizer_path), Counter(), TaskContext.get().partitionId()
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                            ("length", pa.int32()), ("ids", pa.binary()), ("ids_crc32", pa.int64()),
                            ("task", pa.int32()), ("nth", pa.int64())])
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
            full = np.flatnonzero(np.diff(np.cumsum(sizes) // BYTES_AT_ONCE)) + 1
            for at, to in pairwise(sorted({0, *full.tolist(), batch.num_rows})):
                part = batch.slice(at, to - at)
                rows = []
                texts = [text or "" for text in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), text_ids(texts, words)):
                    ids += end
                    start, n = 0, len(ids) // 4
                    stop, piece = n % limit or limit, 0
                    while start < n:
                        own = ids[4 * start:4 * stop]
                        rows.append((doc_id, piece, start, stop - start, own, zlib.crc32(own), task,
                                     seen[stop - start]))
                        seen[stop - start] += 1
                        start, stop, piece = stop, stop + limit, piece + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return stored(texts.mapInArrow(cut, PIECES), "token-pieces")


def _longest(counts: list[int], most: int) -> int:
    """The longest length up to ``most`` of which a piece is left, or 0."""
    return next((n for n in range(min(most, len(counts) - 1), 0, -1) if counts[n]), 0)


def _fill(counts: list[int], limit: int) -> Counter:
    """Take the pieces of one sequence out of ``counts``: greedily, then by exchanging one piece for two."""
    took, room = Counter(), limit
    while n := _longest(counts, room):
        k = min(counts[n], room // n)
        took[n] += k
        counts[n] -= k
        room -= n * k
    while room and took:
        short = min(took)
        best, pair = short, None
        for a in range(short + room - 1, 0, -1):
            if 2 * a < best:
                break
            if counts[a]:
                b = _longest(counts, min(a, short + room - a))
                if b == a and counts[a] < 2:
                    b = _longest(counts, a - 1)
                if b and a + b > best:
                    best, pair = a + b, (a, b)
        if not pair:
            break
        took[short] -= 1
        took += Counter()
        counts[short] += 1
        for n in pair:
            took[n] += 1
            counts[n] -= 1
        room -= best - short
    return took


def plan(lengths: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs of equal places: ``(length, first, last, per, sequence, base)``.

    Pieces of ``length`` ranked from ``first`` up to ``last`` (exclusive) go,
    ``per`` at a time, into the sequences from ``sequence`` on, at token ``base``.
    """
    counts = [lengths.get(n, 0) for n in range(limit + 1)]
    ranks, sequence, runs = Counter(), 0, []
    while _longest(counts, limit):
        took = _fill(counts, limit)
        times = 1 + min(counts[n] // k for n, k in took.items())
        base = 0
        for n, k in sorted(took.items(), reverse=True):
            counts[n] -= k * (times - 1)
            runs.append((n, ranks[n], ranks[n] + k * times, k, sequence, base))
            ranks[n] += k * times
            base += n * k
        sequence += times
    return runs


def pack(docs: DataFrame, tokenizer_path: str, limit: int = 1024, end_id: int = 2) -> DataFrame:
    """Pieces of all documents with their place: ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    Returns ``doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset``
    (``ids``: little-endian 32-bit numbers). Rows with a null or repeated
    ``doc_id`` are packed like any other; other columns are ignored. No
    documents give no rows.
    """
    spark = docs.sparkSession
    pieces = token_pieces(docs, tokenizer_path, limit, end_id)
    tasks = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = tasks.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    counts = {r["length"]: r["n"] for r in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = np.array(plan(counts, limit), np.int64).reshape(-1, 6)
    runs = spark.createDataFrame(pa.table(dict(zip(RUNS.names, places.T)), RUNS))  # rows would start Python workers
    ranked = pieces.join(shifts, ["length", "task"]).withColumn("rank", F.col("shift") + F.col("nth"))
    placed = ranked.join(F.broadcast(runs), "length").where("rank >= first and rank < last")
    in_run = F.col("rank") - F.col("first")
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "ids_crc32",
                         (F.col("sequence") + F.floor(in_run / F.col("per"))).alias("sequence_id"),
                         (F.col("base") + in_run % F.col("per") * F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: one row per piece, without the ids themselves.

    The tokenizer defaults to the byte-level one in the folder TOKENIZER_DIR.
    """
    return pack(read_table(spark, folder, "documents"), tokenizer_path or default_tokenizer()).drop("ids")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
