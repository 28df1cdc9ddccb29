"""Find benchmark items that leaked into training documents.

The items form a small BM25 index. Every document is read in overlapping
passages, at least one of which holds any item whole, and each passage is a
query. An item's threshold follows from the overlap that counts as a leak: a
passage that holds so much of an item cannot score less. Items with similar
thresholds share a block, and the best score that a block could give rules out
most blocks before any item is scored (block-max WAND). What passes is verified
word by word, question and answer each on their own.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.tables import read_table

WORD = re.compile(r"[^\W_]+")
#: The last line, or else the last sentence, of an item is its answer.
ANSWER = re.compile(r"(?s)^(.*\S)(?:\n+|(?<=[.?!:])\s+)(\S[^\n]*?)\s*$")
FOUND = "array<struct<item_id:long,score:double,question:double,answer:double>>"
K1, B = 1.2, 0.75


class ItemIndex:
    """A BM25 index of benchmark items, in blocks of items with similar thresholds."""

    def __init__(self, items: list[tuple[int, str]], overlap: float = 0.8, shingle: int = 5, block: int = 16):
        self.overlap, self.shingle = overlap, shingle
        parts = []
        for item_id, text in items:
            question, answer = self._split(text or "")
            if question or answer:
                parts.append((item_id, question, answer))
        counts = [Counter(q + a) for _, q, a in parts]
        df = Counter(w for c in counts for w in c)
        self.longest = max((len(q) + len(a) for _, q, a in parts), default=1)
        mean = np.mean([c.total() for c in counts]) if counts else 1.0
        scored = []
        for part, c in zip(parts, counts):
            impacts = {w: float(np.log(1 + (len(parts) - df[w] + 0.5) / (df[w] + 0.5)) * n * (K1 + 1) / (
                n + K1 * (1 - B + B * c.total() / mean))) for w, n in c.items()}
            # Each missing word costs at least one shingle, so only so many words can be missing.
            missing = sum(int((1 - overlap) * len(self._shingles(p)) + 1e-9) for p in part[1:] if p)
            worth = sorted(impacts.values())
            scored.append((sum(worth[:len(worth) - missing]) - 1e-6, part, impacts))
        scored.sort(key=lambda x: x[0])
        self.items = [part for _, part, _ in scored]
        self.thresholds = np.array([t for t, _, _ in scored])
        self.terms = {w: i for i, w in enumerate(df)}
        self.postings: dict[int, dict[int, list[tuple[int, float]]]] = defaultdict(lambda: defaultdict(list))
        self.block_least = self.thresholds[::block]
        #: By term and block, the most that the term adds to an item's score; the last row is for all other words.
        self.best = np.zeros((len(df) + 1, len(self.block_least)), np.float32)
        for i, (_, _, impacts) in enumerate(scored):
            for w, impact in impacts.items():
                term, at = self.terms[w], i // block
                self.postings[at][term].append((i, impact))
                self.best[term, at] = max(self.best[term, at], impact + 1e-4)
        self.most = self.best.max(axis=1, initial=0).astype(float)
        self.postings = {at: dict(p) for at, p in self.postings.items()}

    @staticmethod
    def _split(text: str) -> tuple[list[str], list[str]]:
        m = ANSWER.match(text)
        question, answer = m.groups() if m else (text, "")
        return WORD.findall(question.lower()), WORD.findall(answer.lower())

    def _shingles(self, words: list[str]) -> list[str]:
        n = min(self.shingle, len(words))
        return [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)]

    def _share(self, words: list[str], passage: str) -> float:
        """The share of the words' shingles that occur in the passage; 1 without words."""
        own = self._shingles(words) if words else []
        return sum(f" {s} " in passage for s in own) / len(own) if own else 1.0

    def search(self, text: str) -> list[dict]:
        """Leaked items with their best score and overlaps, in order of their ids."""
        words = WORD.findall(text.lower())
        if not words or not self.items:
            return []
        none, get = len(self.terms), self.terms.get
        ids = np.fromiter(map(get, words, repeat(none)), np.int64, len(words))
        step = self.longest
        sums = np.concatenate([[0.0], np.cumsum(self.most[ids])])
        starts = np.arange(0, max(1, len(words) - step), step)
        likely = starts[sums[np.minimum(starts + 2 * step, len(words))] - sums[starts] >= self.thresholds[0]]
        padded = np.append(ids, np.full(2 * step, none))
        found: dict[int, dict] = {}
        for at in range(0, len(likely), 64):
            own = likely[at:at + 64]
            terms = np.sort(padded[own[:, None] + np.arange(2 * step)], axis=1)
            terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = none
            bounds = self.best[terms].sum(axis=1)
            for i in np.nonzero((bounds >= self.block_least).any(axis=1))[0]:
                blocks = np.nonzero(bounds[i] >= self.block_least)[0].tolist()
                for hit in self._passage(terms[i][terms[i] < none].tolist(), blocks, words[own[i]:own[i] + 2 * step]):
                    old = found.get(hit["item_id"])
                    if old is None or hit["score"] > old["score"]:
                        found[hit["item_id"]] = hit
        return [found[i] for i in sorted(found)]

    def _passage(self, terms: list[int], blocks: list[int], words: list[str]) -> Iterator[dict]:
        """Score the items of some blocks against one passage and verify those above their thresholds."""
        passage = None
        for at in blocks:
            scores, own = defaultdict(float), self.postings[at]
            for t in terms:
                for i, impact in own.get(t, ()):
                    scores[i] += impact
            for i, score in scores.items():
                if score >= self.thresholds[i]:
                    passage = passage or f" {' '.join(words)} "
                    item_id, question, answer = self.items[i]
                    q, a = self._share(question, passage), self._share(answer, passage)
                    if min(q, a) >= self.overlap:
                        yield {"item_id": item_id, "score": score, "question": q, "answer": a}


def with_leaks(docs: DataFrame, items: DataFrame, column: str = "leaks", overlap: float = 0.8,
               shard_rows: int = 2000) -> DataFrame:
    """``docs`` with an array of the ``items(item_id, text)`` that each text holds.

    An item has leaked when at least ``overlap`` of the five-word shingles of
    its question, and of its answer, stand in one passage of the text, in any
    case and punctuation. Items without words are ignored. The index is sent
    to the tasks in shards of about ``shard_rows`` items, so its size is
    bounded for any number of items. Null and empty texts hold nothing. A
    column of ``docs`` named ``column`` is replaced.
    """
    spark = docs.sparkSession
    known = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    shards = -(-known.count() // shard_rows)
    arrow_type = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question", pa.float64()),
                                     ("answer", pa.float64())]))

    def searched(rows: list) -> Column:
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows], overlap))

        @F.arrow_udf(FOUND)
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array([index.value.search(t.as_py() or "") for t in texts], arrow_type)

        return run(F.col("text").cast("string"))

    found = [searched(known.where(F.pmod(F.xxhash64("item_id"), F.lit(shards)) == i).collect()) for i in range(shards)]
    return docs.withColumn(column, F.concat(*found) if found else F.array().cast(FOUND))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item that it holds, with the BM25 score and both overlaps."""
    found = with_leaks(read_table(spark, folder, "documents").select("doc_id", "text"),
                       read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))
