"""Toxicity categories predicted by a classifier chain.

Categories are learned one after the other by logistic regressions on the words
and word beginnings that a text holds. Each model also sees the probabilities of
the categories before it; for learning, those are out-of-fold predictions, so
that it meets them as unsure as they are on new texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.tables import agreed, read_table

WORD = re.compile(r"[^\W\d_]+")
FOLDS = 5
#: Words whose features a task keeps at hand.
WORDS_KEPT = 300_000


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings of four to seven letters."""
    return [word + "$", *(word[:n] for n in range(4, min(len(word), 7) + 1))]


def text_features(text: str | None) -> set[str]:
    return {f for w in set(WORD.findall((text or "").lower())) for f in word_features(w)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-3, 1 - 1e-3)
    return np.log(p / (1 - p)) / 7


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 0.3) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last column of ``x`` is constant."""
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = _sigmoid(x @ w)
        curve = (x * (p * (1 - p) + 1e-4)[:, None]).T @ x + penalty * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (y - p) - penalty * w)
    return w


@dataclass
class Chain:
    """One column of ``weights`` per category: its features, then the categories before it, then a constant."""

    terms: dict[str, int]
    weights: np.ndarray

    def predict(self, present: np.ndarray) -> np.ndarray:
        """Probabilities by category, from summed feature weights (rows of texts)."""
        n, count = len(self.terms), self.weights.shape[1]
        out = np.zeros((len(present), count))
        for k in range(count):
            before = _logit(out[:, :k]) @ self.weights[n:n + k, k]
            out[:, k] = _sigmoid(present[:, k] + before + self.weights[-1, k])
        return out

    def scores(self, texts: Iterator[str | None]) -> np.ndarray:
        known: dict[str, tuple[int, ...]] = {}
        rows = []
        for text in texts:
            found: set[int] = set()
            for w in set(WORD.findall((text or "").lower())):
                own = known.get(w)
                if own is None:
                    if len(known) >= WORDS_KEPT:
                        known.clear()
                    own = known[w] = tuple(self.terms[f] for f in word_features(w) if f in self.terms)
                if own:
                    found.update(own)
            rows.append(self.weights[list(found)].sum(axis=0))
        return self.predict(np.array(rows).reshape(-1, self.weights.shape[1]))


def fit(rows: list[tuple], max_terms: int = 600) -> Chain:
    """Learn a chain from rows ``(text, label, label, ...)`` with labels 0 and 1, one per category, in chain order.

    The ``max_terms`` features that tell a category's texts best from others
    are used, by the chi-square statistic. A category with one label only
    gets that label's share as its probability.
    """
    texts = [text_features(r[0]) for r in rows]
    labels = np.array([r[1:] for r in rows], float)
    count, total = labels.shape[1], len(rows)
    held, best = Counter(f for t in texts for f in t), Counter()
    for k in range(count):
        positive = labels[:, k].sum()
        inside = Counter(f for t, y in zip(texts, labels[:, k]) if y for f in t)
        for f, n in held.items():
            if n >= 3:
                a = inside[f]
                spread = n * (total - n) * positive * (total - positive)
                if spread:
                    best[f] = max(best[f], total * (a * total - n * positive) ** 2 / spread)
    terms = {f: i for i, (f, _) in enumerate(sorted(best.items(), key=lambda x: (-x[1], x[0]))[:max_terms])}
    n = len(terms)
    x = np.zeros((total, n + count + 1))
    x[:, -1] = 1
    for i, t in enumerate(texts):
        x[i, [terms[f] for f in t if f in terms]] = 1
    weights = np.zeros((n + count + 1, count))
    fold = np.arange(total) % FOLDS
    for k in range(count):
        use = [*range(n + k), n + count]
        weights[use, k] = _fit(x[:, use], labels[:, k])
        for i in range(FOLDS if total >= FOLDS else 0):
            out = _fit(x[fold != i][:, use], labels[fold != i, k])
            x[fold == i, n + k] = _logit(_sigmoid(x[fold == i][:, use] @ out))
    return Chain(terms, weights)


def with_categories(docs: DataFrame, labels: DataFrame, categories: dict[str, Column],
                    max_rows: int = 6000, max_chars: int = 10_000) -> DataFrame:
    """``doc_id`` and one probability per category for all documents.

    ``categories`` names, in chain order, conditions on the columns of
    ``labels``; labels where one is null, and those of an id that has conflicting ones, are not used. At most ``max_rows``
    labelled texts of up to ``max_chars`` characters, the first in hash order,
    are learned from; without any, all probabilities are null. Null and empty texts are predicted from having no words.
    """
    spark, names = docs.sparkSession, list(categories)
    known = labels.select(F.col("doc_id").alias("id"), *[c.cast("int").alias(f"y{i}") for i, c in enumerate(
        categories.values())]).dropna()
    known = agreed(known, "id").orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(F.col("doc_id").alias("id"), "text").where(F.length("text") <= max_chars)
    rows = texts.join(F.broadcast(known), "id").dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").drop("id")
    learned = [tuple(r) for r in rows.collect()]
    if not learned:
        return docs.select(F.col("doc_id").cast("long"), *[F.lit(None).cast("double").alias(n) for n in names])
    chain = spark.sparkContext.broadcast(fit(learned))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = chain.value.scores(t.as_py() for t in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T)], ["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, ", ".join(["doc_id long", *(f"`{n}` double" for n in names)]))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Every document's probabilities of being spam and of being toxic, in chain order, and whether it is toxic."""
    chained = with_categories(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                              {"spam": F.col("quality") == 0, "toxic": F.col("toxic") == 1})
    return chained.select("doc_id", "spam", F.col("toxic").alias("score"),
                          (F.col("toxic") >= threshold).alias("toxic"))
