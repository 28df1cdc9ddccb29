"""Text quality from compression: does a text compress better next to good or to bad writing?

Two Zstandard dictionaries are built, from labelled good and labelled bad
text. A text is compressed with each, block by block so that long texts depend
on the dictionaries as much as short ones. The difference of the two sizes,
relative to the larger one, is calibrated into the probability that the text
is good. How far the text compresses at all enters the calibration too, as
endless repetition makes both sizes small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.tables import agreed, read_table

BLOCK = 4096
#: Pieces of text that a dictionary is trained on.
SAMPLE = 2000


@dataclass
class Scorer:
    """Two dictionaries (good, bad) and the calibration's weights. Small enough to send to every task."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray | None = None

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for data in self.dictionaries:
            own = zstandard.ZstdCompressionDict(data)
            own.precompute_compress(level=3)
            made.append(zstandard.ZstdCompressor(level=3, dict_data=own, write_content_size=False,
                                                 write_checksum=False, write_dict_id=False))
        return made

    def sizes(self, texts: Iterable[str | None]) -> np.ndarray:
        """Bytes of each text: plain, compressed with the good and with the bad dictionary."""
        good, bad = self._compressors()
        found = []
        for text in texts:
            data = (text or "").encode("utf-8", "surrogatepass")
            blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
            found.append((len(data), sum(len(good.compress(b)) for b in blocks),
                          sum(len(bad.compress(b)) for b in blocks)))
        return np.array(found, float).reshape(-1, 3)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        return _sigmoid(_features(self.sizes(texts)) @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _features(sizes: np.ndarray) -> np.ndarray:
    """Products of up to three of: size difference, compressibility and length, each brought to about -2..2."""
    plain, good, bad = sizes.T
    base = [np.clip((bad - good) / (np.maximum(good, bad) + 8), -0.5, 0.5) * 4,
            (np.clip(np.minimum(good, bad) / (plain + 24), 0, 0.8) - 0.4) * 4,
            (np.minimum(np.log(plain + 24), 14) - 7) / 2]
    terms = [np.ones(len(sizes))]
    for i, a in enumerate(base):
        terms.append(a)
        for j, b in enumerate(base[i:], i):
            terms.append(a * b)
            terms += [a * b * c for c in base[j:]]
    return np.stack(terms, 1)


def _dictionary(texts: list[str], size: int) -> bytes:
    """A trained dictionary, or the text itself where there is too little to train on."""
    data = [t.encode("utf-8", "surrogatepass") for t in texts]
    samples = [d[i:i + SAMPLE] for d in data for i in range(0, len(d), SAMPLE)]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(data)[:size]


def fit(rows: list[tuple[str | None, int]], shares: dict[int, float] | None = None,
        dictionary_bytes: int = 112_000, penalty: float = 0.1) -> Scorer:
    """Learn from ``(text, label)`` rows, label 1 being good.

    Dictionaries come from every other row and the calibration, a logistic
    regression, from the rest, so that it sees sizes as unseen texts have
    them. ``shares`` says how common each label really is, where the rows
    don't show it. With one label only, scores are close to that label.
    """
    half = rows[::2]
    rest = rows[1::2] or half
    scorer = Scorer(tuple(_dictionary([t or "" for t, y in half if y == label], dictionary_bytes)
                          for label in (1, 0)))
    x, y = _features(scorer.sizes(t for t, _ in rest)), np.array([float(y) for _, y in rest])
    seen = {label: np.mean(y == label) for label in (0, 1)} if rest else {}
    weight = np.array([(shares or seen)[label] / seen[label] for label in y.astype(int)])
    w = np.zeros(x.shape[1])
    for _ in range(40 if rest else 0):
        p = _sigmoid(x @ w)
        curve = (x * (weight * (p * (1 - p) + 1e-6))[:, None]).T @ x + penalty * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (weight * (y - p)) - penalty * w)
    scorer.weights = w
    return scorer


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int,
                    max_chars: int) -> tuple[list[tuple[str, int]], dict[int, float]]:
    """Labelled texts to learn from, in random order, and each label's share of all labels.

    At most ``max_rows / 2`` ids of each label, the first in hash order, are
    looked up in ``docs``; texts of more than ``max_chars`` characters are left out.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")).where("label in (0, 1)")
    known = agreed(known, "id")  # conflicting labels teach nothing
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    picked = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(max_rows // 2)
              for label in (0, 1)]
    texts = docs.select(F.col("doc_id").alias("id"), "text").where(F.length("text").between(1, max_chars))
    rows = (texts.join(F.broadcast(picked[0].union(picked[1]).dropDuplicates(["id"])), "id")
            .dropDuplicates(["id"]).orderBy(F.xxhash64("id", F.lit(1)), "id").select("text", "label").collect())
    return [tuple(r) for r in rows], {label: n / sum(counts.values()) for label, n in counts.items()}


def held_out() -> Column:
    """True for the fifth of documents that is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score(docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_chars: int = 10_000) -> DataFrame:
    """All columns of ``docs`` and ``quality_score``, from 0 (bad) to 1 (good).

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad, others
    ignored); rows with :func:`held_out` ids are never learned from. At most
    ``max_rows`` of the rest are, with up to ``max_chars`` characters each.
    Whole texts are scored; a null text counts as empty. Without usable labels
    every score is 0.5.
    """
    known = labels.where(~held_out())
    scorer = docs.sparkSession.sparkContext.broadcast(fit(*labelled_sample(docs, known, max_rows, max_chars)))

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(scorer.value.scores(texts))

    return docs.withColumn("quality_score", run(F.col("text")))


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Every document's score, whether it was held out from learning, and the prediction at ``threshold``."""
    scored = score(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= threshold).cast("int").alias("predicted"))
