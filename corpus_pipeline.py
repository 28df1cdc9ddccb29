"""Turn raw documents into packed training sequences.

Documents of low quality go first, then near-duplicates, then documents that
hold benchmark items; what stays gets its personal data replaced and is packed.
Every stage takes ``(spark, docs, sf_dir)``, works on all that the stage before
it kept, and returns the columns of ``documents``; the last one returns the
packed pieces with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm import decontamination, packing, quality, simhash, surrogates
from tripline.llm.tables import read_table, stored

#: Least quality score of a document that stays.
MIN_QUALITY = 0.3


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose compression score reaches ``MIN_QUALITY``."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    scored = quality.score(rows, read_table(spark, sf_dir, "labels"))
    return scored.where(F.col("quality_score") >= MIN_QUALITY).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, once. Rows without an id stay."""
    return simhash.without_near_duplicates(docs)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    searched = decontamination.with_leaks(rows, read_table(spark, sf_dir, "benchmark"))
    return searched.where(F.size("leaks") == 0).select("row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and credentials."""
    return surrogates.replace_personal_data(docs, "tripline")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("personal data", hide_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each one's result stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
