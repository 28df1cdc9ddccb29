"""Telling most rows of a large table that they can't match, without shuffling the table.

A join with a long list of keys shuffles both sides, whole texts included. Here
the keys are first marked in a bitmap of fixed size. Every row looks itself up
there, and only rows whose bit is set, a few too many, need the exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers of 64 bits in a bitmap, and so the most rows that are ever broadcast for one.
WORDS = 1 << 18


def flagged(rows: DataFrame, keys: DataFrame, on: list[str], flag: str, words: int = WORDS) -> DataFrame:
    """``rows`` with a boolean ``flag``, true for all rows whose values of ``on`` stand in ``keys`` and for few others.

    With ``k`` different keys, about ``k / (64 * words)`` of the other rows are
    flagged too. Null equals null.
    """
    def bit(columns: list[str]) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(64 * words))

    marked = keys.select(bit(on).alias("_bit")).groupBy(F.shiftright("_bit", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_bit & 63 as int))")).alias("_bits"))
    found = rows.withColumn("_bit", bit(on)).join(
        F.broadcast(marked), F.shiftright("_bit", 6) == F.col("_word"), "left")
    is_set = F.expr("coalesce(shiftright(_bits, cast(_bit & 63 as int)) & 1, 0L) = 1")
    return found.select(*[F.col(f"`{c}`") for c in rows.columns], is_set.alias(flag))


def only_listed(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows whose values of ``on`` stand in ``keys``; most others are never shuffled. Null matches nothing."""
    listed = keys.select(*on).distinct()
    return flagged(rows, listed, on, "_listed").where("_listed").drop("_listed").join(listed, on, "left_semi")
