"""Aggregate measures as ``Column`` expressions, so each mart is one ``agg``.

Money, distance, duration and tip percentages carry two decimals. Sums and
means are taken over whole hundredths (``round(x * 100)``), which are exact
integers in a double up to 2^53, so the result does not depend on how Spark
splits the rows across partitions or merges the partial aggregates. A NaN
input makes the sum or mean NaN; NULLs are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripline.functions.columns import round2, whole


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(x: Column | str) -> Column:
    """The value in whole hundredths, as an integral double."""
    return whole(_col(x) * 100)


def row_count() -> Column:
    """COUNT(*): every row, including rows with NULL measures."""
    return F.count(F.lit(1))


def sum_r2(x: Column | str) -> Column:
    """Exact sum of non-NULL values, two decimals; NULL when all are NULL."""
    return F.sum(cents(x)) / 100 + F.lit(0.0)


def mean_r2(x: Column | str) -> Column:
    """Exact mean of non-NULL values, rounded to two decimals."""
    return mean_from_parts(F.sum(cents(x)), F.count(_col(x)))


def sum_per_row_r2(x: Column | str) -> Column:
    """Sum of non-NULL values over the count of all rows, two decimals."""
    return mean_from_parts(F.sum(cents(x)), row_count())


def mean_from_parts(sum_cents: Column, n: Column) -> Column:
    """Two-decimal mean from a sum of hundredths and a count (both may be merged partials)."""
    return F.when(n > 0, F.round(sum_cents / n) / 100 + F.lit(0.0))


def ratio_mean_r2(x: Column | str) -> Column:
    """Two-decimal mean of an unrounded per-row value (for example a pace)."""
    return round2(F.avg(_col(x)))
