"""DuckDB text of the two-decimal measures, for the reference SQL kept beside each query.

They mirror ``tripline.functions.measures``: sums and means over whole
hundredths, rounded halves away from zero, with ``+ 0e0`` so that a negative
zero prints and hashes as zero.
"""

from __future__ import annotations


def r2(x: str) -> str:
    """Round an expression to two decimals."""
    return f"(round(({x}) * 100) / 100 + 0e0)"


def sum_r2(x: str) -> str:
    """Exact two-decimal sum of non-NULL values."""
    return f"(sum(round(({x}) * 100)) / 100 + 0e0)"


def mean_r2(x: str) -> str:
    """Exact two-decimal mean of non-NULL values."""
    return f"(round(sum(round(({x}) * 100)) / count({x})) / 100 + 0e0)"


def sum_per_row_r2(x: str) -> str:
    """Exact two-decimal sum over the count of all rows."""
    return f"(round(sum(round(({x}) * 100)) / count(*)) / 100 + 0e0)"


def ratio_mean_r2(x: str) -> str:
    """Two-decimal mean of an unrounded value."""
    return f"(round(avg({x}) * 100) / 100 + 0e0)"
