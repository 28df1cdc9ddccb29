"""Record digests against plain grouping, with odd values."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripline.operators import profiling

NAN = float("nan")


def test_only_equal_records_share_a_digest(spark):
    data = [(1, 0.0, "a"), (1, -0.0, "a"), (2, NAN, None), (2, NAN, None), (2, None, None), (2, NAN, "null"),
            (2, NAN, "NaN"), (3, None, "b"), (None, 3.0, "b"), (4, 1.5, "c"), (4, 1.5, "c"), (4, 1.5, "c"),
            (5, 2.5, 'd","s":"x'), (5, 2.5, "d")]
    rows = spark.createDataFrame(data, "k int, x double, s string")
    digest = profiling.record_digest(rows, rows.columns).alias("digest")
    exact = rows.groupBy("k", "x", "s").count()
    got = rows.groupBy(digest).agg(F.count("*").alias("count"))
    assert sorted(r["count"] for r in got.collect()) == sorted(r["count"] for r in exact.collect())
