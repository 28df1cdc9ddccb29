"""Views and versioned tables: round trips, republishing and a rewrite that fails midway."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import as_bag
from tripline import schema
from tripline.operators import marts, quality
from tripline.operators import trips as T
from tripline.plans import jobs
from tripline.sources import tables


def test_views_are_registered_and_recomputed(spark, data_root):
    root = f"{data_root}/sf0.001"
    out = jobs.publish_layers(spark, root)
    assert as_bag(out.collect()) == as_bag(jobs.enrich_trips(spark, root).collect())
    assert spark.table(schema.STAGING_VIEW).count() == jobs.clean_trips(spark, root).count()
    tables.publish_view(spark.range(3), schema.STAGING_VIEW)
    assert spark.table(schema.STAGING_VIEW).count() == 3


def test_failed_rewrite_keeps_previous_version(spark, trips_of, tmp_path):
    wh = str(tmp_path / "wh")
    good = marts.revenue_by_zone(T.enrich_trips(T.clean_trips(trips_of({}, {"PULocationID": 7}))))
    tables.publish_table(good, "fct_revenue_by_zone", wh)
    expected = as_bag(tables.read_table(spark, "fct_revenue_by_zone", wh).collect())
    broken = spark.range(0, 1000, numPartitions=4).select(
        F.when(F.col("id") == 999, F.raise_error(F.lit("disk full"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        tables.publish_table(broken, "fct_revenue_by_zone", wh)
    assert as_bag(tables.read_table(spark, "fct_revenue_by_zone", wh).collect()) == expected
    assert as_bag(spark.table("fct_revenue_by_zone").collect()) == expected


def test_silver_table_is_partitioned_by_pickup_date(spark, data_root):
    out = jobs.silver_trips_table(spark, f"{data_root}/sf0.001")
    assert out.columns == schema.ENRICHED_COLUMNS
    assert out.inputFiles() and all("pickup_date=" in f for f in out.inputFiles())


def test_a_failed_check_fails_the_job(spark, trips_of, tmp_path):
    trips_of({"payment_type": 9}).write.parquet(str(tmp_path / "trip_records.parquet"))
    assert [r["failures"] for r in jobs.check_report(spark, str(tmp_path)).where("not passed").collect()] == [1]
    with pytest.raises(quality.DataQualityError):
        jobs.quality_report(spark, str(tmp_path))
