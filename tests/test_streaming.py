"""Streaming jobs on small files the tests write, with a restart after every file."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import as_bag
from tripline import schema
from tripline.functions import columns as C
from tripline.operators import marts, quality
from tripline.operators import trips as T
from tripline.sources import tables
from tripline.streaming import streams

MONTHS = ("2024-01", "2024-02", "2024-03")


@pytest.fixture
def monthly(trips_of):
    # Three small monthly files; the second also carries a late January trip and a repeated row.
    def month_rows(m, n):
        return [{"tpep_pickup_datetime": dt.datetime(2024, m, 1 + i, 7 + i % 12, 5),
                 "tpep_dropoff_datetime": dt.datetime(2024, m, 1 + i, 7 + i % 12, 25),
                 "PULocationID": 10 + i % 3, "total_amount": 5.0 + i, "payment_type": 1 + i % 3,
                 "tip_amount": None if i == 2 else 1.0} for i in range(n)]
    files = {"2024-01": month_rows(1, 8), "2024-02": month_rows(2, 6), "2024-03": month_rows(3, 7)}
    files["2024-02"] += [files["2024-01"][3], files["2024-02"][0], {"passenger_count": 0}]
    return {m: trips_of(*rows).drop("landing_month") for m, rows in files.items()}


def feed(monthly, incoming, run):
    for m in MONTHS:
        monthly[m].coalesce(1).write.parquet(f"{incoming}/{schema.landing_file_name(m)}")
        run()
    run()  # a restart with nothing new


def all_rows(monthly):
    out = None
    for m in MONTHS:
        part = monthly[m].withColumn("landing_month", F.lit(m))
        out = part if out is None else out.unionByName(part)
    return out


@pytest.mark.parametrize("table", ["fct_revenue_by_zone", "fct_tip_analysis", "quality_report"])
def test_stream_marts_equal_batch(spark, monthly, tmp_path, table):
    incoming, wh, ckpt = (str(tmp_path / p) for p in ("in", "wh", "ckpt"))
    feed(monthly, incoming, lambda: streams.stream_mart(spark, f"{incoming}/*.parquet", wh, ckpt, table))
    got = tables.read_table(spark, table, wh)
    clean = T.clean_trips(all_rows(monthly))
    batch = {"fct_revenue_by_zone": lambda: marts.revenue_by_zone(T.enrich_trips(clean)),
             "fct_tip_analysis": lambda: marts.tip_analysis(T.enrich_trips(clean)),
             "quality_report": lambda: quality.quality_report(clean)}[table]()
    assert as_bag(got.collect()) == as_bag(batch.collect())


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0)])
def test_hourly_counts_hold_every_trip_in_any_order_of_files(spark, monthly, tmp_path, order):
    incoming, out, ckpt = (str(tmp_path / p) for p in ("in", "out", "ckpt"))
    january = monthly["2024-01"].coalesce(1).orderBy("tpep_pickup_datetime")
    early = F.col("tpep_pickup_datetime") < dt.datetime(2024, 1, 5)
    files = [("2024-01", january.where(~early)), ("2024-01", january.where(early)),
             ("2024-02", monthly["2024-02"]), ("2024-03", monthly["2024-03"])]
    for i in order:
        month, rows = files[i]
        rows.write.mode("append").parquet(f"{incoming}/{schema.landing_file_name(month)}")
        streams.stream_hourly_zone_counts(spark, f"{incoming}/*.parquet", out, ckpt)
    got = {(r.hour_start, r.zone_id): r.trips for r in streams.newest_counts(spark.read.parquet(out)).collect()}
    clean = T.clean_trips(all_rows(monthly))
    exact = {(r.h, r.z): r.n for r in clean.groupBy(
        C.hour_start("pickup_datetime").alias("h"), F.col("pickup_location_id").alias("z"))
        .agg(F.count("*").alias("n")).collect()}
    assert got == exact and sum(got.values()) == clean.count() == 23


def test_an_hour_closes_after_its_delay(spark, monthly, tmp_path):
    incoming, out, ckpt = (str(tmp_path / p) for p in ("in", "out", "ckpt"))
    for month in ("2024-03", "2024-02", "2024-01"):
        monthly[month].write.parquet(f"{incoming}/{schema.landing_file_name(month)}")
        streams.stream_hourly_zone_counts(spark, f"{incoming}/*.parquet", out, ckpt, delay="40 days")
    months = {r.hour_start.month for r in streams.newest_counts(spark.read.parquet(out)).collect()}
    assert months == {2, 3}
