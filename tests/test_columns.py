"""Single-row boundary cases of the staging and enriched layers."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripline.functions import columns as C
from tripline.functions import measures as M
from tripline.operators import trips as T

D = dt.datetime


def enriched_rows(df):
    return T.enrich_trips(T.clean_trips(df)).collect()


def test_base_row(trips_of):
    [r] = enriched_rows(trips_of({}))
    assert r.trip_duration_mins == 15.0
    assert r.pickup_hour == 8 and r.pickup_day == "Monday" and r.pickup_date == dt.date(2024, 1, 15)
    assert r.payment_type_desc == "Credit Card" and r.time_of_day == "Morning"
    assert r.tip_pct == 20.0 and r.route_key == "10_20"
    [p] = T.per_trip_pace(T.enrich_trips(T.clean_trips(trips_of({})))).collect()
    assert p.pace == 6.0


@pytest.mark.parametrize("col", ["fare_amount", "trip_distance", "passenger_count"])
@pytest.mark.parametrize("value", [0, -1, None])
def test_non_positive_or_null_is_dropped(trips_of, col, value):
    v = float(value) if value is not None and col != "passenger_count" else value
    assert enriched_rows(trips_of({col: v})) == []


def test_nan_fare_is_kept_with_nan_tip_pct(trips_of):
    [r] = enriched_rows(trips_of({"fare_amount": float("nan")}))
    assert math.isnan(r.tip_pct)


@pytest.mark.parametrize("pickup,kept", [
    (D(2024, 1, 1, 0, 0, 0), True),
    (D(2024, 3, 31, 23, 59, 59, 999999), True),
    (D(2023, 12, 31, 23, 59, 59, 999999), False),
    (D(2024, 4, 1, 0, 0, 0), False),
    (None, False),
])
def test_period_bounds(trips_of, pickup, kept):
    rows = enriched_rows(trips_of({"tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": None}))
    assert (len(rows) == 1) == kept


@pytest.mark.parametrize("seconds,mins,plausible", [
    (90.6, 1.51, True),
    (10799, 179.98, True),
    (10799.8, 180.0, False),
    (10800, 180.0, False),
    (0.2, 0.0, False),
    (-300, -5.0, False),
    (None, None, False),
])
def test_duration_rounding_and_plausibility(trips_of, seconds, mins, plausible):
    start = D(2024, 1, 15, 8, 0, 0)
    end = None if seconds is None else start + dt.timedelta(seconds=seconds)
    df = trips_of({"tpep_dropoff_datetime": end})
    [r] = enriched_rows(df)
    assert r.trip_duration_mins == mins
    assert T.per_trip_pace(T.enrich_trips(T.clean_trips(df))).count() == (1 if plausible else 0)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/London", "Australia/Lord_Howe",
                                  "Asia/Kolkata"])
def test_wall_clock_times_ignore_session_zone(spark, trips_of, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        [r] = enriched_rows(trips_of({"tpep_pickup_datetime": D(2024, 3, 10, 1, 50),
                                      "tpep_dropoff_datetime": D(2024, 3, 10, 3, 10)}))
        assert r.trip_duration_mins == 80.0 and r.pickup_day == "Sunday" and r.pickup_hour == 1
        # Across the European spring change: an hour of wall clock is 60 minutes here.
        [r] = enriched_rows(trips_of({"tpep_pickup_datetime": D(2024, 3, 31, 0, 30),
                                      "tpep_dropoff_datetime": D(2024, 3, 31, 1, 30, 0, 600000)}))
        assert r.trip_duration_mins == 60.01
        [h] = T.clean_trips(trips_of({"tpep_pickup_datetime": D(2024, 3, 10, 2, 30)})).select(
            C.hour_start("pickup_datetime").alias("h")).collect()
        assert h.h == D(2024, 3, 10, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("hour,bucket", [(0, "Night"), (5, "Night"), (21, "Night"), (23, "Night"),
                                         (6, "Morning"), (11, "Morning"), (12, "Afternoon"), (16, "Afternoon"),
                                         (17, "Evening"), (20, "Evening")])
def test_time_of_day(trips_of, hour, bucket):
    t = D(2024, 1, 15, hour, 0)
    [r] = enriched_rows(trips_of({"tpep_pickup_datetime": t, "tpep_dropoff_datetime": t + dt.timedelta(minutes=5)}))
    assert r.time_of_day == bucket


@pytest.mark.parametrize("code,label", [(1, "Credit Card"), (2, "Cash"), (3, "No Charge"), (4, "Dispute"),
                                        (0, "Unknown"), (5, "Unknown"), (6, "Unknown"), (7, "Unknown"),
                                        (None, "Unknown")])
def test_payment_labels(trips_of, code, label):
    [r] = enriched_rows(trips_of({"payment_type": code}))
    assert r.payment_type_desc == label


@pytest.mark.parametrize("fare,tip,pct", [(3.0, 1.0, 33.33), (0.01, 5.0, 50000.0), (20.0, -2.0, -10.0),
                                          (20.0, None, None)])
def test_tip_pct(trips_of, fare, tip, pct):
    [r] = enriched_rows(trips_of({"fare_amount": fare, "tip_amount": tip}))
    assert r.tip_pct == pct


@pytest.mark.parametrize("fare", [0.0, None])
def test_tip_pct_guard_on_raw_fares(spark, fare):
    df = spark.createDataFrame([(fare, 2.0)], "fare double, tip double")
    assert df.select(C.tip_pct("tip", "fare").alias("p")).first().p == 0.0


def test_pace_guard_on_zero_distance(spark):
    df = spark.createDataFrame([(10.0, 0.0)], "mins double, miles double")
    assert df.select(C.trip_pace("mins", "miles").alias("p")).first().p is None


def test_route_key_with_null_zones(trips_of):
    rows = enriched_rows(trips_of({"PULocationID": None}, {"PULocationID": None, "DOLocationID": None}))
    assert sorted(r.route_key for r in rows) == ["_", "_20"]


def test_repeated_rows_are_all_kept(trips_of):
    assert len(enriched_rows(trips_of({}, {}))) == 2


@pytest.mark.parametrize("x,expected", [(1.005, 1.0), (0.285, 0.28), (2.675, 2.68), (-0.125, -0.13),
                                        (-0.001, 0.0)])
def test_round2(spark, x, expected):
    got = spark.createDataFrame([(x,)], "x double").select(C.round2("x").alias("r")).first().r
    assert got == expected and math.copysign(1.0, got) == math.copysign(1.0, expected)


def test_rejected_reasons_are_sorted_and_complete(trips_of):
    df = trips_of({"fare_amount": float("nan"), "trip_distance": 0.0, "passenger_count": None,
                   "tpep_pickup_datetime": None},
                  {"tpep_pickup_datetime": D(2024, 4, 1)}, {"tpep_pickup_datetime": D(2023, 1, 1)}, {})
    rows = T.rejected_trips(df).select("reasons").collect()
    assert sorted(r.reasons for r in rows) == [["distance_not_positive", "passengers_not_positive", "pickup_missing"],
                                               ["pickup_after_period"], ["pickup_before_period"]]
    assert T.clean_trips(df).count() + T.rejected_trips(df).count() == df.count()


def test_weekday_name_matches_calendar(spark):
    days = spark.range(0, 14).select(F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("d"))
    got = [r.n for r in days.select(C.weekday_name("d").alias("n")).collect()]
    assert got == [(dt.date(2024, 1, 1) + dt.timedelta(days=i)).strftime("%A") for i in range(14)]


@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "America/New_York"])
def test_hourly_series_is_gap_free_in_any_session_zone(spark, data_root, zone):
    from tripline.plans import jobs

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        hours = [r.hour_start for r in jobs.hourly_revenue_series(spark, f"{data_root}/sf0.001")
                 .orderBy("hour_start").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert len(hours) == 2184 and hours[0] == D(2024, 1, 1) and hours[-1] == D(2024, 3, 31, 23)
    assert all(b - a == dt.timedelta(hours=1) for a, b in zip(hours, hours[1:]))


def test_checked_staging_columns_carry_descriptions(trips_of):
    fields = {f.name: f.metadata.get("comment") for f in T.clean_trips(trips_of({})).schema.fields}
    assert fields["pickup_location_id"] == "Zone id of the pickup; see the zone lookup" and fields["vendor_id"] is None


def test_whole_equals_round(spark):
    odd = [None, 0.0, -0.0, 0.5, -0.5, 1.5, 2.5, -2.5, 0.49999999999999994, -0.49999999999999994, 1.005 * 100, 1e15 + 0.5,
           4503599627370495.5, 4503599627370497.0, 9007199254740993.0, -1e300, 5e-324, float("nan"), float("inf"), -float("inf")]
    near_halves = F.explode(F.array(F.col("id") / 2, F.col("id") / 1000 * 100, (F.rand(5) - 0.5) * F.pow(F.lit(10.0), F.col("id") % 18)))
    x = spark.createDataFrame([(v,) for v in odd], "x double").union(spark.range(-20000, 20000).select(near_halves))
    both = x.select("x", C.whole("x").alias("whole"), F.round("x").alias("round"))
    assert both.where(~F.col("whole").cast("string").eqNullSafe(F.col("round").cast("string"))).collect() == []


def test_hundredths_of_a_trip_are_taken_without_decimal_text(spark):
    plan = spark.range(1).select(M.cents(F.col("id") / 3), C.round2(F.col("id") / 7))._jdf.queryExecution().analyzed().toString()
    assert "rint(" in plan.lower() and "round(" not in plan.lower()
