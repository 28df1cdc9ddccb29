"""Audits, forecasts and mart changes: boundary cases, brute force and the errors of simpler forecasts."""

from __future__ import annotations

import datetime as dt
import random
import statistics
import subprocess
import sys

import pytest

from conftest import as_bag, duck_for
from tripline.operators import audits, forecasts, trips
from tripline.plans import jobs

T = dt.datetime
RULES = "valid_from date, valid_to date, from_hour long, to_hour long, workdays_only boolean, amount double"


def test_surcharges_at_midnight_on_a_holiday_and_at_a_rules_end(spark, trips_of):
    rules = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 20), 20, 6, False, 1.0),
                                   (dt.date(2024, 1, 1), None, 16, 20, True, 2.5)], RULES)
    holidays = spark.createDataFrame([(dt.date(2024, 1, 15), "Holiday")], "holiday_date date, name string")
    cases = [(T(2024, 1, 10, 0, 0), 1.0), (T(2024, 1, 10, 5, 59), 1.0), (T(2024, 1, 10, 6, 0), 0.0),
             (T(2024, 1, 19, 23, 0), 1.0), (T(2024, 1, 20, 0, 0), 0.0),  # the overnight rule ends at midnight
             (T(2024, 1, 10, 16, 0), 2.5), (T(2024, 1, 10, 19, 59), 2.5), (T(2024, 1, 13, 17, 0), 0.0),
             (T(2024, 1, 15, 17, 0), 0.0)]
    raw = trips_of(*[{"VendorID": None, "tpep_pickup_datetime": at, "extra": due} for at, due in cases],
                   *[{"tpep_pickup_datetime": at, "extra": due + 1} for at, due in cases],
                   {"extra": None}, {"extra": float("nan")})
    found = {r.vendor_id: tuple(r)[2:] for r in audits.night_surcharge_check(raw, rules, holidays).collect()}
    assert found == {None: (9, 0, 0, 0.0), 1: (9, 0, 9, 9.0)}


def test_median_fare_of_a_busy_route(spark):
    rng = random.Random(4)
    rows = [(rng.choice([1, 1, 1, 2, None, 3]), 7, round(rng.lognormvariate(2, 1), 2)) for _ in range(3001)]
    rows += [(9, None, 5.0), (9, None, 1e18), (8, 8, 0.01)]
    table = spark.createDataFrame(rows, "a int, b int, fare_amount double")
    groups = {}
    for a, b, fare in rows:
        groups.setdefault((a, b), []).append(fare)
    expected = [(a, b, len(g), statistics.median(g)) for (a, b), g in groups.items()]
    assert as_bag(audits.usual_fares(table, ["a", "b"]).collect()) == as_bag(expected)


def test_gaps_across_slices_and_at_the_edges_of_the_period(trips_of):
    def gaps(**options):
        found = audits.vendor_feed_gaps(raw, "2024-01-01 00:00:00", "2024-01-02 00:00:00", **options).collect()
        return sorted((r.vendor_id, r.gap_start.hour, r.gap_end.day, r.gap_end.hour, r.gap_hours) for r in found)

    times = {1: [T(2024, 1, 1, 5), T(2024, 1, 1, 11), T(2024, 1, 1, 16, 59)], 2: [T(2023, 12, 1)], 6: [None],
             None: [T(2024, 1, 1)]}
    raw = trips_of(*[{"VendorID": v, "tpep_pickup_datetime": t} for v, all_ in times.items() for t in all_ * 2])
    assert gaps() == [(1, 5, 1, 11, 6.0), (1, 16, 2, 0, 7 + 1 / 60), (2, 0, 2, 0, 24.0), (6, 0, 2, 0, 24.0)]
    assert [g for g in gaps(min_hours=5.0) if g[0] == 1] == [
        (1, 0, 1, 5, 5.0), (1, 5, 1, 11, 6.0), (1, 11, 1, 16, 6 - 1 / 60), (1, 16, 2, 0, 7 + 1 / 60)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_demand_forecast_beats_the_mean_of_earlier_weeks(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    found = {(r.zone_id, r.hour_start): r for r in jobs.zone_demand_forecast(spark, root).collect()}
    hours = duck_for(root).execute(f"""SELECT pickup_location_id, date_trunc('hour', pickup_datetime), count(*)
        FROM ({trips.CLEAN_TRIPS_SQL}) WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2""").fetchall()
    cutoff, mean, actual = T(2024, 3, 25), {}, {}
    for zone, hour, n in hours:
        if hour < cutoff:
            week = (zone, cutoff + (hour - T(2024, 1, 1)) % dt.timedelta(weeks=1))
            mean[week] = mean.get(week, 0) + n / 12
        else:
            actual[zone, hour] = n
    assert set(found) == {(z, cutoff + dt.timedelta(hours=h)) for z in {z for z, _ in mean} for h in range(168)}
    assert all(r.actual_trips == actual.get(k, 0) and r.forecast_trips >= 0 for k, r in found.items())
    assert sum((r.forecast_trips - r.actual_trips) ** 2 for r in found.values()) < sum(
        (mean.get(k, 0) - r.actual_trips) ** 2 for k, r in found.items())


def test_later_trips_change_no_demand_forecast(spark, data_root):
    clean = jobs.clean(spark, f"{data_root}/sf0.001")
    def forecast(rows):
        return as_bag(forecasts.zone_demand_forecast(rows).select("zone_id", "hour_start", "forecast_trips").collect())
    assert forecast(clean) == forecast(clean.where("pickup_datetime < timestamp_ntz'2024-03-25 00:00:00'"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duration_estimate_beats_the_median_of_the_distance(spark, data_root, folder):
    found = jobs.trip_duration_estimate(spark, f"{data_root}/{folder}").collect()
    earlier, later = {}, []
    for start, miles, mins in duck_for(f"{data_root}/{folder}").execute(
            f"SELECT pickup_datetime, trip_distance, trip_duration_mins FROM ({trips.FILTER_PLAUSIBLE_SQL})").fetchall():
        if start < T(2024, 3, 1):
            earlier.setdefault(min(int(miles), 20), []).append(mins)
        else:
            later.append((miles, mins))
    medians, overall = {b: statistics.median(m) for b, m in earlier.items()}, statistics.median(sum(earlier.values(), []))
    naive = sum(abs(medians.get(min(int(miles), 20), overall) - mins) for miles, mins in later)
    assert len(found) == len(later) and all(0 < r.estimated_mins < 1000 for r in found)
    assert sum(abs(r.estimated_mins - r.trip_duration_mins) for r in found) <= naive


def test_duration_estimate_without_earlier_trips(trips_of):
    raw = trips_of({"tpep_pickup_datetime": T(2024, 3, 5, 8), "tpep_dropoff_datetime": T(2024, 3, 5, 9)})
    found = forecasts.trip_duration_estimate(trips.enrich_trips(trips.clean_trips(raw))).collect()
    assert [r.estimated_mins for r in found] == [forecasts.UNKNOWN_MINS]


FIRST_RUN = """
import sys
from tripline.plans import jobs, refresh
from tripline.operators import trips
from tripline.session import build_session
spark = build_session("local[2]", shuffle_partitions=2)
landed = jobs.raw_trips(spark, sys.argv[1]).where("landing_month <= '2024-02'")
refresh.revenue_mart_update(trips.enrich_trips(trips.clean_trips(landed)), sys.argv[2])
"""
