"""Small hand-computed mart cases, ordering, and invariants on the test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripline import schema
from tripline.operators import marts, quality
from tripline.operators import trips as T
from tripline.plans import jobs

D = dt.datetime


def enriched(df):
    return T.enrich_trips(T.clean_trips(df))


def test_revenue_mart_measures(trips_of):
    df = trips_of({"total_amount": 10.0}, {"total_amount": 20.0}, {"total_amount": None},
                  {"PULocationID": 99, "total_amount": None})
    rows = marts.revenue_by_zone(enriched(df)).collect()
    assert [(r.zone_id, r.total_trips, r.total_revenue, r.avg_revenue_per_trip, r.revenue_per_trip)
            for r in rows] == [(10, 3, 30.0, 15.0, 10.0), (99, 1, None, None, None)]


def test_tip_mart_measures(trips_of):
    df = trips_of({"fare_amount": 10.0, "tip_amount": 1.0}, {"fare_amount": 100.0, "tip_amount": 30.0},
                  {"fare_amount": 20.0, "tip_amount": None}, {"payment_type": 3})
    [r] = marts.tip_analysis(enriched(df)).collect()
    assert (r.payment_type_desc, r.time_of_day, r.total_trips, r.avg_tip_pct, r.avg_tip_amount,
            r.min_tip_pct, r.max_tip_pct) == ("Credit Card", "Morning", 3, 20.0, 15.5, 10.0, 30.0)


def _route_rows(trips_of, stretch: bool):
    start = D(2024, 1, 15, 8, 0)
    rows = [{"trip_distance": 1.0, "tpep_dropoff_datetime": start + dt.timedelta(minutes=10)} for _ in range(5)]
    rows += [{"trip_distance": 4.0, "tpep_dropoff_datetime": start + dt.timedelta(minutes=20)} for _ in range(5)]
    if stretch:
        rows[0]["tpep_dropoff_datetime"] = start + dt.timedelta(minutes=180)
    return trips_of(*rows)


def test_route_mart_mean_of_paces(trips_of):
    [r] = marts.route_efficiency(enriched(_route_rows(trips_of, False))).collect()
    assert (r.route_key, r.total_trips, r.avg_distance_miles, r.avg_duration_mins, r.mins_per_mile, r.avg_fare) == \
        ("10_20", 10, 2.5, 15.0, 7.5, 26.5)


def test_route_mart_minimum_counts_plausible_trips_only(trips_of):
    assert marts.route_efficiency(enriched(_route_rows(trips_of, True))).count() == 0


def test_checks_on_payment_codes(trips_of):
    df = trips_of(*[{"payment_type": c} for c in (1, 6, 0, 0, 7, None)])
    report = {(r.check_name, r.column_name): (r.failures, r.passed)
              for r in quality.quality_report(T.clean_trips(df)).collect()}
    assert report[("not_null", "payment_type")] == (1, False)
    assert report[("accepted_values", "payment_type")] == (3, False)
    assert report[("not_null", "pickup_location_id")] == (0, True)
    violations = sorted((r.payment_type, r.rows) for r in quality.check_accepted_values(T.clean_trips(df)).collect())
    assert violations == [(0, 2), (7, 1)]


def test_empty_input_gives_empty_marts_and_passing_checks(spark):
    empty = spark.createDataFrame([], schema.LANDED_TRIP_SCHEMA)
    e = enriched(empty)
    for mart in (marts.revenue_by_zone(e), marts.tip_analysis(e), marts.route_efficiency(e)):
        assert mart.count() == 0 and len(mart.columns) >= 7
    report = quality.quality_report(T.clean_trips(empty)).collect()
    assert len(report) == 6 and all(r.passed and r.failures == 0 for r in report)


def _descending(values):
    vals = [v for v in values if v is not None]
    return all(a >= b for a, b in zip(vals, vals[1:])) and values[len(vals):] == [None] * (len(values) - len(vals))


def test_marts_are_sorted(spark, data_root):
    root = f"{data_root}/sf0.01"
    rev = jobs.revenue_by_zone(spark, root).collect()
    assert _descending([r.total_revenue for r in rev])
    for a, b in zip(rev, rev[1:]):
        if a.total_revenue == b.total_revenue and a.zone_id is not None and b.zone_id is not None:
            assert (a.zone_id, a.pickup_hour, a.pickup_day) < (b.zone_id, b.pickup_hour, b.pickup_day)
    routes = jobs.route_efficiency(spark, root).collect()
    assert _descending([r.mins_per_mile for r in routes])


def test_mart_invariants(spark, data_root):
    root = f"{data_root}/sf0.01"
    clean_rows = jobs.clean_trips(spark, root).count()
    assert jobs.enrich_trips(spark, root).count() == clean_rows
    assert jobs.revenue_by_zone(spark, root).agg(F.sum("total_trips")).first()[0] == clean_rows
    per_zone = jobs.revenue_by_zone(spark, root).groupBy("zone_id").count()
    assert per_zone.agg(F.max("count")).first()[0] <= 168
    recon = jobs.mart_reconciliation(spark, root).collect()
    assert len(recon) == 4 and all(r.passed for r in recon)


def test_repartitioning_input_changes_no_result(spark, data_root):
    raw = jobs.raw_trips(spark, f"{data_root}/sf0.01")
    a = marts.revenue_by_zone(enriched(raw)).collect()
    b = marts.revenue_by_zone(enriched(raw.repartition(13))).collect()
    assert a == b
