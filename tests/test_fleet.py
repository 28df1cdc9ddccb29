"""Fleet use and refunds on small tables, against brute force."""

from __future__ import annotations

import datetime as dt
import random
from functools import cache

import numpy as np
import pytest

from conftest import as_bag, duck_for
from tripline.operators import duplicates, fleet, refunds, trips
from tripline.plans import jobs

T = dt.datetime


def test_occupied_cabs_at_hour_borders(trips_of):
    times = [(T(2024, 1, 1, 0, 30), T(2024, 1, 1, 2, 0)), (T(2024, 1, 1, 0, 45), T(2024, 1, 1, 1, 0)),
             (T(2024, 1, 1, 1, 0), T(2024, 1, 1, 1, 30)), (T(2024, 3, 31, 23, 30), T(2024, 4, 1, 1, 0)),
             (T(2024, 1, 2), T(2024, 1, 2, 3)), (T(2024, 1, 3), T(2024, 1, 3)), (T(2024, 1, 3), None)]
    raw = trips_of(*[{"tpep_pickup_datetime": p, "tpep_dropoff_datetime": d} for p, d in times * 2])
    rows = fleet.fleet_occupancy(duplicates.deduplicated_trips(raw)).collect()
    assert len({r.hour_start for r in rows}) == len(rows) == 91 * 24
    assert {tuple(r) for r in rows if r.peak_cabs or r.mean_cabs} == {
        (T(2024, 1, 1, 0), 2, 0.75), (T(2024, 1, 1, 1), 2, 1.5), (T(2024, 3, 31, 23), 1, 0.5)}


def most_pairs(times, wait):
    """The largest number of pairs at most ``wait`` apart, by trying every partner."""
    @cache
    def best(left):
        if len(left) < 2:
            return 0
        first, *rest = left
        return max([best(tuple(rest))] + [1 + best(tuple(rest[:i] + rest[i + 1:]))
                                          for i, t in enumerate(rest) if abs(t - first) <= wait])
    return best(tuple(times))


@pytest.mark.parametrize("wait", [0.0, 1.0, 5.0])
def test_most_rides_saved(trips_of, wait):
    rng, routes = random.Random(3), {}
    for route in range(40):
        routes[route] = [rng.randrange(40) * 30 for _ in range(rng.randrange(1, 9))]
    midnight = T(2024, 2, 1) - dt.timedelta(minutes=5)
    rows = [{"PULocationID": r, "tpep_pickup_datetime": midnight + dt.timedelta(seconds=s), "tip_amount": float(i)}
            for r, times in routes.items() for i, s in enumerate(times)]
    left_out = [{"PULocationID": None}, {"DOLocationID": None}, {"passenger_count": 3}]
    found = {r.pickup_location_id: (r.trips, r.saved_rides)
             for r in fleet.shared_rides(duplicates.deduplicated_trips(trips_of(*rows, *rows, *left_out)), wait).collect()}
    assert found == {r: (len(times), most_pairs(times, wait * 60)) for r, times in routes.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_onward_values_solve_their_equations(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    found = {r.zone_id: r for r in jobs.zone_onward_value(spark, root).collect()}
    rows = duck_for(root).execute(f"""SELECT pickup_location_id, dropoff_location_id, total_amount
        FROM ({trips.CLEAN_TRIPS_SQL}) WHERE pickup_location_id + dropoff_location_id IS NOT NULL
        AND isfinite(total_amount)""").fetchall()
    zones = {z: i for i, z in enumerate(sorted({r[0] for r in rows}))}
    left, right, n = np.zeros((len(zones),) * 2), np.zeros(len(zones)), np.zeros(len(zones))
    for start, stop, amount in rows:
        n[zones[start]] += 1
        right[zones[start]] += amount
        if stop in zones:
            left[zones[start], zones[stop]] += 1
    values = np.linalg.solve(np.eye(len(zones)) - 0.9 * left / n[:, None], right / n)
    assert set(found) == set(zones)
    for z, i in zones.items():
        assert tuple(found[z])[1:] == pytest.approx((n[i], right[i] / n[i], values[i]), rel=1e-10)


def test_onward_value_without_trips_or_following_trips(spark, trips_of):
    clean = trips.clean_trips(trips_of({"total_amount": 10.0}, {"total_amount": 20.0}, {"total_amount": float("nan")},
                                       {"PULocationID": 20, "DOLocationID": 20, "total_amount": 1.0}))
    assert {r.zone_id: round(r.onward_value, 9) for r in fleet.zone_onward_value(clean, 0.5).collect()} == {10: 16.0, 20: 2.0}
    assert all(r.onward_value == r.mean_amount for r in fleet.zone_onward_value(clean, 0.0).collect())
    assert fleet.zone_onward_value(clean.limit(0)).collect() == []


def test_each_refund_cancels_one_charge(trips_of):
    nan = float("nan")
    zero = {c: 0.0 for c in refunds.MONEY_COLUMNS}
    paid = {**zero, "fare_amount": 9.0, "tip_amount": None, "extra": nan, "VendorID": None}
    back = {**paid, "fare_amount": -9.0, "tolls_amount": -0.0, "landing_month": "2024-03"}
    other = {**paid, "PULocationID": 77}
    raw = trips_of(*[paid] * 7, *[back] * 2, other, {**other, "fare_amount": -8.0}, *[{**back, "DOLocationID": 5}] * 3)
    expected = trips.clean_trips(trips_of(*[paid] * 5, other))
    assert as_bag(refunds.net_trips(raw).collect()) == as_bag(expected.collect())
    assert refunds.net_trips(raw.limit(0)).collect() == []


def test_matching_refunds_gathers_no_trips_in_memory(trips_of):
    plan = refunds.net_trips(trips_of({}))._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Aggregate" not in plan
