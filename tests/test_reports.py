"""Hand-computed profile reports on small trip tables the tests build."""

from __future__ import annotations

import datetime as dt

from tripline.operators import profiling
from tripline.operators import trips as T

D = dt.datetime


def test_extra_charge_by_hour(trips_of):
    rows = [
        # Friday 2024-01-12, 18:00, vendor 2: one charged, one not, one with no recorded extra.
        {"VendorID": 2, "tpep_pickup_datetime": D(2024, 1, 12, 18, 5), "extra": 2.5},
        {"VendorID": 2, "tpep_pickup_datetime": D(2024, 1, 12, 18, 40), "extra": 0.0},
        {"VendorID": 2, "tpep_pickup_datetime": D(2024, 1, 12, 18, 50), "extra": None},
        # Saturday 2024-01-13, 23:00, vendor 2: a refund shows as a negative extra, not a charge.
        {"VendorID": 2, "tpep_pickup_datetime": D(2024, 1, 13, 23, 0), "extra": 1.0},
        {"VendorID": 2, "tpep_pickup_datetime": D(2024, 1, 13, 23, 30), "extra": -1.0},
        # Staging drops a zero fare, so this charged trip is not counted.
        {"VendorID": 2, "tpep_pickup_datetime": D(2024, 1, 12, 18, 0), "extra": 2.5, "fare_amount": 0.0},
    ]
    got = sorted(tuple(r) for r in profiling.extra_charge_by_hour(trips_of(*rows)).collect())
    assert got == [
        (2, 18, "weekday", 3, 1, 33.33, 1.25),
        (2, 23, "weekend", 2, 1, 50.0, 0.0),
    ]


def test_zone_flow_balance(trips_of):
    rows = [
        # 10 -> 20 at 08:00, arriving 08:15; 20 -> 10 at 08:30, arriving 09:05.
        {"PULocationID": 10, "DOLocationID": 20, "tpep_pickup_datetime": D(2024, 1, 15, 8, 0),
         "tpep_dropoff_datetime": D(2024, 1, 15, 8, 15)},
        {"PULocationID": 20, "DOLocationID": 10, "tpep_pickup_datetime": D(2024, 1, 15, 8, 30),
         "tpep_dropoff_datetime": D(2024, 1, 15, 9, 5)},
        # The same trip twice counts twice; a trip without a drop-off time ends in the NULL hour.
        {"PULocationID": 10, "DOLocationID": 20, "tpep_pickup_datetime": D(2024, 1, 16, 8, 0),
         "tpep_dropoff_datetime": D(2024, 1, 16, 8, 15)},
        {"PULocationID": 10, "DOLocationID": 20, "tpep_pickup_datetime": D(2024, 1, 16, 8, 0),
         "tpep_dropoff_datetime": D(2024, 1, 16, 8, 15)},
        {"PULocationID": None, "DOLocationID": 20, "tpep_pickup_datetime": D(2024, 1, 17, 23, 50),
         "tpep_dropoff_datetime": None},
    ]
    got = sorted((tuple(r) for r in profiling.zone_flow_balance(T.clean_trips(trips_of(*rows))).collect()), key=repr)
    assert got == sorted([
        (10, 8, 3, 0, -3), (20, 8, 1, 3, 2), (10, 9, 0, 1, 1), (None, 23, 1, 0, -1), (20, None, 0, 1, 1),
    ], key=repr)
    assert sum(r[2] for r in got) == sum(r[3] for r in got) == len(rows)
