"""Hand-computed ranking cases on small trip tables the tests build."""

from __future__ import annotations

import datetime as dt

from tripline.operators import rankings
from tripline.operators import trips as T

D = dt.datetime


def _trip(pu, do, start: dt.datetime, mins: float, miles: float = 2.5) -> dict:
    return {"PULocationID": pu, "DOLocationID": do, "tpep_pickup_datetime": start,
            "tpep_dropoff_datetime": start + dt.timedelta(minutes=mins), "trip_distance": miles}


def test_busiest_route_weekly_pace(trips_of):
    rows = [
        # (5, 7): three plausible trips in the week of Monday 2024-01-08.
        _trip(5, 7, D(2024, 1, 8, 9), 15), _trip(5, 7, D(2024, 1, 9, 9), 15), _trip(5, 7, D(2024, 1, 14, 23), 15),
        # (10, 20): three plausible trips; Sunday the 21st belongs to the week of Monday the 15th.
        _trip(10, 20, D(2024, 1, 15, 8), 15), _trip(10, 20, D(2024, 1, 21, 8), 30), _trip(10, 20, D(2024, 1, 22, 8), 10),
        # (10, 20): a zero-minute trip is not plausible and does not count.
        _trip(10, 20, D(2024, 1, 23, 8), 0),
        # (30, 40): two plausible trips, below the cut at k = 2.
        _trip(30, 40, D(2024, 1, 10, 8), 15), _trip(30, 40, D(2024, 1, 11, 8), 15),
        # (1, 2): the most trips, but all longer than the plausible limit.
        *[_trip(1, 2, D(2024, 1, 10 + i, 8), 200) for i in range(4)],
        # A missing pickup zone is not a route.
        *[_trip(None, 20, D(2024, 1, 10 + i, 8), 15) for i in range(5)],
    ]
    clean = T.clean_trips(trips_of(*rows))
    got = sorted(tuple(r) for r in rankings.zone_pair_speed_trend(clean, k=2).collect())
    # (5, 7) and (10, 20) tie on three trips; the lower pickup id ranks first.
    assert got == [
        (1, 5, 7, "5_7", 3, dt.date(2024, 1, 8), 3, 6.0),
        (2, 10, 20, "10_20", 3, dt.date(2024, 1, 15), 2, 9.0),
        (2, 10, 20, "10_20", 3, dt.date(2024, 1, 22), 1, 4.0),
    ]


def test_busiest_route_rank_counts_only_whole_input(trips_of):
    # Weekly counts 2 + 2 beat a single week of 3: the rank is by trips over the whole input.
    rows = [_trip(3, 4, D(2024, 2, 5, 8), 15), _trip(3, 4, D(2024, 2, 6, 8), 15),
            _trip(3, 4, D(2024, 2, 12, 8), 15), _trip(3, 4, D(2024, 2, 13, 8), 15),
            *[_trip(8, 9, D(2024, 2, 5 + i, 8), 15) for i in range(3)]]
    got = rankings.zone_pair_speed_trend(T.clean_trips(trips_of(*rows)), k=1).collect()
    assert {(r["pickup_location_id"], r["route_trips"]) for r in got} == {(3, 4)}
    assert sorted(r["trips"] for r in got) == [2, 2]
