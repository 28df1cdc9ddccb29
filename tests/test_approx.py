"""Approximate statistics against brute-force exact answers on the test tables."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

import pytest

from tripline.operators import marts
from tripline.operators import trips as T
from tripline.plans import jobs


def rank_ok(sorted_vals, value, q, tol=0.01):
    """Whether ``value`` has an ascending rank within tol * n of the exact rank q * n."""
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, value) + 1
    hi = bisect.bisect_right(sorted_vals, value)
    target = q * n
    return lo - tol * n - 1 <= target <= hi + tol * n


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_dropoff_zones_within_five_percent(spark, root):
    got = {r.zone_id: r.distinct_dropoff_zones for r in jobs.approx_distinct_routes_per_zone(spark, root).collect()}
    exact = defaultdict(set)
    for r in jobs.clean_trips(spark, root).select("pickup_location_id", "dropoff_location_id").collect():
        if r.pickup_location_id is not None:
            exact[r.pickup_location_id].add(r.dropoff_location_id)
    assert set(got) == set(exact)
    for z, ids in exact.items():
        n = len({i for i in ids if i is not None})
        assert abs(got[z] - n) <= 0.05 * n and (n == 0 or got[z] >= 1)


def test_duration_quantiles_by_route(spark, root):
    out = {(r.route_key, r.pickup_location_id, r.dropoff_location_id): r
           for r in jobs.approx_duration_quantiles_by_route(spark, root).collect()}
    routes = {(r.route_key, r.pickup_location_id, r.dropoff_location_id): r.total_trips
              for r in jobs.route_efficiency(spark, root).collect()}
    assert {k: v.total_trips for k, v in out.items()} == routes
    vals = defaultdict(list)
    for r in T.per_trip_pace(jobs.enriched(spark, root)).collect():
        vals[(r.route_key, r.pickup_location_id, r.dropoff_location_id)].append(r.trip_duration_mins)
    for k, r in out.items():
        v = sorted(vals[k])
        assert rank_ok(v, r.median_duration_mins, 0.5) and rank_ok(v, r.p90_duration_mins, 0.9)


def test_pace_quantiles_by_zone(spark, root):
    vals = defaultdict(list)
    for r in jobs.per_trip_pace(spark, root).collect():
        if r.pickup_location_id is not None:
            vals[r.pickup_location_id].append(r.pace)
    out = jobs.approx_pace_quantiles_by_zone(spark, root).collect()
    assert {r.zone_id for r in out} == set(vals)
    for r in out:
        v = sorted(vals[r.zone_id])
        assert r.trips == len(v)
        assert rank_ok(v, r.median_pace, 0.5) and rank_ok(v, r.p90_pace, 0.9)


def test_tip_pct_quartiles(spark, root):
    e = jobs.enriched(spark, root)
    vals, counts = defaultdict(list), defaultdict(int)
    for r in T.filter_payment(e).select(*marts.TIP_KEYS, "tip_pct").collect():
        key = (r.payment_type_desc, r.time_of_day)
        counts[key] += 1
        if r.tip_pct is not None and not math.isnan(r.tip_pct):
            vals[key].append(r.tip_pct)
    for r in jobs.approx_tip_pct_percentiles(spark, root).collect():
        key = (r.payment_type_desc, r.time_of_day)
        v = sorted(vals[key])
        assert r.total_trips == counts[key]
        for value, q in ((r.p25_tip_pct, 0.25), (r.p50_tip_pct, 0.5), (r.p75_tip_pct, 0.75)):
            assert rank_ok(v, value, q)
