"""How the fleet is used: cabs occupied at once, rides that sharing would save, and what a zone is worth to a cab."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline import schema
from tripline.functions import columns as C
from tripline.operators import duplicates as D
from tripline.operators import trips as T

HOUR = 3_600_000_000  # microseconds


def fleet_occupancy(trips: DataFrame, start: str = schema.PERIOD_START, end: str = schema.PERIOD_END) -> DataFrame:
    """Per hour of ``[start, end)``: the most cabs occupied at one moment, and their mean over the hour.

    A cab is occupied from pickup up to, but not including, drop-off; only
    plausible trips count, so a trip reaches into four hours at most. Its part
    in each hour becomes one step up and one down. Steps at the same moment are
    summed before anything is put in order, so the busiest hour has as many rows
    as it has different moments, however many trips there are. Both bounds are whole hours.
    """
    slots = F.sequence(F.lit(0).cast("long"), F.floor((C.elapsed_micros(C.ntz(start), C.ntz(end)) - 1) / HOUR))
    hours = trips.sparkSession.range(1).select(F.explode(slots).alias("slot"))
    since, until = (C.elapsed_micros(C.ntz(start), c) for c in ("pickup_datetime", "dropoff_datetime"))
    ridden = T.filter_plausible(trips).select(since.alias("since"), until.alias("until"))
    parts = ridden.select("since", "until", F.explode(F.sequence(
        F.floor(F.col("since") / HOUR), F.floor((F.col("until") - 1) / HOUR))).alias("slot"))
    begins = F.greatest(F.col("since") - F.col("slot") * HOUR, F.lit(0))
    ends = F.least(F.col("until") - F.col("slot") * HOUR, F.lit(HOUR))
    steps = parts.select("slot", F.inline(F.array(
        F.struct(begins.alias("moment"), F.lit(1).alias("step")), F.struct(ends.alias("moment"), F.lit(-1).alias("step")))))
    moments = steps.groupBy("slot", "moment").agg(F.sum("step").alias("step"))
    occupied = F.sum("step").over(Window.partitionBy("slot").orderBy("moment"))
    by_hour = moments.withColumn("occupied", occupied).groupBy("slot").agg(
        F.max("occupied").alias("peak"), (F.sum(F.col("step") * (HOUR - F.col("moment"))) / HOUR).alias("mean"))
    return hours.join(by_hour, "slot", "left").select(
        (C.ntz(start) + F.make_dt_interval(hours=F.col("slot").cast("int"))).alias("hour_start"),
        F.coalesce("peak", F.lit(0)).cast("long").alias("peak_cabs"), F.coalesce("mean", F.lit(0.0)).alias("mean_cabs"))


def shared_rides(trips: DataFrame, wait_mins: float = 5.0, max_passengers: int = 2) -> DataFrame:
    """Per directed route: trips of small parties, and the most rides that pairing them would save.

    Two trips of a route can share a cab if their pickups are at most
    ``wait_mins`` apart. In a run of pickups without a longer pause every trip
    pairs with its neighbour, so a run of n trips saves n // 2 rides, and no pair spans two runs.
    Pickups in one slice of ``wait_mins`` always belong to one run. A route therefore
    collapses to a count and two times per slice before its runs are found.
    """
    if wait_mins < 0:
        raise ValueError("wait_mins must not be negative")
    route, wait = ["pickup_location_id", "dropoff_location_id"], round(wait_mins * 60_000_000)
    at = C.elapsed_micros(C.ntz(schema.PERIOD_START), "pickup_datetime")
    small = trips.where(F.col(route[0]).isNotNull() & F.col(route[1]).isNotNull()
                        & (F.col("passenger_count") <= max_passengers)).select(*route, at.alias("at"))
    slices = small.groupBy(*route, F.expr(f"at - pmod(at, {max(wait, 1)})").alias("slice")).agg(
        F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    in_order = Window.partitionBy(*route).orderBy("slice")
    paused = F.coalesce(F.col("first") - F.lag("last").over(in_order) > wait, F.lit(True))
    runs = slices.withColumn("paused", paused.cast("long")).withColumn("run", F.sum("paused").over(in_order))
    return runs.groupBy(*route, "run").agg(F.sum("n").alias("n")).groupBy(*route).agg(
        F.sum("n").alias("trips"), F.sum(F.floor(F.col("n") / 2)).alias("saved_rides"))


def zone_onward_value(clean: DataFrame, onward: float = 0.9) -> DataFrame:
    """Per pickup zone: trips, their mean amount, and what a cab starting there earns on this and its next trips.

    Each following trip counts ``onward`` times the one before; it starts
    where the last one ended and is an average trip of that zone. A zone in which no trip starts is worth 0.
    Trips are first summed per pair of zones. These sums, at most the square of the number of
    zones whatever the number of trips, are then solved together in one task.
    """
    if not 0 <= onward < 1:
        raise ValueError("onward must be at least 0 and below 1")
    amount = F.col("total_amount")
    counted = clean.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
                          & ~F.isnan(amount) & (F.abs(amount) < float("inf")))
    flows = counted.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count("*").alias("n"), F.sum(amount).alias("amount"))

    def solve(pairs: pd.DataFrame) -> pd.DataFrame:
        zones, start = np.unique(pairs["pickup_location_id"], return_inverse=True)
        trips = np.bincount(start, pairs["n"])
        mean = np.bincount(start, pairs["amount"]) / trips
        goes_on = pairs["dropoff_location_id"].isin(zones).to_numpy()
        start, stop = start[goes_on], np.searchsorted(zones, pairs["dropoff_location_id"][goes_on])
        share = onward * pairs["n"].to_numpy()[goes_on] / trips[start]
        value, change = mean, np.inf
        # Each step shrinks the error by the factor ``onward``.
        while change > 1e-13 * (1 - onward) * np.abs(value).max():
            after = mean + np.bincount(start, share * value[stop], len(zones))
            stuck, change, value = change, np.abs(after - value).max(), after
            if change >= stuck:  # only rounding is left
                break
        return pd.DataFrame({"zone_id": zones, "trips": trips.astype("int64"), "mean_amount": mean, "onward_value": value})

    return flows.groupBy().applyInPandas(solve, "zone_id int, trips long, mean_amount double, onward_value double")


# DuckDB reference SQL ---------------------------------------------------------

FLEET_OCCUPANCY_SQL = f"""
WITH ridden AS (SELECT pickup_datetime AS p, dropoff_datetime AS d FROM ({D.DEDUPLICATED_TRIPS_SQL})
    WHERE trip_duration_mins > 0 AND trip_duration_mins < {schema.MAX_PLAUSIBLE_MINS}),
hours AS (SELECT unnest(generate_series(TIMESTAMP '{schema.PERIOD_START}',
    TIMESTAMP '{schema.PERIOD_END}' - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h),
parts AS (SELECT h, greatest(p, h) AS s, least(d, h + INTERVAL 1 HOUR) AS e
    FROM hours JOIN ridden ON p < h + INTERVAL 1 HOUR AND d > h),
moments AS (SELECT a.h, a.s, count(*) AS cabs
    FROM (SELECT DISTINCT h, s FROM parts) AS a JOIN parts AS b ON a.h = b.h AND b.s <= a.s AND b.e > a.s GROUP BY 1, 2)
SELECT h AS hour_start, coalesce((SELECT max(cabs) FROM moments AS m WHERE m.h = hours.h), 0) AS peak_cabs,
    coalesce((SELECT sum(epoch_us(e) - epoch_us(s)) / 3.6e9 FROM parts WHERE parts.h = hours.h), 0) AS mean_cabs
FROM hours
"""

SHARED_RIDES_SQL = f"""
WITH small AS (SELECT pickup_location_id, dropoff_location_id, pickup_datetime AS p,
        coalesce(p - lag(p) OVER (PARTITION BY pickup_location_id, dropoff_location_id ORDER BY pickup_datetime)
            > INTERVAL 5 MINUTE, true) AS paused
    FROM ({D.DEDUPLICATED_TRIPS_SQL})
    WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL AND passenger_count <= 2),
runs AS (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY pickup_location_id, dropoff_location_id ORDER BY p) AS run
    FROM small)
SELECT pickup_location_id, dropoff_location_id, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS saved_rides
FROM (SELECT pickup_location_id, dropoff_location_id, run, count(*) AS n FROM runs GROUP BY ALL) GROUP BY ALL
"""
