"""Forecasts learned from earlier trips: demand per zone and hour, and how long a trip will take."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline import schema
from tripline.functions import columns as C
from tripline.operators import trips as T

HOURS = 168
#: Length in miles of a distance band of the duration curve, and where the last, open band starts.
BAND_MILES, LAST_MILES = 0.5, 20.0
#: Minutes that are assumed when there is no earlier trip to learn from.
UNKNOWN_MINS = 15.0


def zone_demand_forecast(clean: DataFrame, cutoff: str = "2024-03-25 00:00:00", start: str = schema.PERIOD_START,
                         prior_trips: float = 50.0) -> DataFrame:
    """Forecast and actual trips per pickup zone for each of the 168 hours from ``cutoff``.

    Only pickups in ``[start, cutoff)`` are learned from. All zones together show how demand moves over the
    week, and a zone's total how large it is. That expectation counts like ``prior_trips`` trips; a zone's own trips
    at that weekday and hour move the forecast away from it, the more of them there are. Every zone with
    an earlier trip has a row for every hour. Trips without a pickup zone are left out.
    """
    weeks = (dt.datetime.fromisoformat(cutoff) - dt.datetime.fromisoformat(start)) / dt.timedelta(weeks=1)
    since = C.elapsed_micros(C.ntz(cutoff), "pickup_datetime")
    hour = F.floor(since / 3_600_000_000)  # negative before the cutoff, which starts slot 0 of the week
    counts = clean.where(F.col("pickup_location_id").isNotNull() & (hour < HOURS)).groupBy(
        F.col("pickup_location_id").alias("zone_id"), F.pmod(hour, F.lit(HOURS)).alias("slot")).agg(
        F.count(F.when(hour < 0, 1)).alias("n"), F.count(F.when(hour >= 0, 1)).alias("actual_trips"))
    # At most 168 rows per zone from here on.
    zones = counts.groupBy("zone_id").agg(F.sum("n").alias("of_zone")).where("of_zone > 0")
    slots = counts.groupBy("slot").agg(F.sum("n").alias("of_slot"))
    share = slots.withColumn("share", F.col("of_slot") / F.sum("of_slot").over(Window.partitionBy(F.lit(1)))).select(
        "slot", "share")
    grid = zones.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOURS - 1).cast("long"))))
    cells = grid.join(counts, ["zone_id", "slot"], "left").join(share, "slot", "left")
    expected = F.col("of_zone") * F.coalesce("share", F.lit(0.0)) / weeks
    n = F.coalesce("n", F.lit(0))
    forecast = F.when(expected > 0, (n + prior_trips) / (weeks + prior_trips / expected)).otherwise(0.0)
    return cells.select("zone_id", (C.ntz(cutoff) + F.make_dt_interval(hours=F.col("slot").cast("int"))).alias("hour_start"),
                        F.coalesce("actual_trips", F.lit(0).cast("long")).alias("actual_trips"),
                        forecast.alias("forecast_trips"))


def _shrunk_factor(past: DataFrame, keys: list[str], name: str, ratio: Column, weight: float) -> DataFrame:
    """Per group of ``keys``: its median ``ratio``, drawn towards 1 as if ``weight`` more trips had that."""
    n = F.count("*")
    # Hundredths, so that a median holds few different values however many trips there are.
    middle = F.median(F.round(F.least(ratio, F.lit(100.0)), 2))
    return past.groupBy(*keys).agg(((n * middle + weight) / (n + weight)).alias(name))


def trip_duration_estimate(enriched: DataFrame, cutoff: str = "2024-03-01 00:00:00", weight: float = 1000.0) -> DataFrame:
    """Every plausible trip from ``cutoff`` on with the minutes it was expected to take at pickup.

    Trips before ``cutoff`` give a curve of the median duration over the distance, with one knot per
    half mile. Two factors correct it, for the hour of day on workdays or weekends and for the
    directed pair of zones. Missing and unseen zones count as average ones. A factor from few
    trips stays near 1: ``weight`` is the number of trips at which it goes half the way.
    """
    band = F.floor(F.least(F.col("trip_distance"), F.lit(LAST_MILES)) / BAND_MILES)
    weekend = F.weekday("pickup_datetime") >= 5
    trips = T.filter_plausible(enriched).select(
        "pickup_datetime", "pickup_location_id", "dropoff_location_id", "trip_distance", "trip_duration_mins",
        band.alias("band"), F.hour("pickup_datetime").alias("hour"), weekend.alias("weekend"))
    past = trips.where(F.col("pickup_datetime") < C.ntz(cutoff))
    medians = past.groupBy("band").agg(F.median("trip_duration_mins").alias("y"))
    bands = enriched.sparkSession.range(int(LAST_MILES / BAND_MILES) + 1).withColumnRenamed("id", "band")
    order = Window.partitionBy(F.lit(1)).orderBy("band")  # 41 rows
    known = F.coalesce("y", F.last("y", True).over(order),
                       F.first("y", True).over(order.rowsBetween(0, Window.unboundedFollowing)), F.lit(UNKNOWN_MINS))
    knots = bands.join(medians, "band", "left").select("band", known.alias("y"), ((F.col("band") + 0.5) * BAND_MILES).alias("x"))
    curve = knots.withColumns({f"{c}_{side}": f(c).over(order) for c in "xy"
                               for side, f in (("before", F.lag), ("after", F.lead))})

    def towards(side: str) -> Column:
        """Minutes on the line to the knot on that side; those of the own knot if there is none."""
        part = (F.col("trip_distance") - F.col("x")) / (F.col(f"x_{side}") - F.col("x"))
        return F.coalesce(F.col("y") + (F.col(f"y_{side}") - F.col("y")) * part, F.col("y"))

    minutes = F.when(F.col("trip_distance") >= LAST_MILES, F.col("y")).when(
        F.col("trip_distance") < F.col("x"), towards("before")).otherwise(towards("after"))

    def on_curve(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(curve), "band").select(*rows.columns, minutes.alias("curve"))

    learned = on_curve(past).withColumn("ratio", F.col("trip_duration_mins") / F.col("curve"))
    by_hour = _shrunk_factor(learned, ["weekend", "hour"], "of_hour", F.col("ratio"), weight)
    route = ["pickup_location_id", "dropoff_location_id"]
    by_route = _shrunk_factor(learned.dropna(subset=route), route, "of_route", F.col("ratio"), weight)
    coming = on_curve(trips.where(F.col("pickup_datetime") >= C.ntz(cutoff)))
    one = F.lit(1.0)
    return coming.join(F.broadcast(by_hour), ["weekend", "hour"], "left").join(by_route, route, "left").select(
        "pickup_datetime", *route, "trip_distance", "trip_duration_mins",
        (F.col("curve") * F.coalesce("of_hour", one) * F.coalesce("of_route", one)).alias("estimated_mins"))
