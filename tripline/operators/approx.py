"""Approximate distinct counts and quantiles with mergeable sketches.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna summaries) are built per task and merged after the
shuffle, so their memory per group is bounded by the sketch size, not by the
number of trips in the group - a zone holding a third of all trips costs the
same as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline import schema
from tripline.functions import columns as C
from tripline.functions import measures as M
from tripline.operators import marts
from tripline.operators import trips as T

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most 1/accuracy of the group size (0.1% here).
QUANTILE_ACCURACY = 1_000


def approx_distinct_routes_per_zone(clean: DataFrame, method: str = "pairs", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Number of distinct non-NULL drop-off zones reached from each pickup zone.

    ``method='pairs'`` (the default) counts exactly: the distinct (pickup,
    drop-off) pairs are bounded by the zone lookup squared, so partial
    aggregation shrinks every task to at most that many rows before the
    shuffle, whatever the number of trips. ``method='sketch'`` uses
    HyperLogLog++ with relative error ``rsd``, for id domains too large to
    pair up; Spark's sketch has no sparse mode, so at a few dozen distinct
    values one register collision already costs several percent.
    """
    trips = clean.where(F.col("pickup_location_id").isNotNull())
    if method == "sketch":
        return (trips.groupBy(F.col("pickup_location_id").alias("zone_id"))
                .agg(F.approx_count_distinct("dropoff_location_id", rsd).alias("distinct_dropoff_zones")))
    pairs = trips.select(F.col("pickup_location_id").alias("zone_id"), "dropoff_location_id").distinct()
    return pairs.groupBy("zone_id").agg(F.count("dropoff_location_id").alias("distinct_dropoff_zones"))


def approx_duration_quantiles_by_route(enriched: DataFrame, max_mins: float = schema.MAX_PLAUSIBLE_MINS,
                                       min_trips: int = schema.MIN_ROUTE_TRIPS,
                                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th-percentile duration for each route of the route mart.

    As in the route mart, plausibility is applied inside the aggregates so
    that each row's duration is computed once.
    """
    plausible = F.coalesce(T.plausible_condition(max_mins), F.lit(False))
    q = F.percentile_approx(F.when(plausible, F.col("trip_duration_mins")), [0.5, 0.9], accuracy)
    agg = (enriched.groupBy("pickup_location_id", "dropoff_location_id")
           .agg(F.count_if(plausible).alias("total_trips"), q.alias("q"))
           .withColumn("route_key", C.route_key("pickup_location_id", "dropoff_location_id")))
    return agg.where(F.col("total_trips") >= min_trips).select(
        *marts.ROUTE_KEYS, "total_trips", F.col("q")[0].alias("median_duration_mins"),
        F.col("q")[1].alias("p90_duration_mins"))


def approx_pace_quantiles_by_zone(enriched: DataFrame, max_mins: float = schema.MAX_PLAUSIBLE_MINS,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th-percentile pace per pickup zone over plausible trips (the per-trip pace rows).

    Plausibility is applied inside the aggregates, so each row's duration is
    computed once; zones without plausible trips are dropped afterwards.
    """
    plausible = F.coalesce(T.plausible_condition(max_mins), F.lit(False))
    pace = C.trip_pace("trip_duration_mins", "trip_distance")
    q = F.percentile_approx(F.when(plausible, pace), [0.5, 0.9], accuracy)
    agg = (enriched.where(F.col("pickup_location_id").isNotNull())
           .groupBy(F.col("pickup_location_id").alias("zone_id"))
           .agg(F.count_if(plausible).alias("trips"), q.alias("q"))
           .where(F.col("trips") > 0))
    return agg.select("zone_id", "trips", F.col("q")[0].alias("median_pace"), F.col("q")[1].alias("p90_pace"))


def approx_tip_pct_percentiles(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quartiles of tip percentage per payment label and time of day, card and cash trips; NaN is skipped."""
    tip = F.col("tip_pct")
    q = F.percentile_approx(F.when(~F.isnan(tip), tip), [0.25, 0.5, 0.75], accuracy)
    agg = T.filter_payment(enriched).groupBy(*marts.TIP_KEYS).agg(M.row_count().alias("total_trips"), q.alias("q"))
    return agg.select(*marts.TIP_KEYS, "total_trips", F.col("q")[0].alias("p25_tip_pct"),
                      F.col("q")[1].alias("p50_tip_pct"), F.col("q")[2].alias("p75_tip_pct"))
