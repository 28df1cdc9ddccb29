"""Top-k and ranking reports.

Ranks are computed on aggregated rows only. A global top-k uses
``orderBy().limit(k)``, which Spark runs as a per-partition top-k followed by
a merge of at most k rows per partition, so no task ever holds more than
k rows of the ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline import schema
from tripline.functions import columns as C
from tripline.functions import measures as M
from tripline.functions import sqltext as S
from tripline.operators import marts
from tripline.operators import revenue as R
from tripline.operators import trips as T
from tripline.session import checkpoint_root


def _numbered(top: DataFrame, order: list) -> DataFrame:
    # ``top`` already holds at most k rows, so a window without partitions is cheap here.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_revenue_zones(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k pickup zones with the highest total revenue, ties by zone id; zones with NULL revenue are not ranked."""
    zones = (R.zone_revenue(clean).where(F.col("zone_id").isNotNull() & F.col("total_revenue").isNotNull())
             .select("zone_id", "total_trips", "total_revenue"))
    order = [F.desc("total_revenue"), F.asc("zone_id")]
    top = zones.orderBy(*order).limit(k)
    return _numbered(top, order).select("rank", "zone_id", "total_trips", "total_revenue")


def zone_hour_ranking(clean: DataFrame) -> DataFrame:
    """Rank the pickup hours of each zone by revenue; equal revenues share a rank, NULL revenue ranks last."""
    hourly = (clean.where(F.col("pickup_location_id").isNotNull())
              .groupBy(F.col("pickup_location_id").alias("zone_id"), "pickup_hour")
              .agg(M.row_count().alias("total_trips"), M.sum_r2("total_amount").alias("total_revenue")))
    w = Window.partitionBy("zone_id").orderBy(F.desc_nulls_last("total_revenue"))
    return hourly.withColumn("hour_rank", F.rank().over(w).cast("int"))


def slowest_routes_top(routes: DataFrame, k: int = 20) -> DataFrame:
    """The first k rows of the route mart in its order, numbered 1 to k."""
    order = [F.desc_nulls_last("mins_per_mile")] + [F.asc(c) for c in marts.ROUTE_KEYS]
    top = routes.orderBy(*order).limit(k)
    return _numbered(top, order).select("rank", *[c for c in routes.columns])


def top_routes_per_zone(clean: DataFrame, k: int = 5) -> DataFrame:
    """For each pickup zone, its k most frequent drop-off zones (ties by drop-off id), ranked 1 to k."""
    pairs = (clean.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
             .groupBy("pickup_location_id", "dropoff_location_id").agg(M.row_count().alias("trips")))
    w = Window.partitionBy("pickup_location_id").orderBy(F.desc("trips"), F.asc("dropoff_location_id"))
    return (pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("pickup_location_id", "rank", "dropoff_location_id", "trips"))


def zone_pair_speed_trend(clean: DataFrame, k: int = 10,
                          max_mins: float = schema.MAX_PLAUSIBLE_MINS) -> DataFrame:
    """Weekly mean pace (minutes per mile) of the k directed routes with the most plausible trips.

    A route is a (pickup, drop-off) zone pair with both ids known; a trip is
    plausible under the route mart's rule, applied inside the aggregates so
    the duration is evaluated once per row. Busiest means most plausible
    trips over the whole input, ties by pickup then drop-off id. Weeks start
    on Monday of the pickup date. Each row gives the route's rank, the week,
    that week's plausible trips and the mean of their per-trip paces.

    The trips are scanned and shuffled once, as partial sums per route and
    week. Those aggregated rows (at most one per route and week) are
    checkpointed, so the route totals, the top k and the final join read them
    instead of scanning the trips a second time; the top k - at most k rows -
    are joined back by broadcast.
    """
    checkpoint_root(clean.sparkSession)
    plausible = F.coalesce(T.plausible_condition(max_mins), F.lit(False))
    pace = F.when(plausible, C.trip_pace("trip_duration_mins", "trip_distance"))
    weekly = (clean.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
              .groupBy("pickup_location_id", "dropoff_location_id", C.week_start("pickup_date").alias("week_start"))
              .agg(F.count_if(plausible).alias("trips"), M.ratio_mean_r2(pace).alias("mins_per_mile"))
              .where(F.col("trips") > 0)
              .checkpoint())
    order = [F.desc("route_trips"), F.asc("pickup_location_id"), F.asc("dropoff_location_id")]
    busiest = (weekly.groupBy("pickup_location_id", "dropoff_location_id")
               .agg(F.sum("trips").alias("route_trips")).orderBy(*order).limit(k))
    ranked = _numbered(busiest, order)
    route = C.route_key("pickup_location_id", "dropoff_location_id").alias("route_key")
    return (weekly.join(F.broadcast(ranked), ["pickup_location_id", "dropoff_location_id"])
            .select("rank", "pickup_location_id", "dropoff_location_id", route, "route_trips", "week_start",
                    "trips", "mins_per_mile"))


# DuckDB reference SQL ---------------------------------------------------------

TOP_REVENUE_ZONES_SQL = f"""
WITH z AS (SELECT pickup_location_id AS zone_id, count(*) AS total_trips, {S.sum_r2('total_amount')} AS total_revenue
           FROM ({T.CLEAN_TRIPS_SQL}) AS c WHERE pickup_location_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, zone_id) AS INTEGER) AS rank, zone_id, total_trips,
    total_revenue
FROM z WHERE total_revenue IS NOT NULL
ORDER BY total_revenue DESC, zone_id LIMIT 10
"""

ZONE_HOUR_RANKING_SQL = f"""
WITH z AS (SELECT pickup_location_id AS zone_id, pickup_hour, count(*) AS total_trips,
                  {S.sum_r2('total_amount')} AS total_revenue
           FROM ({T.CLEAN_TRIPS_SQL}) AS c WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY zone_id ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS hour_rank
FROM z
"""

SLOWEST_ROUTES_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mins_per_mile DESC NULLS LAST, route_key, pickup_location_id,
                                        dropoff_location_id) AS INTEGER) AS rank, *
FROM ({marts.ROUTE_EFFICIENCY_SQL}) AS r
ORDER BY rank LIMIT 20
"""

TOP_ROUTES_PER_ZONE_SQL = f"""
WITH p AS (SELECT pickup_location_id, dropoff_location_id, count(*) AS trips
           FROM ({T.CLEAN_TRIPS_SQL}) AS c
           WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY pickup_location_id ORDER BY trips DESC, dropoff_location_id)
                     AS INTEGER) AS rank FROM p)
SELECT pickup_location_id, rank, dropoff_location_id, trips FROM r WHERE rank <= 5
"""

ZONE_PAIR_SPEED_TREND_SQL = f"""
WITH w AS (SELECT pickup_location_id, dropoff_location_id, CAST(date_trunc('week', pickup_date) AS DATE) AS week_start,
                  count(*) AS trips, {S.ratio_mean_r2('trip_duration_mins / trip_distance')} AS mins_per_mile
           FROM ({T.CLEAN_TRIPS_SQL}) AS c
           WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
             AND trip_distance > 0 AND trip_duration_mins > 0 AND trip_duration_mins < 180
           GROUP BY 1, 2, 3),
r AS (SELECT pickup_location_id, dropoff_location_id, sum(trips) AS route_trips FROM w GROUP BY 1, 2
      ORDER BY route_trips DESC, pickup_location_id, dropoff_location_id LIMIT 10),
n AS (SELECT CAST(row_number() OVER (ORDER BY route_trips DESC, pickup_location_id, dropoff_location_id)
                  AS INTEGER) AS rank, * FROM r)
SELECT n.rank, w.pickup_location_id, w.dropoff_location_id,
    CAST(w.pickup_location_id AS VARCHAR) || '_' || CAST(w.dropoff_location_id AS VARCHAR) AS route_key,
    n.route_trips, w.week_start, w.trips, w.mins_per_mile
FROM w JOIN n USING (pickup_location_id, dropoff_location_id)
"""
