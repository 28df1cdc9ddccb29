"""The three marts: revenue by zone, tipping, and route efficiency.

Each mart is split into *partials* (additive per-group sums and counts, plus
min/max) and a *finish* step that turns partials into the published
two-decimal measures. A batch build is ``finish(partials(enriched))`` - one
hash aggregate with map-side partial aggregation, so a busy pickup zone is
collapsed inside each task before the shuffle. The incremental and
streaming refreshes keep the same partials as state and merge new batches
into them, which is why they end with exactly the rows a full rebuild gives.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline import schema
from tripline.functions import columns as C
from tripline.functions import measures as M
from tripline.functions import sqltext as S
from tripline.operators import trips as T

REVENUE_KEYS = ("zone_id", "pickup_hour", "pickup_day")
TIP_KEYS = ("payment_type_desc", "time_of_day")
ROUTE_KEYS = ("route_key", "pickup_location_id", "dropoff_location_id")


def sort_by_measure(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Full sort on one measure, descending with NULLs last, ties broken by the keys ascending."""
    return df.orderBy(F.desc_nulls_last(measure), *[F.asc(k) for k in keys])


def _merge(df: DataFrame, keys: Sequence[str], sums: Iterable[str], mins: Iterable[str] = (),
           maxs: Iterable[str] = ()) -> DataFrame:
    aggs = [F.sum(c).alias(c) for c in sums] + [F.min(c).alias(c) for c in mins] + [F.max(c).alias(c) for c in maxs]
    return df.groupBy(*keys).agg(*aggs)


# Revenue mart ---------------------------------------------------------------

REVENUE_SUMS = ("total_trips", "revenue_cents", "revenue_n")


def revenue_partials(enriched: DataFrame, keys: Sequence[str] = REVENUE_KEYS) -> DataFrame:
    """Per (pickup zone, hour, weekday): row count, sum of total_amount in hundredths, non-NULL count."""
    return (enriched.withColumnRenamed("pickup_location_id", "zone_id")
            .groupBy(*keys)
            .agg(M.row_count().alias("total_trips"),
                 F.sum(M.cents("total_amount")).alias("revenue_cents"),
                 F.count("total_amount").alias("revenue_n")))


def merge_revenue_partials(partials: DataFrame, keys: Sequence[str] = REVENUE_KEYS) -> DataFrame:
    """Combine revenue partials of several batches into one row per group."""
    return _merge(partials, keys, REVENUE_SUMS)


def revenue_from_partials(partials: DataFrame, keys: Sequence[str] = REVENUE_KEYS) -> DataFrame:
    """Revenue measures from partials: total, mean of non-NULL totals, and total per trip."""
    cents, n, trips = F.col("revenue_cents"), F.col("revenue_n"), F.col("total_trips")
    return partials.select(
        *keys, trips.alias("total_trips"),
        (cents / 100 + F.lit(0.0)).alias("total_revenue"),
        M.mean_from_parts(cents, n).alias("avg_revenue_per_trip"),
        M.mean_from_parts(cents, trips).alias("revenue_per_trip"),
    )


def revenue_by_zone(enriched: DataFrame, sort: bool = True) -> DataFrame:
    """Revenue mart: trips and revenue per pickup zone, hour and weekday, pooled over weeks.

    Largest revenue first (unsorted with ``sort=False``, as for a table that
    is sorted when read); a NULL zone is its own group.
    """
    mart = revenue_from_partials(revenue_partials(enriched))
    return sort_by_measure(mart, "total_revenue", REVENUE_KEYS) if sort else mart


# Tip mart -------------------------------------------------------------------

TIP_SUMS = ("total_trips", "tip_pct_cents", "tip_pct_n", "tip_amount_cents", "tip_amount_n")


def tip_partials(enriched: DataFrame, keys: Sequence[str] = TIP_KEYS) -> DataFrame:
    """Per payment label and time of day: counts, sums in hundredths and extremes of tip_pct."""
    return enriched.groupBy(*keys).agg(
        M.row_count().alias("total_trips"),
        F.sum(M.cents("tip_pct")).alias("tip_pct_cents"), F.count("tip_pct").alias("tip_pct_n"),
        F.sum(M.cents("tip_amount")).alias("tip_amount_cents"), F.count("tip_amount").alias("tip_amount_n"),
        F.min("tip_pct").alias("min_tip_pct"), F.max("tip_pct").alias("max_tip_pct"),
    )


def merge_tip_partials(partials: DataFrame, keys: Sequence[str] = TIP_KEYS) -> DataFrame:
    """Combine tip partials of several batches."""
    return _merge(partials, keys, TIP_SUMS, mins=("min_tip_pct",), maxs=("max_tip_pct",))


def tip_from_partials(partials: DataFrame, keys: Sequence[str] = TIP_KEYS) -> DataFrame:
    """Tip measures from partials. A NaN tip_pct makes its group's mean NaN."""
    return partials.select(
        *keys, F.col("total_trips"),
        M.mean_from_parts(F.col("tip_pct_cents"), F.col("tip_pct_n")).alias("avg_tip_pct"),
        M.mean_from_parts(F.col("tip_amount_cents"), F.col("tip_amount_n")).alias("avg_tip_amount"),
        F.col("min_tip_pct"), F.col("max_tip_pct"),
    )


def tip_analysis(enriched: DataFrame, labels: Iterable[str] | None = schema.TIP_PAYMENT_LABELS,
                 sort: bool = True) -> DataFrame:
    """Tip mart: tipping per payment label and time of day, highest mean tip percentage first.

    ``labels`` restricts the payment labels (card and cash by default); None keeps all.
    """
    trips = enriched if labels is None else T.filter_payment(enriched, labels)
    mart = tip_from_partials(tip_partials(trips))
    return sort_by_measure(mart, "avg_tip_pct", TIP_KEYS) if sort else mart


# Route mart -----------------------------------------------------------------

ROUTE_SUMS = ("total_trips", "distance_cents", "distance_n", "duration_cents", "duration_n",
              "pace_sum", "pace_n", "fare_cents", "fare_n")


def route_partials(enriched: DataFrame, keys: Sequence[str] = ROUTE_KEYS,
                   max_mins: float = schema.MAX_PLAUSIBLE_MINS) -> DataFrame:
    """Per directed route, over plausible trips: counts and sums of distance, duration, pace and amount.

    ``route_key`` is a function of the two zone ids, so the trips are grouped
    by the ids alone (cheap integer keys in the shuffle) and the text key is
    rebuilt on the aggregated rows. Plausibility is applied inside the
    aggregates rather than as a filter: a filter would be pushed below the
    projection and evaluate the duration expression again, while here each
    row's duration is computed once. Routes without plausible trips are
    dropped after the aggregate.
    """
    plausible = F.coalesce(T.plausible_condition(max_mins), F.lit(False))

    def kept(c: Column) -> Column:
        return F.when(plausible, c)

    pace = C.trip_pace("trip_duration_mins", "trip_distance")
    distance, duration, total = F.col("trip_distance"), F.col("trip_duration_mins"), F.col("total_amount")
    id_keys = [k for k in keys if k != "route_key"]
    partials = enriched.groupBy(*id_keys).agg(
        F.count_if(plausible).alias("total_trips"),
        F.sum(kept(M.cents(distance))).alias("distance_cents"), F.count(kept(distance)).alias("distance_n"),
        F.sum(kept(M.cents(duration))).alias("duration_cents"), F.count(kept(duration)).alias("duration_n"),
        F.sum(kept(pace)).alias("pace_sum"), F.count(kept(pace)).alias("pace_n"),
        F.sum(kept(M.cents(total))).alias("fare_cents"), F.count(kept(total)).alias("fare_n"),
    ).where(F.col("total_trips") > 0)
    route = C.route_key("pickup_location_id", "dropoff_location_id").alias("route_key")
    return partials.select(*[route if k == "route_key" else F.col(k) for k in keys], *ROUTE_SUMS)


def merge_route_partials(partials: DataFrame, keys: Sequence[str] = ROUTE_KEYS) -> DataFrame:
    """Combine route partials of several batches."""
    return _merge(partials, keys, ROUTE_SUMS)


def route_from_partials(partials: DataFrame, keys: Sequence[str] = ROUTE_KEYS,
                        min_trips: int = schema.MIN_ROUTE_TRIPS) -> DataFrame:
    """Route measures for routes with at least ``min_trips`` plausible trips."""
    pace: Column = F.when(F.col("pace_n") > 0, F.col("pace_sum") / F.col("pace_n"))
    return partials.where(F.col("total_trips") >= min_trips).select(
        *ROUTE_KEYS, F.col("total_trips"),
        M.mean_from_parts(F.col("distance_cents"), F.col("distance_n")).alias("avg_distance_miles"),
        M.mean_from_parts(F.col("duration_cents"), F.col("duration_n")).alias("avg_duration_mins"),
        C.round2(pace).alias("mins_per_mile"),
        M.mean_from_parts(F.col("fare_cents"), F.col("fare_n")).alias("avg_fare"),
        *[k for k in keys if k not in ROUTE_KEYS],
    )


def route_efficiency(enriched: DataFrame, max_mins: float = schema.MAX_PLAUSIBLE_MINS,
                     min_trips: int = schema.MIN_ROUTE_TRIPS, sort: bool = True) -> DataFrame:
    """Route mart: directed zone pairs with at least ``min_trips`` plausible trips, slowest pace first.

    ``mins_per_mile`` is the mean of each trip's own pace, not a ratio of sums;
    ``avg_fare`` is the mean of total_amount.
    """
    mart = route_from_partials(route_partials(enriched, ROUTE_KEYS, max_mins), ROUTE_KEYS, min_trips)
    return sort_by_measure(mart, "mins_per_mile", ROUTE_KEYS) if sort else mart


def route_efficiency_by_time_of_day(enriched: DataFrame, max_mins: float = schema.MAX_PLAUSIBLE_MINS,
                                    min_trips: int = schema.MIN_ROUTE_TRIPS) -> DataFrame:
    """Route mart split by time-of-day bucket; the trip minimum applies per (route, bucket)."""
    keys = ROUTE_KEYS + ("time_of_day",)
    partials = route_partials(enriched, keys, max_mins)
    return sort_by_measure(route_from_partials(partials, keys, min_trips), "mins_per_mile", keys)


# DuckDB reference SQL ---------------------------------------------------------

REVENUE_BY_ZONE_SQL = f"""
SELECT pickup_location_id AS zone_id, pickup_hour, pickup_day, count(*) AS total_trips,
    {S.sum_r2('total_amount')} AS total_revenue,
    {S.mean_r2('total_amount')} AS avg_revenue_per_trip,
    {S.sum_per_row_r2('total_amount')} AS revenue_per_trip
FROM ({T.ENRICH_TRIPS_SQL}) AS enriched
GROUP BY 1, 2, 3
ORDER BY total_revenue DESC NULLS LAST, zone_id, pickup_hour, pickup_day
"""

_TIP_SELECT = f"""
SELECT payment_type_desc, time_of_day, count(*) AS total_trips,
    {S.mean_r2('tip_pct')} AS avg_tip_pct,
    {S.mean_r2('tip_amount')} AS avg_tip_amount,
    min(tip_pct) AS min_tip_pct, max(tip_pct) AS max_tip_pct
FROM ({T.ENRICH_TRIPS_SQL}) AS enriched
"""

TIP_ANALYSIS_SQL = _TIP_SELECT + """
WHERE payment_type_desc IN ('Credit Card', 'Cash')
GROUP BY 1, 2
ORDER BY avg_tip_pct DESC NULLS LAST, payment_type_desc, time_of_day
"""

TIP_ANALYSIS_ALL_PAYMENTS_SQL = _TIP_SELECT + """
GROUP BY 1, 2
ORDER BY avg_tip_pct DESC NULLS LAST, payment_type_desc, time_of_day
"""

_ROUTE_MEASURES = f"""
    count(*) AS total_trips,
    {S.mean_r2('trip_distance')} AS avg_distance_miles,
    {S.mean_r2('trip_duration_mins')} AS avg_duration_mins,
    {S.ratio_mean_r2('trip_duration_mins / NULLIF(trip_distance, 0)')} AS mins_per_mile,
    {S.mean_r2('total_amount')} AS avg_fare"""

ROUTE_EFFICIENCY_SQL = f"""
SELECT route_key, pickup_location_id, dropoff_location_id, {_ROUTE_MEASURES}
FROM ({T.ENRICH_TRIPS_SQL}) AS enriched
WHERE trip_distance > 0 AND trip_duration_mins > 0 AND trip_duration_mins < 180
GROUP BY 1, 2, 3
HAVING count(*) >= 10
ORDER BY mins_per_mile DESC NULLS LAST, route_key, pickup_location_id, dropoff_location_id
"""

ROUTE_EFFICIENCY_BY_TIME_OF_DAY_SQL = f"""
SELECT route_key, pickup_location_id, dropoff_location_id, {_ROUTE_MEASURES}, time_of_day
FROM ({T.ENRICH_TRIPS_SQL}) AS enriched
WHERE trip_distance > 0 AND trip_duration_mins > 0 AND trip_duration_mins < 180
GROUP BY route_key, pickup_location_id, dropoff_location_id, time_of_day
HAVING count(*) >= 10
ORDER BY mins_per_mile DESC NULLS LAST, route_key, pickup_location_id, dropoff_location_id, time_of_day
"""

# The revenue mart for pickups in February 2024, the period variant's default.
REVENUE_BY_ZONE_FOR_PERIOD_SQL = REVENUE_BY_ZONE_SQL.replace(
    "TIMESTAMP '2024-01-01 00:00:00'", "TIMESTAMP '2024-02-01 00:00:00'").replace(
    "TIMESTAMP '2024-04-01 00:00:00'", "TIMESTAMP '2024-03-01 00:00:00'")
