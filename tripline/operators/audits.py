"""Audits of meter data: surcharges against their rules, unusual fares, and stretches without any trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline import schema
from tripline.functions import columns as C
from tripline.operators import trips as T

#: Least difference in dollars that counts, half a cent.
HALF_CENT = 0.005


def night_surcharge_check(raw: DataFrame, rules: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per vendor and pickup month: trips whose ``extra`` is below or above what the surcharge rules make due.

    Clean trips with an ``extra`` are first counted per vendor, pickup date,
    hour and amount, so the rules meet a few rows per hour and not the trips.
    Each rule is spread over the hours it names and then joined by the hour.
    ``difference`` is the sum of what was charged minus what was due.
    """
    kept = raw.where(T.staging_condition() & F.col("extra").isNotNull() & ~F.isnan("extra"))
    charged = kept.groupBy(F.col("VendorID").alias("vendor_id"), C.calendar_date("tpep_pickup_datetime").alias("day"),
                           C.hour_of_day("tpep_pickup_datetime").alias("hour"), "extra").count()
    last = F.when(F.col("from_hour") > F.col("to_hour"), F.col("to_hour") + 24).otherwise(F.col("to_hour"))
    hours = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(47).cast("long")),
                     lambda h: (h >= F.col("from_hour")) & (h < last))
    by_hour = rules.select("valid_from", "valid_to", "workdays_only", "amount",
                           F.explode(F.transform(hours, lambda h: h % 24)).alias("hour"))
    days = charged.select("day", "hour").distinct().join(
        holidays.select(F.col("holiday_date").alias("day"), F.lit(True).alias("holiday")).distinct(), "day", "left")
    workday = (F.weekday("day") < 5) & F.col("holiday").isNull()
    in_force = (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    due = days.join(by_hour, "hour").where(in_force & (~F.col("workdays_only") | workday)).groupBy("day", "hour").agg(
        F.sum("amount").alias("due"))
    over = F.col("extra") - F.coalesce("due", F.lit(0.0))

    def trips_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return charged.join(due, ["day", "hour"], "left").withColumn("over", over).groupBy(
        "vendor_id", F.date_format("day", "yyyy-MM").alias("pickup_month")).agg(
        F.sum("count").alias("trips"), trips_where(F.col("over") < -HALF_CENT).alias("undercharged"),
        trips_where(F.col("over") > HALF_CENT).alias("overcharged"),
        C.round2(F.sum(F.col("over") * F.col("count"))).alias("difference"))


def usual_fares(trips: DataFrame, keys: list[str], value: str = "fare_amount") -> DataFrame:
    """``(*keys, route_trips, usual_fare)``: each group's number of trips and its exact median of ``value``.

    Equal fares of a group are counted first. Running totals over whole dollars tell in which
    dollar the middle trip lies, and only the fares within that one are put in order.
    A group of any size therefore never has more in one task than its different fares within a dollar.
    """
    dollar = F.floor(F.least(F.col(value), F.lit(1e15)))
    fares = trips.groupBy(*keys, dollar.alias("dollar"), F.col(value).alias("fare")).agg(F.count("*").alias("n"))
    dollars = fares.groupBy(*keys, "dollar").agg(F.sum("n").alias("n"))
    so_far = Window.partitionBy(*keys).orderBy("dollar")
    total = F.sum("n").over(Window.partitionBy(*keys))
    ranked = dollars.select(*keys, "dollar", (F.sum("n").over(so_far) - F.col("n")).alias("before"), "n",
                            total.alias("route_trips"))
    low, high = F.floor((F.col("route_trips") + 1) / 2), F.floor(F.col("route_trips") / 2) + 1
    middle = ranked.where((F.col("before") < high) & (F.col("before") + F.col("n") >= low)).select(
        *[F.col(k).alias(f"of_{k}") for k in keys], F.col("dollar").alias("of_dollar"), "before", "route_trips")
    same = F.col("dollar") == F.col("of_dollar")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"of_{k}"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "dollar").orderBy("fare"))
    placed = fares.join(middle, same).withColumn("upto", upto)
    return placed.groupBy(*keys).agg(
        F.first("route_trips").alias("route_trips"),
        ((F.min(F.when(F.col("upto") >= low, F.col("fare"))) + F.min(F.when(F.col("upto") >= high, F.col("fare")))) / 2)
        .alias("usual_fare"))


def overcharged_trips(enriched: DataFrame, factor: float = 3.0, min_trips: int = 10) -> DataFrame:
    """Plausible trips whose base fare is over ``factor`` times the median of their directed route.

    Only routes with at least ``min_trips`` such trips are judged. Trips with a
    NaN fare are left out; a missing zone is a zone like any other.
    """
    route = ["pickup_location_id", "dropoff_location_id"]
    trips = T.filter_plausible(enriched).where(~F.isnan("fare_amount"))
    usual = usual_fares(trips, route).where(F.col("route_trips") >= min_trips).select(
        *[F.col(k).alias(f"of_{k}") for k in route], "route_trips", "usual_fare")
    same = F.lit(True)
    for k in route:
        same &= F.col(k).eqNullSafe(F.col(f"of_{k}"))
    return trips.join(usual, same & (F.col("fare_amount") - F.lit(factor) * F.col("usual_fare") > 0.001)).select(
        "vendor_id", "pickup_datetime", "dropoff_datetime", *route, "trip_distance", "fare_amount", "route_trips",
        "usual_fare")


def vendor_feed_gaps(raw: DataFrame, start: str = schema.PERIOD_START, end: str = schema.PERIOD_END,
                     min_hours: float = 6.0) -> DataFrame:
    """Stretches of at least ``min_hours`` in ``[start, end)`` without a pickup of a vendor.

    The period is cut into slices of ``min_hours``. Two pickups in one slice are
    closer than that, so the first and last pickup of each slice tell all gaps: a
    vendor's trips collapse to two times per slice before anything is sorted.
    A vendor without a pickup in the period has one gap, the whole period.
    """
    if min_hours <= 0:
        raise ValueError("min_hours must be positive")
    ts, micros = F.col("tpep_pickup_datetime"), int(min_hours * 3_600_000_000)
    inside = (ts >= C.ntz(start)) & (ts < C.ntz(end))
    slices = raw.where("VendorID is not null").groupBy(
        F.col("VendorID").alias("vendor_id"),
        F.when(inside, F.floor(C.elapsed_micros(C.ntz(start), ts) / micros)).alias("slice")).agg(
        F.min(F.when(inside, ts)).alias("first"), F.max(F.when(inside, ts)).alias("last"))
    order = Window.partitionBy("vendor_id").orderBy("slice")  # the row of pickups outside the period goes first
    before = F.struct(F.coalesce(F.lag("last").over(order), C.ntz(start)).alias("gap_start"), F.col("first").alias("gap_end"))
    after = F.when(F.lead("slice").over(order).isNull(), F.struct(
        F.coalesce("last", C.ntz(start)).alias("gap_start"), C.ntz(end).alias("gap_end")))
    gaps = slices.select("vendor_id", F.array(before, after).alias("gaps")).select("vendor_id", F.inline("gaps"))
    length = C.elapsed_micros("gap_start", "gap_end")
    return gaps.where(length >= min_hours * 3_600_000_000).withColumn("gap_hours", length / 3_600_000_000)


# DuckDB reference SQL over trip_records, surcharge_rules and public_holidays.
NIGHT_SURCHARGE_CHECK_SQL = f"""
WITH trips AS (
    SELECT row_number() OVER () AS id, VendorID AS vendor_id, extra, CAST(tpep_pickup_datetime AS DATE) AS day,
        hour(tpep_pickup_datetime) AS hour
    FROM trip_records
    WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0 AND CAST(extra AS VARCHAR) <> 'nan'
      AND tpep_pickup_datetime >= TIMESTAMP '{schema.PERIOD_START}' AND tpep_pickup_datetime < TIMESTAMP '{schema.PERIOD_END}'
), judged AS (
    SELECT t.id, any_value(vendor_id) AS vendor_id, any_value(day) AS day, any_value(extra) AS extra,
        coalesce(sum(amount), 0) AS due
    FROM trips AS t LEFT JOIN surcharge_rules AS r
      ON day >= valid_from AND (valid_to IS NULL OR day < valid_to)
     AND CASE WHEN from_hour > to_hour THEN hour >= from_hour OR hour < to_hour
              ELSE hour >= from_hour AND hour < to_hour END
     AND (NOT workdays_only OR (isodow(day) <= 5 AND day NOT IN (SELECT holiday_date FROM public_holidays)))
    GROUP BY t.id
)
SELECT vendor_id, strftime(day, '%Y-%m') AS pickup_month, count(*) AS trips,
    CAST(count(*) FILTER (extra - due < -0.005) AS BIGINT) AS undercharged,
    CAST(count(*) FILTER (extra - due > 0.005) AS BIGINT) AS overcharged,
    round(sum(extra - due) * 100) / 100 + 0e0 AS difference
FROM judged GROUP BY 1, 2
"""

# DuckDB reference SQL: fares above three times the median of their route. NaN is tested as text, since column
# statistics leave it out and DuckDB skips a numeric test by them.
OVERCHARGED_TRIPS_SQL = f"""
WITH trips AS (
    SELECT *, count(*) OVER route AS route_trips, median(fare_amount) OVER route AS usual_fare
    FROM ({T.FILTER_PLAUSIBLE_SQL}) AS p WHERE CAST(fare_amount AS VARCHAR) <> 'nan'
    WINDOW route AS (PARTITION BY pickup_location_id, dropoff_location_id)
)
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, trip_distance, fare_amount,
    route_trips, usual_fare
FROM trips WHERE route_trips >= 10 AND fare_amount - 3 * usual_fare > 0.001
"""

# DuckDB reference SQL: neighbouring pickups of a vendor at least six hours apart.
VENDOR_FEED_GAPS_SQL = f"""
WITH times AS (
    SELECT DISTINCT VendorID AS vendor_id, unnest([tpep_pickup_datetime, TIMESTAMP '{schema.PERIOD_START}',
        TIMESTAMP '{schema.PERIOD_END}']) AS gap_end
    FROM trip_records WHERE VendorID IS NOT NULL
), pairs AS (
    SELECT vendor_id, lag(gap_end) OVER (PARTITION BY vendor_id ORDER BY gap_end) AS gap_start, gap_end
    FROM times WHERE gap_end BETWEEN TIMESTAMP '{schema.PERIOD_START}' AND TIMESTAMP '{schema.PERIOD_END}'
)
SELECT vendor_id, gap_start, gap_end, date_diff('microsecond', gap_start, gap_end) / 3600e6 AS gap_hours
FROM pairs WHERE date_diff('microsecond', gap_start, gap_end) >= 6 * 3600e6
"""
