"""Staging and enriched trip layers, and the row filters they are built from.

``clean_trips`` keeps valid trips in the reporting period and derives their
duration and calendar fields; ``enrich_trips`` appends the payment label,
time-of-day bucket, tip percentage and route key. Both are lazy DataFrames:
Catalyst inlines them into whatever reads them, prunes the scan to the
columns that reader needs and pushes the numeric filters into Parquet.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline import schema
from tripline.functions import columns as C


def standardize_columns(raw: DataFrame) -> DataFrame:
    """Keep the 13 staging columns of a raw trips table, renamed to staging names."""
    return raw.select(*[F.col(old).alias(new) for old, new in schema.STAGING_RENAMES])


def positive_condition(cols: Sequence[str] = ("fare_amount", "trip_distance", "passenger_count")) -> Column:
    """All listed columns strictly positive; NULL fails (as a filter), NaN passes."""
    cond = None
    for c in cols:
        cond = (F.col(c) > 0) if cond is None else cond & (F.col(c) > 0)
    return cond


def period_condition(ts: str, start: str = schema.PERIOD_START, end: str = schema.PERIOD_END) -> Column:
    """Pickup in the half-open range [start, end); NULL fails (as a filter)."""
    c = F.col(ts)
    return (c >= C.ntz(start)) & (c < C.ntz(end))


def filter_positive(df: DataFrame, cols: Sequence[str] = ("fare_amount", "trip_distance", "passenger_count")) -> DataFrame:
    """Keep rows whose listed columns are all strictly positive."""
    return df.where(positive_condition(cols))


def filter_period(df: DataFrame, start: str = schema.PERIOD_START, end: str = schema.PERIOD_END,
                  ts: str = "pickup_datetime") -> DataFrame:
    """Keep rows whose pickup lies in [start, end). Drop-off time is not tested."""
    return df.where(period_condition(ts, start, end))


def filter_payment(df: DataFrame, labels: Iterable[str] = schema.TIP_PAYMENT_LABELS) -> DataFrame:
    """Keep rows whose payment label is one of ``labels``."""
    return df.where(F.col("payment_type_desc").isin(*list(labels)))


def plausible_condition(max_mins: float = schema.MAX_PLAUSIBLE_MINS) -> Column:
    """Positive distance and a rounded duration strictly between 0 and ``max_mins``."""
    return (F.col("trip_distance") > 0) & (F.col("trip_duration_mins") > 0) & (F.col("trip_duration_mins") < max_mins)


def filter_plausible(df: DataFrame, max_mins: float = schema.MAX_PLAUSIBLE_MINS) -> DataFrame:
    """Keep trips the route mart can use: positive distance, duration in (0, max_mins)."""
    return df.where(plausible_condition(max_mins))


def staging_condition(start: str = schema.PERIOD_START, end: str = schema.PERIOD_END) -> Column:
    """The staging rule on raw column names: positive fare, distance and passengers, pickup in period."""
    return positive_condition(("fare_amount", "trip_distance", "passenger_count")) & period_condition(
        "tpep_pickup_datetime", start, end
    )


def with_staging_columns(std: DataFrame) -> DataFrame:
    """Derive duration, pickup hour, weekday and date on standardized columns."""
    return std.withColumns({
        "trip_duration_mins": C.duration_mins("pickup_datetime", "dropoff_datetime"),
        "pickup_hour": C.hour_of_day("pickup_datetime"),
        "pickup_day": C.weekday_name("pickup_datetime"),
        "pickup_date": C.calendar_date("pickup_datetime"),
    })


def clean_trips(raw: DataFrame, start: str = schema.PERIOD_START, end: str = schema.PERIOD_END,
                keep: Sequence[str] = ()) -> DataFrame:
    """Staging layer: valid trips in [start, end) with 17 columns.

    Keeps rows with positive fare, distance and passenger count whose pickup
    falls in the period; repeated rows are all kept. ``keep`` names extra raw
    columns to carry along at the end (for example the landing month).
    """
    kept = raw.where(staging_condition(start, end))
    std = kept.select(*[_staging_column(old, new) for old, new in schema.STAGING_RENAMES], *[F.col(k) for k in keep])
    return with_staging_columns(std).select(*schema.STAGING_COLUMNS, *keep)


def _staging_column(old: str, new: str) -> Column:
    # Columns with declared checks carry their description as a schema comment.
    comment = schema.STAGING_COLUMN_COMMENTS.get(new)
    return F.col(old).alias(new, metadata={"comment": comment}) if comment else F.col(old).alias(new)


def with_enriched_columns(clean: DataFrame) -> DataFrame:
    """Append payment label, time-of-day bucket, tip percentage and route key."""
    return clean.withColumns({
        "payment_type_desc": C.payment_label("payment_type"),
        "time_of_day": C.time_of_day("pickup_hour"),
        "tip_pct": C.tip_pct("tip_amount", "fare_amount"),
        "route_key": C.route_key("pickup_location_id", "dropoff_location_id"),
    })


def enrich_trips(clean: DataFrame) -> DataFrame:
    """Enriched layer: every clean trip with its 17 columns plus four derived ones."""
    extra = [c for c in clean.columns if c not in schema.STAGING_COLUMNS]
    return with_enriched_columns(clean).select(*schema.ENRICHED_COLUMNS, *extra)


def per_trip_pace(enriched: DataFrame, max_mins: float = schema.MAX_PLAUSIBLE_MINS) -> DataFrame:
    """Each plausible trip with its own unrounded minutes-per-mile pace."""
    return filter_plausible(enriched, max_mins).select(
        "route_key", "pickup_location_id", "dropoff_location_id", "pickup_datetime", "trip_distance",
        "trip_duration_mins", C.trip_pace("trip_duration_mins", "trip_distance").alias("pace"),
    )


# Rule names of the staging filter, each with the condition that makes a raw row fail it.
def rejection_rules(start: str = schema.PERIOD_START, end: str = schema.PERIOD_END) -> list[tuple[str, Column]]:
    """Staging rules as (name, failing condition) on raw column names."""
    pickup = F.col("tpep_pickup_datetime")
    return [
        ("distance_not_positive", ~F.coalesce(F.col("trip_distance") > 0, F.lit(False))),
        ("fare_not_positive", ~F.coalesce(F.col("fare_amount") > 0, F.lit(False))),
        ("passengers_not_positive", ~F.coalesce(F.col("passenger_count") > 0, F.lit(False))),
        ("pickup_after_period", F.coalesce(pickup >= C.ntz(end), F.lit(False))),
        ("pickup_before_period", F.coalesce(pickup < C.ntz(start), F.lit(False))),
        ("pickup_missing", pickup.isNull()),
    ]


def rejection_reasons(start: str = schema.PERIOD_START, end: str = schema.PERIOD_END) -> Column:
    """Alphabetically sorted array of every staging rule a raw row fails (empty if none)."""
    flags = [F.when(cond, F.lit(name)) for name, cond in rejection_rules(start, end)]
    return F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))


def rejected_trips(raw: DataFrame, start: str = schema.PERIOD_START, end: str = schema.PERIOD_END) -> DataFrame:
    """Raw rows staging drops, unchanged, with the sorted list of rules each fails.

    The complement of ``clean_trips``: together they hold every input row once.
    """
    return raw.where(~F.coalesce(staging_condition(start, end), F.lit(False))).withColumn("reasons", rejection_reasons(start, end))


# DuckDB reference SQL over a view named trip_records: the staging layer.
CLEAN_TRIPS_SQL = """
SELECT
    VendorID AS vendor_id,
    tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    passenger_count,
    trip_distance,
    PULocationID AS pickup_location_id,
    DOLocationID AS dropoff_location_id,
    payment_type,
    fare_amount,
    tip_amount,
    tolls_amount,
    total_amount,
    congestion_surcharge,
    round(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6 / 60 * 100) / 100 + 0e0
        AS trip_duration_mins,
    CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour,
    dayname(tpep_pickup_datetime) AS pickup_day,
    CAST(tpep_pickup_datetime AS DATE) AS pickup_date
FROM trip_records
WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
  AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2024-04-01 00:00:00'
"""

# DuckDB reference SQL: the enriched layer over the staging layer.
ENRICH_TRIPS_SQL = f"""
SELECT *,
    CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
        WHEN 4 THEN 'Dispute' ELSE 'Unknown' END AS payment_type_desc,
    CASE WHEN pickup_hour BETWEEN 6 AND 11 THEN 'Morning' WHEN pickup_hour BETWEEN 12 AND 16 THEN 'Afternoon'
        WHEN pickup_hour BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_of_day,
    CASE WHEN fare_amount > 0 THEN round(tip_amount / fare_amount * 100 * 100) / 100 + 0e0 ELSE 0e0 END AS tip_pct,
    coalesce(CAST(pickup_location_id AS VARCHAR), '') || '_' || coalesce(CAST(dropoff_location_id AS VARCHAR), '')
        AS route_key
FROM ({CLEAN_TRIPS_SQL}) AS staged
"""

# DuckDB reference SQL: plausible trips with their own pace.
PER_TRIP_PACE_SQL = f"""
SELECT route_key, pickup_location_id, dropoff_location_id, pickup_datetime, trip_distance, trip_duration_mins,
    trip_duration_mins / NULLIF(trip_distance, 0) AS pace
FROM ({ENRICH_TRIPS_SQL}) AS enriched
WHERE trip_distance > 0 AND trip_duration_mins > 0 AND trip_duration_mins < 180
"""

# DuckDB reference SQL: rows staging drops, with every rule each fails.
REJECTED_TRIPS_SQL = """
SELECT *, list_sort(list_filter([
    CASE WHEN coalesce(trip_distance > 0, false) THEN NULL ELSE 'distance_not_positive' END,
    CASE WHEN coalesce(fare_amount > 0, false) THEN NULL ELSE 'fare_not_positive' END,
    CASE WHEN coalesce(passenger_count > 0, false) THEN NULL ELSE 'passengers_not_positive' END,
    CASE WHEN tpep_pickup_datetime >= TIMESTAMP '2024-04-01 00:00:00' THEN 'pickup_after_period' END,
    CASE WHEN tpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00' THEN 'pickup_before_period' END,
    CASE WHEN tpep_pickup_datetime IS NULL THEN 'pickup_missing' END
  ], lambda x: x IS NOT NULL)) AS reasons
FROM trip_records
WHERE NOT coalesce(fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
  AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2024-04-01 00:00:00', false)
"""

# DuckDB reference SQL: the single row filters and the renaming, on their own.
STANDARDIZE_COLUMNS_SQL = """
SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    passenger_count, trip_distance, PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
    payment_type, fare_amount, tip_amount, tolls_amount, total_amount, congestion_surcharge
FROM trip_records
"""

FILTER_POSITIVE_SQL = "SELECT * FROM trip_records WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0"

FILTER_PERIOD_SQL = """
SELECT * FROM trip_records
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01 00:00:00'
"""

FILTER_PAYMENT_SQL = f"SELECT * FROM ({ENRICH_TRIPS_SQL}) AS e WHERE payment_type_desc IN ('Credit Card', 'Cash')"

FILTER_PLAUSIBLE_SQL = f"""
SELECT * FROM ({ENRICH_TRIPS_SQL}) AS e
WHERE trip_distance > 0 AND trip_duration_mins > 0 AND trip_duration_mins < 180
"""
