"""Canonical schemas, column names and business constants for taxi trip data.

Every monthly landing file is cast to RAW_TRIP_SCHEMA before anything else
reads it, so later layers never depend on the types a particular file
happened to be written with.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw meter columns as delivered in the monthly landing files, in file order.
RAW_TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
]
RAW_TRIP_COLUMNS = [name for name, _ in RAW_TRIP_FIELDS]
RAW_TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_TRIP_FIELDS])

# The landed-trips table carries the month of the file each row arrived in.
LANDING_MONTH = "landing_month"
LANDED_TRIP_SCHEMA = T.StructType(
    RAW_TRIP_SCHEMA.fields + [T.StructField(LANDING_MONTH, T.StringType(), True)]
)
LANDED_TRIP_COLUMNS = RAW_TRIP_COLUMNS + [LANDING_MONTH]

# Bronze: raw columns, the month partition and the pickup date (for row-group skipping).
SOURCE_MONTH = "source_month"
BRONZE_COLUMNS = RAW_TRIP_COLUMNS + [SOURCE_MONTH, "pickup_date"]
BRONZE_SCHEMA = T.StructType(
    RAW_TRIP_SCHEMA.fields
    + [T.StructField(SOURCE_MONTH, T.StringType(), True), T.StructField("pickup_date", T.DateType(), True)]
)

# Staging keeps 13 raw columns; five of them are renamed (raw name -> staging name).
STAGING_RENAMES: list[tuple[str, str]] = [
    ("VendorID", "vendor_id"),
    ("tpep_pickup_datetime", "pickup_datetime"),
    ("tpep_dropoff_datetime", "dropoff_datetime"),
    ("passenger_count", "passenger_count"),
    ("trip_distance", "trip_distance"),
    ("PULocationID", "pickup_location_id"),
    ("DOLocationID", "dropoff_location_id"),
    ("payment_type", "payment_type"),
    ("fare_amount", "fare_amount"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("total_amount", "total_amount"),
    ("congestion_surcharge", "congestion_surcharge"),
]
STAGING_BASE_COLUMNS = [new for _, new in STAGING_RENAMES]
STAGING_DERIVED_COLUMNS = ["trip_duration_mins", "pickup_hour", "pickup_day", "pickup_date"]
STAGING_COLUMNS = STAGING_BASE_COLUMNS + STAGING_DERIVED_COLUMNS
ENRICHED_DERIVED_COLUMNS = ["payment_type_desc", "time_of_day", "tip_pct", "route_key"]
ENRICHED_COLUMNS = STAGING_COLUMNS + ENRICHED_DERIVED_COLUMNS

# Descriptions of the staging columns that carry declared checks.
STAGING_COLUMN_COMMENTS = {
    "pickup_datetime": "Meter start in local wall-clock time",
    "pickup_location_id": "Zone id of the pickup; see the zone lookup",
    "fare_amount": "Metered fare in dollars, without extras, taxes and tip",
    "trip_distance": "Miles driven while the meter ran",
    "payment_type": "How the trip was paid: 1 card, 2 cash, 3 to 6 other outcomes",
}

# Reporting period: pickups in [PERIOD_START, PERIOD_END), wall-clock time.
PERIOD_START = "2024-01-01 00:00:00"
PERIOD_END = "2024-04-01 00:00:00"
DEFAULT_MONTHS = ("2024-01", "2024-02", "2024-03")

# Payment codes and their labels; any other code (or NULL) is 'Unknown'.
PAYMENT_LABELS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}
UNKNOWN_PAYMENT = "Unknown"
TIP_PAYMENT_LABELS = ("Credit Card", "Cash")
# Payment codes the declared checks accept.
ACCEPTED_PAYMENT_CODES = (1, 2, 3, 4, 5, 6)
# Columns of the staging layer that must never be NULL.
NOT_NULL_COLUMNS = ("pickup_datetime", "pickup_location_id", "fare_amount", "trip_distance", "payment_type")

# Time-of-day buckets by pickup hour, inclusive bounds; other hours are 'Night'.
TIME_OF_DAY_BUCKETS = (("Morning", 6, 11), ("Afternoon", 12, 16), ("Evening", 17, 20))
NIGHT = "Night"

# Route mart: plausible durations are strictly between 0 and MAX_PLAUSIBLE_MINS.
MAX_PLAUSIBLE_MINS = 180
MIN_ROUTE_TRIPS = 10

# Full English weekday names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# Landing file naming: one file per month, directly below the landing root.
LANDING_FILE_PREFIX = "yellow_tripdata_"
LANDING_FILE_SUFFIX = ".parquet"

# Mart table names as published.
MART_TABLES = ("fct_revenue_by_zone", "fct_tip_analysis", "fct_route_efficiency")
STAGING_VIEW = "stg_taxi_trips"
ENRICHED_VIEW = "int_trips_enriched"


def landing_file_name(month: str) -> str:
    """File name of a month's landing file, e.g. 'yellow_tripdata_2024-01.parquet'."""
    return f"{LANDING_FILE_PREFIX}{month}{LANDING_FILE_SUFFIX}"
