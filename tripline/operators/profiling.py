"""Profiles of the raw feed and of the staging layer.

Each report is one grouped aggregate over one scan; several measures that
answer one question are computed in the same ``agg`` and, where a report
needs one row per rule or bin, unpivoted from that single pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline import schema
from tripline.functions import columns as C
from tripline.functions import measures as M
from tripline.functions import sqltext as S
from tripline.operators import trips as T


def _clean_flag(start: str = schema.PERIOD_START, end: str = schema.PERIOD_END) -> Column:
    return F.coalesce(T.staging_condition(start, end), F.lit(False))


def vendor_quality_scorecard(raw: DataFrame) -> DataFrame:
    """Per meter vendor: raw rows, rows staging keeps and the rejected percentage."""
    agg = raw.groupBy(F.col("VendorID").alias("vendor_id")).agg(
        M.row_count().alias("raw_rows"), F.count_if(_clean_flag()).alias("clean_rows"))
    rejected = F.lit(100.0) * (F.col("raw_rows") - F.col("clean_rows")) / F.col("raw_rows")
    return agg.withColumn("rejected_pct", C.round2(rejected))


def record_digest(raw: DataFrame, cols: Sequence[str]) -> Column:
    """A 256-bit digest that only equal records share (NULL equals NULL, NaN equals NaN, -0.0 equals 0.0)."""
    kinds = dict(raw.dtypes)
    values = [(F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) if kinds[c] in ("double", "float")
               else F.col(c).cast("string") if kinds[c] == "timestamp_ntz"  # JSON would cut it to milliseconds
               else F.col(c)).alias(c) for c in cols]
    return F.unhex(F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256))


def monthly_volume_profile(raw: DataFrame) -> DataFrame:
    """Per landing month: rows, rows staging keeps, repeated and late rows, pickup range.

    Rows are grouped by month and record digest first and then added up per
    month, all in one scan. Repeated rows are the copies beyond the first of
    a record identical in all columns, landing month included.
    """
    pickup = F.col("tpep_pickup_datetime")
    late = F.coalesce(C.month_text(pickup) != F.col(schema.LANDING_MONTH), F.lit(True))
    records = raw.groupBy(schema.LANDING_MONTH, record_digest(raw, schema.RAW_TRIP_COLUMNS).alias("record")).agg(
        M.row_count().alias("copies"), F.count_if(_clean_flag()).alias("clean"), F.count_if(late).alias("late"),
        F.min(pickup).alias("pickup"))
    return records.groupBy(schema.LANDING_MONTH).agg(
        F.sum("copies").alias("raw_rows"), F.sum("clean").alias("clean_rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"), F.sum("late").alias("late_rows"),
        F.min("pickup").alias("min_pickup"), F.max("pickup").alias("max_pickup"))


def passenger_count_distribution(raw: DataFrame) -> DataFrame:
    """Raw rows by entered passenger count per landing month, with each count's share of the month."""
    counts = raw.groupBy(schema.LANDING_MONTH, "passenger_count").agg(M.row_count().alias("rows"))
    month_rows = F.sum("rows").over(Window.partitionBy(schema.LANDING_MONTH))
    return counts.withColumn("share_pct", C.round2(F.lit(100.0) * F.col("rows") / month_rows))


def trip_distance_histogram(clean: DataFrame, width: int = 1, top: int = 50) -> DataFrame:
    """Clean trips in ``width``-mile bins, with an open last bin starting at ``top``."""
    d = F.col("trip_distance")
    lower = F.when(d >= top, F.lit(top)).otherwise(F.floor(d / width) * width).cast("long")
    return clean.groupBy(lower.alias("bin_lower_miles")).agg(M.row_count().alias("trips"))


def duration_histogram(clean: DataFrame, width: int = 5, top: int = schema.MAX_PLAUSIBLE_MINS) -> DataFrame:
    """Clean trips in ``width``-minute bins; open bins for negative (-width) and long (>= top) trips."""
    d = F.col("trip_duration_mins")
    start = (F.when(d < 0, F.lit(-width)).when(d >= top, F.lit(top))
             .otherwise(F.floor(d / width) * width).cast("long"))
    # Trips without a duration fall in the NULL bin, dropped after the aggregate (the duration is computed once).
    return (clean.groupBy(start.alias("bin_start_mins")).agg(M.row_count().alias("trips"))
            .where(F.col("bin_start_mins").isNotNull()))


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Rows whose pickup month differs from their landing file's month (a NULL pickup differs)."""
    pm = C.month_text("tpep_pickup_datetime")
    differs = F.coalesce(pm != F.col(schema.LANDING_MONTH), F.lit(True))
    return (raw.where(differs).groupBy(schema.LANDING_MONTH, pm.alias("pickup_month"))
            .agg(M.row_count().alias("rows")))


CHARGE_COMPONENTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                     "congestion_surcharge", "Airport_fee")


def total_amount_mismatch(raw: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per landing month: rows whose total disagrees with the sum of its charges by more than ``tolerance``."""
    parts = None
    for c in CHARGE_COMPONENTS:
        term = F.coalesce(F.col(c), F.lit(0.0))
        parts = term if parts is None else parts + term
    total = F.col("total_amount")
    diff = F.abs(total - parts)
    mismatch = total.isNotNull() & ((diff > tolerance) | F.isnan(parts))
    return raw.groupBy(schema.LANDING_MONTH).agg(
        F.count(total).alias("rows_checked"),
        F.count_if(mismatch).alias("mismatched_rows"),
        F.coalesce(C.round2(F.max(F.when(mismatch & ~F.isnan(diff), diff))), F.lit(0.0)).alias("max_abs_difference"),
    )


def trips_outside_period(raw: DataFrame, start: str = schema.PERIOD_START, end: str = schema.PERIOD_END) -> DataFrame:
    """Raw rows with a NULL pickup or one outside [start, end), by pickup date and landing month."""
    outside = ~F.coalesce(T.period_condition("tpep_pickup_datetime", start, end), F.lit(False))
    return (raw.where(outside)
            .groupBy(C.calendar_date("tpep_pickup_datetime").alias("pickup_date"), schema.LANDING_MONTH)
            .agg(M.row_count().alias("rows")))


def rejection_summary(raw: DataFrame, start: str = schema.PERIOD_START, end: str = schema.PERIOD_END) -> DataFrame:
    """Rows staging rejects per landing month and failed rule, beside the month's raw row count."""
    rules = T.rejection_rules(start, end)
    agg = raw.groupBy(schema.LANDING_MONTH).agg(
        M.row_count().alias("raw_rows"), *[F.count_if(cond).alias(f"_r{i}") for i, (_, cond) in enumerate(rules)])
    rows = [F.struct(F.lit(name).alias("reason"), F.col(f"_r{i}").alias("rejected_rows"))
            for i, (name, _) in enumerate(rules)]
    return (agg.select(schema.LANDING_MONTH, "raw_rows", F.inline(F.array(*rows)))
            .where(F.col("rejected_rows") > 0)
            .select(schema.LANDING_MONTH, "reason", "rejected_rows", "raw_rows"))


IMPLAUSIBLE_REASONS = ("duration_missing", "duration_not_positive", "duration_too_long")


def implausible_trips(clean: DataFrame, max_mins: float = schema.MAX_PLAUSIBLE_MINS) -> DataFrame:
    """Clean trips the route mart leaves out for their (rounded) duration, by reason."""
    d = F.col("trip_duration_mins")
    reason = (F.when(d.isNull(), "duration_missing").when(d <= 0, "duration_not_positive")
              .when(d >= max_mins, "duration_too_long"))
    # Plausible trips form the NULL group, dropped after the aggregate (the duration is computed once).
    return (clean.groupBy(reason.alias("reason")).agg(M.row_count().alias("trips"))
            .where(F.col("reason").isNotNull()))


def weekday_counts(start: str = schema.PERIOD_START, end: str = schema.PERIOD_END) -> dict[str, int]:
    """Number of calendar days of each weekday in [start, end)."""
    first = dt.datetime.fromisoformat(start).date()
    last = dt.datetime.fromisoformat(end)
    stop = last.date() if last.time() == dt.time(0) else last.date() + dt.timedelta(days=1)
    counts = {name: 0 for name in schema.WEEKDAY_NAMES}
    day = first
    while day < stop:
        counts[schema.WEEKDAY_NAMES[(day.isoweekday() % 7)]] += 1
        day += dt.timedelta(days=1)
    return counts


def weekday_hour_demand(clean: DataFrame, start: str = schema.PERIOD_START, end: str = schema.PERIOD_END) -> DataFrame:
    """Trips per weekday and pickup hour, as totals and as a mean per calendar day of that weekday."""
    days = weekday_counts(start, end)
    per_day = F.create_map(*[x for name, n in days.items() for x in (F.lit(name), F.lit(float(n)))])
    agg = clean.groupBy("pickup_day", "pickup_hour").agg(M.row_count().alias("trips"))
    n_days = F.element_at(per_day, F.col("pickup_day"))
    return agg.withColumn("avg_trips_per_day", C.round2(F.when(n_days > 0, F.col("trips") / n_days)))


def extra_charge_by_hour(raw: DataFrame) -> DataFrame:
    """Per vendor, pickup hour and day type: kept trips, those charged an extra, their share and the mean extra.

    ``extra`` carries the rush-hour and overnight extras, so its share by
    hour shows whether a vendor's meters apply them at the hours they are
    due. Staging does not keep the column, so the staging rule is applied to
    the raw rows here. Day type is 'weekend' for Saturday and Sunday pickups,
    'weekday' otherwise; a NULL extra counts as not charged and is left out
    of the mean.
    """
    ts = F.col("tpep_pickup_datetime")
    day_type = F.when(F.dayofweek(ts).isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    charged = F.coalesce(F.col("extra") > 0, F.lit(False))
    agg = (raw.where(T.staging_condition())
           .groupBy(F.col("VendorID").alias("vendor_id"), C.hour_of_day(ts).alias("pickup_hour"),
                    day_type.alias("day_type"))
           .agg(M.row_count().alias("trips"), F.count_if(charged).alias("charged_trips"),
                M.mean_r2("extra").alias("avg_extra")))
    share = C.round2(F.lit(100.0) * F.col("charged_trips") / F.col("trips"))
    return agg.select("vendor_id", "pickup_hour", "day_type", "trips", "charged_trips",
                      share.alias("charged_pct"), "avg_extra")


def zone_flow_balance(clean: DataFrame) -> DataFrame:
    """Per zone and hour of day: trips starting there, trips ending there, and the net inflow (ends minus starts).

    A zone with a large net inflow at an hour collects cabs that then have
    to find their next fare elsewhere; a negative one runs short of them.
    Each trip counts once as a start (pickup zone, pickup hour) and once as
    an end (drop-off zone, wall-clock drop-off hour). Both come from one
    scan as two rows per trip and are counted in a single aggregate, whose
    partial step collapses them per task before the shuffle, so a zone
    holding a third of all trips costs no more in the shuffle than any other.
    A NULL zone or drop-off time forms its own group.
    """
    # Each trip is emitted twice, flagged as its start and as its end.
    side = F.explode(F.array(F.lit(True), F.lit(False))).alias("is_start")
    flows = clean.select("pickup_location_id", "dropoff_location_id", "pickup_hour",
                         C.hour_of_day("dropoff_datetime").alias("dropoff_hour"), side)
    start = F.col("is_start")
    zone = F.when(start, F.col("pickup_location_id")).otherwise(F.col("dropoff_location_id"))
    hour = F.when(start, F.col("pickup_hour")).otherwise(F.col("dropoff_hour"))
    agg = (flows.groupBy(zone.alias("zone_id"), hour.alias("hour_of_day"))
           .agg(F.count_if(start).alias("pickups"), F.count_if(~start).alias("dropoffs")))
    return agg.select("zone_id", "hour_of_day", "pickups", "dropoffs",
                      (F.col("dropoffs") - F.col("pickups")).alias("net_inflow"))


# DuckDB reference SQL ---------------------------------------------------------

STAGING_RULE_SQL = """(coalesce(fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
    AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2024-04-01 00:00:00', false))"""

VENDOR_QUALITY_SCORECARD_SQL = f"""
SELECT VendorID AS vendor_id, count(*) AS raw_rows,
    count(*) FILTER (WHERE {STAGING_RULE_SQL}) AS clean_rows,
    round(100e0 * (count(*) - count(*) FILTER (WHERE {STAGING_RULE_SQL})) / count(*) * 100) / 100 + 0e0
        AS rejected_pct
FROM trip_records GROUP BY VendorID
"""

MONTHLY_VOLUME_PROFILE_SQL = f"""
WITH rec AS (SELECT *, count(*) AS copies FROM trip_records GROUP BY ALL)
SELECT landing_month, CAST(sum(copies) AS BIGINT) AS raw_rows,
    CAST(sum(CASE WHEN {STAGING_RULE_SQL} THEN copies ELSE 0 END) AS BIGINT) AS clean_rows,
    CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
    CAST(sum(CASE WHEN coalesce(strftime(tpep_pickup_datetime, '%Y-%m') <> landing_month, true)
             THEN copies ELSE 0 END) AS BIGINT) AS late_rows,
    min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup
FROM rec GROUP BY landing_month
"""

PASSENGER_COUNT_DISTRIBUTION_SQL = """
SELECT landing_month, passenger_count, count(*) AS rows,
    round(100e0 * count(*) / sum(count(*)) OVER (PARTITION BY landing_month) * 100) / 100 + 0e0 AS share_pct
FROM trip_records GROUP BY landing_month, passenger_count
"""

TRIP_DISTANCE_HISTOGRAM_SQL = f"""
SELECT CAST(CASE WHEN trip_distance >= 50 THEN 50 ELSE floor(trip_distance / 1) * 1 END AS BIGINT)
        AS bin_lower_miles, count(*) AS trips
FROM ({T.CLEAN_TRIPS_SQL}) AS c GROUP BY 1
"""

DURATION_HISTOGRAM_SQL = f"""
SELECT CAST(CASE WHEN trip_duration_mins < 0 THEN -5 WHEN trip_duration_mins >= 180 THEN 180
            ELSE floor(trip_duration_mins / 5) * 5 END AS BIGINT) AS bin_start_mins, count(*) AS trips
FROM ({T.CLEAN_TRIPS_SQL}) AS c WHERE trip_duration_mins IS NOT NULL GROUP BY 1
"""

LATE_ARRIVALS_SQL = """
SELECT landing_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS rows
FROM trip_records
WHERE coalesce(strftime(tpep_pickup_datetime, '%Y-%m') <> landing_month, true)
GROUP BY 1, 2
"""

TOTAL_AMOUNT_MISMATCH_SQL = """
WITH d AS (
  SELECT landing_month, total_amount,
    coalesce(fare_amount, 0e0) + coalesce(extra, 0e0) + coalesce(mta_tax, 0e0) + coalesce(tip_amount, 0e0)
      + coalesce(tolls_amount, 0e0) + coalesce(improvement_surcharge, 0e0) + coalesce(congestion_surcharge, 0e0)
      + coalesce(Airport_fee, 0e0) AS parts
  FROM trip_records),
m AS (SELECT *, abs(total_amount - parts) AS diff,
        total_amount IS NOT NULL AND (abs(total_amount - parts) > 0.005 OR isnan(parts)) AS mismatch FROM d)
SELECT landing_month, count(total_amount) AS rows_checked, count(*) FILTER (WHERE mismatch) AS mismatched_rows,
    coalesce(round(max(diff) FILTER (WHERE mismatch AND NOT isnan(diff)) * 100) / 100 + 0e0, 0e0)
        AS max_abs_difference
FROM m GROUP BY landing_month
"""

TRIPS_OUTSIDE_PERIOD_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, landing_month, count(*) AS rows
FROM trip_records
WHERE NOT coalesce(tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
                   AND tpep_pickup_datetime < TIMESTAMP '2024-04-01 00:00:00', false)
GROUP BY 1, 2
"""

REJECTION_SUMMARY_SQL = f"""
WITH r AS ({T.REJECTED_TRIPS_SQL}),
e AS (SELECT landing_month, unnest(reasons) AS reason FROM r),
raw AS (SELECT landing_month, count(*) AS raw_rows FROM trip_records GROUP BY 1)
SELECT e.landing_month, e.reason, count(*) AS rejected_rows, any_value(raw.raw_rows) AS raw_rows
FROM e JOIN raw USING (landing_month) GROUP BY 1, 2
"""

IMPLAUSIBLE_TRIPS_SQL = f"""
SELECT CASE WHEN trip_duration_mins IS NULL THEN 'duration_missing'
            WHEN trip_duration_mins <= 0 THEN 'duration_not_positive'
            WHEN trip_duration_mins >= 180 THEN 'duration_too_long' END AS reason, count(*) AS trips
FROM ({T.CLEAN_TRIPS_SQL}) AS c
WHERE trip_duration_mins IS NULL OR trip_duration_mins <= 0 OR trip_duration_mins >= 180
GROUP BY 1
"""

WEEKDAY_HOUR_DEMAND_SQL = f"""
SELECT pickup_day, pickup_hour, count(*) AS trips, round(count(*) / 13e0 * 100) / 100 + 0e0 AS avg_trips_per_day
FROM ({T.CLEAN_TRIPS_SQL}) AS c GROUP BY 1, 2
"""

EXTRA_CHARGE_BY_HOUR_SQL = f"""
SELECT VendorID AS vendor_id, hour(tpep_pickup_datetime) AS pickup_hour,
    CASE WHEN dayofweek(tpep_pickup_datetime) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
    count(*) AS trips, count(*) FILTER (WHERE extra > 0) AS charged_trips,
    round(100e0 * count(*) FILTER (WHERE extra > 0) / count(*) * 100) / 100 + 0e0 AS charged_pct,
    {S.mean_r2('extra')} AS avg_extra
FROM trip_records WHERE {STAGING_RULE_SQL}
GROUP BY 1, 2, 3
"""

ZONE_FLOW_BALANCE_SQL = f"""
WITH c AS ({T.CLEAN_TRIPS_SQL}),
sides AS (SELECT pickup_location_id AS zone_id, pickup_hour AS hour_of_day, 1 AS s, 0 AS e FROM c
          UNION ALL
          SELECT dropoff_location_id, hour(dropoff_datetime), 0, 1 FROM c)
SELECT zone_id, hour_of_day, CAST(sum(s) AS BIGINT) AS pickups, CAST(sum(e) AS BIGINT) AS dropoffs,
    CAST(sum(e) - sum(s) AS BIGINT) AS net_inflow
FROM sides GROUP BY 1, 2
"""
