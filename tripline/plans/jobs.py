"""Runnable jobs over a folder of tables.

Each job takes a session and a folder holding the tables as
``<folder>/<table>.parquet`` (``trip_records``, ``taxi_zones``,
``landing_files``, ``load_ledger``, ``surcharge_rules``, ``public_holidays``) and returns the job's result as a
DataFrame. Jobs that write put their output in a new folder below the
session's checkpoint folder (see ``tripline.session.work_dir``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import schema
from tripline.operators import approx as AP
from tripline.operators import audits as AU
from tripline.operators import duplicates as D
from tripline.operators import fleet as FL
from tripline.operators import forecasts as FC
from tripline.operators import marts as MT
from tripline.operators import profiling as P
from tripline.operators import quality as Q
from tripline.operators import rankings as RK
from tripline.operators import revenue as R
from tripline.operators import trips as T
from tripline.operators import zones as Z
from tripline.plans import incremental as INC
from tripline.plans import refresh as RF
from tripline.session import warehouse_dir, work_dir
from tripline.sources import ingest as I
from tripline.sources import tables as TB
from tripline.sources import trips as S


def table_path(root: str, name: str) -> str:
    """Path of a table in a tables folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def raw_trips(spark: SparkSession, root: str) -> DataFrame:
    return S.scan_trips(spark, table_path(root, "trip_records"))


def zones(spark: SparkSession, root: str) -> DataFrame:
    return S.read_zones(spark, table_path(root, "taxi_zones"))


def clean(spark: SparkSession, root: str) -> DataFrame:
    return T.clean_trips(raw_trips(spark, root))


def enriched(spark: SparkSession, root: str) -> DataFrame:
    return T.enrich_trips(clean(spark, root))


# Layers ---------------------------------------------------------------------

def scan_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every landed trip row with canonical types."""
    return raw_trips(spark, root)


def clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """The staging layer."""
    return clean(spark, root)


def enrich_trips(spark: SparkSession, root: str) -> DataFrame:
    """The enriched layer."""
    return enriched(spark, root)


def per_trip_pace(spark: SparkSession, root: str) -> DataFrame:
    """Plausible trips with their own pace."""
    return T.per_trip_pace(enriched(spark, root))


def publish_layers(spark: SparkSession, root: str) -> DataFrame:
    """Register the staging and enriched layers by name and read the enriched one back."""
    c = TB.publish_view(clean(spark, root), schema.STAGING_VIEW)
    TB.publish_view(T.enrich_trips(c), schema.ENRICHED_VIEW)
    return spark.table(schema.ENRICHED_VIEW)


def standardize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every raw trip with the 13 staging columns under their staging names, nothing filtered."""
    return T.standardize_columns(raw_trips(spark, root))


def filter_positive(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips with positive fare, distance and passenger count (pickup time not tested)."""
    return T.filter_positive(raw_trips(spark, root))


def filter_period(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips picked up in the reporting period (other values not tested)."""
    return T.filter_period(raw_trips(spark, root), ts="tpep_pickup_datetime")


def filter_payment(spark: SparkSession, root: str) -> DataFrame:
    """Enriched trips paid by card or cash."""
    return T.filter_payment(enriched(spark, root))


def filter_plausible(spark: SparkSession, root: str) -> DataFrame:
    """Enriched trips the route mart can use: positive distance and a duration strictly between 0 and 180 minutes."""
    return T.filter_plausible(enriched(spark, root))


def rejected_trips(spark: SparkSession, root: str, bronze: str | None = None) -> DataFrame:
    """Quarantine rows staging drops: store them beside ``bronze``, partitioned by landing month, and read back.

    Without a bronze path they go to a new folder of this run.
    """
    return RF.quarantine(raw_trips(spark, root), bronze or f"{work_dir(spark, 'run')}/bronze", schema.LANDING_MONTH)


def deduplicated_trips(spark: SparkSession, root: str) -> DataFrame:
    return D.deduplicated_trips(raw_trips(spark, root))


def duplicate_trips(spark: SparkSession, root: str) -> DataFrame:
    return D.duplicate_trips(raw_trips(spark, root))


# Marts ----------------------------------------------------------------------

def stored_mart(spark: SparkSession, name: str, mart: DataFrame, warehouse: str | None = None) -> DataFrame:
    """Publish a mart as the new version of its table and read it back in order.

    The table lasts in ``warehouse``, where later applications read and replace
    it; without a path it belongs to this application. The mart is written
    unsorted; its order is restored on read.
    """
    warehouse = warehouse or warehouse_dir(spark)
    path = TB.publish_table(mart, name, warehouse)
    return RF.read_mart(spark, name, warehouse, path)


def revenue_by_zone(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The revenue mart, stored as table fct_revenue_by_zone (replaced whole on each run) and read back."""
    return stored_mart(spark, "fct_revenue_by_zone", MT.revenue_by_zone(enriched(spark, root), sort=False), warehouse)


def revenue_by_zone_for_period(spark: SparkSession, root: str, start: str = "2024-02-01 00:00:00",
                               end: str = "2024-03-01 00:00:00") -> DataFrame:
    """The revenue mart over pickups in [start, end) instead of the fixed period."""
    return MT.revenue_by_zone(T.enrich_trips(T.clean_trips(raw_trips(spark, root), start, end)))


def tip_analysis(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The tip mart, stored as table fct_tip_analysis (replaced whole on each run) and read back."""
    return stored_mart(spark, "fct_tip_analysis", MT.tip_analysis(enriched(spark, root), sort=False), warehouse)


def tip_analysis_all_payments(spark: SparkSession, root: str) -> DataFrame:
    return MT.tip_analysis(enriched(spark, root), labels=None)


def route_efficiency(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The route mart, stored as table fct_route_efficiency (replaced whole on each run) and read back."""
    return stored_mart(spark, "fct_route_efficiency", MT.route_efficiency(enriched(spark, root), sort=False), warehouse)


def route_efficiency_by_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    return MT.route_efficiency_by_time_of_day(enriched(spark, root))


def publish_marts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish the three marts as tables in ``warehouse`` (or the application's own); rows read back per table."""
    return RF.publish_marts(enriched(spark, root), warehouse or warehouse_dir(spark))


def silver_trips_table(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the enriched trips as a table partitioned by pickup date and read it back.

    Rows are brought together by date before the write, so each date folder
    gets a few large files instead of one small file per task. Spark splits
    busy days and joins quiet ones by their size.
    """
    e = enriched(spark, root)
    path = TB.publish_table(e.hint("rebalance", "pickup_date"), "silver_trips", warehouse or warehouse_dir(spark),
                            partition_by=["pickup_date"])
    return spark.read.schema(e.schema).parquet(path).select(*e.columns)


def incremental_mart_refresh(spark: SparkSession, root: str,
                             months: Sequence[str] = schema.DEFAULT_MONTHS) -> DataFrame:
    """Apply the trips of each landing month as one batch, in order; the revenue mart after the last."""
    state = work_dir(spark, "mart-state")
    raw = raw_trips(spark, root)
    for i, month in enumerate(months):
        INC.apply_batch(spark, raw.where(F.col(schema.LANDING_MONTH) == month), state, i)
    return INC.marts_from_state(spark, state)["revenue_by_zone"]


# Checks ---------------------------------------------------------------------

def check_report(spark: SparkSession, root: str) -> DataFrame:
    """The six checks on the staging layer, whether they pass or fail."""
    return Q.quality_report(clean(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The six checks on the staging layer; a failed check fails the run."""
    return Q.raise_on_failure(check_report(spark, root))


def null_check_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_not_null(clean(spark, root))


def payment_code_violations(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_accepted_values(clean(spark, root))


def not_null_by_month(spark: SparkSession, root: str) -> DataFrame:
    return Q.not_null_by_month(T.clean_trips(raw_trips(spark, root), keep=[schema.LANDING_MONTH]))


def mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    c = clean(spark, root)
    e = T.enrich_trips(c)
    return Q.mart_reconciliation(c, e, MT.revenue_by_zone(e), MT.tip_analysis(e), MT.route_efficiency(e))


# Profiles -------------------------------------------------------------------

def vendor_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return P.vendor_quality_scorecard(raw_trips(spark, root))


def extra_charge_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return P.extra_charge_by_hour(raw_trips(spark, root))


def zone_flow_balance(spark: SparkSession, root: str) -> DataFrame:
    return P.zone_flow_balance(clean(spark, root))


def monthly_volume_profile(spark: SparkSession, root: str) -> DataFrame:
    return P.monthly_volume_profile(raw_trips(spark, root))


def passenger_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    return P.passenger_count_distribution(raw_trips(spark, root))


def trip_distance_histogram(spark: SparkSession, root: str) -> DataFrame:
    return P.trip_distance_histogram(clean(spark, root))


def duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    return P.duration_histogram(clean(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return P.late_arrivals(raw_trips(spark, root))


def total_amount_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return P.total_amount_mismatch(raw_trips(spark, root))


def trips_outside_period(spark: SparkSession, root: str) -> DataFrame:
    return P.trips_outside_period(raw_trips(spark, root))


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    return P.rejection_summary(raw_trips(spark, root))


def implausible_trips(spark: SparkSession, root: str) -> DataFrame:
    return P.implausible_trips(clean(spark, root))


def weekday_hour_demand(spark: SparkSession, root: str) -> DataFrame:
    return P.weekday_hour_demand(clean(spark, root))


# Audits and forecasts -------------------------------------------------------

def night_surcharge_check(spark: SparkSession, root: str) -> DataFrame:
    return AU.night_surcharge_check(raw_trips(spark, root), spark.read.parquet(table_path(root, "surcharge_rules")),
                                    spark.read.parquet(table_path(root, "public_holidays")))


def overcharged_trips(spark: SparkSession, root: str, factor: float = 3.0, min_trips: int = 10) -> DataFrame:
    return AU.overcharged_trips(enriched(spark, root), factor, min_trips)


def vendor_feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    return AU.vendor_feed_gaps(raw_trips(spark, root))


def fleet_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return FL.fleet_occupancy(deduplicated_trips(spark, root))


def shared_rides(spark: SparkSession, root: str) -> DataFrame:
    return FL.shared_rides(deduplicated_trips(spark, root))


def zone_onward_value(spark: SparkSession, root: str) -> DataFrame:
    return FL.zone_onward_value(clean(spark, root))


def zone_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return FC.zone_demand_forecast(clean(spark, root))


def trip_duration_estimate(spark: SparkSession, root: str) -> DataFrame:
    return FC.trip_duration_estimate(enriched(spark, root))


# Revenue and tipping reports ------------------------------------------------

def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_kpis(clean(spark, root))


def payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    return R.payment_mix_by_month(enriched(spark, root))


def vendor_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.vendor_daily_summary(clean(spark, root))


def revenue_by_zone_month(spark: SparkSession, root: str) -> DataFrame:
    return R.revenue_by_zone_month(clean(spark, root))


def revenue_by_zone_date(spark: SparkSession, root: str) -> DataFrame:
    return R.revenue_by_zone_date(clean(spark, root))


def revenue_share_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return R.revenue_share_by_zone(clean(spark, root))


def week_over_week_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    return R.week_over_week_zone_revenue(clean(spark, root))


def hourly_revenue_series(spark: SparkSession, root: str) -> DataFrame:
    return R.hourly_revenue_series(clean(spark, root))


def tip_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return R.tip_by_zone(enriched(spark, root))


def tip_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return R.tip_rate_by_hour(enriched(spark, root))


# Rankings -------------------------------------------------------------------

def top_revenue_zones(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return RK.top_revenue_zones(clean(spark, root), k)


def zone_hour_ranking(spark: SparkSession, root: str) -> DataFrame:
    return RK.zone_hour_ranking(clean(spark, root))


def slowest_routes_top(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return RK.slowest_routes_top(MT.route_efficiency(enriched(spark, root)), k)


def top_routes_per_zone(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return RK.top_routes_per_zone(clean(spark, root), k)


def zone_pair_speed_trend(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return RK.zone_pair_speed_trend(clean(spark, root), k)


# Zone lookups ---------------------------------------------------------------

def zone_revenue_with_names(spark: SparkSession, root: str) -> DataFrame:
    e = enriched(spark, root)
    return Z.zone_revenue_with_names(MT.revenue_from_partials(MT.revenue_partials(e)), zones(spark, root))


def revenue_by_borough_hour(spark: SparkSession, root: str) -> DataFrame:
    return Z.revenue_by_borough_hour(clean(spark, root), zones(spark, root))


def borough_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    return Z.borough_flow_matrix(clean(spark, root), zones(spark, root))


def unknown_zone_trips(spark: SparkSession, root: str) -> DataFrame:
    return Z.unknown_zone_trips(clean(spark, root), zones(spark, root))


def service_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    return Z.service_zone_revenue(clean(spark, root), zones(spark, root))


def airport_trip_profile(spark: SparkSession, root: str) -> DataFrame:
    return Z.airport_trip_profile(enriched(spark, root), zones(spark, root))


def airport_fee_coverage(spark: SparkSession, root: str) -> DataFrame:
    return Z.airport_fee_coverage(raw_trips(spark, root), zones(spark, root))


def fare_per_mile_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return R.fare_per_mile_by_zone(enriched(spark, root))


def congestion_surcharge_coverage(spark: SparkSession, root: str) -> DataFrame:
    return R.congestion_surcharge_coverage(clean(spark, root))


def tip_pct_by_passenger_count(spark: SparkSession, root: str) -> DataFrame:
    return R.tip_pct_by_passenger_count(enriched(spark, root))


# Approximate statistics -----------------------------------------------------

def approx_distinct_routes_per_zone(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_distinct_routes_per_zone(clean(spark, root))


def approx_duration_quantiles_by_route(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_duration_quantiles_by_route(enriched(spark, root))


def approx_pace_quantiles_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_pace_quantiles_by_zone(enriched(spark, root))


def approx_tip_pct_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_tip_pct_percentiles(enriched(spark, root))


# Ingest ledger --------------------------------------------------------------

def pending_months(spark: SparkSession, root: str, months: Sequence[str] = schema.DEFAULT_MONTHS) -> DataFrame:
    """Requested months the ingest ledger does not record."""
    ledger = spark.read.parquet(table_path(root, "load_ledger"))
    return I.pending_months(I.requested_months(spark, months), ledger)


def ledger_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per ledger month: loads, last load and whether its landing file changed since."""
    ledger = spark.read.parquet(table_path(root, "load_ledger"))
    listing = spark.read.parquet(table_path(root, "landing_files"))
    return I.ledger_audit(ledger, listing)
