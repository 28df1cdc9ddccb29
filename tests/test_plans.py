"""Physical plans: pruned scans, pushed filters, no Python evaluation, one scan per mart."""

from __future__ import annotations

import pytest

from tripline.operators import marts
from tripline.plans import jobs


def revenue_plan(spark, root):
    return marts.revenue_by_zone(jobs.enriched(spark, root))


COMPUTED = {
    "revenue_by_zone": revenue_plan,
    "tip_analysis": lambda spark, root: marts.tip_analysis(jobs.enriched(spark, root)),
    "route_efficiency": lambda spark, root: marts.route_efficiency(jobs.enriched(spark, root)),
}


@pytest.fixture(autouse=True)
def full_metadata(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,columns", [
    (revenue_plan, {"tpep_pickup_datetime", "passenger_count", "trip_distance", "PULocationID",
                            "fare_amount", "total_amount"}),
    (jobs.check_report, {"tpep_pickup_datetime", "passenger_count", "trip_distance", "PULocationID",
                           "payment_type", "fare_amount"}),
    (jobs.extra_charge_by_hour, {"VendorID", "tpep_pickup_datetime", "passenger_count", "trip_distance",
                                 "fare_amount", "extra"}),
])
def test_scan_reads_only_needed_columns(spark, data_root, job, columns):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    read_schema = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert {f.split(":")[0] for f in read_schema.split(",")} == columns


@pytest.mark.parametrize("name", ["revenue_by_zone", "tip_analysis", "route_efficiency", "check_report",
                                  "duplicate_trips", "revenue_by_borough_hour", "approx_pace_quantiles_by_zone",
                                  "zone_hour_ranking", "airport_trip_profile", "extra_charge_by_hour",
                                  "zone_flow_balance", "airport_fee_coverage"])
def test_no_python_evaluation_and_one_scan(spark, data_root, name):
    plan = plan_of(COMPUTED.get(name, getattr(jobs, name, None))(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("trip_records.parquet") == 1


def test_numeric_filters_reach_the_parquet_scan(spark, data_root):
    plan = plan_of(revenue_plan(spark, f"{data_root}/sf0.001"))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for f in ("GreaterThan(fare_amount,0.0)", "GreaterThan(trip_distance,0.0)", "GreaterThan(passenger_count,0)"):
        assert f in pushed


def test_zone_lookup_is_broadcast(spark, data_root):
    plan = plan_of(jobs.revenue_by_borough_hour(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_repeated_rows_are_counted_in_one_scan(spark, data_root):
    plan = plan_of(jobs.monthly_volume_profile(spark, f"{data_root}/sf0.001"))
    assert plan.count("trip_records.parquet") == 1 and "EvalPython" not in plan


def test_busiest_route_trend_reads_its_checkpoint_not_the_trips(spark, data_root):
    # The weekly aggregate is checkpointed while the job is built; ranking and join read only that.
    plan = plan_of(jobs.zone_pair_speed_trend(spark, f"{data_root}/sf0.001"))
    assert "trip_records.parquet" not in plan
    assert "BroadcastHashJoin" in plan and "EvalPython" not in plan
