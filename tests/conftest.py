"""Shared fixtures: one local Spark session, the test tables folder and builders of small trip tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from tripline import schema
from tripline.session import build_session

TABLES = ("trip_records", "taxi_zones", "landing_files", "load_ledger", "surcharge_rules", "public_holidays")


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[4]", app_name="tripline-tests", shuffle_partitions=8,
                      conf={"spark.sql.session.timeZone": "UTC"})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    """A comparable form of a value: NaN as text, floats to 9 places, lists as tuples."""
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def as_bag(rows) -> list:
    """Rows as a sorted list of normalized tuples (an order-free multiset)."""
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


# A made-up trip that the test tables are built from.
BASE_ROW = {
    "VendorID": 1,
    "tpep_pickup_datetime": dt.datetime(2024, 1, 15, 8, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2024, 1, 15, 8, 15, 0),
    "passenger_count": 1,
    "trip_distance": 2.5,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 10,
    "DOLocationID": 20,
    "payment_type": 1,
    "fare_amount": 20.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 4.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 26.5,
    "congestion_surcharge": 2.5,
    "Airport_fee": 0.0,
    "landing_month": "2024-01",
}


@pytest.fixture(scope="session")
def trips_of(spark):
    """Build a raw trips table from rows given as overrides of one base trip."""

    def build(*overrides: dict):
        rows = [tuple({**BASE_ROW, **o}.get(c) for c in schema.LANDED_TRIP_COLUMNS) for o in overrides]
        return spark.createDataFrame(rows, schema.LANDED_TRIP_SCHEMA)

    return build
