"""Landing, ledger and bronze behaviour on small trip files the tests write themselves."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tripline import schema
from tripline.sources import trips as S

MONTHS = ("2024-01", "2024-02", "2024-03")


@pytest.fixture
def trips(trips_of):
    # Fifteen small trips spread over three months, two of them repeated.
    rows = [{"tpep_pickup_datetime": dt.datetime(2024, 1 + i % 3, 1 + i, 8, 0),
             "tpep_dropoff_datetime": dt.datetime(2024, 1 + i % 3, 1 + i, 8, 20),
             "total_amount": 10.0 + i} for i in range(15)]
    rows += [rows[0], rows[4]]
    return trips_of(*rows).drop("landing_month")


@pytest.fixture
def folders(tmp_path):
    return {k: str(tmp_path / k) for k in ("landing", "bronze", "ledger")}


def test_scan_of_a_path_matching_nothing_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        S.scan_trips(spark, str(tmp_path / "nothing" / "yellow_tripdata_*.parquet")).count()
