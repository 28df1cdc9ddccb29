"""Months that are landed again: corrected files, stopped runs, failed writes and the log of a refresh."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tripline.operators import profiling
from tripline.sources import tables

MONTHS = ["2024-01", "2024-02", "2024-03"]
LISTING = "path string, modified_at timestamp_ntz"


@pytest.fixture
def folders(tmp_path):
    return [str(tmp_path / name) for name in ("landing", "bronze", "ledger")]


def blocked(folders):
    """A bronze path at which nothing can be written, since a file stands in its way."""
    landing, bronze, ledger = folders
    with open(bronze, "w") as file:
        file.write("not a folder")
    return folders


def test_records_a_microsecond_apart_are_no_repeats(trips_of):
    at = dt.datetime(2024, 1, 5, 8, 0, 0)
    raw = trips_of(*[{"tpep_pickup_datetime": at.replace(microsecond=m)} for m in (1, 2, 2)])
    assert profiling.monthly_volume_profile(raw).select(F.sum("repeated_rows")).first()[0] == 1
