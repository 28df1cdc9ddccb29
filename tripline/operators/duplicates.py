"""Repeated trip records: finding them and collapsing them.

A record is the full set of raw values except the landing month, so the
same trip delivered in two monthly files is one record. Grouping treats NULL
as equal to NULL and NaN as equal to NaN. Copies of a record are collapsed
inside each task by partial aggregation before the shuffle, so a record
repeated a huge number of times does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline import schema
from tripline.functions import measures as M
from tripline.operators import trips as T


def duplicate_trips(raw: DataFrame) -> DataFrame:
    """Records delivered more than once: their values, number of copies and sorted landing months."""
    return (raw.groupBy(*schema.RAW_TRIP_COLUMNS)
            .agg(M.row_count().alias("copies"),
                 F.array_sort(F.collect_set(schema.LANDING_MONTH)).alias("landing_months"))
            .where(F.col("copies") > 1))


def deduplicated_trips(raw: DataFrame, start: str = schema.PERIOD_START, end: str = schema.PERIOD_END) -> DataFrame:
    """Clean trips with exact repeats collapsed to one, whichever monthly file each copy came in.

    The staging filter is row-wise and ignores the landing month, so it is
    applied before the de-duplication, on the 13 staging columns only; the
    derived columns are functions of those and are computed afterwards.
    """
    kept = raw.where(T.staging_condition(start, end))
    distinct = T.standardize_columns(kept).distinct()
    return T.with_staging_columns(distinct).select(*schema.STAGING_COLUMNS)


# DuckDB reference SQL ---------------------------------------------------------

DUPLICATE_TRIPS_SQL = f"""
SELECT {', '.join(schema.RAW_TRIP_COLUMNS)}, count(*) AS copies, list_sort(list(DISTINCT landing_month)) AS landing_months
FROM trip_records
GROUP BY {', '.join(schema.RAW_TRIP_COLUMNS)}
HAVING count(*) > 1
"""

DEDUPLICATED_TRIPS_SQL = f"SELECT DISTINCT * FROM ({T.CLEAN_TRIPS_SQL}) AS c"
