"""Trips whose charge was paid back, and the trips that remain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline import schema
from tripline.operators import trips as T

#: The columns that a refund repeats with the opposite sign.
MONEY_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                 "total_amount", "congestion_surcharge", "Airport_fee")


def net_trips(raw: DataFrame, start: str = schema.PERIOD_START, end: str = schema.PERIOD_END) -> DataFrame:
    """Clean trips without those whose charge was refunded.

    A refund is a record with a negative base fare. It cancels one record that
    has its money columns with the opposite sign and all else equal, in
    whichever monthly file; a refund without such a record changes nothing.
    Records that differ in nothing are sorted side by side, refunds first, and
    as many charges are left out as there are refunds. Sorting needs little
    memory however many different trips there are, as Spark moves what doesn't
    fit to disk. Refunds that could only cancel trips outside the staging rule
    are left out before the shuffle.
    """
    refund = F.col("fare_amount") < 0
    charged = raw.select(
        *[F.when(refund, -F.col(c)).otherwise(F.col(c)).alias(c) if c in MONEY_COLUMNS else F.col(c)
          for c in schema.RAW_TRIP_COLUMNS], F.when(refund, 1).otherwise(0).alias("refund"))
    same = Window.partitionBy(*schema.RAW_TRIP_COLUMNS).orderBy(F.desc("refund"))
    numbered = charged.where(T.staging_condition(start, end)).withColumns({
        "nth": F.row_number().over(same),
        "refunds": F.sum("refund").over(same.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
    return T.clean_trips(numbered.where("refund = 0 AND nth > 2 * refunds"), start, end)
