"""Restating months whose landing files were corrected after their load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import schema
from tripline.operators.profiling import record_digest
from tripline.sources import ingest

RESTATED = "restated"


def restate_corrected_months(spark: SparkSession, landing_root: str, bronze: str, ledger: str, listing: DataFrame,
                             months: Sequence[str] = schema.DEFAULT_MONTHS) -> DataFrame:
    """Land pending months and restate loaded ones whose file changed since; report what that changed per month.

    ``listing`` tells when each landing file was modified (see ``ledger_audit``).
    Returns ``(source_month, status, rows_before, rows_after, rows_added, rows_removed)``; the last two
    compare the copies of each record before and after. Only months whose rows were replaced are compared
    record by record: one that kept its load is counted, and the rows of one that had none are known from landing it.
    The reader of the old rows keeps to the loads it found, which stay in place, so both sides are read from
    bronze. A second run changes nothing.
    """
    changed = ingest.ledger_audit(ingest.read_ledger(spark, ledger), listing).where("changed_since_load").select("source_month")
    corrected = {r[0] for r in changed.collect()} & set(months)
    held = ingest.current_loads(spark, bronze)
    before = ingest.read_bronze(spark, bronze, held)
    done = {r["source_month"]: r for r in ingest.ingest_months(spark, landing_root, bronze, ledger, months).collect()}
    status = {month: r["status"] for month, r in done.items()}
    for month in sorted(corrected):
        [done[month]] = ingest.reload_month(spark, landing_root, bronze, ledger, month).collect()
        status[month] = RESTATED if done[month]["status"] == ingest.SAVED else done[month]["status"]
    holds = ingest.current_loads(spark, bronze)
    after = ingest.read_bronze(spark, bronze, holds)

    first, kept = {}, []
    if held is not None:  # a table that a stream writes has no loads to tell its months apart
        first = {m: r["rows_written"] for m, r in done.items() if m not in held and r["rows_written"] is not None}
        kept = [m for m in status if m not in first and held.get(m) == holds.get(m)]
    replaced = [m for m in status if m not in first and m not in kept]

    def counted(rows: DataFrame, asked: list[str], record: Column, old: int, new: int) -> DataFrame:
        return rows.where(F.col(schema.SOURCE_MONTH).isin(*asked)).select(
            "source_month", record.alias("record"), F.lit(old).alias("old"), F.lit(new).alias("new"))

    digest, none = record_digest(before, schema.RAW_TRIP_COLUMNS), F.lit(None).cast("binary")
    records = counted(before, replaced, digest, 1, 0).union(counted(after, replaced, digest, 0, 1)).union(
        counted(after, kept, none, 1, 1)).groupBy("source_month", "record").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"))
    nothing = F.lit(0).cast("long")
    sums = records.groupBy("source_month").agg(
        F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"),
        F.sum(F.greatest(F.col("new") - F.col("old"), nothing)).alias("rows_added"),
        F.sum(F.greatest(F.col("old") - F.col("new"), nothing)).alias("rows_removed"))
    landed = spark.createDataFrame([(m, 0, n, n, 0) for m, n in first.items()], sums.schema)
    return spark.createDataFrame(list(status.items()), "source_month string, status string").join(
        sums.union(landed), "source_month", "left").fillna(0).orderBy("source_month")
