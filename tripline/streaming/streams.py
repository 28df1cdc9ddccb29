"""Structured Streaming jobs over monthly trip files arriving in a folder.

All jobs read new files with the file stream source, keep their progress in
a checkpoint folder and can be stopped and restarted at any point: a
restarted query resumes after the last committed micro-batch, so no file is
processed twice or skipped.

* ``stream_ingest`` lands each arriving file into bronze through the file
  sink, whose commit log makes the output exactly-once.
* ``stream_mart`` keeps a mart's per-group partials in Spark's state store
  (complete output mode) and, after each micro-batch, publishes the finished
  mart as a new table version. The state is bounded by the number of groups,
  not by the number of trips, and because the partials are additive the
  published mart equals a batch rebuild over the same files.
* ``stream_hourly_zone_counts`` counts trips per pickup zone and hour. Each
  micro-batch writes the new totals of the hours it changed; an hour leaves
  the state once the watermark has passed it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline import schema
from tripline.functions import columns as C
from tripline.operators import marts, quality
from tripline.operators import trips as T
from tripline.sources import tables

# Month of a landing file, taken from its path ('.../yellow_tripdata_2024-01.parquet/...').
MONTH_FROM_PATH = schema.LANDING_FILE_PREFIX + r"(\d{4}-\d{2})"


def read_landing_stream(spark: SparkSession, incoming: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New landing files as a stream of raw trips, with ``source_month`` taken from each file's name."""
    reader = spark.readStream.schema(schema.RAW_TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(incoming)
    month = F.regexp_extract(F.col("_metadata.file_path"), MONTH_FROM_PATH, 1)
    return stream.select(*schema.RAW_TRIP_COLUMNS, month.alias(schema.SOURCE_MONTH))


def run_query(query: StreamingQuery, wait: bool) -> StreamingQuery:
    """The started query; with ``wait``, once it has ended, raising what stopped it."""
    if wait:
        query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise exc
    return query


def stream_ingest(spark: SparkSession, incoming: str, bronze: str, checkpoint: str,
                  available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Land arriving trip files into bronze (partitioned by source month), exactly once.

    Rows are neither filtered nor moved: a late row stays in the month of
    its file. With ``available_now`` the query processes what has arrived and
    stops; otherwise it keeps running until stopped.
    """
    landed = read_landing_stream(spark, incoming).withColumn(
        "pickup_date", C.calendar_date("tpep_pickup_datetime"))
    writer = (landed.select(*schema.BRONZE_COLUMNS).writeStream.format("parquet")
              .partitionBy(schema.SOURCE_MONTH).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return run_query(writer.start(bronze), wait and available_now)


def _enriched(stream: DataFrame) -> DataFrame:
    return T.enrich_trips(T.clean_trips(stream))


# Each streaming mart: (partials of an enriched stream, finish of the partials into the published table).
# Published tables are unordered; readers restore the mart's order (see plans.refresh.read_mart).
STREAM_MARTS: dict[str, tuple[Callable[[DataFrame], DataFrame], Callable[[DataFrame], DataFrame]]] = {
    "fct_revenue_by_zone": (marts.revenue_partials, marts.revenue_from_partials),
    "fct_tip_analysis": (lambda e: marts.tip_partials(T.filter_payment(e)), marts.tip_from_partials),
}


def quality_partials(clean: DataFrame) -> DataFrame:
    """Failing-row counts of the six declared checks as one row."""
    checks = quality.declared_checks()
    return clean.agg(*[F.count_if(cond).alias(f"_f{i}") for i, (_, _, cond) in enumerate(checks)])


def quality_from_partials(partials: DataFrame) -> DataFrame:
    """The six-row check report from the one-row partials."""
    checks = quality.declared_checks()
    rows = [F.struct(F.lit(name).alias("check_name"), F.lit(col).alias("column_name"),
                     F.coalesce(F.col(f"_f{i}"), F.lit(0)).cast("long").alias("failures"))
            for i, (name, col, _) in enumerate(checks)]
    return partials.select(F.inline(F.array(*rows))).withColumn("passed", F.col("failures") == 0)


def stream_mart(spark: SparkSession, incoming: str, warehouse: str, checkpoint: str, table: str,
                available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Keep one mart table current as trip files arrive.

    ``table`` is 'fct_revenue_by_zone', 'fct_tip_analysis' or 'quality_report'.
    The published table is replaced whole after every micro-batch; readers
    always see a complete version.
    """
    enriched = _enriched(read_landing_stream(spark, incoming))
    if table == "quality_report":
        partials, finish = quality_partials(enriched), quality_from_partials
    else:
        make, finish = STREAM_MARTS[table]
        partials = make(enriched)

    def publish(batch: DataFrame, batch_id: int) -> None:
        tables.publish_table(finish(batch), table, warehouse)

    writer = (partials.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return run_query(writer.start(), wait and available_now)


#: How long an hour stays open for late trips: longer than the reporting period, so that within it the order in
#: which files arrive does not matter.
HOURLY_DELAY = "100 days"


def event_time(ts: str) -> F.Column:
    """A wall-clock ``timestamp_ntz`` as a zoned timestamp (the wall clock read as UTC) for watermarks.

    Watermarks need a zoned timestamp; anchoring at UTC keeps hourly windows
    on wall-clock hours whatever the session zone. Seconds are truncated,
    which does not move a trip to another hour.
    """
    c = F.col(ts)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c), F.lit("UTC"))


def hourly_zone_counts(clean: DataFrame, delay: str = HOURLY_DELAY) -> DataFrame:
    """Clean trips per pickup zone and wall-clock pickup hour (``zone_id``, ``hour_start``, ``trips``).

    On a stream, an hour is closed once the newest pickup is ``delay`` past
    it. A NULL zone is a group of its own.
    """
    timed = clean.withColumn("event_time", event_time("pickup_datetime")).withWatermark("event_time", delay)
    return (timed.groupBy(F.window("event_time", "1 hour"), F.col("pickup_location_id").alias("zone_id"),
                          C.hour_start("pickup_datetime").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("trips")).select("zone_id", "hour_start", "trips"))


def newest_counts(written: DataFrame) -> DataFrame:
    """The latest total of each (zone, hour) from what ``stream_hourly_zone_counts`` has written."""
    return written.groupBy("zone_id", "hour_start").agg(F.max_by("trips", "batch").alias("trips"))


def stream_hourly_zone_counts(spark: SparkSession, incoming: str, output: str, checkpoint: str,
                              delay: str = HOURLY_DELAY, available_now: bool = True,
                              wait: bool = True) -> StreamingQuery:
    """Keep counts per (zone, hour) current in a Parquet folder as trip files arrive.

    Every micro-batch appends the new totals of the hours it changed, marked
    with its number; read the folder with ``newest_counts``. A batch repeated
    after a stop appends the same totals again, which changes nothing. Open
    hours are included. Only trips kept by staging move the watermark, so a
    pickup dated outside the reporting period closes no hour; trips that
    arrive more than ``delay`` behind the newest pickup are left out, and
    Spark reports their number in the query progress
    (``numRowsDroppedByWatermark``).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(output)

    counts = hourly_zone_counts(T.clean_trips(read_landing_stream(spark, incoming)), delay)
    writer = (counts.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return run_query(writer.start(), wait and available_now)
