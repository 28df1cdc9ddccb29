"""Landing trip files of differing columns and types as they arrive, past damaged ones.

A Parquet stream reads all its files with one schema, so this one is a stream of
file names. Each micro-batch reads its new files with their own schemas and
writes them, cast to the canonical types, as a load that no reader sees yet.
A row per file in a small table beside them, ``_files``, then makes the load
visible, or tells what is wrong with the file. If a run stops before its
micro-batch is committed, the next one lands the same files again, and readers
take only the last attempt at each micro-batch.
"""

from __future__ import annotations

import logging
import re
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline import schema
from tripline.sources import ingest
from tripline.sources.tables import new_version
from tripline.streaming.streams import MONTH_FROM_PATH, run_query

FILES, FILES_SCHEMA = "_files", "batch long, attempt string, path string, load string, problem string"
LOG = logging.getLogger(__name__)


def _land(rows_of: dict[str, DataFrame], bronze: str) -> list[tuple[str, str | None, str | None]]:
    """Write files as one load, or in ever smaller parts if one of them can't be read: (path, load, problem) of each."""
    paths = list(rows_of)
    if not paths:
        return []
    try:
        load = ingest.write_load(reduce(DataFrame.unionByName, rows_of.values()), bronze)
        return [(path, load, None) for path in paths]
    except (PySparkException, Py4JJavaError) as problem:
        if not ingest.is_unreadable(problem):
            raise
        if len(paths) == 1:
            return [(paths[0], None, str(problem).splitlines()[0])]
    half = len(paths) // 2
    return [done for part in (paths[:half], paths[half:]) for done in _land({p: rows_of[p] for p in part}, bronze)]


def land_files(spark: SparkSession, paths: list[str], bronze: str, batch: int) -> None:
    """Land the files of one micro-batch and record what became of each."""
    attempt, rows_of, done = new_version(), {}, []
    for path in paths:
        month = re.search(MONTH_FROM_PATH, path)
        try:
            if not month:
                raise ingest.MonthUnavailable(f"{path}: its name tells no month")
            rows_of[path] = ingest.read_landing_file(spark, path, month[1])
        except ingest.MonthUnavailable as problem:
            done.append((path, None, str(problem)))
    done += _land(rows_of, bronze)
    for path, _, problem in done:
        if problem:
            LOG.warning("file %s was not landed: %s", path, problem)
    spark.createDataFrame([(batch, attempt, *file) for file in done], FILES_SCHEMA).coalesce(1).write.mode(
        "append").parquet(f"{bronze.rstrip('/')}/{FILES}")


def stream_irregular_files(spark: SparkSession, incoming: str, bronze: str, checkpoint: str, files_per_batch: int = 100,
                           available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Land every file that arrives in ``incoming`` into bronze, whatever its columns and types.

    Files take their month from their name. A damaged file, or one with values that
    don't fit, lands no row and stops no other; it is reported by ``arrived_files``
    and lands once it is sent again under another name. An error of writing
    ends the query. ``bronze`` and ``checkpoint`` belong together: neither works with another one.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        # Names only, and no more than files_per_batch.
        paths = sorted(r["path"] for r in batch.collect())
        if paths:
            land_files(batch.sparkSession, paths, bronze, batch_id)

    # Contents are not read here, as only the path is selected.
    names = (spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
             .option("maxFilesPerTrigger", str(files_per_batch)).load(incoming))
    writer = names.select("path").writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return run_query(writer.start(), wait and available_now)


def arrived_files(spark: SparkSession, bronze: str) -> DataFrame:
    """Each file that arrived, with the ``load`` that holds its rows or the ``problem`` that kept it out."""
    try:
        files = spark.read.schema(FILES_SCHEMA).parquet(f"{bronze.rstrip('/')}/{FILES}")
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        files = spark.createDataFrame([], FILES_SCHEMA)
    last = files.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return files.join(last, ["batch", "attempt"]).select("path", "load", "problem")


def read_arrived(spark: SparkSession, bronze: str) -> DataFrame:
    """The rows of all landed files, in bronze layout."""
    landed = arrived_files(spark, bronze).where(F.col("load").isNotNull()).select("load").distinct()
    return ingest.read_loads(spark, bronze).join(landed, "load", "left_semi").select(*schema.BRONZE_COLUMNS)
