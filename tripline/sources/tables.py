"""Publishing layers and tables.

Views (``publish_view``) are named, unstored and recomputed on each read.
Tables (``publish_table``) are stored as immutable version folders. A new
version becomes current only after its write has committed, by appending a
row to a small manifest table; a rewrite that fails midway therefore leaves
the previous version complete and current. Readers resolve the latest
committed version through the manifest, so no file is ever overwritten in
place and the scheme works on any file system Spark can write to.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("version", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("committed_at", T.TimestampNTZType(), False),
])


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name`` as an unstored view (replacing an older one) and read it back."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def new_version() -> str:
    """A new version's name; later names sort after earlier ones."""
    return f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"


def publish_table(df: DataFrame, name: str, root: str, partition_by: Sequence[str] = ()) -> str:
    """Store ``df`` as a new version of table ``name`` under ``root`` and make it current.

    Returns the version's path. The version folder is written first; only
    when that write has committed is the manifest row appended, which is
    what switches readers to the new version.
    """
    spark = df.sparkSession
    version = new_version()
    path = f"{root}/{name}/v={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    entry = spark.createDataFrame([(name, version, path, dt.datetime.now())], MANIFEST_SCHEMA)
    entry.coalesce(1).write.mode("append").partitionBy("table_name").parquet(f"{root}/{MANIFEST}")
    spark.read.schema(df.schema).parquet(path).select(*df.columns).createOrReplaceTempView(name)
    return path


def current_version_path(spark: SparkSession, name: str, root: str) -> str | None:
    """Path of the latest committed version of ``name``, or None if it was never published."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/{MANIFEST}")
    except AnalysisException:
        return None
    # The manifest is partitioned by table name, so only this table's entries are read.
    latest = manifest.where(manifest.table_name == name).orderBy(manifest.version.desc()).select("path").limit(1)
    rows = latest.collect()
    return rows[0]["path"] if rows else None


def read_table(spark: SparkSession, name: str, root: str, order: Sequence[Column | str] = (),
               path: str | None = None) -> DataFrame:
    """The current version of a published table; ``order`` restores a row order on read.

    ``path`` reads a known version (as returned by ``publish_table``) without
    consulting the manifest.
    """
    path = path or current_version_path(spark, name, root)
    if path is None:
        raise FileNotFoundError(f"table {name!r} has no committed version under {root}")
    df = spark.read.parquet(path)
    return df.orderBy(*order) if order else df
