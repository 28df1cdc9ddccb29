"""Helpers shared by the text jobs: reading the tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.session import work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the shared checkpoint folder and read back.

    Cuts the lineage: later steps read the files, also after executors were
    lost, and only the columns that they need.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def agreed(labels: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` whose rows in ``labels`` all say the same; keys with conflicting labels are left out."""
    said = F.struct(*[c for c in labels.columns if c != key])
    found = labels.groupBy(key).agg(F.min(said).alias("least"), F.max(said).alias("most"))
    return found.where(F.col("least").eqNullSafe(F.col("most"))).select(key, "least.*")
