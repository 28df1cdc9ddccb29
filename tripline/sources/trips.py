"""Reading landed trip files and the small reference tables.

Every trip read goes through ``to_canonical``: columns are cast to the
canonical types by name, columns a file lacks become NULL and columns beyond
the canonical set are dropped. Later layers therefore never see a file's own
types.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline import schema


def to_canonical(df: DataFrame, target: T.StructType) -> DataFrame:
    """Cast ``df`` to ``target`` by column name in any case; missing columns are NULL, extra columns dropped.

    NaN becomes NULL in a whole-number column, and a fraction there is an error.
    """
    present = {f.name.lower(): f for f in df.schema.fields}

    def cast(f: T.StructField) -> Column:
        found = present.get(f.name.lower())
        if found is None:
            return F.lit(None).cast(f.dataType)
        c = F.col(f"`{found.name}`")
        if isinstance(f.dataType, T.IntegralType) and isinstance(found.dataType, (T.DoubleType, T.FloatType)):
            return (F.when(F.isnan(c), F.lit(None)).when(c != F.floor(c), F.raise_error(
                F.concat(F.lit(f"{f.name} is not a whole number: "), c.cast("string")))).otherwise(c.cast(f.dataType))
                    .cast(f.dataType))
        return c.cast(f.dataType)

    return df.select(*[cast(f).alias(f.name) for f in target.fields])


def scan_trips(spark: SparkSession, path: str) -> DataFrame:
    """Every landed trip row at ``path`` (a file, folder or glob) with canonical types, nothing filtered.

    Monthly files are read with their own types each, and take their
    ``landing_month`` from their name. Repeated rows are kept and NaN stays
    NaN. A path that matches no file raises an error instead of giving an
    empty table.
    """
    found = spark.read.parquet(path)
    months: dict[str | None, list[str]] = {}
    for file in found.inputFiles():
        named = re.search(schema.LANDING_FILE_PREFIX + r"(\d{4}-\d{2})", file)
        months.setdefault(named and named[1], []).append(unquote(file))
    if set(months) <= {None}:
        return to_canonical(found, schema.LANDED_TRIP_SCHEMA)
    parts = []
    for month, files in months.items():
        part = spark.read.parquet(*files)
        if month:
            part = part.withColumn(schema.LANDING_MONTH, F.lit(month))
        parts.append(to_canonical(part, schema.LANDED_TRIP_SCHEMA))
    return reduce(DataFrame.unionByName, parts)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The taxi zone lookup: LocationID, Borough, Zone, service_zone."""
    return spark.read.parquet(path).select(
        F.col("LocationID").cast("long"), "Borough", "Zone", "service_zone")


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema stored in a Parquet file's footer (no rows are read)."""
    return spark.read.parquet(path).schema


def schema_drift(stored: T.StructType, target: T.StructType = schema.RAW_TRIP_SCHEMA) -> list[tuple[str, str | None, str | None, str]]:
    """Differences between a stored schema and the canonical one.

    Returns (column_name, stored_type, canonical_type, drift) with drift one
    of 'type_differs', 'missing' or 'extra'.
    """
    stored_types = {f.name: f.dataType for f in stored.fields}
    target_types = {f.name: f.dataType for f in target.fields}
    out = []
    for name, t in target_types.items():
        if name not in stored_types:
            out.append((name, None, t.simpleString(), "missing"))
        elif stored_types[name] != t:
            out.append((name, stored_types[name].simpleString(), t.simpleString(), "type_differs"))
    for name, t in stored_types.items():
        if name not in target_types:
            out.append((name, t.simpleString(), None, "extra"))
    return out


DRIFT_SCHEMA = T.StructType([
    T.StructField("landing_file", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("stored_type", T.StringType(), True),
    T.StructField("canonical_type", T.StringType(), True),
    T.StructField("drift", T.StringType(), False),
])


def schema_drift_report(spark: SparkSession, landing_root: str, months: list[str]) -> DataFrame:
    """Per monthly landing file, the columns whose stored type differs from the canonical schema.

    Only file footers are read, one per month, on the Spark driver; a month
    without a landing file is skipped.
    """
    from tripline.sources.ingest import landing_path, month_available

    rows = []
    for month in sorted(set(months)):
        path = landing_path(landing_root, month)
        if not month_available(spark, path):
            continue
        for col, stored, canonical, drift in schema_drift(stored_schema(spark, path)):
            rows.append((schema.landing_file_name(month), col, stored, canonical, drift))
    return spark.createDataFrame(rows, DRIFT_SCHEMA)
