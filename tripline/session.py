"""Spark session settings and the shared working folder.

Jobs that write (bronze, published tables, state between incremental
batches, streaming checkpoints) put their files below the folder the
cluster names in ``spark.checkpoint.dir``, which must be on storage every
executor can reach. Only a local-mode session without that setting gets a
fresh temporary folder, which then also becomes its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tripline", shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (as set by ``spark.checkpoint.dir`` or ``setCheckpointDir``).

    Spark gives each application its own subfolder there. Only a local-mode
    session without any setting gets a new temporary folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    base = tempfile.mkdtemp(prefix="tripline-")
    sc.setCheckpointDir(base)
    return base


def warehouse_dir(spark: SparkSession) -> str:
    """The application's table warehouse: one fixed folder below its checkpoint folder.

    Published tables keep their versions here, so republishing a table later
    in the application replaces it for readers. Pass an explicit warehouse
    path to the publishing functions for tables that outlive the application.
    """
    return f"{checkpoint_root(spark)}/warehouse"


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
