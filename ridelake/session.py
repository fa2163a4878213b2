"""Session settings and the shared work folder that jobs write into.

Jobs that store tables, stage merges or keep streaming checkpoints write below
the folder the cluster names in ``spark.checkpoint.dir``: on a cluster that is
shared storage every executor can reach. Only in local mode, when the setting
is missing, a fresh temporary folder is taken instead.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    # Event times from epoch milliseconds are read as UTC wall-clock times.
    "spark.sql.session.timeZone": "UTC",
    # Casts that fail, and reads outside an array, raise an error instead of giving NULL.
    "spark.sql.ansi.enabled": "true",
    # Python workers get rows in batches of this size, so long texts do not fill their memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    # So do scans: a batch holds all its texts in one array, which is copied as it grows.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Runtime re-planning: coalesce small shuffles, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming session windows merge sessions inside each input partition before
    # the shuffle, so a busy zone sends its sessions, not every event.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job relies on."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables, staging and checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder on the cluster"
            )
        configured = tempfile.mkdtemp(prefix="ridelake-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder below the work folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/ridelake/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def open_namespace(spark: SparkSession, name: str) -> str:
    """The catalog namespace ``name``, created below the work folder if it does not exist yet."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}` LOCATION '{run_dir(spark, name)}/{name}.db'")
    return name


def run_namespace(spark: SparkSession, job: str, location: str) -> str:
    """Create a catalog namespace for one run, stored below ``location``."""
    name = f"{job}_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}` LOCATION '{location}/{name}.db'")
    return name
