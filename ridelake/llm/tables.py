"""Reading corpus tables, the learning split, and storing steps between jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.tables import stage
from ridelake.session import configure, run_dir


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def remainder(key: str, modulus: int) -> Column:
    """crc32 of the key's text modulo ``modulus``; a null key counts as the empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % modulus


# Shuffle files are deleted as soon as the written result no longer needs them.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back: survives lost executors."""
    settings = df.sparkSession.conf
    before = settings.get(FREE_SHUFFLES)
    settings.set(FREE_SHUFFLES, "true")
    try:
        return stage(df, run_dir(df.sparkSession, job))
    finally:
        settings.set(FREE_SHUFFLES, before)


def labelled_sample(labels: DataFrame, target: str, limit: int, key: str = "doc_id") -> DataFrame:
    """At most ``limit`` labelled keys, chosen evenly by a hash of the key: (key, label).

    Rows without a key or label are left out; of repeated keys the smallest label counts.
    """
    known = labels.filter(F.col(key).isNotNull() & F.col(target).isNotNull())
    once = known.groupBy(key).agg(F.min(target).cast("int").alias("label"))
    return once.orderBy(F.xxhash64(key), key).limit(limit)
