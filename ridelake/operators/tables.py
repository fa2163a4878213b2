"""Stored tables on plain Parquet: publish, merge, replace slices, evolve and rewrite.

Parquet has no transaction log, so every change is computed first, staged in a
new folder (which also cuts the lineage back to the table being replaced), and
only then written over the partitions it touches. A table is never overwritten
by a plan that is still reading it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Tables that are rewritten again and again are packed tightly: less is written and read each time.
COMPRESSION = "zstd"


class DuplicateKeys(ValueError):
    """Raised when a batch of updates holds a key more than once."""


class RowsOutsideSlice(ValueError):
    """Raised when rows meant for one slice of a table fall outside it."""


def store_table(df: DataFrame, table: str, partition_by: Sequence[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a managed Parquet table and return the stored table."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def stage(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new folder beside ``folder`` and read it back: a lineage cut that survives lost executors."""
    path = f"{folder.rstrip('/')}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Like ``stage``, for rows needed only within the ``with`` block; the new folder is removed after it."""
    path = f"{folder.rstrip('/')}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        file_system, folder_path = _hadoop_path(df.sparkSession, path)
        file_system.delete(folder_path, True)


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    repeated = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
    if repeated:
        raise DuplicateKeys(f"updates hold a key of ({', '.join(keys)}) more than once")


def merge_upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` replace target rows with the same key; the rest are inserted.

    Keys compare NULL-safely, so a NULL key part is a value of its own.
    """
    incoming = updates.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_new_{k}"))
    kept = target.join(incoming, same, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def newer_than_target(source: DataFrame, target: DataFrame | None, column: str,
                      lookback=None) -> DataFrame:
    """Source rows strictly newer than the target's latest ``column``.

    The maximum is one scalar read from the target and becomes a literal filter,
    which the source scan pushes down.
    An empty or missing target is a first run: every row is a candidate.
    """
    if target is None:
        return source
    latest = target.agg(F.max(column)).first()[0]
    if latest is None:
        return source
    bound = F.lit(latest)
    if lookback is not None:
        bound = bound - F.expr(f"INTERVAL {lookback}")
    return source.filter(F.col(column) > bound)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``; other partitions keep their files."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", None)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").option("compression", COMPRESSION).partitionBy(*partition_by).parquet(path)
    finally:
        if previous is None:
            spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
        else:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def _hadoop_path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str], replaced: DataFrame) -> None:
    """Write ``rows`` over their partitions, and leave those of ``replaced`` that have no row any more empty.

    ``replaced`` holds the stored rows of all partitions to be replaced.
    """
    spark = rows.sparkSession
    same = matching_keys(partition_by)
    gone = replaced.select(*[F.col(c).alias(f"_new_{c}") for c in partition_by],
                           F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "").alias("_folder")).distinct()
    # One row for each emptied partition, however many rows it held.
    folders = [r._folder for r in gone.join(rows.select(*partition_by).distinct(), same, "left_anti").collect()]
    write_partitions(rows, path, partition_by)
    nothing = rows.drop(*partition_by).limit(0).coalesce(1)
    for folder in folders:
        nothing.write.mode("overwrite").parquet(folder)


def matching_keys(columns: Sequence[str]) -> Column:
    """Each column equals the one named ``_new_<column>``; NULL equals NULL."""
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_new_{c}"))
    return same


def folder_exists(spark: SparkSession, path: str) -> bool:
    file_system, folder = _hadoop_path(spark, path)
    return file_system.exists(folder)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if folder_exists(spark, path) else None


def upsert_partitioned(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                       partition_by: Sequence[str], staging: str) -> DataFrame:
    """Merge ``updates`` into the partitioned Parquet table at ``path`` by ``keys``.

    Partitions must be a function of the key, so a key's old row lives in the
    partition its update goes to. Only the touched partitions are read, merged,
    staged and rewritten; all others keep their files.
    """
    current = read_partitioned(spark, path)
    if current is None:
        merged = updates
    else:
        merged = merge_upsert(touched_partitions(current, updates, partition_by),
                              updates.select(*current.columns), keys)
    with staged(merged, staging) as rows:
        write_partitions(rows, path, partition_by)
    return spark.read.parquet(path)


def touched_partitions(current: DataFrame, updates: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows of ``current`` in the partitions that ``updates`` touch; NULL is a partition like any other.

    The least and greatest value of each partition column become a filter, so
    folders outside that range are neither listed nor read. The touched
    partitions are few, so they are sent to the rows, which stay where they are.
    """
    touched = updates.select(*[F.col(c).alias(f"_new_{c}") for c in partition_by]).distinct()
    bounds = touched.agg(*[f(f"_new_{c}").alias(f"{n}_{c}") for c in partition_by
                           for n, f in (("least", F.min), ("most", F.max))]).first()
    near = current
    for c in partition_by:
        inside = F.lit(False)
        if bounds[f"least_{c}"] is not None:
            inside = F.col(c).between(F.lit(bounds[f"least_{c}"]), F.lit(bounds[f"most_{c}"]))
        near = near.filter(inside | F.col(c).isNull())
    return near.join(F.broadcast(touched), matching_keys(partition_by), "left_semi")


def replace_slice(spark: SparkSession, table: str, rows: DataFrame,
                  slice_values: Mapping[str, object], staging: str) -> DataFrame:
    """Replace one slice of a partitioned catalog table with ``rows``, idempotently.

    The slice fixes values of the table's partition columns. Rows outside it are
    rejected before anything is written. The rows are staged, then written with
    a static ``INSERT OVERWRITE ... PARTITION (...)``: only the slice changes, and
    when ``rows`` is empty the slice is left empty.
    """
    inside = F.lit(True)
    for col, value in slice_values.items():
        inside = inside & (F.col(col) == F.lit(value))
    outside = rows.filter(~F.coalesce(inside, F.lit(False))).limit(1).count()
    if outside:
        raise RowsOutsideSlice(f"rows fall outside the slice {dict(slice_values)}")
    current = spark.table(table)
    data_cols = [c for c in current.columns if c not in slice_values]
    view = f"_slice_{uuid.uuid4().hex[:12]}"
    spec = ", ".join(f"{c} = {_sql_literal(v)}" for c, v in slice_values.items())
    with staged(rows.select(*data_cols), staging) as new_rows:
        new_rows.createOrReplaceTempView(view)
        try:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) "
                      f"SELECT {', '.join(f'`{c}`' for c in data_cols)} FROM {view}")
        finally:
            spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _sql_literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which the predicate is not true; a NULL predicate keeps the row."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Apply ``assignments`` where the predicate is true; a NULL predicate changes nothing."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
                       else F.col(c) for c in df.columns])
