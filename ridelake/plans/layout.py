"""Physical layout: file counts, date partitions, clustering, external tables and backfills.

Partitioned writes first ``rebalance`` on the partition column: AQE splits a
date that holds a large share of the rows over several tasks and merges small
ones, so neither a hot date nor a long tail of tiny files decides the job time.
Clustered writes are split by ranges of the clustering columns instead.
Reads filter on the partition column so only matching folders are listed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.clustering import clustered
from ridelake.operators.tables import read_partitioned, replace_partitions, store_table, write_partitions
from ridelake.session import configure, run_dir, run_namespace
from ridelake.sources.tables import read_table, table_path


def write_n_files(df: DataFrame, path: str, files: int) -> DataFrame:
    """Write ``df`` as exactly ``files`` Parquet files (round-robin rows) and read back."""
    df.repartition(files).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def with_date(df: DataFrame, source: str, name: str) -> DataFrame:
    return df.withColumn(name, F.to_date(source))


def write_by_date(df: DataFrame, path: str, date_col: str, cluster_by: Sequence[str] = (),
                  table: str | None = None) -> None:
    """One folder per date; within each, rows clustered by up to four columns.

    By one column they are sorted, NULL first. By several, every file of a large
    date holds a small range of each, so a filter on any of them skips files.

    With ``table`` the folder is also a catalog table whose partitions the catalog
    tracks, so a date filter lists only the matching folders instead of all of them.
    """
    out = clustered(df, date_col, cluster_by) if cluster_by else df.hint("rebalance", date_col)
    writer = out.write.mode("errorifexists").partitionBy(date_col)
    if table:
        writer.format("parquet").option("path", path).saveAsTable(table)
    else:
        writer.parquet(path)


def read_date_range(spark: SparkSession, path: str, date_col: str, first: str, last: str) -> DataFrame:
    """Rows with ``first <= date_col <= last``; only those folders are read."""
    df = spark.read.parquet(path)
    return df.filter(F.col(date_col).between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def file_size_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number of Parquet data files below ``folder`` and their mean size in bytes.

    Listed through Spark (marker and checksum files are skipped); file contents
    are not read.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", True).load(folder).select("path", "length"))
    return files.agg(F.count(F.lit(1)).alias("files"), F.avg("length").cast("double").alias("mean_bytes"))


def register_external(spark: SparkSession, table: str, location: str, recover: bool = True) -> DataFrame:
    """Register files in place as a table; recover partitions so partitioned folders show rows."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{location}'")
    if recover and any(c.isPartition for c in spark.catalog.listColumns(table)):
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


def month_columns(df: DataFrame, pickup: str) -> DataFrame:
    return df.withColumn("year", F.year(pickup)).withColumn("month", F.month(pickup))


def backfill_months(spark: SparkSession, raw: Mapping[str, tuple[DataFrame, str]], target: str,
                    first_month: str, last_month: str) -> DataFrame:
    """Reload every month from ``first_month`` to ``last_month`` (``YYYY-MM``) in one job.

    Each (service, year, month) partition in the range is replaced by that
    month's raw rows, and left empty if there are none; months outside the range
    are neither read nor written. The pickup range is a half-open filter on the raw column, so the
    scans skip row groups outside it.
    """
    y0, m0 = (int(p) for p in first_month.split("-"))
    y1, m1 = (int(p) for p in last_month.split("-"))
    start = dt.datetime(y0, m0, 1)
    end = dt.datetime(y1 + (m1 == 12), m1 % 12 + 1, 1)
    parts = None
    for service, (df, pickup) in raw.items():
        rows = df.filter((F.col(pickup) >= F.lit(start).cast("timestamp_ntz"))
                         & (F.col(pickup) < F.lit(end).cast("timestamp_ntz")))
        rows = month_columns(rows, pickup).withColumn("service", F.lit(service))
        rows = rows.withColumnRenamed(pickup, "pickup_datetime")
        rows = rows.select("service", "year", "month", "pickup_datetime",
                           *[c for c in rows.columns if c not in ("service", "year", "month", "pickup_datetime")])
        parts = rows if parts is None else parts.unionByName(rows, allowMissingColumns=True)
    in_range = ((F.col("year") * 100 + F.col("month") >= y0 * 100 + m0)
                & (F.col("year") * 100 + F.col("month") <= y1 * 100 + m1))
    parts, keys = parts.hint("rebalance", "service", "year", "month"), ["service", "year", "month"]
    current = read_partitioned(spark, target)
    if current is None:
        write_partitions(parts, target, keys)
    else:
        replace_partitions(parts, target, keys, current.filter(in_range & F.col("service").isin(*raw)))
    written = spark.read.parquet(target)
    return (written.filter(in_range).groupBy("service", "year", "month")
            .agg(F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

def trips_partitioned_by_day_job(spark: SparkSession, data_dir: str, first: str = "2024-06-01",
                                 last: str = "2024-06-30") -> DataFrame:
    configure(spark)
    folder = run_dir(spark, "yellow_by_day")
    table = f"{run_namespace(spark, 'by_day', folder)}.yellow_by_pickup_date"
    yellow = read_table(spark, data_dir, "yellow_trips")
    write_by_date(with_date(yellow, "tpep_pickup_datetime", "pickup_date"), f"{folder}/yellow_by_pickup_date",
                  "pickup_date", table=table)
    in_range = F.col("pickup_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return spark.table(table).filter(in_range).select("pickup_date", *yellow.columns)


def trips_partitioned_clustered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    path = f"{run_dir(spark, 'yellow_by_dropoff')}/yellow_by_dropoff_date"
    yellow = read_table(spark, data_dir, "yellow_trips")
    write_by_date(with_date(yellow, "tpep_dropoff_datetime", "dropoff_date"), path, "dropoff_date",
                  cluster_by=["VendorID"])
    return spark.read.parquet(path).select("dropoff_date", *yellow.columns)


def partitioned_clustered_table(source: DataFrame, table: str) -> DataFrame:
    """A managed copy partitioned by dropoff date and sorted by vendor within each date."""
    dated = with_date(source, "tpep_dropoff_datetime", "dropoff_date")
    clustered(dated, "dropoff_date", ["VendorID"]).write.format("parquet").partitionBy("dropoff_date").saveAsTable(table)
    return source.sparkSession.table(table)


def warehouse_tables(spark: SparkSession, data_dir: str) -> tuple[str, dict[str, DataFrame]]:
    """External, managed and date-partitioned vendor-clustered tables over yellow trips."""
    configure(spark)
    folder = run_dir(spark, "warehouse")
    ns = run_namespace(spark, "warehouse", folder)
    external = register_external(spark, f"{ns}.yellow_external", table_path(data_dir, "yellow_trips"))
    managed = store_table(external, f"{ns}.yellow_managed")
    partitioned = partitioned_clustered_table(external, f"{ns}.yellow_partitioned")
    return ns, {"external": external, "managed": managed, "partitioned": partitioned}


def warehouse_tables_setup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, tables = warehouse_tables(spark, data_dir)
    source = read_table(spark, data_dir, "yellow_trips")
    total = source.agg(F.count(F.lit(1))).scalar()
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(kind).alias("table_kind"), "row_count")
             for kind, df in tables.items()]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table_kind", "row_count", total.alias("source_count"),
                      (F.col("row_count") == total).alias("matches"))


def vendors_in_date_range_job(spark: SparkSession, data_dir: str, first: str = "2024-03-01",
                              last: str = "2024-03-15") -> DataFrame:
    """Distinct vendors dropped off in a date range, read from the partitioned table."""
    configure(spark)
    ns = run_namespace(spark, "warehouse", run_dir(spark, "warehouse"))
    part = partitioned_clustered_table(read_table(spark, data_dir, "yellow_trips"), f"{ns}.yellow_partitioned")
    in_range = F.col("dropoff_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return part.filter(in_range).select("VendorID").distinct()


def monthly_backfill_job(spark: SparkSession, data_dir: str, first_month: str = "2023-01",
                         last_month: str = "2023-12") -> DataFrame:
    configure(spark)
    target = f"{run_dir(spark, 'backfill')}/trips_by_month"
    raw = {"green": (read_table(spark, data_dir, "green_trips"), "lpep_pickup_datetime"),
           "yellow": (read_table(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime")}
    return backfill_months(spark, raw, target, first_month, last_month)


# ---------------------------------------------------------------------------
# DuckDB statements of the results
# ---------------------------------------------------------------------------

TRIPS_PARTITIONED_BY_DAY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, * FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
"""

TRIPS_PARTITIONED_CLUSTERED_SQL = "SELECT CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date, * FROM yellow_trips"

WAREHOUSE_TABLES_SETUP_SQL = """
SELECT k AS table_kind, n AS row_count, n AS source_count, true AS matches
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM yellow_trips),
     (VALUES ('external'), ('managed'), ('partitioned')) v(k)
"""

VENDORS_IN_DATE_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
"""

MONTHLY_BACKFILL_SQL = """
SELECT 'green' AS service, CAST(year(lpep_pickup_datetime) AS INTEGER) AS year, CAST(month(lpep_pickup_datetime) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS rows
FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND lpep_pickup_datetime < TIMESTAMP '2024-01-01' GROUP BY 1, 2, 3
UNION ALL
SELECT 'yellow', CAST(year(tpep_pickup_datetime) AS INTEGER), CAST(month(tpep_pickup_datetime) AS INTEGER), CAST(count(*) AS BIGINT)
FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-01-01' GROUP BY 1, 2, 3
"""


def with_range_bucket(df: DataFrame, column: str, width: int, name: str | None = None) -> DataFrame:
    """Integer-range partition column: ``floor(column / width) * width``."""
    return df.withColumn(name or f"{column}_bucket", (F.floor(F.col(column) / width) * width).cast("long"))
