"""Batch jobs: the common-column union, the batch revenue report, staging and landing jobs.

The batch revenue report is an aggregate over every green and yellow row; it
runs with full parallelism and only the small result is brought to a single
task for the one-file write (``repartition(1)`` after the aggregate, not
``coalesce(1)``, which would pull the aggregate itself into one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.time import month_start_ts
from ridelake.operators.quality import QualityCheckFailed, failing_not_null
from ridelake.operators.relational import union_common_columns
from ridelake.operators.tables import store_table
from ridelake.plans.models import stg_fhv
from ridelake.session import configure, run_dir, run_namespace
from ridelake.sources.tables import read_table

REPORT_MEASURES = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                   "improvement_surcharge", "total_amount", "congestion_surcharge"]


def common_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Green then yellow trips on their shared columns, in green's order, tagged by service."""
    g = green.withColumnsRenamed({"lpep_pickup_datetime": "pickup_datetime",
                                  "lpep_dropoff_datetime": "dropoff_datetime"})
    y = yellow.withColumnsRenamed({"tpep_pickup_datetime": "pickup_datetime",
                                   "tpep_dropoff_datetime": "dropoff_datetime"})
    return union_common_columns({"green": g, "yellow": y}, tag="service_type")


def batch_revenue_report(trips: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone id and service over the common trips."""
    names = {"fare_amount": "revenue_monthly_fare"}
    return trips.groupBy(
        F.col("PULocationID").alias("revenue_zone"),
        month_start_ts("pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(
        *[F.sum(c).alias(names.get(c, f"revenue_monthly_{c}")) for c in REPORT_MEASURES],
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        F.avg("trip_distance").alias("avg_monthly_trip_distance"),
    )


def write_batch_revenue_report(spark: SparkSession, green_path: str, yellow_path: str, output: str,
                               overwrite: bool = False) -> DataFrame:
    """Read both trip folders, write the report to ``output`` as one Parquet file.

    An existing output is refused unless ``overwrite`` is set.
    """
    configure(spark)
    green = spark.read.parquet(green_path)
    yellow = spark.read.parquet(yellow_path)
    report = batch_revenue_report(common_trips(green, yellow))
    (report.repartition(1).write.mode("overwrite" if overwrite else "errorifexists")
     .parquet(output))
    return spark.read.parquet(output)


def fare_by_pickup_zip(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pickup_zip").agg(F.sum("fare_amount").alias("total_fare"))


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

def green_yellow_common_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return common_trips(read_table(spark, data_dir, "green_trips"), read_table(spark, data_dir, "yellow_trips"))


def batch_revenue_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from ridelake.sources.tables import table_path
    return write_batch_revenue_report(
        spark, table_path(data_dir, "green_trips"), table_path(data_dir, "yellow_trips"),
        f"{run_dir(spark, 'batch_revenue_report')}/report")


def fhv_staging_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage for-hire trips, publish the staged table and check its base is never NULL."""
    configure(spark)
    namespace = run_namespace(spark, "fhv", run_dir(spark, "fhv"))
    staged = store_table(stg_fhv(read_table(spark, data_dir, "fhv_trips")), f"{namespace}.stg_fhv")
    if failing_not_null(staged, "dispatching_base_num").limit(1).count():
        raise QualityCheckFailed("stg_fhv has rows without a dispatching base")
    return staged


def hvfhv_repartition_write_job(spark: SparkSession, data_dir: str, files: int = 24) -> DataFrame:
    """Write high-volume trips as exactly ``files`` Parquet files and read them back."""
    from ridelake.plans.layout import write_n_files
    configure(spark)
    target = f"{run_dir(spark, 'hvfhv_files')}/hvfhv"
    return write_n_files(read_table(spark, data_dir, "hvfhv_trips"), target, files)


def bronze_trip_ingest_job(spark: SparkSession, data_dir: str, schema: str = "bronze",
                           table: str = "sample_trips_raw", label: str = "2025-01-15") -> DataFrame:
    """Land raw sample trips in ``schema.table`` with a constant ingestion label."""
    configure(spark)
    if not spark.catalog.databaseExists(schema):
        location = f"{run_dir(spark, 'bronze')}/{schema}.db"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{location}'")
    raw = read_table(spark, data_dir, "sample_trips")
    return store_table(raw.withColumn("ingestion_date", F.lit(label)), f"`{schema}`.`{table}`")


def fare_by_pickup_zip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a copy of the sample trips, then the fare per pickup postal code."""
    configure(spark)
    namespace = run_namespace(spark, "sample", run_dir(spark, "sample"))
    trips = store_table(read_table(spark, data_dir, "sample_trips"), f"{namespace}.sample_trips")
    return store_table(fare_by_pickup_zip(trips), f"{namespace}.sample_zones")


def parquet_write_modes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default write, a refused second default write, then an append; read back.

    An overwrite of a second folder is checked to leave exactly one copy.
    """
    from pyspark.errors import AnalysisException
    configure(spark)
    trips = read_table(spark, data_dir, "sample_trips")
    folder = f"{run_dir(spark, 'write_modes')}/sample_trips"
    trips.write.parquet(folder)
    try:
        trips.write.parquet(folder)
    except AnalysisException:
        pass
    else:
        raise RuntimeError("a default-mode write over an existing folder was not refused")
    trips.write.mode("append").parquet(folder)
    for _ in range(2):
        trips.write.mode("overwrite").parquet(f"{folder}_once")
    if spark.read.parquet(f"{folder}_once").count() != trips.count():
        raise RuntimeError("an overwrite did not replace the folder")
    return spark.read.parquet(folder)


# ---------------------------------------------------------------------------
# DuckDB statements of the results
# ---------------------------------------------------------------------------

_COMMON = ("VendorID, {p} AS pickup_datetime, {d} AS dropoff_datetime, store_and_fwd_flag, "
           "CAST(RatecodeID AS DOUBLE) AS RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, "
           "fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
           "CAST(payment_type AS DOUBLE) AS payment_type, congestion_surcharge")

GREEN_YELLOW_COMMON_UNION_SQL = (
    "SELECT " + _COMMON.format(p="lpep_pickup_datetime", d="lpep_dropoff_datetime")
    + ", 'green' AS service_type FROM green_trips UNION ALL SELECT "
    + _COMMON.format(p="tpep_pickup_datetime", d="tpep_dropoff_datetime") + ", 'yellow' FROM yellow_trips")

BATCH_REVENUE_REPORT_SQL = f"""
WITH t AS ({GREEN_YELLOW_COMMON_UNION_SQL})
SELECT PULocationID AS revenue_zone, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month, service_type,
       sum(fare_amount) AS revenue_monthly_fare, sum(extra) AS revenue_monthly_extra, sum(mta_tax) AS revenue_monthly_mta_tax,
       sum(tip_amount) AS revenue_monthly_tip_amount, sum(tolls_amount) AS revenue_monthly_tolls_amount,
       sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge, sum(total_amount) AS revenue_monthly_total_amount,
       sum(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
       avg(passenger_count) AS avg_monthly_passenger_count, avg(trip_distance) AS avg_monthly_trip_distance
FROM t GROUP BY 1, 2, 3
"""

FHV_STAGING_BUILD_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
       CASE WHEN PUlocationID = floor(PUlocationID) THEN TRY_CAST(PUlocationID AS INTEGER) END AS pickup_location_id,
       CASE WHEN DOlocationID = floor(DOlocationID) THEN TRY_CAST(DOlocationID AS INTEGER) END AS dropoff_location_id,
       CASE WHEN SR_Flag = floor(SR_Flag) THEN TRY_CAST(SR_Flag AS INTEGER) END AS sr_flag,
       Affiliated_base_number AS affiliated_base_number
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""

HVFHV_REPARTITION_WRITE_SQL = "SELECT * FROM hvfhv_trips"

BRONZE_TRIP_INGEST_SQL = "SELECT *, '2025-01-15' AS ingestion_date FROM sample_trips"

FARE_BY_PICKUP_ZIP_SQL = "SELECT pickup_zip, sum(fare_amount) AS total_fare FROM sample_trips GROUP BY 1"

PARQUET_WRITE_MODES_SQL = "SELECT * FROM sample_trips UNION ALL SELECT * FROM sample_trips"
