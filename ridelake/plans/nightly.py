"""Nightly upkeep of a stored trip fact and of the daily revenue per pickup zone.

A load brings new, late and corrected trips. It replaces the trips that it names,
and the revenue of the days that it touches is worked out anew from the stored
trips; other days are neither read nor written. So a load that is run again, or
that broke off between the two tables, leaves the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.casts import to_money
from ridelake.operators.tables import merge_upsert, read_partitioned, staged, write_partitions
from ridelake.session import configure, run_dir
from ridelake.sources.tables import read_table

TRIP = ["service_type", "VendorID", "pickup_datetime", "PULocationID"]
ROW = ["service_type", "pickup_date", "PULocationID"]
DAY = ["pickup_date"]


def last_records(load: DataFrame) -> DataFrame:
    """One record per trip, the one with the greatest record id; records without a vendor are no trips."""
    known = load.filter("VendorID IS NOT NULL")
    last = known.groupBy(*TRIP).agg(F.max_by(F.struct("record_id", "dropoff_datetime", "total_amount"), "record_id").alias("r"))
    return last.select(*TRIP, "r.*", F.to_date("pickup_datetime").alias("pickup_date"))


def daily_revenue(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*ROW).agg(F.count(F.lit(1)).alias("trips"),
                                   F.sum(to_money("total_amount")).cast("decimal(28,3)").alias("total_revenue"))


def _stored_days(spark: SparkSession, path: str, days: Sequence) -> DataFrame | None:
    stored = read_partitioned(spark, path)
    return None if stored is None else stored.filter(F.col("pickup_date").isin(*days))


def with_history(revenue: DataFrame, before: DataFrame | None, loaded_at) -> DataFrame:
    """Add when each row first had a trip and when it last changed."""
    now = F.lit(loaded_at).cast("timestamp_ntz")
    if before is None:
        return revenue.withColumns({"published_at": now, "changed_at": now})
    old = before.select(*ROW, F.struct("trips", "total_revenue", "published_at", "changed_at").alias("old"))
    same = (F.col("trips") == F.col("old.trips")) & F.col("total_revenue").eqNullSafe(F.col("old.total_revenue"))
    return revenue.join(old, ROW, "left").select(
        *revenue.columns, F.coalesce("old.published_at", now).alias("published_at"),
        F.when(same, F.col("old.changed_at")).otherwise(now).alias("changed_at"))


def apply_load(load: DataFrame, loaded_at, folder: str) -> None:
    """Merge one load into ``<folder>/trips`` and bring ``<folder>/revenue`` up to date."""
    spark = load.sparkSession
    with staged(last_records(load), f"{folder}/staging") as new:
        days = [row.pickup_date for row in new.select("pickup_date").distinct().collect()]
        if not days:
            return
        stored = _stored_days(spark, f"{folder}/trips", days)
        merged = new if stored is None else merge_upsert(stored, new, TRIP).select(*new.columns)
        with staged(merged, f"{folder}/staging") as trips:
            write_partitions(trips, f"{folder}/trips", DAY)
            revenue = with_history(daily_revenue(trips), _stored_days(spark, f"{folder}/revenue", days), loaded_at)
            with staged(revenue, f"{folder}/staging") as rows:
                write_partitions(rows, f"{folder}/revenue", DAY)


def nightly_revenue_upkeep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all loads night by night, the last one twice, and return the revenue table."""
    arrivals, folder = read_table(configure(spark), data_dir, "trip_arrivals"), run_dir(spark, "nightly")
    nights = [row.loaded_at for row in arrivals.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    for night in nights + nights[-1:]:
        apply_load(arrivals.filter(F.col("loaded_at") == F.lit(night).cast("timestamp_ntz")), night, folder)
    return spark.read.parquet(f"{folder}/revenue").select(*ROW, "trips", "total_revenue", "published_at", "changed_at")


NIGHTLY_REVENUE_UPKEEP_SQL = """
WITH last_of_load AS (
  SELECT *, CAST(pickup_datetime AS DATE) AS pickup_date, CAST(total_amount AS DECIMAL(18,3)) AS amount FROM trip_arrivals
  WHERE VendorID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loaded_at, service_type, VendorID, pickup_datetime, PULocationID
                             ORDER BY record_id DESC) = 1),
steps AS (
  SELECT service_type, pickup_date, PULocationID, loaded_at, amount, lag(amount) OVER trip AS old, row_number() OVER trip AS nth
  FROM last_of_load WINDOW trip AS (PARTITION BY service_type, VendorID, pickup_datetime, PULocationID ORDER BY loaded_at)),
loads AS (
  SELECT service_type, pickup_date, PULocationID, loaded_at, count(*) FILTER (nth = 1) AS trips,
         sum(coalesce(amount, 0) - coalesce(old, 0)) AS revenue, count(amount) - count(old) AS paid
  FROM steps GROUP BY ALL),
totals AS (
  SELECT *, sum(paid) OVER (PARTITION BY service_type, pickup_date, PULocationID ORDER BY loaded_at) AS paid_so_far FROM loads)
SELECT service_type, pickup_date, PULocationID, CAST(sum(trips) AS BIGINT) AS trips,
       CASE WHEN sum(paid) > 0 THEN CAST(sum(revenue) AS DECIMAL(28,3)) END AS total_revenue, min(loaded_at) AS published_at,
       max(loaded_at) FILTER (trips > 0 OR revenue <> 0 OR (paid_so_far = 0) <> (paid_so_far - paid = 0)) AS changed_at
FROM totals GROUP BY ALL
"""
