"""Distinct routes in use, from one small stored sketch per day.

Sketches of distinct values can be merged, so any range of dates is answered
from the stored days without reading trips again. With 2**14 slots the standard
error is under one percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.tables import read_partitioned, staged, write_partitions
from ridelake.session import configure, run_dir
from ridelake.sources.tables import read_table

SLOT_BITS = 14
DAYS = 28


def trip_routes(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """(pickup_date, route) of all trips; a route is its pickup and dropoff zone as one number."""
    route = F.shiftleft(F.col("PULocationID").cast("long"), 32) + F.col("DOLocationID")
    return green.select(F.to_date("lpep_pickup_datetime").alias("pickup_date"), route.alias("route")).unionByName(
        yellow.select(F.to_date("tpep_pickup_datetime").alias("pickup_date"), route.alias("route")))


def store_day_sketches(routes: DataFrame, folder: str) -> None:
    """Store one sketch per pickup date; days already stored take in the new routes, others keep their files."""
    days = routes.groupBy("pickup_date").agg(F.hll_sketch_agg("route", F.lit(SLOT_BITS)).alias("sketch"))
    days = days.withColumn("month", F.date_format("pickup_date", "yyyy-MM"))
    stored = read_partitioned(routes.sparkSession, folder)
    if stored is not None:
        with staged(days, f"{folder}_new") as new:
            touched = stored.join(F.broadcast(new.select("month").distinct()), "month", "left_semi")
            both = touched.select(*days.columns).unionByName(new.select(*days.columns))
            merged = both.groupBy("pickup_date", "month").agg(F.hll_union_agg("sketch").alias("sketch"))
            with staged(merged, f"{folder}_staging") as rows:
                write_partitions(rows, folder, ["month"])
    else:
        write_partitions(days, folder, ["month"])


def routes_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated number of distinct routes from one date to another, both included."""
    days = sketches.filter(F.col("pickup_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).alias("routes"))


def active_routes(sketches: DataFrame, days: int = DAYS) -> DataFrame:
    """Per stored date, the estimated number of distinct routes on it and the ``days - 1`` dates before.

    A day's sketch goes to the dates that it counts for, at most ``days`` of them.
    """
    counted = sketches.select("sketch", F.explode(F.sequence("pickup_date", F.date_add("pickup_date", days - 1))).alias(
        "pickup_date"))
    return counted.join(sketches.select("pickup_date"), "pickup_date", "left_semi").groupBy("pickup_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"))


def active_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct routes of green and yellow trips over the last 28 days, for every pickup date."""
    configure(spark)
    folder = f"{run_dir(spark, 'routes')}/days"
    store_day_sketches(trip_routes(*(read_table(spark, data_dir, t) for t in ("green_trips", "yellow_trips"))), folder)
    return active_routes(spark.read.parquet(folder))


EXACT_ACTIVE_ROUTES_SQL = """
WITH trips AS (SELECT CAST(lpep_pickup_datetime AS DATE) AS d, PULocationID AS a, DOLocationID AS b FROM green_trips
               UNION SELECT CAST(tpep_pickup_datetime AS DATE), PULocationID, DOLocationID FROM yellow_trips),
days AS (SELECT DISTINCT d FROM trips)
SELECT days.d AS pickup_date, count(DISTINCT (a, b)) AS routes
FROM days JOIN trips ON trips.d BETWEEN days.d - 27 AND days.d GROUP BY 1
"""
