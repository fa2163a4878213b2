"""High-volume for-hire trips in three stored layers: raw, cleaned and joined, and daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.quality import QualityCheckFailed
from ridelake.operators.relational import lookup
from ridelake.operators.tables import store_table
from ridelake.session import configure, open_namespace
from ridelake.sources.tables import read_table


def valid_trips(bronze: DataFrame) -> DataFrame:
    """Distinct trips that do not end before they begin."""
    source = [c for c in bronze.columns if c != "ingestion_date"]
    backwards = F.coalesce(F.col("dropoff_datetime") < F.col("pickup_datetime"), F.lit(False))
    return bronze.select(*source).distinct().filter(~backwards)


def silver_trips(bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """Valid trips with zone and borough at both ends."""
    trips = valid_trips(bronze)
    places = lookup(zones.select(F.col("location_id").cast("int"), "borough", "zone"), "location_id")
    for role, column in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        own = places.select(F.col("location_id").alias(column), F.col("zone").alias(f"{role}_zone"),
                            F.col("borough").alias(f"{role}_borough"))
        trips = trips.join(own, column, "left")
    return trips


def gold_daily_trips(silver: DataFrame) -> DataFrame:
    """Trips and their mean minutes per licence, pickup date and pickup borough."""
    minutes = F.timestamp_diff("MICROSECOND", F.col("pickup_datetime"), F.col("dropoff_datetime")) / F.lit(60e6)
    return silver.groupBy("hvfhs_license_num", F.to_date("pickup_datetime").alias("pickup_date"), "pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(minutes).alias("avg_trip_minutes"))


def build_layers(raw: DataFrame, zones: DataFrame, namespace: str, ingestion_date: str) -> DataFrame:
    """Store bronze, silver and gold in ``namespace`` and return gold; a rerun replaces each layer.

    The build stops before silver if a trip has no pickup time.
    """
    bronze = store_table(raw.withColumn("ingestion_date", F.lit(ingestion_date)), f"{namespace}.bronze_trips")
    if not bronze.filter("pickup_datetime IS NULL").isEmpty():
        raise QualityCheckFailed("raw trips lack a pickup time")
    silver = store_table(silver_trips(bronze, zones), f"{namespace}.silver_trips")
    return store_table(gold_daily_trips(silver), f"{namespace}.gold_daily_trips")


def hvfhv_medallion_build_job(spark: SparkSession, data_dir: str, namespace: str = "hvfhv_trips") -> DataFrame:
    configure(spark)
    return build_layers(read_table(spark, data_dir, "hvfhv_trips"), read_table(spark, data_dir, "taxi_zones"),
                        open_namespace(spark, namespace), "2024-01")


HVFHV_MEDALLION_BUILD_SQL = """
SELECT hvfhs_license_num, CAST(pickup_datetime AS DATE) AS pickup_date, z.borough AS pickup_borough, count(*) AS trips,
       avg(date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60e6) AS avg_trip_minutes
FROM (SELECT DISTINCT * FROM hvfhv_trips) t LEFT JOIN taxi_zones z ON t.PULocationID = z.location_id
WHERE NOT coalesce(dropoff_datetime < pickup_datetime, false) GROUP BY ALL
"""
