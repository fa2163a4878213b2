"""Which service picks up whom, where and when: market shares of taxis and for-hire cars.

All four services are counted per zone id first. Zone names, shares and the
stored table are then made from those counts, not from trips.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.time import month_start_date
from ridelake.operators.relational import lookup
from ridelake.operators.tables import store_table
from ridelake.plans import models
from ridelake.plans.hvfhv import valid_trips
from ridelake.session import configure, run_dir, run_namespace
from ridelake.sources.tables import read_table


def taxi_pickups(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """One row per trip of the trip fact, from staged trips.

    The fact holds one trip per key, so the distinct keys are enough and no other column is read.
    """
    return models.trips_unioned(green, yellow).select(*models.TRIP_KEY).distinct()


def pickup_counts(trips: Mapping[str | None, DataFrame]) -> DataFrame:
    """Trips per ``pickup_location_id``, month and service; trips named ``None`` tell their own ``service_type``."""
    counts = None
    for service, rows in trips.items():
        name = F.col("service_type") if service is None else F.lit(service)
        part = rows.groupBy(F.col("pickup_location_id").cast("int").alias("location_id"),
                            month_start_date("pickup_datetime").alias("pickup_month"), name.alias("service_type")
                            ).agg(F.count(F.lit(1)).alias("trips"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def zone_market_share(counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and share of each service among all pickups of a zone and month.

    Ids that share a zone name count as one zone; those without a zone are 'Unknown Zone'.
    """
    names = lookup(zones.select(F.col("location_id").cast("int"), "zone"), "location_id")
    trips = counts.join(names, "location_id", "left").groupBy(
        F.coalesce("zone", F.lit("Unknown Zone")).alias("pickup_zone"), "pickup_month", "service_type"
    ).agg(F.sum("trips").alias("trips"))
    whole = F.sum("trips").over(Window.partitionBy("pickup_zone", "pickup_month"))
    return trips.withColumn("share", F.col("trips") / whole)


def zone_market_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups of all services, and publish the shares as the table ``zone_market_share``."""
    configure(spark)
    taxis = taxi_pickups(models.stg_green(read_table(spark, data_dir, "green_trips")),
                         models.stg_yellow(read_table(spark, data_dir, "yellow_trips")))
    high_volume = valid_trips(read_table(spark, data_dir, "hvfhv_trips")).withColumnRenamed("PULocationID", "pickup_location_id")
    counts = pickup_counts({None: taxis, "FHV": models.stg_fhv(read_table(spark, data_dir, "fhv_trips")), "HVFHV": high_volume})
    namespace = run_namespace(spark, "market", run_dir(spark, "market"))
    return store_table(zone_market_share(counts, read_table(spark, data_dir, "taxi_zones")), f"{namespace}.zone_market_share")


ZONE_MARKET_SHARE_SQL = models.model_sql("fct_trips", f"""
SELECT pickup_zone, pickup_month, service_type, trips, trips / sum(trips) OVER (PARTITION BY pickup_zone, pickup_month) AS share
FROM (SELECT coalesce(zone, 'Unknown Zone') AS pickup_zone, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
             service_type, count(*) AS trips
      FROM (SELECT pickup_location_id, pickup_datetime, service_type FROM fct_trips
            UNION ALL SELECT pickup_location_id, pickup_datetime, 'FHV' FROM ({models.STG_FHV_SQL})
            UNION ALL SELECT PULocationID, pickup_datetime, 'HVFHV' FROM (SELECT DISTINCT * FROM hvfhv_trips)
                      WHERE NOT coalesce(dropoff_datetime < pickup_datetime, false)) t
      LEFT JOIN (SELECT location_id, min(zone) AS zone FROM taxi_zones GROUP BY 1) z ON t.pickup_location_id = z.location_id
      GROUP BY ALL)
""")
