"""Audits of the trip models: what incremental loads skip and what deduplication leaves out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.plans import models as m
from ridelake.session import configure
from ridelake.sources.tables import read_table


def late_rows(arrivals: DataFrame) -> DataFrame:
    """Trips that a load of strictly newer pickups never adds, and how far behind they were.

    A load only raises the latest stored pickup, so a trip that its first load
    skips is skipped for good. What was stored before each load is the running
    maximum over the loads, of which there is one row each.
    """
    known = arrivals.filter(F.col("VendorID").isNotNull())
    loads = known.groupBy("loaded_at").agg(F.max("pickup_datetime").alias("latest"))
    before = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    loads = loads.select(F.col("loaded_at").alias("first_loaded_at"), F.max("latest").over(before).alias("stored_max"))
    trips = known.groupBy("service_type", F.col("VendorID").alias("vendor_id"), "pickup_datetime",
                          F.col("PULocationID").alias("pickup_location_id")).agg(
        F.min("loaded_at").alias("first_loaded_at"))
    late = trips.join(loads, "first_loaded_at").filter("pickup_datetime <= stored_max")
    behind = F.timestamp_diff("MICROSECOND", F.col("pickup_datetime"), F.col("stored_max")) / F.lit(1e6)
    return late.select("service_type", "vendor_id", "pickup_datetime", "pickup_location_id", "first_loaded_at",
                       "stored_max", behind.alias("behind_seconds"))


def duplicate_audit(unioned: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Per service: repeated, copied and conflicting trips, and the money the deduplication leaves out."""
    variants = unioned.groupBy(*unioned.columns).agg(F.count(F.lit(1)).alias("_rows"))
    trips = variants.groupBy(*m.TRIP_KEY).agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("variants"),
        F.sum(F.coalesce("total_amount", F.lit(0)) * F.col("_rows")).alias("amount"))
    staged = trips.groupBy("service_type").agg(
        F.sum("rows").alias("staged_rows"), F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("rows") > 1).alias("repeated_trips"),
        (F.sum("rows") - F.sum("variants")).alias("exact_copies"),
        F.count_if(F.col("variants") > 1).alias("conflicting_trips"), F.sum("amount").alias("_staged"))
    kept = m.trips_clean(unioned, payment_types).groupBy("service_type").agg(
        F.sum(F.coalesce("total_amount", F.lit(0))).alias("_kept"))
    return staged.join(kept, "service_type").select(
        "service_type", "staged_rows", "trips", "repeated_trips", "exact_copies", "conflicting_trips",
        (F.col("_staged") - F.col("_kept")).cast("decimal(28,3)").alias("dropped_amount"))


def fact_late_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_rows(read_table(configure(spark), data_dir, "trip_arrivals"))


def trip_duplicate_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_audit(m.trips_unioned_job(spark, data_dir), read_table(spark, data_dir, "payment_types"))


# ---------------------------------------------------------------------------
# DuckDB statements of the results
# ---------------------------------------------------------------------------

FACT_LATE_ROWS_SQL = """
WITH known AS (SELECT * FROM trip_arrivals WHERE VendorID IS NOT NULL),
first AS (SELECT service_type, VendorID AS vendor_id, pickup_datetime, PULocationID AS pickup_location_id,
                 min(loaded_at) AS first_loaded_at FROM known GROUP BY ALL),
behind AS (SELECT *, (SELECT max(k.pickup_datetime) FROM known k WHERE k.loaded_at < f.first_loaded_at) AS stored_max FROM first f)
SELECT *, date_diff('microsecond', pickup_datetime, stored_max) / 1e6 AS behind_seconds
FROM behind WHERE pickup_datetime <= stored_max
"""

_KEY = ", ".join(m.TRIP_KEY)
TRIP_DUPLICATE_AUDIT_SQL = m.model_sql("trips_clean", f"""
SELECT s.service_type, s.staged_rows, t.trips, t.repeated_trips, s.staged_rows - d.variants AS exact_copies,
       t.conflicting_trips, CAST(s.amount - k.amount AS DECIMAL(28,3)) AS dropped_amount
FROM (SELECT service_type, count(*) AS staged_rows, sum(coalesce(total_amount, 0)) AS amount FROM trips_unioned GROUP BY 1) s
JOIN (SELECT service_type, count(*) AS variants FROM (SELECT DISTINCT * FROM trips_unioned) GROUP BY 1) d USING (service_type)
JOIN (SELECT service_type, count(*) AS trips, count(*) FILTER (n > 1) AS repeated_trips,
             count(*) FILTER (v > 1) AS conflicting_trips
      FROM (SELECT {_KEY}, count(*) AS n, count(DISTINCT CAST(u AS VARCHAR)) AS v FROM trips_unioned u GROUP BY {_KEY}) GROUP BY 1) t
  USING (service_type)
JOIN (SELECT service_type, sum(coalesce(total_amount, 0)) AS amount FROM trips_clean GROUP BY 1) k USING (service_type)
""")
