"""Trip reports: counts, extremes and per-zone rankings over the raw trip tables.

Filters are written on raw columns (a date becomes a half-open pickup range),
so Parquet row groups outside the range are skipped. Reports that name zones
aggregate per zone id first and join the few hundred aggregated rows to the
zone lookup, so the join never sees the raw trip volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.labels import base_label, python_udf
from ridelake.functions.time import hours_between
from ridelake.operators.relational import lookup
from ridelake.session import configure
from ridelake.sources.tables import read_table


def _day_range(day: str) -> tuple[str, str]:
    start = dt.date.fromisoformat(day)
    return start.isoformat(), (start + dt.timedelta(days=1)).isoformat()


def _month_range(month: str) -> tuple[str, str]:
    year, mon = (int(p) for p in month.split("-")[:2])
    nxt = (year + 1, 1) if mon == 12 else (year, mon + 1)
    return f"{year:04d}-{mon:02d}-01", f"{nxt[0]:04d}-{nxt[1]:02d}-01"


def in_range(column: str, start: str, end: str):
    """Half-open ``start <= column < end`` on a wall-clock timestamp."""
    return ((F.col(column) >= F.lit(start).cast("timestamp_ntz"))
            & (F.col(column) < F.lit(end).cast("timestamp_ntz")))


def zone_names(zones: DataFrame) -> DataFrame:
    """One (location_id, zone) row per zone id, broadcast when proven small."""
    return lookup(zones.select(F.col("location_id").cast("bigint").alias("location_id"), "zone"),
                  "location_id")


def short_trip_count(green: DataFrame, month: str = "2024-11", max_miles: float = 1.0) -> DataFrame:
    start, end = _month_range(month)
    return (green.filter(in_range("lpep_pickup_datetime", start, end)
                         & (F.col("trip_distance") <= max_miles))
            .agg(F.count(F.lit(1)).alias("trips")))


def longest_trip(green: DataFrame, cap: float = 100.0) -> DataFrame:
    return (green.filter(F.col("trip_distance") < cap)
            .orderBy(F.col("trip_distance").desc(), F.col("lpep_pickup_datetime").asc())
            .limit(1)
            .select(F.to_date("lpep_pickup_datetime").alias("pickup_day"), "trip_distance"))


def pickup_zone_revenue_day(green: DataFrame, zones: DataFrame, day: str = "2024-11-14") -> DataFrame:
    start, end = _day_range(day)
    per_id = (green.filter(in_range("lpep_pickup_datetime", start, end))
              .groupBy("PULocationID").agg(F.sum("total_amount").alias("_amount"),
                                           F.count("total_amount").alias("_n")))
    names = zone_names(zones)
    joined = per_id.join(names, per_id["PULocationID"] == names["location_id"], "inner")
    return (joined.groupBy("zone")
            .agg(F.when(F.sum("_n") > 0, F.sum("_amount")).alias("total_amount"))
            .orderBy(F.col("total_amount").desc_nulls_last(), F.col("zone").asc()))


def largest_tip_by_dropoff(green: DataFrame, zones: DataFrame, pickup_zone: str = "Corvel Gardens",
                           month: str = "2024-11") -> DataFrame:
    start, end = _month_range(month)
    names = zone_names(zones)
    pickup_ids = names.filter(F.col("zone") == pickup_zone).select(F.col("location_id").alias("_pu"))
    trips = green.filter(in_range("lpep_pickup_datetime", start, end))
    trips = trips.join(pickup_ids, trips["PULocationID"] == pickup_ids["_pu"], "left_semi")
    per_id = trips.groupBy("DOLocationID").agg(F.max("tip_amount").alias("_tip"))
    joined = per_id.join(names, per_id["DOLocationID"] == names["location_id"], "inner")
    return (joined.groupBy(F.col("zone").alias("dropoff_zone")).agg(F.max("_tip").alias("max_tip"))
            .orderBy(F.col("max_tip").desc_nulls_last(), F.col("dropoff_zone").asc()))


def trips_on_day(yellow: DataFrame, day: str = "2024-11-15") -> DataFrame:
    start, end = _day_range(day)
    return (yellow.filter(in_range("tpep_pickup_datetime", start, end))
            .agg(F.count(F.lit(1)).alias("trips")))


def max_trip_hours(yellow: DataFrame) -> DataFrame:
    return yellow.agg(F.max(hours_between("tpep_pickup_datetime", "tpep_dropoff_datetime"))
                      .alias("max_hours"))


def least_frequent_zones(yellow: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    per_id = yellow.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("_n"))
    names = zone_names(zones)
    joined = per_id.join(names, per_id["PULocationID"] == names["location_id"], "left")
    return (joined.groupBy("zone").agg(F.sum("_n").cast("bigint").alias("trips"))
            .orderBy(F.col("trips").asc(), F.col("zone").asc_nulls_last()).limit(k))


def top_revenue_zones(mart: DataFrame, service: str = "Green", year: int = 2024, k: int = 5) -> DataFrame:
    rows = mart.filter((F.col("service_type") == service)
                       & (F.col("revenue_month") >= F.lit(f"{year:04d}-01-01").cast("date"))
                       & (F.col("revenue_month") < F.lit(f"{year + 1:04d}-01-01").cast("date")))
    return (rows.groupBy("pickup_zone")
            .agg(F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("pickup_zone").asc()).limit(k))


def monthly_trip_total(mart: DataFrame, service: str = "Yellow", month: str = "2024-11-01") -> DataFrame:
    rows = mart.filter((F.col("service_type") == service)
                       & (F.col("revenue_month") == F.lit(month).cast("date")))
    return rows.agg(F.sum("total_monthly_trips").cast("bigint").alias("trips"))


def zero_fare_count(yellow: DataFrame) -> DataFrame:
    return yellow.filter(F.col("fare_amount") == 0.0).agg(F.count(F.lit(1)).alias("trips"))


def distinct_pickup_zones(yellow: DataFrame) -> DataFrame:
    return yellow.agg(F.countDistinct("PULocationID").alias("zones"))


def approx_distinct_pickup_zones(yellow: DataFrame, rsd: float = 0.05) -> DataFrame:
    return yellow.agg(F.approx_count_distinct("PULocationID", rsd).cast("bigint").alias("zones"))


def trips_per_service(green: DataFrame, yellow: DataFrame) -> DataFrame:
    parts = [frame.agg(F.count(F.lit(1)).alias("trips")).select(F.lit(tag).alias("service_type"), "trips")
             for tag, frame in (("green", green), ("yellow", yellow))]
    return parts[0].unionByName(parts[1])


def trip_preview(yellow: DataFrame, n: int = 100) -> DataFrame:
    return yellow.limit(n)


def yellow_count_variants(yellow: DataFrame) -> DataFrame:
    return yellow.agg(F.count(F.lit(1)).alias("all_rows"),
                      F.count("VendorID").alias("vendor_rows"),
                      F.count("passenger_count").alias("passenger_rows"))


def hvfhv_license_day_count(hvfhv: DataFrame, licence: str = "HV0003", day: str = "2024-02-15") -> DataFrame:
    start, end = _day_range(day)
    return (hvfhv.filter((F.col("hvfhs_license_num") == licence)
                         & in_range("pickup_datetime", start, end))
            .agg(F.count(F.lit(1)).alias("trips")))


def dispatch_base_labels(hvfhv: DataFrame) -> DataFrame:
    """Trips per dispatching base with the base's short label.

    Counting first means that the Python function runs once per base, not once per trip.
    """
    per_base = hvfhv.groupBy("dispatching_base_num").agg(F.count(F.lit(1)).alias("trips"))
    return per_base.select("dispatching_base_num", python_udf(base_label)("dispatching_base_num").alias("base_label"),
                           "trips")


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(configure(spark), data_dir, name)


def short_trip_count_job(spark, data_dir):
    return short_trip_count(_read(spark, data_dir, "green_trips"))


def longest_trip_job(spark, data_dir):
    return longest_trip(_read(spark, data_dir, "green_trips"))


def pickup_zone_revenue_day_job(spark, data_dir):
    return pickup_zone_revenue_day(_read(spark, data_dir, "green_trips"), _read(spark, data_dir, "taxi_zones"))


def largest_tip_by_dropoff_job(spark, data_dir):
    return largest_tip_by_dropoff(_read(spark, data_dir, "green_trips"), _read(spark, data_dir, "taxi_zones"))


def trips_on_day_job(spark, data_dir):
    return trips_on_day(_read(spark, data_dir, "yellow_trips"))


def max_trip_hours_job(spark, data_dir):
    return max_trip_hours(_read(spark, data_dir, "yellow_trips"))


def least_frequent_zones_job(spark, data_dir):
    return least_frequent_zones(_read(spark, data_dir, "yellow_trips"), _read(spark, data_dir, "taxi_zones"))


def top_revenue_zones_job(spark, data_dir):
    from ridelake.plans.models import monthly_zone_revenue_job
    return top_revenue_zones(monthly_zone_revenue_job(spark, data_dir))


def monthly_trip_total_job(spark, data_dir):
    from ridelake.plans.models import monthly_zone_revenue_job
    return monthly_trip_total(monthly_zone_revenue_job(spark, data_dir))


def zero_fare_count_job(spark, data_dir):
    return zero_fare_count(_read(spark, data_dir, "yellow_trips"))


def distinct_pickup_zones_job(spark, data_dir):
    return distinct_pickup_zones(_read(spark, data_dir, "yellow_trips"))


def approx_distinct_pickup_zones_job(spark, data_dir):
    return approx_distinct_pickup_zones(_read(spark, data_dir, "yellow_trips"))


def trips_per_service_job(spark, data_dir):
    return trips_per_service(_read(spark, data_dir, "green_trips"), _read(spark, data_dir, "yellow_trips"))


def trip_preview_job(spark, data_dir):
    return trip_preview(_read(spark, data_dir, "yellow_trips"))


def yellow_count_variants_job(spark, data_dir):
    return yellow_count_variants(_read(spark, data_dir, "yellow_trips"))


def hvfhv_license_day_count_job(spark, data_dir):
    return hvfhv_license_day_count(_read(spark, data_dir, "hvfhv_trips"))


def dispatch_base_labels_job(spark, data_dir):
    return dispatch_base_labels(_read(spark, data_dir, "hvfhv_trips"))


# ---------------------------------------------------------------------------
# The same reports in DuckDB SQL
# ---------------------------------------------------------------------------

SHORT_TRIP_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND lpep_pickup_datetime < TIMESTAMP '2024-12-01'
  AND trip_distance <= 1
"""

LONGEST_TRIP_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, trip_distance FROM green_trips
WHERE trip_distance < 100 ORDER BY trip_distance DESC, lpep_pickup_datetime ASC LIMIT 1
"""

_ZONE_NAMES_SQL = """(SELECT CAST(location_id AS BIGINT) AS location_id, min(zone) AS zone
    FROM taxi_zones WHERE location_id IS NOT NULL GROUP BY 1)"""

PICKUP_ZONE_REVENUE_DAY_SQL = f"""
SELECT z.zone, sum(g.total_amount) AS total_amount
FROM green_trips g JOIN {_ZONE_NAMES_SQL} z ON g.PULocationID = z.location_id
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2024-11-14' AND g.lpep_pickup_datetime < TIMESTAMP '2024-11-15'
GROUP BY z.zone ORDER BY total_amount DESC NULLS LAST, z.zone ASC
"""

LARGEST_TIP_BY_DROPOFF_SQL = f"""
SELECT dz.zone AS dropoff_zone, max(g.tip_amount) AS max_tip
FROM green_trips g
JOIN {_ZONE_NAMES_SQL} pz ON g.PULocationID = pz.location_id
JOIN {_ZONE_NAMES_SQL} dz ON g.DOLocationID = dz.location_id
WHERE pz.zone = 'Corvel Gardens'
  AND g.lpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND g.lpep_pickup_datetime < TIMESTAMP '2024-12-01'
GROUP BY dz.zone ORDER BY max_tip DESC NULLS LAST, dropoff_zone ASC
"""

TRIPS_ON_DAY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS trips FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2024-11-15'
"""

MAX_TRIP_HOURS_SQL = """
SELECT max(CAST(datediff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE) / 3600.0) AS max_hours
FROM yellow_trips
"""

LEAST_FREQUENT_ZONES_SQL = f"""
SELECT z.zone, CAST(count(*) AS BIGINT) AS trips
FROM yellow_trips y LEFT JOIN {_ZONE_NAMES_SQL} z ON y.PULocationID = z.location_id
GROUP BY z.zone ORDER BY trips ASC, z.zone ASC NULLS LAST LIMIT 5
"""

ZERO_FARE_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS trips FROM yellow_trips WHERE fare_amount = 0"

DISTINCT_PICKUP_ZONES_SQL = "SELECT CAST(count(DISTINCT PULocationID) AS BIGINT) AS zones FROM yellow_trips"

TRIPS_PER_SERVICE_SQL = """
SELECT 'green' AS service_type, CAST(count(*) AS BIGINT) AS trips FROM green_trips
UNION ALL SELECT 'yellow', CAST(count(*) AS BIGINT) FROM yellow_trips
"""

YELLOW_COUNT_VARIANTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS all_rows, CAST(count(VendorID) AS BIGINT) AS vendor_rows,
       CAST(count(passenger_count) AS BIGINT) AS passenger_rows FROM yellow_trips
"""

HVFHV_LICENSE_DAY_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS trips FROM hvfhv_trips
WHERE hvfhs_license_num = 'HV0003' AND CAST(pickup_datetime AS DATE) = DATE '2024-02-15'
"""

DISPATCH_BASE_LABELS_SQL = """
WITH b AS (SELECT dispatching_base_num, CAST(count(*) AS BIGINT) AS trips FROM hvfhv_trips GROUP BY 1),
n AS (SELECT *, CASE WHEN regexp_full_match(substr(dispatching_base_num, 2), '[0-9]+')
                     THEN TRY_CAST(substr(dispatching_base_num, 2) AS BIGINT) END AS n FROM b)
SELECT dispatching_base_num,
       CASE WHEN n IS NOT NULL THEN
         (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END)
         || lpad(lower(to_hex(n)), CAST(greatest(3, length(to_hex(n))) AS INTEGER), '0') END AS base_label,
       trips
FROM n
"""


def _mart_sql(final: str) -> str:
    from ridelake.plans.models import model_sql
    return model_sql("monthly_zone_revenue", final)


TOP_REVENUE_ZONES_SQL = _mart_sql("""
SELECT pickup_zone, CAST(sum(revenue_monthly_total_amount) AS DECIMAL(38,3)) AS revenue
FROM monthly_zone_revenue
WHERE service_type = 'Green' AND revenue_month >= DATE '2024-01-01' AND revenue_month < DATE '2025-01-01'
GROUP BY 1 ORDER BY revenue DESC NULLS LAST, pickup_zone ASC LIMIT 5
""")

MONTHLY_TRIP_TOTAL_SQL = _mart_sql("""
SELECT CAST(sum(total_monthly_trips) AS BIGINT) AS trips FROM monthly_zone_revenue
WHERE service_type = 'Yellow' AND revenue_month = DATE '2024-11-01'
""")


# ---------------------------------------------------------------------------
# Monthly volumes
# ---------------------------------------------------------------------------

def fhv_monthly_trips(staged_fhv: DataFrame) -> DataFrame:
    """Staged for-hire trips per pickup month."""
    from ridelake.functions.time import month_start_date
    return (staged_fhv.groupBy(month_start_date("pickup_datetime").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips")))


def service_monthly_volume(raw: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Raw rows per service and pickup month, the size of each monthly extract."""
    from ridelake.functions.time import month_start_date
    parts = [df.groupBy(month_start_date(pickup).alias("pickup_month"))
             .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(service).alias("service"), "pickup_month", "rows")
             for service, (df, pickup) in raw.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fhv_monthly_trips_job(spark, data_dir):
    from ridelake.plans.models import stg_fhv
    return fhv_monthly_trips(stg_fhv(_read(spark, data_dir, "fhv_trips")))


def service_monthly_volume_job(spark, data_dir):
    raw = {"green": (_read(spark, data_dir, "green_trips"), "lpep_pickup_datetime"),
           "yellow": (_read(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime"),
           "fhv": (_read(spark, data_dir, "fhv_trips"), "pickup_datetime"),
           "hvfhv": (_read(spark, data_dir, "hvfhv_trips"), "pickup_datetime")}
    return service_monthly_volume(raw)


FHV_MONTHLY_TRIPS_SQL = """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, CAST(count(*) AS BIGINT) AS trips
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL GROUP BY 1
"""

SERVICE_MONTHLY_VOLUME_SQL = """
SELECT 'green' AS service, CAST(date_trunc('month', lpep_pickup_datetime) AS DATE) AS pickup_month, CAST(count(*) AS BIGINT) AS rows FROM green_trips GROUP BY 2
UNION ALL SELECT 'yellow', CAST(date_trunc('month', tpep_pickup_datetime) AS DATE), CAST(count(*) AS BIGINT) FROM yellow_trips GROUP BY 2
UNION ALL SELECT 'fhv', CAST(date_trunc('month', pickup_datetime) AS DATE), CAST(count(*) AS BIGINT) FROM fhv_trips GROUP BY 2
UNION ALL SELECT 'hvfhv', CAST(date_trunc('month', pickup_datetime) AS DATE), CAST(count(*) AS BIGINT) FROM hvfhv_trips GROUP BY 2
"""


def borough_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue and trips per pickup borough, month and service; an unmatched zone is 'Unknown'."""
    from ridelake.functions.time import month_start_date
    return (fact.groupBy(F.coalesce(F.col("pickup_borough"), F.lit("Unknown")).alias("pickup_borough"),
                         month_start_date("pickup_datetime").alias("revenue_month"), "service_type")
            .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("trips")))


def borough_monthly_revenue_job(spark, data_dir):
    from ridelake.plans.models import build_fact
    return borough_monthly_revenue(build_fact(spark, data_dir))


BOROUGH_MONTHLY_REVENUE_SQL = _mart_sql("""
SELECT coalesce(pickup_borough, 'Unknown') AS pickup_borough, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       service_type, sum(total_amount) AS revenue, CAST(count(*) AS BIGINT) AS trips
FROM fct_trips GROUP BY 1, 2, 3
""")
