"""Stand-alone data checks, freshness, row expectations and copy reconciliation."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import quality as q
from ridelake.operators.quality import QualityCheckFailed
from ridelake.operators.tables import store_table
from ridelake.plans import models as m
from ridelake.session import configure, run_dir, run_namespace
from ridelake.sources.tables import read_table

log = logging.getLogger(__name__)


def zone_relationship_check(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Fact rows whose pickup or dropoff id is set but names no zone; the fact is read once for both."""
    roles = F.explode(F.array(*[F.struct(F.lit(role).alias("role"), F.col(column).alias("location_id"))
                                for role, column in (("pickup", "pickup_location_id"),
                                                     ("dropoff", "dropoff_location_id"))])).alias("id")
    ids = fact.select("trip_id", roles).select("trip_id", "id.role", "id.location_id")
    return q.failing_relationships(ids, "location_id", zones, "location_id")


def trip_id_unique_check(clean: DataFrame) -> DataFrame:
    return q.failing_unique(clean, ["trip_id"])


def mart_grain_check(mart: DataFrame) -> DataFrame:
    return q.failing_unique(mart, ["pickup_zone", "revenue_month", "service_type"])


def accepted_service_check(fact: DataFrame, accepted: Sequence[str] = ("Green", "Yellow")) -> DataFrame:
    return q.failing_accepted_values(fact, "service_type", accepted).select("trip_id", "service_type")


NOT_NULL_RULES = {
    "green": ["VendorID", "lpep_pickup_datetime"],
    "yellow": ["VendorID", "tpep_pickup_datetime"],
    "fhv": ["dispatching_base_num"],
}


def staged_not_null_check(raw: dict[str, DataFrame]) -> DataFrame:
    """NULL counts per service and column that staging would reject; one pass per table."""
    parts = []
    for service, cols in NOT_NULL_RULES.items():
        counts = raw[service].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(service).alias("service"), F.lit(c).alias("column"),
                     F.col(c).cast("bigint").alias("null_rows")) for c in cols]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_freshness(sources: dict[str, tuple[DataFrame, str]], now: dt.datetime,
                     warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Age of the newest row per source, graded pass, warn or error.

    Rows stamped after ``now`` (stray future years) are ignored.
    """
    now_lit = F.lit(now.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    parts = []
    for name, (df, column) in sources.items():
        newest = df.filter(F.col(column) <= now_lit).agg(F.max(column).alias("newest"))
        parts.append(newest.select(F.lit(name).alias("source"), "newest"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = F.timestamp_diff("SECOND", F.col("newest"), now_lit).cast("double") / F.lit(3600.0)
    return out.select(
        "source", "newest", age.alias("age_hours"),
        F.when(age <= warn_hours, "pass").when(age <= error_hours, "warn").otherwise("error")
        .alias("status"))


@dataclass(frozen=True)
class Expectation:
    """A row rule; a row whose condition is NULL counts as violating it."""

    name: str
    condition: Column
    action: str  # "warn", "drop" or "fail"


class ExpectationFailed(QualityCheckFailed):
    pass


def apply_expectations(df: DataFrame, rules: Sequence[Expectation]) -> tuple[DataFrame, dict]:
    """Count violations per rule over every input row, stop on a broken fail rule,
    and return the rows that pass every drop rule with the counts.

    The counts come from their own aggregate pass, so no column pruning or limit
    downstream can skip a violating row.
    """
    violated = {r.name: ~F.coalesce(r.condition, F.lit(False)) for r in rules}
    counts_row = df.agg(*[F.count_if(v).alias(n) for n, v in violated.items()]).first()
    counts = {r.name: int(counts_row[r.name]) for r in rules}
    for r in rules:
        if counts[r.name]:
            log.warning("expectation %s (%s) violated by %d rows", r.name, r.action, counts[r.name])
    broken = [r.name for r in rules if r.action == "fail" and counts[r.name]]
    if broken:
        raise ExpectationFailed(f"fail rules broken: {', '.join(broken)}")
    passing = df
    for r in rules:
        if r.action == "drop":
            passing = passing.filter(~violated[r.name])
    return passing, counts


def yellow_expectations() -> list[Expectation]:
    """Row rules on raw yellow trips."""
    return [
        Expectation("valid_distance", F.col("trip_distance") > 0, "warn"),
        Expectation("valid_fare", F.col("fare_amount") >= 0, "drop"),
        Expectation("valid_time", F.col("tpep_dropoff_datetime") >= F.col("tpep_pickup_datetime"), "drop"),
    ]


def reconcile_counts(source: DataFrame, copy: DataFrame) -> DataFrame:
    """One row comparing the row counts of a source and its copy."""
    tagged = (source.agg(F.count(F.lit(1)).alias("n")).select(F.lit("source").alias("side"), "n")
              .unionByName(copy.agg(F.count(F.lit(1)).alias("n")).select(F.lit("copy").alias("side"), "n")))
    out = tagged.agg(F.sum(F.when(F.col("side") == "source", F.col("n"))).cast("bigint").alias("source_rows"),
                     F.sum(F.when(F.col("side") == "copy", F.col("n"))).cast("bigint").alias("copy_rows"))
    return out.select("source_rows", "copy_rows",
                      (F.col("source_rows") == F.col("copy_rows")).alias("equal"))


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

def zone_relationship_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_relationship_check(m.build_fact(spark, data_dir),
                                   m.dim_zones(read_table(spark, data_dir, "taxi_zones")))


def trip_id_unique_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_id_unique_check(m.trips_clean_job(spark, data_dir))


def mart_grain_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_grain_check(m.monthly_zone_revenue_job(spark, data_dir))


def accepted_service_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_service_check(m.build_fact(spark, data_dir))


def staged_not_null_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return staged_not_null_check({s: read_table(spark, data_dir, f"{s}_trips") for s in NOT_NULL_RULES})


FRESHNESS_NOW = dt.datetime(2025, 1, 2, 12, 0, 0)


def source_freshness_job(spark: SparkSession, data_dir: str, now: dt.datetime = FRESHNESS_NOW) -> DataFrame:
    configure(spark)
    sources = {"green": (read_table(spark, data_dir, "green_trips"), "lpep_pickup_datetime"),
               "yellow": (read_table(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime"),
               "fhv": (read_table(spark, data_dir, "fhv_trips"), "pickup_datetime")}
    return source_freshness(sources, now)


def expectation_report(spark: SparkSession, rules: list[Expectation], counts: dict) -> DataFrame:
    """One row per rule: its name, action and violating-row count."""
    return spark.createDataFrame([(r.name, r.action, counts[r.name]) for r in rules],
                                 "rule string, action string, violations bigint")


def trip_expectations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw yellow trips that pass every drop rule; the per-rule violation counts are
    stored beside them as ``expectation_report`` in the run's namespace."""
    configure(spark)
    rules = yellow_expectations()
    passing, counts = apply_expectations(read_table(spark, data_dir, "yellow_trips"), rules)
    namespace = run_namespace(spark, "expectations", run_dir(spark, "expectations"))
    store_table(expectation_report(spark, rules, counts), f"{namespace}.expectation_report")
    return passing


def copy_count_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy yellow trips into a managed table and compare the row counts."""
    configure(spark)
    source = read_table(spark, data_dir, "yellow_trips")
    namespace = run_namespace(spark, "copies", run_dir(spark, "copies"))
    copy = store_table(source, f"{namespace}.yellow_trips_copy")
    return reconcile_counts(source, copy)


# ---------------------------------------------------------------------------
# DuckDB statements of the results
# ---------------------------------------------------------------------------

ZONE_RELATIONSHIP_CHECK_SQL = m.model_sql("fct_trips", """
SELECT trip_id, 'pickup' AS role, pickup_location_id AS location_id FROM fct_trips
WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT location_id FROM taxi_zones WHERE location_id IS NOT NULL)
UNION ALL
SELECT trip_id, 'dropoff', dropoff_location_id FROM fct_trips
WHERE dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT location_id FROM taxi_zones WHERE location_id IS NOT NULL)
""")

TRIP_ID_UNIQUE_CHECK_SQL = m.model_sql("trips_clean", """
SELECT trip_id, CAST(count(*) AS BIGINT) AS occurrences FROM trips_clean
WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
""")

MART_GRAIN_CHECK_SQL = m.model_sql("monthly_zone_revenue", """
SELECT pickup_zone, revenue_month, service_type, CAST(count(*) AS BIGINT) AS occurrences
FROM monthly_zone_revenue WHERE pickup_zone IS NOT NULL AND revenue_month IS NOT NULL AND service_type IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
""")

ACCEPTED_SERVICE_CHECK_SQL = m.model_sql("fct_trips", """
SELECT trip_id, service_type FROM fct_trips WHERE service_type NOT IN ('Green', 'Yellow')
""")

STAGED_NOT_NULL_CHECK_SQL = """
SELECT 'green' AS service, 'VendorID' AS "column", CAST(count(*) FILTER (WHERE VendorID IS NULL) AS BIGINT) AS null_rows FROM green_trips
UNION ALL SELECT 'green', 'lpep_pickup_datetime', CAST(count(*) FILTER (WHERE lpep_pickup_datetime IS NULL) AS BIGINT) FROM green_trips
UNION ALL SELECT 'yellow', 'VendorID', CAST(count(*) FILTER (WHERE VendorID IS NULL) AS BIGINT) FROM yellow_trips
UNION ALL SELECT 'yellow', 'tpep_pickup_datetime', CAST(count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS BIGINT) FROM yellow_trips
UNION ALL SELECT 'fhv', 'dispatching_base_num', CAST(count(*) FILTER (WHERE dispatching_base_num IS NULL) AS BIGINT) FROM fhv_trips
"""

SOURCE_FRESHNESS_SQL = """
WITH n AS (
  SELECT 'green' AS source, max(lpep_pickup_datetime) AS newest FROM green_trips WHERE lpep_pickup_datetime <= TIMESTAMP '2025-01-02 12:00:00'
  UNION ALL SELECT 'yellow', max(tpep_pickup_datetime) FROM yellow_trips WHERE tpep_pickup_datetime <= TIMESTAMP '2025-01-02 12:00:00'
  UNION ALL SELECT 'fhv', max(pickup_datetime) FROM fhv_trips WHERE pickup_datetime <= TIMESTAMP '2025-01-02 12:00:00'),
a AS (SELECT source, newest, CAST(datediff('second', newest, TIMESTAMP '2025-01-02 12:00:00') AS DOUBLE) / 3600.0 AS age_hours FROM n)
SELECT source, newest, age_hours,
       CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status FROM a
"""

TRIP_EXPECTATIONS_SQL = """
SELECT * FROM yellow_trips
WHERE coalesce(fare_amount >= 0, false) AND coalesce(tpep_dropoff_datetime >= tpep_pickup_datetime, false)
"""

COPY_COUNT_RECONCILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS copy_rows, true AS equal FROM yellow_trips
"""
