"""The whole modelling job and the declared checks of the trip models.

``build_trip_models`` stages green, yellow and for-hire trips, conforms and
deduplicates them, builds the trip fact, both dimensions and the monthly
zone revenue mart, and publishes each as a stored table under its own name in
the namespace that the caller names, where a later run finds them. Then it runs
the 34 declared checks over the stored tables, so the fact is computed once
rather than once per check.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import quality as q
from ridelake.operators.quality import QualityCheckFailed, enforce_contract
from ridelake.operators.sql import namespace_of
from ridelake.operators.tables import store_table
from ridelake.plans import models as m
from ridelake.session import configure, open_namespace
from ridelake.sources.tables import read_catalog_table, read_table

log = logging.getLogger(__name__)

SERVICES = ["Green", "Yellow"]
NAMESPACE = "trip_models"


@dataclass
class ModelTables:
    """Every published model of one build."""

    namespace: str
    stg_green: DataFrame
    stg_yellow: DataFrame
    stg_fhv: DataFrame
    trips_unioned: DataFrame
    trips_clean: DataFrame
    fct_trips: DataFrame
    dim_zones: DataFrame
    dim_vendors: DataFrame
    payment_types: DataFrame
    monthly_zone_revenue: DataFrame


def declared_checks(t: ModelTables) -> list[q.Check]:
    """The 34 checks declared for the trip models, in declaration order."""
    checks = []
    for model, df in (("stg_green", t.stg_green), ("stg_yellow", t.stg_yellow)):
        checks += [q.not_null(model, df, "vendor_id"), q.not_null(model, df, "pickup_datetime")]
    checks.append(q.not_null("stg_fhv", t.stg_fhv, "dispatching_base_num"))
    for model, df in (("trips_clean", t.trips_clean), ("fct_trips", t.fct_trips)):
        checks.append(q.unique(model, df, "trip_id"))
        checks += [q.not_null(model, df, c) for c in
                   ("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount")]
        checks.append(q.accepted_values(model, df, "service_type", SERVICES))
    checks += [
        q.relationships("fct_trips", t.fct_trips, "pickup_location_id", t.dim_zones, "location_id"),
        q.relationships("fct_trips", t.fct_trips, "dropoff_location_id", t.dim_zones, "location_id"),
    ]
    for model, df, key in (("dim_zones", t.dim_zones, "location_id"),
                           ("dim_vendors", t.dim_vendors, "vendor_id"),
                           ("payment_types", t.payment_types, "payment_type")):
        checks += [q.unique(model, df, key), q.not_null(model, df, key)]
    mart = t.monthly_zone_revenue
    grain = ["pickup_zone", "revenue_month", "service_type"]
    checks.append(q.unique_combination("monthly_zone_revenue", mart, grain))
    checks += [q.not_null("monthly_zone_revenue", mart, c) for c in
               (*grain, "revenue_monthly_total_amount", "total_monthly_trips")]
    checks.append(q.accepted_values("monthly_zone_revenue", mart, "service_type", SERVICES))
    return checks


def publish_models(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> ModelTables:
    """Build every model over the raw tables in ``data_dir``; a rerun replaces the tables of the run before."""
    configure(spark)
    open_namespace(spark, namespace)
    green = store_table(m.stg_green(read_table(spark, data_dir, "green_trips")), f"{namespace}.stg_green")
    yellow = store_table(m.stg_yellow(read_table(spark, data_dir, "yellow_trips")), f"{namespace}.stg_yellow")
    fhv = store_table(m.stg_fhv(read_table(spark, data_dir, "fhv_trips")), f"{namespace}.stg_fhv")
    payments = read_table(spark, data_dir, "payment_types")
    zones_raw = read_table(spark, data_dir, "taxi_zones")
    unioned = store_table(m.trips_unioned(green, yellow), f"{namespace}.trips_unioned")
    clean = store_table(m.trips_clean(unioned, payments), f"{namespace}.trips_clean")
    zones = store_table(m.dim_zones(zones_raw), f"{namespace}.dim_zones")
    fact = enforce_contract(m.fct_trips(clean, zones), m.FCT_TRIPS_CONTRACT)
    fact = store_table(fact, f"{namespace}.fct_trips")
    vendors = store_table(m.dim_vendors(fact), f"{namespace}.dim_vendors")
    mart = store_table(m.monthly_zone_revenue(fact), f"{namespace}.monthly_zone_revenue")
    return ModelTables(namespace, green, yellow, fhv, unioned, clean, fact, zones, vendors, payments, mart)


def run_checks(tables: ModelTables, fail: bool = True) -> DataFrame:
    """Run the declared checks; report every one, then raise if any failed and ``fail``."""
    report = q.check_report(declared_checks(tables))
    report = store_table(report, f"{tables.namespace}.check_report")
    rows = report.collect()
    failed = q.failures(rows)
    for r in rows:
        log.info("check %s.%s %s: %d failing rows", r["model"], r["column"], r["test"], r["failing_rows"])
    if failed and fail:
        names = ", ".join(f"{r['model']}.{r['column']} {r['test']}" for r in failed)
        raise QualityCheckFailed(f"{len(failed)} checks failed: {names}", rows)
    return report


def build_trip_models(spark: SparkSession, data_dir: str, fail_on_check: bool = True,
                      namespace: str = NAMESPACE) -> DataFrame:
    """Publish all models, run the checks, and return the stored mart.

    With ``fail_on_check`` the run raises ``QualityCheckFailed`` after every
    check has been reported, once all tables are published.
    """
    tables = publish_models(spark, data_dir, namespace)
    run_checks(tables, fail=fail_on_check)
    return tables.monthly_zone_revenue


def trip_model_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the modelling job and read its mart back by name, also if the run ended in failed checks."""
    try:
        build_trip_models(spark, data_dir)
    except QualityCheckFailed as failed:
        log.error("the models were published, but %s", failed)
    return read_catalog_table(spark, "monthly_zone_revenue", NAMESPACE)


def trip_quality_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing-row counts of the 34 declared checks, one row per check, also if the run ended in failure."""
    try:
        return run_checks(publish_models(spark, data_dir, "trip_checks"))
    except QualityCheckFailed as failed:
        return spark.createDataFrame(failed.report, "model string, column string, test string, failing_rows long")


BOROUGH_FLOW = """
SELECT service_type, pickup_borough, dropoff_borough, count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(28,3)) AS total_amount,
       CAST(sum(trip_duration_minutes) AS DOUBLE) / nullif(count(trip_duration_minutes), 0) AS avg_trip_minutes
FROM fct_trips GROUP BY service_type, pickup_borough, dropoff_borough
"""


def report_over(spark: SparkSession, query: str, namespace: str) -> DataFrame:
    """Run a caller's SQL text, as it stands, over the models that an earlier run published in ``namespace``.

    An unknown table or column is refused.
    """
    with namespace_of(spark, namespace):
        return spark.sql(query)


def borough_flow_sql_job(spark: SparkSession, data_dir: str, query: str = BOROUGH_FLOW) -> DataFrame:
    """Publish the trip fact, then run ``query`` over it by name: trips and revenue between boroughs."""
    configure(spark)
    namespace = open_namespace(spark, "borough_flow")
    store_table(m.build_fact(spark, data_dir), f"{namespace}.fct_trips")
    return report_over(spark, query, namespace)


BOROUGH_FLOW_SQL = m.model_sql("fct_trips", BOROUGH_FLOW)


# ---------------------------------------------------------------------------
# The check report in DuckDB SQL, one SELECT per declared check
# ---------------------------------------------------------------------------

def _suite_sql() -> str:
    def not_null(model, col):
        return model, col, "not_null", f"SELECT count(*) FROM {model} WHERE {col} IS NULL"

    def unique(model, cols):
        where = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        group = ", ".join(cols)
        return (model, ",".join(cols), "unique" if len(cols) == 1 else "unique_combination",
                f"SELECT count(*) FROM (SELECT {group} FROM {model} WHERE {where} GROUP BY {group} HAVING count(*) > 1)")

    def accepted(model, col):
        return (model, col, "accepted_values",
                f"SELECT count(*) FROM {model} WHERE {col} NOT IN ('Green', 'Yellow')")

    def rel(col):
        return ("fct_trips", col, "relationships",
                f"SELECT count(*) FROM fct_trips WHERE {col} IS NOT NULL AND {col} NOT IN "
                f"(SELECT location_id FROM dim_zones WHERE location_id IS NOT NULL)")

    checks = []
    for model in ("stg_green", "stg_yellow"):
        checks += [not_null(model, "vendor_id"), not_null(model, "pickup_datetime")]
    checks.append(not_null("stg_fhv", "dispatching_base_num"))
    for model in ("trips_clean", "fct_trips"):
        checks.append(unique(model, ["trip_id"]))
        checks += [not_null(model, c) for c in
                   ("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount")]
        checks.append(accepted(model, "service_type"))
    checks += [rel("pickup_location_id"), rel("dropoff_location_id")]
    for model, key in (("dim_zones", "location_id"), ("dim_vendors", "vendor_id"),
                       ("payment_types", "payment_type")):
        checks += [unique(model, [key]), not_null(model, key)]
    grain = ["pickup_zone", "revenue_month", "service_type"]
    checks.append(unique("monthly_zone_revenue", grain))
    checks += [not_null("monthly_zone_revenue", c) for c in
               (*grain, "revenue_monthly_total_amount", "total_monthly_trips")]
    checks.append(accepted("monthly_zone_revenue", "service_type"))
    selects = [f"SELECT {i} AS o, '{model}' AS model, '{col}' AS \"column\", '{test}' AS test, "
               f"CAST(({count}) AS BIGINT) AS failing_rows"
               for i, (model, col, test, count) in enumerate(checks)]
    extra = (f", stg_fhv AS ({m.STG_FHV_SQL}), dim_zones AS ({m.DIM_ZONES_SQL}), "
             "dim_vendors AS (SELECT DISTINCT vendor_id FROM fct_trips)")
    body = m.model_sql("monthly_zone_revenue", "")
    return (body + extra + "\nSELECT model, \"column\", test, failing_rows FROM (\n"
            + "\nUNION ALL ".join(selects) + "\n) ORDER BY o")


TRIP_QUALITY_SUITE_SQL = _suite_sql()
TRIP_MODEL_BUILD_SQL = m.MONTHLY_ZONE_REVENUE_SQL
