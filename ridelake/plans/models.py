"""Trip models: staging, conformed trips, the trip fact, dimensions and the revenue mart.

Raw green and yellow extracts are staged (renamed, typed, vendor-less rows
dropped), appended, given a trip id and a payment description, deduplicated
to one row per vendor, pickup second, pickup zone and service, joined to the
zone lookup for both ends of the trip, and aggregated to monthly revenue per
pickup zone. Called in order, the functions build one Catalyst plan with two
shuffles: the dedup and the mart aggregate. Lookups are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ridelake.functions.casts import MONEY, safe_int, to_money
from ridelake.functions.keys import surrogate_key
from ridelake.functions.labels import vendor_name
from ridelake.functions.time import minutes_between, month_start_date
from ridelake.operators.quality import enforce_contract
from ridelake.operators.relational import keep_first, lookup, nulls_last_order, union_with_defaults
from ridelake.session import configure
from ridelake.sources.schema import columns
from ridelake.sources.tables import read_table

MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "ehail_fee", "improvement_surcharge", "total_amount"]

UNIONED_COLUMNS = [
    "vendor_id", "service_type", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", *MONEY_COLUMNS, "payment_type",
]

TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

# The declared 27-column trip fact; a fact that differs is never written.
FCT_TRIPS_CONTRACT = columns(
    "trip_id STRING, vendor_id INT, service_type STRING, rate_code_id INT, "
    "pickup_location_id INT, pickup_borough STRING, pickup_zone STRING, "
    "dropoff_location_id INT, dropoff_borough STRING, dropoff_zone STRING, "
    "pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ, store_and_fwd_flag STRING, "
    "passenger_count INT, trip_distance DECIMAL(18,3), trip_type INT, trip_duration_minutes BIGINT, "
    "fare_amount DECIMAL(18,3), extra DECIMAL(18,3), mta_tax DECIMAL(18,3), tip_amount DECIMAL(18,3), "
    "tolls_amount DECIMAL(18,3), ehail_fee DECIMAL(18,3), improvement_surcharge DECIMAL(18,3), "
    "total_amount DECIMAL(18,3), payment_type INT, payment_type_description STRING"
)


def _pickup_range(df: DataFrame, column: str, pickup_from=None, pickup_to=None,
                  pickup_after=None) -> DataFrame:
    """Optional pickup bounds on the raw column, so the scan skips row groups outside them:
    a half-open development sample ``[pickup_from, pickup_to)`` and a strict lower
    bound ``pickup_after`` for incremental loads."""
    if pickup_from is not None:
        df = df.filter(F.col(column) >= F.lit(pickup_from).cast("timestamp_ntz"))
    if pickup_to is not None:
        df = df.filter(F.col(column) < F.lit(pickup_to).cast("timestamp_ntz"))
    if pickup_after is not None:
        df = df.filter(F.col(column) > F.lit(pickup_after).cast("timestamp_ntz"))
    return df


def stg_green(raw: DataFrame, pickup_from=None, pickup_to=None, pickup_after=None) -> DataFrame:
    """Staged green trips; rate code, trip type and payment type are safe casts."""
    raw = _pickup_range(raw, "lpep_pickup_datetime", pickup_from, pickup_to, pickup_after)
    return raw.filter(F.col("VendorID").isNotNull()).select(
        F.col("VendorID").cast("int").alias("vendor_id"),
        safe_int("RatecodeID").alias("rate_code_id"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string"),
        F.col("passenger_count").cast("int"),
        to_money("trip_distance").alias("trip_distance"),
        safe_int("trip_type").alias("trip_type"),
        *[to_money(c).alias(c) for c in MONEY_COLUMNS],
        safe_int("payment_type").alias("payment_type"),
    )


def stg_yellow(raw: DataFrame, pickup_from=None, pickup_to=None, pickup_after=None) -> DataFrame:
    """Staged yellow trips; every cast is strict."""
    raw = _pickup_range(raw, "tpep_pickup_datetime", pickup_from, pickup_to, pickup_after)
    money = [c for c in MONEY_COLUMNS if c != "ehail_fee"]
    return raw.filter(F.col("VendorID").isNotNull()).select(
        F.col("VendorID").cast("int").alias("vendor_id"),
        F.col("RatecodeID").cast("int").alias("rate_code_id"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string"),
        F.col("passenger_count").cast("int"),
        to_money("trip_distance").alias("trip_distance"),
        *[to_money(c).alias(c) for c in money],
        F.col("payment_type").cast("int"),
    )


def stg_fhv(raw: DataFrame, pickup_from=None, pickup_to=None) -> DataFrame:
    """Staged for-hire trips; zones and the shared-ride flag are safe casts."""
    raw = _pickup_range(raw, "pickup_datetime", pickup_from, pickup_to)
    return raw.filter(F.col("dispatching_base_num").isNotNull()).select(
        "dispatching_base_num",
        "pickup_datetime",
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        safe_int("PUlocationID").alias("pickup_location_id"),
        safe_int("DOlocationID").alias("dropoff_location_id"),
        safe_int("SR_Flag").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )


def trips_unioned(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Staged green and yellow trips in one table; yellow has trip type 1 and no e-hail fee."""
    defaults = {"trip_type": F.lit(1).cast("int"), "ehail_fee": F.lit(0).cast(MONEY)}
    return union_with_defaults(
        [green.withColumn("service_type", F.lit("Green")),
         yellow.withColumn("service_type", F.lit("Yellow"))],
        UNIONED_COLUMNS, defaults)


def trips_clean(unioned: DataFrame, payment_types: DataFrame, in_ranges: bool = False) -> DataFrame:
    """Payment description, one row per trip key (earliest dropoff wins), then the trip id.

    The id is a function of the key alone, so it is computed after the dedup, on
    the reduce side, once per kept row. ``in_ranges`` deals the trips by ranges of
    service and pickup time: the dedup needs no other shuffle, and nor does a
    table partitioned by service and month that is written from the result.
    """
    payments = lookup(payment_types.select(F.col("payment_type").cast("int").alias("_code"),
                                           F.col("description")), "_code")
    coded = unioned.select(*[c for c in UNIONED_COLUMNS if c != "payment_type"],
                           F.coalesce(F.col("payment_type"), F.lit(0)).alias("payment_type"))
    described = (coded.join(payments, coded["payment_type"] == payments["_code"], "left")
                 .select(*coded.columns,
                         F.coalesce(F.col("description"), F.lit("Unknown"))
                         .alias("payment_type_description")))
    if in_ranges:
        described = described.repartitionByRange("service_type", "pickup_datetime", "pickup_location_id", "vendor_id")
    tie_break = [c for c in described.columns if c not in TRIP_KEY and c != "dropoff_datetime"]
    kept = keep_first(described, TRIP_KEY, nulls_last_order(["dropoff_datetime", *tie_break]))
    return kept.select(surrogate_key(*TRIP_KEY).alias("trip_id"), *described.columns)


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension, one row per location id; names are not unique."""
    return zones.select(F.col("location_id").cast("bigint"), "borough", "zone", "service_zone")


def fct_trips(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """The 27-column trip fact: clean trips with both zones, boroughs and minutes."""
    zone_rows = lookup(zones.select(F.col("location_id").cast("bigint").alias("location_id"),
                                    "borough", "zone"), "location_id")
    pu = zone_rows.select(F.col("location_id").alias("_pu_id"),
                       F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone"))
    do = zone_rows.select(F.col("location_id").alias("_do_id"),
                       F.col("borough").alias("dropoff_borough"), F.col("zone").alias("dropoff_zone"))
    joined = (clean.join(pu, clean["pickup_location_id"] == pu["_pu_id"], "left")
              .join(do, clean["dropoff_location_id"] == do["_do_id"], "left"))
    return joined.select(
        "trip_id", "vendor_id", "service_type", "rate_code_id",
        "pickup_location_id", "pickup_borough", "pickup_zone",
        "dropoff_location_id", "dropoff_borough", "dropoff_zone",
        "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
        "trip_distance", "trip_type",
        minutes_between("pickup_datetime", "dropoff_datetime").cast("bigint")
        .alias("trip_duration_minutes"),
        *MONEY_COLUMNS, "payment_type", "payment_type_description",
    )


def dim_vendors(fact: DataFrame) -> DataFrame:
    """Vendors seen in the trip fact, with their names."""
    vendors = fact.select("vendor_id").distinct()
    return vendors.select("vendor_id", vendor_name("vendor_id").alias("vendor_name"))


def _mean(column: str):
    return F.sum(column).cast("double") / F.count(column).cast("double")


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, trips and averages per pickup zone name, month and service.

    The zone default is applied before grouping, so a NULL zone and a zone
    named 'Unknown Zone' form one group and ids that share a name merge.
    """
    keyed = fact.select(
        F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone"),
        month_start_date("pickup_datetime").alias("revenue_month"),
        "service_type", "trip_id", "passenger_count", "trip_distance", *MONEY_COLUMNS,
    )
    names = {"fare_amount": "revenue_monthly_fare"}
    return keyed.groupBy("pickup_zone", "revenue_month", "service_type").agg(
        *[F.sum(c).alias(names.get(c, f"revenue_monthly_{c}")) for c in MONEY_COLUMNS],
        F.count("trip_id").alias("total_monthly_trips"),
        _mean("passenger_count").alias("avg_monthly_passenger_count"),
        _mean("trip_distance").alias("avg_monthly_trip_distance"),
    )


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

def _clean_trips(spark: SparkSession, data_dir: str, pickup_after=None, in_ranges: bool = False) -> DataFrame:
    green = stg_green(read_table(spark, data_dir, "green_trips"), pickup_after=pickup_after)
    yellow = stg_yellow(read_table(spark, data_dir, "yellow_trips"), pickup_after=pickup_after)
    return trips_clean(trips_unioned(green, yellow), read_table(spark, data_dir, "payment_types"), in_ranges)


def build_fact(spark: SparkSession, data_dir: str, pickup_after=None, in_ranges: bool = False) -> DataFrame:
    """The trip fact over the raw green and yellow rows, checked against its contract.

    With ``pickup_after`` only raw rows picked up strictly later are read. The
    pickup time is part of the trip key, so this yields exactly the fact rows
    with a later pickup, without building the rest of the fact. ``in_ranges``
    deals the rows by ranges of service and pickup time, ready to be stored.
    """
    configure(spark)
    fact = fct_trips(_clean_trips(spark, data_dir, pickup_after, in_ranges), read_table(spark, data_dir, "taxi_zones"))
    return enforce_contract(fact, FCT_TRIPS_CONTRACT)


def stg_green_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg_green(read_table(configure(spark), data_dir, "green_trips"))


def stg_yellow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg_yellow(read_table(configure(spark), data_dir, "yellow_trips"))


def trips_unioned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return trips_unioned(stg_green(read_table(spark, data_dir, "green_trips")),
                         stg_yellow(read_table(spark, data_dir, "yellow_trips")))


def trips_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_trips(configure(spark), data_dir)


def dim_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_zones(read_table(configure(spark), data_dir, "taxi_zones"))


def dim_vendors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_vendors(build_fact(spark, data_dir))


def monthly_zone_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the monthly zone revenue mart over every raw green and yellow trip."""
    return monthly_zone_revenue(build_fact(spark, data_dir))


# ---------------------------------------------------------------------------
# The same models in DuckDB SQL, used to test the Spark plans
# ---------------------------------------------------------------------------

def _safe_int_sql(column: str) -> str:
    return (f"CASE WHEN TRY_CAST({column} AS DECIMAL(38,9)) = floor(TRY_CAST({column} AS DECIMAL(38,9))) "
            f"THEN TRY_CAST(TRY_CAST({column} AS DECIMAL(38,9)) AS INTEGER) END")


_MONEY_SQL = ", ".join(f"CAST({c} AS DECIMAL(18,3)) AS {c}" for c in MONEY_COLUMNS)
_YELLOW_MONEY_SQL = ", ".join(f"CAST({c} AS DECIMAL(18,3)) AS {c}" for c in MONEY_COLUMNS
                              if c != "ehail_fee")

STG_GREEN_SQL = f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id, {_safe_int_sql('RatecodeID')} AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance, {_safe_int_sql('trip_type')} AS trip_type,
       {_MONEY_SQL}, {_safe_int_sql('payment_type')} AS payment_type
FROM green_trips WHERE VendorID IS NOT NULL
"""

STG_YELLOW_SQL = f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance, {_YELLOW_MONEY_SQL},
       CAST(payment_type AS INTEGER) AS payment_type
FROM yellow_trips WHERE VendorID IS NOT NULL
"""

STG_FHV_SQL = f"""
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
       {_safe_int_sql('PUlocationID')} AS pickup_location_id, {_safe_int_sql('DOlocationID')} AS dropoff_location_id,
       {_safe_int_sql('SR_Flag')} AS sr_flag, Affiliated_base_number AS affiliated_base_number
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""

_UNION_BODY = f"""
SELECT vendor_id, 'Green' AS service_type, rate_code_id, pickup_location_id, dropoff_location_id,
       pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
       {', '.join(MONEY_COLUMNS)}, payment_type FROM stg_green
UNION ALL
SELECT vendor_id, 'Yellow', rate_code_id, pickup_location_id, dropoff_location_id,
       pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, 1,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, CAST(0 AS DECIMAL(18,3)),
       improvement_surcharge, total_amount, payment_type FROM stg_yellow
"""

_KEY_SQL = ("md5(concat_ws('-', " + ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), '_ridelake_null_')" for c in TRIP_KEY) + "))")

# The least row of each trip, compared column by column: the earliest dropoff, then the remaining columns.
_REST = ["dropoff_datetime", *[c for c in UNIONED_COLUMNS if c not in (*TRIP_KEY, "dropoff_datetime", "payment_type")],
         "payment_type", "payment_type_description"]
_REST_VALUES = {"payment_type": "coalesce(u.payment_type, 0)", "payment_type_description": "coalesce(p.description, 'Unknown')"}
_CLEAN_BODY = f"""
SELECT {_KEY_SQL} AS trip_id, {', '.join(TRIP_KEY)}, least_row.*
FROM (SELECT {', '.join(TRIP_KEY)}, min(struct_pack({', '.join(f"{c} := {_REST_VALUES.get(c, 'u.' + c)}" for c in _REST)})) AS least_row
      FROM trips_unioned u LEFT JOIN payment_names p ON coalesce(u.payment_type, 0) = p.code
      GROUP BY {', '.join(TRIP_KEY)})
"""
_PAYMENT_NAMES = """
SELECT CAST(payment_type AS INTEGER) AS code, min(description) AS description FROM payment_types GROUP BY 1
"""

_ZONE_LOOKUP_SQL = """(SELECT location_id, r.borough, r.zone FROM (
    SELECT CAST(location_id AS BIGINT) AS location_id, min(struct_pack(borough := borough, zone := zone)) AS r
    FROM taxi_zones WHERE location_id IS NOT NULL GROUP BY 1))"""

_FACT_BODY = f"""
SELECT c.trip_id, c.vendor_id, c.service_type, c.rate_code_id,
       c.pickup_location_id, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       c.dropoff_location_id, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
       c.pickup_datetime, c.dropoff_datetime, c.store_and_fwd_flag, c.passenger_count,
       c.trip_distance, c.trip_type,
       CAST(datediff('minute', date_trunc('minute', c.pickup_datetime), date_trunc('minute', c.dropoff_datetime)) AS BIGINT)
         AS trip_duration_minutes,
       {', '.join('c.' + m for m in MONEY_COLUMNS)}, c.payment_type, c.payment_type_description
FROM trips_clean c
LEFT JOIN {_ZONE_LOOKUP_SQL} pz ON c.pickup_location_id = pz.location_id
LEFT JOIN {_ZONE_LOOKUP_SQL} dz ON c.dropoff_location_id = dz.location_id
"""

_MART_BODY = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
       sum(fare_amount) AS revenue_monthly_fare, sum(extra) AS revenue_monthly_extra,
       sum(mta_tax) AS revenue_monthly_mta_tax, sum(tip_amount) AS revenue_monthly_tip_amount,
       sum(tolls_amount) AS revenue_monthly_tolls_amount, sum(ehail_fee) AS revenue_monthly_ehail_fee,
       sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       sum(total_amount) AS revenue_monthly_total_amount,
       CAST(count(trip_id) AS BIGINT) AS total_monthly_trips,
       CAST(sum(passenger_count) AS DOUBLE) / NULLIF(count(passenger_count), 0) AS avg_monthly_passenger_count,
       CAST(sum(trip_distance) AS DOUBLE) / NULLIF(count(trip_distance), 0) AS avg_monthly_trip_distance
FROM fct_trips GROUP BY 1, 2, 3
"""

_MODEL_CHAIN = [
    ("stg_green", STG_GREEN_SQL), ("stg_yellow", STG_YELLOW_SQL),
    ("trips_unioned", _UNION_BODY), ("payment_names", _PAYMENT_NAMES), ("trips_clean", _CLEAN_BODY),
    ("fct_trips", _FACT_BODY), ("monthly_zone_revenue", _MART_BODY),
]


def model_sql(name: str, final: str | None = None) -> str:
    """DuckDB SQL for model ``name`` with every model it depends on as a CTE."""
    ctes = []
    for model, body in _MODEL_CHAIN:
        ctes.append(f"{model} AS ({body})")
        if model == name:
            break
    return "WITH " + ",\n".join(ctes) + "\n" + (f"SELECT * FROM {name}" if final is None else final)


TRIPS_UNIONED_SQL = model_sql("trips_unioned")
TRIPS_CLEAN_SQL = model_sql("trips_clean", "SELECT trip_id, " + ", ".join(
    c for c in UNIONED_COLUMNS if c != "payment_type") + ", payment_type, payment_type_description FROM trips_clean")
FCT_TRIPS_SQL = model_sql("fct_trips")
MONTHLY_ZONE_REVENUE_SQL = model_sql("monthly_zone_revenue")
DIM_ZONES_SQL = "SELECT CAST(location_id AS BIGINT) AS location_id, borough, zone, service_zone FROM taxi_zones"
DIM_VENDORS_SQL = model_sql("fct_trips", """SELECT vendor_id, CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies'
    WHEN 2 THEN 'VeriFone Inc.' WHEN 4 THEN 'Unknown/Other' END AS vendor_name
    FROM (SELECT DISTINCT vendor_id FROM fct_trips)""")
