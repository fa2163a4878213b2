"""Declared schemas of the raw tables and a typed reader for them.

Raw extracts are read with their declared schema rather than an inferred one,
so a drifting file fails loudly instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridelake.sources.schema import columns

YELLOW_TRIPS = columns(
    "VendorID INT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
    "passenger_count INT, trip_distance DOUBLE, RatecodeID INT, store_and_fwd_flag STRING, "
    "PULocationID INT, DOLocationID INT, payment_type INT, fare_amount DOUBLE, extra DOUBLE, "
    "mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, improvement_surcharge DOUBLE, "
    "total_amount DOUBLE, congestion_surcharge DOUBLE"
)

GREEN_TRIPS = columns(
    "VendorID INT, lpep_pickup_datetime TIMESTAMP_NTZ, lpep_dropoff_datetime TIMESTAMP_NTZ, "
    "store_and_fwd_flag STRING, RatecodeID DOUBLE, PULocationID INT, DOLocationID INT, "
    "passenger_count INT, trip_distance DOUBLE, fare_amount DOUBLE, extra DOUBLE, mta_tax DOUBLE, "
    "tip_amount DOUBLE, tolls_amount DOUBLE, ehail_fee DOUBLE, improvement_surcharge DOUBLE, "
    "total_amount DOUBLE, payment_type DOUBLE, trip_type DOUBLE, congestion_surcharge DOUBLE"
)

FHV_TRIPS = columns(
    "dispatching_base_num STRING, pickup_datetime TIMESTAMP_NTZ, dropOff_datetime TIMESTAMP_NTZ, "
    "PUlocationID DOUBLE, DOlocationID DOUBLE, SR_Flag DOUBLE, Affiliated_base_number STRING"
)

HVFHV_TRIPS = columns(
    "hvfhs_license_num STRING, dispatching_base_num STRING, pickup_datetime TIMESTAMP_NTZ, "
    "dropoff_datetime TIMESTAMP_NTZ, PULocationID INT, DOLocationID INT, SR_Flag STRING"
)

SAMPLE_TRIPS = columns(
    "tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, trip_distance DOUBLE, "
    "fare_amount DOUBLE, pickup_zip INT, dropoff_zip INT"
)

TAXI_ZONES = columns(
    "location_id BIGINT, borough STRING, zone STRING, service_zone STRING"
)

PAYMENT_TYPES = columns("payment_type BIGINT, description STRING")

RIDE_MESSAGES = columns(
    "msg_id BIGINT, topic STRING, kafka_partition INT, kafka_offset BIGINT, "
    "broker_ts TIMESTAMP_NTZ, msg_key BINARY, msg_value STRING"
)

API_PAGES = columns(
    "page_id BIGINT, resource STRING, run_id BIGINT, page_no INT, fetched_at TIMESTAMP_NTZ, "
    "http_status INT, body STRING"
)

TRIP_ARRIVALS = columns(
    "record_id BIGINT, loaded_at TIMESTAMP_NTZ, service_type STRING, VendorID INT, pickup_datetime TIMESTAMP_NTZ, "
    "dropoff_datetime TIMESTAMP_NTZ, PULocationID INT, DOLocationID INT, total_amount DOUBLE"
)

SCHEMAS: dict[str, StructType] = {
    "yellow_trips": YELLOW_TRIPS,
    "green_trips": GREEN_TRIPS,
    "fhv_trips": FHV_TRIPS,
    "hvfhv_trips": HVFHV_TRIPS,
    "sample_trips": SAMPLE_TRIPS,
    "taxi_zones": TAXI_ZONES,
    "payment_types": PAYMENT_TYPES,
    "ride_messages": RIDE_MESSAGES,
    "api_pages": API_PAGES,
    "trip_arrivals": TRIP_ARRIVALS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema.

    A declared column that the files lack is an error; read with the schema
    alone it would be NULL in every row.
    """
    path = table_path(data_dir, name)
    present = set(spark.read.parquet(path).columns)
    missing = [c for c in SCHEMAS[name].fieldNames() if c not in present]
    if missing:
        raise ValueError(f"{name} lacks the declared column{'s' * (len(missing) > 1)} {', '.join(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_catalog_table(spark: SparkSession, name: str, namespace: str | None = None) -> DataFrame:
    """A table by name, optionally inside ``namespace``."""
    return spark.read.table(f"`{namespace}`.`{name}`" if namespace else name)
