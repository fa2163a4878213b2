"""Topic messages: the rides and green-trips JSON events, from a broker or a captured folder.

A captured topic has the columns a Kafka source yields (partition, offset,
broker timestamp, key, value), so the same decoding serves both. Field names
match exactly as sent; a value that is not a JSON object is set apart as
corrupt, and an event without a usable pickup time is set apart as well.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.time import from_epoch_millis, parse_wall_clock
from ridelake.sources.tables import RIDE_MESSAGES

RIDES = "rides"
GREEN_TRIPS = "green-trips"

# Every field either topic sends, with the type it is read as.
MESSAGE_FIELDS = T.StructType([
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("tpep_pickup_datetime", T.LongType()),
    T.StructField("lpep_pickup_datetime", T.StringType()),
    T.StructField("lpep_dropoff_datetime", T.StringType()),
])

DECODED_COLUMNS = ["msg_id", "topic", "status", "pickup_time", "dropoff_time", "pu_location_id",
                   "do_location_id", "passenger_count", "trip_distance", "tip_amount", "total_amount"]


@dataclass(frozen=True)
class TopicSource:
    """Where a topic's messages come from: a Kafka broker, or a folder of captured messages."""

    topic: str
    bootstrap_servers: str | None = None
    folder: str | None = None
    file_pattern: str = "*.parquet"
    max_files_per_trigger: int | None = None
    options: dict = field(default_factory=dict)


def read_topic_stream(spark: SparkSession, source: TopicSource, starting: str = "earliest") -> DataFrame:
    """The topic, or several named with commas, as a streaming DataFrame with the captured-message columns."""
    if source.bootstrap_servers:
        raw = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", source.bootstrap_servers)
               .option("subscribe", source.topic)
               .option("startingOffsets", starting)
               .options(**source.options).load())
        return raw.select(
            F.xxhash64("topic", "partition", "offset").alias("msg_id"), "topic",
            F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
            F.col("timestamp").cast("timestamp_ntz").alias("broker_ts"),
            F.col("key").alias("msg_key"), F.col("value").cast("string").alias("msg_value"))
    reader = spark.readStream.schema(RIDE_MESSAGES).option("pathGlobFilter", source.file_pattern)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    for key, value in source.options.items():
        reader = reader.option(key, value)
    return reader.parquet(source.folder).filter(F.col("topic").isin(*source.topic.split(",")))


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "refused"}


def is_json_object(value: str) -> Column:
    """Whether a column's text is exactly one valid JSON object; NULL is not.

    Spark's readers stop after the first object and accept single quotes, so the
    text is also read as the only element of a list, and without such liberties.
    An object may repeat a field.
    """
    text = F.col(value)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    strict = F.from_json(text, "refused string", STRICT_JSON)["refused"].isNull()
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & strict, F.lit(False))


def decode_messages(messages: DataFrame, *as_sent: str) -> DataFrame:
    """Typed trip events, one per message, with a status of ok, no_event_time or corrupt.

    The columns ``as_sent`` are kept for corrupt messages and NULL for others.
    """
    value = F.col("msg_value")
    is_object = is_json_object("msg_value")
    parsed = F.from_json(value, MESSAGE_FIELDS)
    rows = messages.select("msg_id", "topic", is_object.alias("_object"), parsed.alias("m"), *as_sent)

    def fld(name):
        return F.when(F.col("_object"), F.col(f"m.{name}"))

    pickup = (F.when(F.col("topic") == RIDES, from_epoch_millis(fld("tpep_pickup_datetime")))
              .otherwise(parse_wall_clock(fld("lpep_pickup_datetime"))))
    dropoff = F.when(F.col("topic") == GREEN_TRIPS, parse_wall_clock(fld("lpep_dropoff_datetime")))
    decoded = rows.select(
        "msg_id", "topic", "_object",
        pickup.alias("pickup_time"), dropoff.cast("timestamp_ntz").alias("dropoff_time"),
        fld("PULocationID").alias("pu_location_id"), fld("DOLocationID").alias("do_location_id"),
        fld("passenger_count").alias("passenger_count"), fld("trip_distance").alias("trip_distance"),
        fld("tip_amount").alias("tip_amount"), fld("total_amount").alias("total_amount"),
        *[F.when(~F.col("_object"), F.col(c)).alias(c) for c in as_sent])
    status = (F.when(~F.col("_object"), F.lit("corrupt"))
              .when(F.col("pickup_time").isNull(), F.lit("no_event_time")).otherwise(F.lit("ok")))
    return decoded.select("msg_id", "topic", status.alias("status"), *DECODED_COLUMNS[3:], *as_sent)


def green_trip_texts(messages: DataFrame) -> DataFrame:
    """green-trips JSON objects with pickup and dropoff kept as the text sent."""
    value = F.col("msg_value")
    schema = T.StructType([f for f in MESSAGE_FIELDS.fields if f.name != "tpep_pickup_datetime"])
    parsed = messages.filter(is_json_object("msg_value")).select(F.from_json(value, schema).alias("m"))
    return parsed.select(
        F.col("m.lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("m.lpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("m.PULocationID").alias("PULocationID"), F.col("m.DOLocationID").alias("DOLocationID"),
        F.col("m.passenger_count").alias("passenger_count"), F.col("m.trip_distance").alias("trip_distance"),
        F.col("m.tip_amount").alias("tip_amount"), F.col("m.total_amount").alias("total_amount"))


# The fields that each topic's messages have, in the order in which they are sent.
TOPIC_FIELDS = {
    RIDES: ["PULocationID", "DOLocationID", "trip_distance", "total_amount", "tpep_pickup_datetime"],
    GREEN_TRIPS: ["lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID", "passenger_count",
                  "trip_distance", "tip_amount", "total_amount"],
}


def refused_messages(messages: DataFrame) -> DataFrame:
    """Messages that are not one JSON object with exactly their topic's fields, and why.

    ``fields`` lists the missing names, or the unknown ones if none is missing.
    """
    expected = F.when(F.col("topic") == RIDES, F.array(*map(F.lit, TOPIC_FIELDS[RIDES]))).when(
        F.col("topic") == GREEN_TRIPS, F.array(*map(F.lit, TOPIC_FIELDS[GREEN_TRIPS])))
    names = F.json_object_keys("msg_value")
    judged = messages.filter(F.col("topic").isin(*TOPIC_FIELDS)).select(
        "msg_id", "topic", "msg_value", is_json_object("msg_value").alias("is_object"),
        F.array_sort(F.array_except(expected, names)).alias("missing"),
        F.array_sort(F.array_except(names, expected)).alias("unknown"))
    reason = (F.when(~F.col("is_object"), "not_object").when(F.size("missing") > 0, "missing_field")
              .when(F.size("unknown") > 0, "unknown_field"))
    fields = F.when(F.col("reason") == "missing_field", F.array_join("missing", ",")).when(
        F.col("reason") == "unknown_field", F.array_join("unknown", ","))
    return judged.withColumn("reason", reason).filter("reason IS NOT NULL").select(
        "msg_id", "topic", "reason", fields.alias("fields"), "msg_value")
