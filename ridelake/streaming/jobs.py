"""Streaming jobs over the rides and green-trips topics, and batch rankings over the topic.

Each job reads its topic as a stream from the earliest offset, keeps offsets
and window state in a checkpoint folder, and writes either an exactly-once
Parquet append sink or a keyed upsert table. A run-once trigger processes all
available input and stops; a restart from the same checkpoint resumes where
the previous run stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.time import format_wall_clock, to_epoch_millis
from ridelake.operators.tables import store_table
from ridelake.session import configure, run_dir, run_namespace
from ridelake.sources.messages import (
    DECODED_COLUMNS,
    GREEN_TRIPS,
    MESSAGE_FIELDS,
    RIDES,
    TOPIC_FIELDS,
    TopicSource,
    decode_messages,
    green_trip_texts,
    is_json_object,
)
from ridelake.sources.tables import read_table
from ridelake.streaming.corrections import run_corrected_totals
from ridelake.streaming.sessions import run_corrected_sessions
from ridelake.streaming.sinks import KeyedParquetSink, RunTotals, run_to_end
from ridelake.streaming.windows import (
    chunked_session_counts,
    session_counts,
    trip_events,
    watermarked,
    window_counts,
)


@dataclass(frozen=True)
class StreamTarget:
    """Where a streaming job writes: its sink folder and its checkpoint folder."""

    sink: str
    checkpoint: str

    @classmethod
    def new(cls, spark: SparkSession, job: str) -> "StreamTarget":
        folder = run_dir(spark, job)
        return cls(f"{folder}/sink", f"{folder}/checkpoint")


def captured_topic(data_dir: str, topic: str, max_files_per_trigger: int | None = None) -> TopicSource:
    """A topic captured as the table ``ride_messages`` in ``data_dir``: one Parquet file, or a folder of them."""
    # A pattern may match a file as well as a folder; a plain path to a stream must be a folder.
    return TopicSource(topic=topic, folder=f"{data_dir.rstrip('/')}/ride_messages*.parquet",
                       max_files_per_trigger=max_files_per_trigger)


def _events(spark: SparkSession, source: TopicSource) -> DataFrame:
    from ridelake.sources.messages import read_topic_stream
    return trip_events(decode_messages(read_topic_stream(spark, source)), source.topic)


def run_pass_through(spark: SparkSession, source: TopicSource, target: StreamTarget,
                     available_now: bool = True) -> DataFrame:
    """Append every decodable rides event with an event time to a Parquet table; no state."""
    from ridelake.sources.messages import read_topic_stream
    configure(spark)
    decoded = decode_messages(read_topic_stream(spark, source))
    rows = decoded.filter(F.col("status") == "ok").select(
        F.col("pu_location_id").alias("PULocationID"), F.col("do_location_id").alias("DOLocationID"),
        "trip_distance", "total_amount", F.col("pickup_time").alias("pickup_datetime"))
    writer = (rows.writeStream.format("parquet").option("path", target.sink)
              .option("checkpointLocation", target.checkpoint).outputMode("append"))
    run_to_end(writer, available_now)
    return spark.read.parquet(target.sink)


def run_green_to_table(spark: SparkSession, source: TopicSource, target: StreamTarget,
                       available_now: bool = True) -> DataFrame:
    """Append every green-trips JSON object to a table, times kept as the text sent.

    Corrupt messages are appended, as sent, to the table ``<sink>_corrupt``.
    """
    from ridelake.sources.messages import read_topic_stream
    configure(spark)
    refused = read_topic_stream(spark, source).filter(~is_json_object("msg_value"))
    run_to_end(refused.writeStream.format("parquet").option("path", f"{target.sink}_corrupt")
               .option("checkpointLocation", f"{target.checkpoint}_corrupt").outputMode("append"), available_now)
    rows = green_trip_texts(read_topic_stream(spark, source))
    writer = (rows.writeStream.format("parquet").option("path", target.sink)
              .option("checkpointLocation", target.checkpoint).outputMode("append"))
    run_to_end(writer, available_now)
    return spark.read.parquet(target.sink)


def run_message_rejects(spark: SparkSession, source: TopicSource, target: StreamTarget,
                        available_now: bool = True) -> DataFrame:
    """Append every message that a strict reader refuses to a side table, with the reason."""
    from ridelake.sources.messages import read_topic_stream, refused_messages
    configure(spark)
    rows = refused_messages(read_topic_stream(spark, source))
    writer = (rows.writeStream.format("parquet").option("path", target.sink)
              .option("checkpointLocation", target.checkpoint).outputMode("append"))
    run_to_end(writer, available_now)
    return spark.read.schema(rows.schema).parquet(target.sink)


def run_windowed(spark: SparkSession, source: TopicSource, target: StreamTarget, result: DataFrame,
                 keys: list[str], time_key: str, available_now: bool = True):
    """Write a window aggregate once the watermark closes its windows, upserting each batch by ``keys``."""
    sink = KeyedParquetSink(target.sink, keys, time_key)
    writer = (result.writeStream.outputMode("append").foreachBatch(sink.upsert)
              .option("checkpointLocation", target.checkpoint))
    query = run_to_end(writer, available_now)
    return sink.read(spark, result.schema), query


def window_revenue_stream(spark: SparkSession, source: TopicSource, size: str = "5 minutes") -> DataFrame:
    return window_counts(watermarked(_events(spark, source)), size, keyed=True, revenue=True)


def run_window_revenue(spark: SparkSession, source: TopicSource, target: StreamTarget,
                       size: str = "5 minutes", available_now: bool = True):
    """Trips and revenue per window and pickup zone, upserted by (window_start, zone)."""
    configure(spark)
    return run_windowed(spark, source, target, window_revenue_stream(spark, source, size),
                        ["window_start", "PULocationID"], "window_start", available_now)


def run_corrected_revenue(spark: SparkSession, source: TopicSource, target: StreamTarget,
                          size: str = "5 minutes", available_now: bool = True) -> DataFrame:
    """Trips and revenue per window and pickup zone, stored when a window closes and corrected by later trips.

    No event is dropped. The checkpoint keeps offsets and open windows, and the
    table knows the last batch of each row, so a restart counts nothing twice.
    """
    configure(spark)
    return run_corrected_totals(watermarked(_events(spark, source)), target.sink, target.checkpoint, size, available_now)


def run_corrected_zone_sessions(spark: SparkSession, source: TopicSource, target: StreamTarget,
                                gap: str = "5 minutes", available_now: bool = True) -> DataFrame:
    """Sessions per pickup zone, stored when they close; a later trip starts, extends or joins stored sessions."""
    configure(spark)
    events = _events(spark, source).filter("PULocationID IS NOT NULL")
    return run_corrected_sessions(watermarked(events), target.sink, target.checkpoint, gap, available_now)


def late_drop_summary(totals: RunTotals) -> dict:
    """Micro-batches run, rows read and the final watermark of a finished run."""
    import datetime as dt
    mark = totals.watermark
    watermark = dt.datetime.fromisoformat(mark.replace("Z", "+00:00")).replace(tzinfo=None) if mark else None
    return {"batches": len(totals.batches), "input_rows": sum(totals.batches.values()), "watermark": watermark}


def dropped_late_events(events: DataFrame, sink: DataFrame, size: str, watermark) -> DataFrame:
    """Events a windowed run dropped as late, counted exactly.

    Every event ends up in an emitted window, in a window still open at the final
    watermark, or dropped; so the dropped ones are all events minus the counted
    minus the still open. ``events`` are all events of the run's input.
    """
    ends = F.window("event_time", size).end.cast("timestamp_ntz")
    mark = F.lit(watermark).cast("timestamp_ntz") if watermark is not None else F.lit(None).cast("timestamp_ntz")
    pending = events.agg(F.count(F.lit(1)).alias("events"),
                         F.count_if(mark.isNull() | (ends > mark)).alias("open"))
    counted = sink.agg(F.coalesce(F.sum("num_trips"), F.lit(0)).cast("bigint").alias("counted"))
    both = pending.unionByName(counted.select(F.lit(None).cast("bigint").alias("events"),
                                              F.lit(None).cast("bigint").alias("open"), "counted"),
                               allowMissingColumns=True)
    totals = both.agg(F.sum("events").alias("events"), F.sum("open").alias("open"), F.sum("counted").alias("counted"))
    return totals.select(F.col("events").cast("bigint"), F.col("counted").cast("bigint").alias("events_counted"),
                         F.col("open").cast("bigint").alias("events_open"),
                         (F.col("events") - F.col("counted") - F.col("open")).cast("bigint").alias("late_rows_dropped"))


# ---------------------------------------------------------------------------
# Jobs over a data folder holding the captured topic
# ---------------------------------------------------------------------------

def ride_message_decode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded once and stored; corrupt ones are also stored, as sent, in a table of their own."""
    messages = read_table(configure(spark), data_dir, "ride_messages")
    namespace = run_namespace(spark, "messages", run_dir(spark, "messages"))
    as_sent = [c for c in messages.columns if c not in DECODED_COLUMNS]
    decoded = store_table(decode_messages(messages, *as_sent), f"{namespace}.decoded_messages")
    store_table(decoded.filter("status = 'corrupt'").select(*messages.columns), f"{namespace}.corrupt_messages")
    return decoded.select(*DECODED_COLUMNS)


def message_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_message_rejects(spark, captured_topic(data_dir, f"{RIDES},{GREEN_TRIPS}"),
                               StreamTarget.new(spark, "message_rejects"))


def ride_stream_pass_through_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_pass_through(spark, captured_topic(data_dir, RIDES), StreamTarget.new(spark, "rides_pass_through"))


def ride_stream_window_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, _ = run_window_revenue(spark, captured_topic(data_dir, RIDES),
                                 StreamTarget.new(spark, "rides_5min_revenue"), "5 minutes")
    return sink


def ride_stream_late_correction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_corrected_revenue(spark, captured_topic(data_dir, RIDES), StreamTarget.new(spark, "rides_corrected"))


def ride_stream_hourly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, _ = run_window_revenue(spark, captured_topic(data_dir, RIDES),
                                 StreamTarget.new(spark, "rides_hourly_revenue"), "1 hour")
    return sink


def green_session_correction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_corrected_zone_sessions(spark, captured_topic(data_dir, GREEN_TRIPS),
                                       StreamTarget.new(spark, "green_sessions_corrected"))


def stream_upsert_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 5-minute revenue job to the end, then replay the topic with a new checkpoint
    into the same keyed table."""
    source = captured_topic(data_dir, RIDES)
    first = StreamTarget.new(spark, "rides_replay")
    run_window_revenue(spark, source, first)
    replay = StreamTarget(first.sink, first.checkpoint + "-replay")
    sink, _ = run_window_revenue(spark, source, replay)
    return sink


def green_stream_to_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_green_to_table(spark, captured_topic(data_dir, GREEN_TRIPS), StreamTarget.new(spark, "green_table"))


def green_stream_long_trip_count_job(spark: SparkSession, data_dir: str, miles: float = 5.0) -> DataFrame:
    rows = green_stream_to_table_job(spark, data_dir)
    return rows.agg(F.count_if(F.col("trip_distance") > miles).alias("trips"))


def green_stream_zone_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    source = captured_topic(data_dir, GREEN_TRIPS)
    result = window_counts(watermarked(_events(spark, source)), "5 minutes", keyed=True)
    sink, _ = run_windowed(spark, source, StreamTarget.new(spark, "green_zone_windows"), result,
                           ["window_start", "PULocationID"], "window_start")
    return sink


def green_stream_hourly_tips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    source = captured_topic(data_dir, GREEN_TRIPS)
    result = window_counts(watermarked(_events(spark, source)), "1 hour", keyed=False, revenue=True,
                           tips=True, with_end=True)
    sink, _ = run_windowed(spark, source, StreamTarget.new(spark, "green_hourly_tips"), result,
                           ["window_start"], "window_start")
    return sink


def green_stream_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    source = captured_topic(data_dir, GREEN_TRIPS)
    result = session_counts(watermarked(_events(spark, source)), "5 minutes")
    sink, _ = run_windowed(spark, source, StreamTarget.new(spark, "green_sessions"), result,
                           ["session_start", "PULocationID"], "session_start")
    return sink


def stream_sliding_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    source = captured_topic(data_dir, RIDES)
    result = window_counts(watermarked(_events(spark, source)), "5 minutes", keyed=False,
                           slide="1 minute", with_end=True)
    sink, _ = run_windowed(spark, source, StreamTarget.new(spark, "rides_sliding"), result,
                           ["window_start"], "window_start")
    return sink


# ---------------------------------------------------------------------------
# Batch rankings over every event of the topic (nothing dropped)
# ---------------------------------------------------------------------------

def _green_events(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return trip_events(decode_messages(read_table(spark, data_dir, "ride_messages")), GREEN_TRIPS)


def busiest_zone_windows(events: DataFrame, k: int = 3) -> DataFrame:
    counts = window_counts(events.filter(F.col("PULocationID").isNotNull()), "5 minutes", keyed=True)
    return (counts.orderBy(F.col("num_trips").desc(), F.col("window_start").asc(), F.col("PULocationID").asc())
            .limit(k))


def longest_session(events: DataFrame) -> DataFrame:
    sessions = chunked_session_counts(events, "5 minutes")
    return (sessions.orderBy(F.col("num_trips").desc(), F.col("session_start").asc(), F.col("PULocationID").asc())
            .limit(1).select("PULocationID", "session_start", "session_end", "num_trips"))


def best_tip_hour(events: DataFrame) -> DataFrame:
    hours = window_counts(events, "1 hour", keyed=False, tips=True, with_end=True)
    return (hours.orderBy(F.col("total_tips").desc_nulls_last(), F.col("window_start").asc()).limit(1)
            .select("window_start", "window_end", "num_trips", "total_tips"))


def busiest_zone_windows_job(spark, data_dir):
    return busiest_zone_windows(_green_events(spark, data_dir))


def longest_session_job(spark, data_dir):
    return longest_session(_green_events(spark, data_dir))


def best_tip_hour_job(spark, data_dir):
    return best_tip_hour(_green_events(spark, data_dir))


# ---------------------------------------------------------------------------
# Publishing trips to a topic
# ---------------------------------------------------------------------------

GREEN_MESSAGE_FIELDS = ["lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
                        "passenger_count", "trip_distance", "tip_amount", "total_amount"]


def _json_number(column: str):
    """The column as a number; NaN is not valid JSON and becomes null."""
    value = F.col(column).cast("double")
    return F.when(~F.isnan(value), value).alias(column)


def ride_messages(yellow: DataFrame) -> DataFrame:
    """One JSON message per yellow trip for the rides topic, with the pickup as epoch milliseconds; NULL is written as null."""
    fields = [F.col("PULocationID"), F.col("DOLocationID"), _json_number("trip_distance"), _json_number("total_amount"),
              to_epoch_millis("tpep_pickup_datetime").alias("tpep_pickup_datetime")]
    return yellow.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("msg_value"))


def yellow_rides_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all yellow trips to a message folder and read their fields back."""
    configure(spark)
    folder = f"{run_dir(spark, 'yellow_rides')}/messages"
    publish_messages(ride_messages(read_table(spark, data_dir, "yellow_trips")), RIDES, folder=folder)
    sent = T.StructType([f for f in MESSAGE_FIELDS.fields if f.name in TOPIC_FIELDS[RIDES]])
    messages = spark.read.text(folder).withColumnRenamed("value", "msg_value")
    return messages.withColumn("m", F.from_json("msg_value", sent)).select("msg_value", *[f"m.{c}" for c in TOPIC_FIELDS[RIDES]])


def green_messages(green: DataFrame, month: str | None = None) -> DataFrame:
    """One UTF-8 JSON message per green trip with the eight topic fields; NULL is written as null."""
    if month:
        from ridelake.plans.reports import _month_range, in_range
        green = green.filter(in_range("lpep_pickup_datetime", *_month_range(month)))
    fields = [format_wall_clock(c).alias(c) if c.endswith("datetime") else
              (_json_number(c) if c in ("passenger_count", "trip_distance", "tip_amount", "total_amount")
               else F.col(c))
              for c in GREEN_MESSAGE_FIELDS]
    return green.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("msg_value"))


def publish_messages(messages: DataFrame, topic: str, bootstrap_servers: str | None = None,
                     folder: str | None = None) -> None:
    """Send messages to a Kafka topic, or write them as text files to a message folder."""
    if bootstrap_servers:
        (messages.select(F.col("msg_value").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
    else:
        messages.write.mode("errorifexists").text(folder)


def read_published_green(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of a message folder with their decoded fields."""
    from ridelake.sources.messages import MESSAGE_FIELDS
    text = spark.read.text(folder).select(F.col("value").alias("msg_value"))
    parsed = text.select("msg_value", F.from_json("msg_value", MESSAGE_FIELDS).alias("m"))
    return parsed.select("msg_value", *[F.col(f"m.{c}").alias(c) for c in GREEN_MESSAGE_FIELDS])


def green_trips_publish_job(spark: SparkSession, data_dir: str, month: str = "2024-10") -> DataFrame:
    configure(spark)
    folder = f"{run_dir(spark, 'green_publish')}/green-trips"
    publish_messages(green_messages(read_table(spark, data_dir, "green_trips"), month), GREEN_TRIPS, folder=folder)
    return read_published_green(spark, folder)


# ---------------------------------------------------------------------------
# DuckDB statements of the results that do not depend on micro-batch timing
# ---------------------------------------------------------------------------

def _int_field(name: str) -> str:
    return (f"CASE WHEN json_type(v, '$.{name}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(v->>'$.{name}' AS INTEGER) END")


def _num_field(name: str, sql_type: str = "DOUBLE", kinds: str = "'BIGINT', 'UBIGINT', 'DOUBLE'") -> str:
    return f"CASE WHEN json_type(v, '$.{name}') IN ({kinds}) THEN TRY_CAST(v->>'$.{name}' AS {sql_type}) END"


def _text_field(name: str) -> str:
    return f"CASE WHEN json_type(v, '$.{name}') NOT IN ('NULL') THEN v->>'$.{name}' END"


# Message values with anything that is not a JSON object replaced by an empty object.
_OBJECTS_SQL = """(SELECT *, CASE WHEN obj THEN jv ELSE '{}' END AS v FROM (
    SELECT *, coalesce(json_type(jv) = 'OBJECT', false) AS obj FROM (
      SELECT *, CASE WHEN coalesce(json_valid(msg_value), false) THEN msg_value ELSE 'null' END AS jv
      FROM ride_messages)))"""


RIDE_MESSAGE_DECODE_SQL = f"""
WITH m AS (SELECT * FROM {_OBJECTS_SQL}),
f AS (
  SELECT msg_id, topic, obj,
    CASE WHEN obj THEN CASE WHEN topic = 'rides' THEN epoch_ms({_num_field('tpep_pickup_datetime', 'BIGINT', "'BIGINT', 'UBIGINT'")})
                            ELSE try_strptime({_text_field('lpep_pickup_datetime')}, '%Y-%m-%d %H:%M:%S') END END AS pickup_time,
    CASE WHEN obj AND topic = 'green-trips' THEN try_strptime({_text_field('lpep_dropoff_datetime')}, '%Y-%m-%d %H:%M:%S') END AS dropoff_time,
    CASE WHEN obj THEN {_int_field('PULocationID')} END AS pu_location_id,
    CASE WHEN obj THEN {_int_field('DOLocationID')} END AS do_location_id,
    CASE WHEN obj THEN {_num_field('passenger_count')} END AS passenger_count,
    CASE WHEN obj THEN {_num_field('trip_distance')} END AS trip_distance,
    CASE WHEN obj THEN {_num_field('tip_amount')} END AS tip_amount,
    CASE WHEN obj THEN {_num_field('total_amount')} END AS total_amount
  FROM m)
SELECT msg_id, topic, CASE WHEN NOT obj THEN 'corrupt' WHEN pickup_time IS NULL THEN 'no_event_time' ELSE 'ok' END AS status,
       pickup_time, dropoff_time, pu_location_id, do_location_id, passenger_count, trip_distance, tip_amount, total_amount
FROM f
"""


def _over_events(topic: str, final: str) -> str:
    return (f"WITH decoded AS ({RIDE_MESSAGE_DECODE_SQL}),\n"
            f"events AS (SELECT pickup_time AS event_time, pu_location_id AS PULocationID, trip_distance, tip_amount, total_amount "
            f"FROM decoded WHERE status = 'ok' AND topic = '{topic}')\n" + final)


BUSIEST_ZONE_WINDOWS_SQL = _over_events("green-trips", """
SELECT time_bucket(INTERVAL '5 minutes', event_time) AS window_start, PULocationID, CAST(count(*) AS BIGINT) AS num_trips
FROM events WHERE PULocationID IS NOT NULL GROUP BY 1, 2
ORDER BY num_trips DESC, window_start ASC, PULocationID ASC LIMIT 3
""")

LONGEST_SESSION_SQL = _over_events("green-trips", """
, gaps AS (SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY PULocationID ORDER BY event_time)
                          <= INTERVAL '5 minutes' THEN 0 ELSE 1 END AS starts FROM events WHERE PULocationID IS NOT NULL),
s AS (SELECT *, sum(starts) OVER (PARTITION BY PULocationID ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM gaps)
SELECT PULocationID, min(event_time) AS session_start, max(event_time) + INTERVAL '5 minutes' AS session_end,
       CAST(count(*) AS BIGINT) AS num_trips
FROM s GROUP BY PULocationID, sid ORDER BY num_trips DESC, session_start ASC, PULocationID ASC LIMIT 1
""")

BEST_TIP_HOUR_SQL = _over_events("green-trips", """
SELECT time_bucket(INTERVAL '1 hour', event_time) AS window_start,
       time_bucket(INTERVAL '1 hour', event_time) + INTERVAL '1 hour' AS window_end,
       CAST(count(*) AS BIGINT) AS num_trips, sum(tip_amount) AS total_tips
FROM events GROUP BY 1, 2 ORDER BY total_tips DESC NULLS LAST, window_start ASC LIMIT 1
""")

RIDE_STREAM_PASS_THROUGH_SQL = (f"WITH decoded AS ({RIDE_MESSAGE_DECODE_SQL}) SELECT pu_location_id AS PULocationID, "
                                "do_location_id AS DOLocationID, trip_distance, total_amount, pickup_time AS pickup_datetime "
                                "FROM decoded WHERE status = 'ok' AND topic = 'rides'")

GREEN_STREAM_TO_TABLE_SQL = f"""
SELECT {_text_field('lpep_pickup_datetime')} AS pickup_datetime, {_text_field('lpep_dropoff_datetime')} AS dropoff_datetime,
       {_int_field('PULocationID')} AS PULocationID, {_int_field('DOLocationID')} AS DOLocationID,
       {_num_field('passenger_count')} AS passenger_count, {_num_field('trip_distance')} AS trip_distance,
       {_num_field('tip_amount')} AS tip_amount, {_num_field('total_amount')} AS total_amount
FROM {_OBJECTS_SQL} WHERE topic = 'green-trips' AND obj
"""

GREEN_STREAM_LONG_TRIP_COUNT_SQL = (f"WITH t AS ({GREEN_STREAM_TO_TABLE_SQL}) "
                                    "SELECT CAST(count(*) FILTER (WHERE trip_distance > 5) AS BIGINT) AS trips FROM t")

GREEN_TRIPS_PUBLISH_FIELDS_SQL = """
SELECT strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
       strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime,
       PULocationID, DOLocationID, CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, tip_amount, total_amount
FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2024-10-01' AND lpep_pickup_datetime < TIMESTAMP '2024-11-01'
"""


# A single micro-batch over the captured topic counts every event; the windows
# emitted are those that end no later than the final watermark (latest event
# time minus 5 seconds).

def _closed(topic: str, final: str) -> str:
    return _over_events(topic, ", wm AS (SELECT max(event_time) - INTERVAL '5 seconds' AS w FROM events)\n" + final)


RIDE_STREAM_WINDOW_REVENUE_SQL = _closed("rides", """
SELECT time_bucket(INTERVAL '5 minutes', event_time) AS window_start, PULocationID, CAST(count(*) AS BIGINT) AS num_trips,
       sum(total_amount) AS total_revenue
FROM events GROUP BY 1, 2 HAVING time_bucket(INTERVAL '5 minutes', event_time) + INTERVAL '5 minutes' <= (SELECT w FROM wm)
""")

RIDE_STREAM_LATE_CORRECTION_SQL = _over_events("rides", """
SELECT time_bucket(INTERVAL '5 minutes', event_time) AS window_start, PULocationID, CAST(count(*) AS BIGINT) AS num_trips,
       sum(total_amount) AS total_revenue
FROM events GROUP BY 1, 2
""")

RIDE_STREAM_HOURLY_REVENUE_SQL = _closed("rides", """
SELECT time_bucket(INTERVAL '1 hour', event_time) AS window_start, PULocationID, CAST(count(*) AS BIGINT) AS num_trips,
       sum(total_amount) AS total_revenue
FROM events GROUP BY 1, 2 HAVING time_bucket(INTERVAL '1 hour', event_time) + INTERVAL '1 hour' <= (SELECT w FROM wm)
""")

GREEN_STREAM_ZONE_WINDOWS_SQL = _closed("green-trips", """
SELECT time_bucket(INTERVAL '5 minutes', event_time) AS window_start, PULocationID, CAST(count(*) AS BIGINT) AS num_trips
FROM events GROUP BY 1, 2 HAVING time_bucket(INTERVAL '5 minutes', event_time) + INTERVAL '5 minutes' <= (SELECT w FROM wm)
""")

GREEN_STREAM_HOURLY_TIPS_SQL = _closed("green-trips", """
SELECT time_bucket(INTERVAL '1 hour', event_time) AS window_start,
       time_bucket(INTERVAL '1 hour', event_time) + INTERVAL '1 hour' AS window_end,
       CAST(count(*) AS BIGINT) AS num_trips, sum(tip_amount) AS total_tips, sum(total_amount) AS total_revenue
FROM events GROUP BY 1, 2 HAVING time_bucket(INTERVAL '1 hour', event_time) + INTERVAL '1 hour' <= (SELECT w FROM wm)
""")

STREAM_SLIDING_COUNT_SQL = _closed("rides", """
, starts AS (SELECT time_bucket(INTERVAL '1 minute', event_time) - k * INTERVAL '1 minute' AS s
             FROM events, range(0, 5) r(k))
SELECT s AS window_start, s + INTERVAL '5 minutes' AS window_end, CAST(count(*) AS BIGINT) AS num_trips
FROM starts GROUP BY 1, 2 HAVING s + INTERVAL '5 minutes' <= (SELECT w FROM wm)
""")

GREEN_STREAM_SESSIONS_SQL = _closed("green-trips", """
, gaps AS (SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY PULocationID ORDER BY event_time)
                          <= INTERVAL '5 minutes' THEN 0 ELSE 1 END AS starts FROM events WHERE PULocationID IS NOT NULL),
s AS (SELECT *, sum(starts) OVER (PARTITION BY PULocationID ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM gaps),
sessions AS (SELECT min(event_time) AS session_start, max(event_time) + INTERVAL '5 minutes' AS session_end,
                    PULocationID, CAST(count(*) AS BIGINT) AS num_trips FROM s GROUP BY PULocationID, sid)
SELECT * FROM sessions WHERE session_end <= (SELECT w FROM wm)
""")

GREEN_SESSION_CORRECTION_SQL = _over_events("green-trips", """
, gaps AS (SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY PULocationID ORDER BY event_time)
                          <= INTERVAL '5 minutes' THEN 0 ELSE 1 END AS starts FROM events WHERE PULocationID IS NOT NULL),
s AS (SELECT *, sum(starts) OVER (PARTITION BY PULocationID ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM gaps)
SELECT PULocationID, min(event_time) AS session_start, max(event_time) + INTERVAL '5 minutes' AS session_end,
       CAST(count(*) AS BIGINT) AS num_trips FROM s GROUP BY PULocationID, sid
""")

STREAM_UPSERT_REPLAY_SQL = RIDE_STREAM_WINDOW_REVENUE_SQL
