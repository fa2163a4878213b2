import pytest
from pyspark.sql import functions as F

from ridelake.sources.tables import read_table
from ridelake.sources.messages import decode_messages
from ridelake.streaming import jobs as j
from ridelake.streaming.sinks import run_totals, step_partitions
from ridelake.streaming.windows import session_counts, trip_events, window_counts
from tests.compare import assert_same_rows

CASES = [
    ("ride_message_decode", j.ride_message_decode_job, j.RIDE_MESSAGE_DECODE_SQL, False),
    ("busiest_zone_windows", j.busiest_zone_windows_job, j.BUSIEST_ZONE_WINDOWS_SQL, True),
    ("longest_session", j.longest_session_job, j.LONGEST_SESSION_SQL, True),
    ("best_tip_hour", j.best_tip_hour_job, j.BEST_TIP_HOUR_SQL, True),
    ("ride_stream_pass_through", j.ride_stream_pass_through_job, j.RIDE_STREAM_PASS_THROUGH_SQL, False),
    ("green_stream_to_table", j.green_stream_to_table_job, j.GREEN_STREAM_TO_TABLE_SQL, False),
    ("green_stream_long_trip_count", j.green_stream_long_trip_count_job, j.GREEN_STREAM_LONG_TRIP_COUNT_SQL, False),
    ("ride_stream_window_revenue", j.ride_stream_window_revenue_job, j.RIDE_STREAM_WINDOW_REVENUE_SQL, False),
    ("ride_stream_hourly_revenue", j.ride_stream_hourly_revenue_job, j.RIDE_STREAM_HOURLY_REVENUE_SQL, False),
    ("green_stream_zone_windows", j.green_stream_zone_windows_job, j.GREEN_STREAM_ZONE_WINDOWS_SQL, False),
    ("green_stream_hourly_tips", j.green_stream_hourly_tips_job, j.GREEN_STREAM_HOURLY_TIPS_SQL, False),
    ("stream_sliding_count", j.stream_sliding_count_job, j.STREAM_SLIDING_COUNT_SQL, False),
    ("green_stream_sessions", j.green_stream_sessions_job, j.GREEN_STREAM_SESSIONS_SQL, False),
    ("stream_upsert_replay", j.stream_upsert_replay_job, j.STREAM_UPSERT_REPLAY_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_stream_job_matches_sql(spark, sf001, name, job, sql, ordered):
    assert_same_rows(job(spark, sf001), sql, sf001, ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_stream_job_on_odd_rows(spark, odd, name, job, sql, ordered):
    assert_same_rows(job(spark, odd), sql, odd, ordered=ordered)


def _closed_batch(spark, data_dir, topic, build, time_col, size_seconds):
    """Batch result over every event, restricted to windows closed by the final watermark."""
    events = trip_events(decode_messages(read_table(spark, data_dir, "ride_messages")), topic)
    watermark = events.agg(F.max("event_time")).first()[0]
    import datetime as dt
    limit = (watermark - dt.timedelta(seconds=5)).replace(tzinfo=None)
    out = build(events)
    return out.filter(F.col(time_col) + F.expr(f"INTERVAL {size_seconds} SECONDS") <= F.lit(limit))


def _rows(df):
    from tests.compare import normalized_rows
    return normalized_rows(df.collect())


@pytest.mark.parametrize("job,topic,build,keys,size", [
    (j.ride_stream_window_revenue_job, "rides",
     lambda e: window_counts(e, "5 minutes", keyed=True, revenue=True), ["window_start", "PULocationID"], 300),
    (j.ride_stream_hourly_revenue_job, "rides",
     lambda e: window_counts(e, "1 hour", keyed=True, revenue=True), ["window_start", "PULocationID"], 3600),
    (j.green_stream_zone_windows_job, "green-trips",
     lambda e: window_counts(e, "5 minutes", keyed=True), ["window_start", "PULocationID"], 300),
    (j.green_stream_hourly_tips_job, "green-trips",
     lambda e: window_counts(e, "1 hour", keyed=False, revenue=True, tips=True, with_end=True), ["window_start"], 3600),
    (j.stream_sliding_count_job, "rides",
     lambda e: window_counts(e, "5 minutes", keyed=False, slide="1 minute", with_end=True), ["window_start"], 300),
], ids=["window_revenue", "hourly_revenue", "green_zone_windows", "green_hourly_tips", "sliding"])
def test_single_batch_stream_equals_closed_batch_windows(spark, sf001, job, topic, build, keys, size):
    got = job(spark, sf001)
    want = _closed_batch(spark, sf001, topic, build, "window_start", size).select(*got.columns)
    assert _rows(got) == _rows(want)
    assert got.groupBy(*keys).count().filter("count > 1").count() == 0


def test_sessions_stream_equals_closed_batch_sessions(spark, sf001):
    got = j.green_stream_sessions_job(spark, sf001)
    events = trip_events(decode_messages(read_table(spark, sf001, "ride_messages")), "green-trips")
    watermark = events.agg(F.max("event_time")).first()[0].replace(tzinfo=None)
    import datetime as dt
    want = session_counts(events).filter(F.col("session_end") <= F.lit(watermark - dt.timedelta(seconds=5)))
    assert _rows(got) == _rows(want.select(*got.columns))


def test_replay_keeps_one_row_per_key(spark, sf001):
    once = j.ride_stream_window_revenue_job(spark, sf001)
    twice = j.stream_upsert_replay_job(spark, sf001)
    assert _rows(once) == _rows(twice)


def test_publish_round_trip(spark, sf001):
    from tests.compare import duckdb_over, normalized_rows
    out = j.green_trips_publish_job(spark, sf001)
    want = duckdb_over(sf001).execute(j.GREEN_TRIPS_PUBLISH_FIELDS_SQL).fetchall()
    got = out.drop("msg_value").collect()
    assert normalized_rows(got) == normalized_rows(want)
    # NULL fields are sent as explicit null, never omitted.
    import json
    assert all(len(json.loads(r.msg_value)) == 8 for r in out.select("msg_value").collect())


def test_chunked_sessions_equal_plain_sessions(spark, sf001):
    from ridelake.streaming.windows import chunked_session_counts
    events = trip_events(decode_messages(read_table(spark, sf001, "ride_messages")), "green-trips")
    assert _rows(chunked_session_counts(events)) == _rows(session_counts(events))
    assert _rows(chunked_session_counts(events, chunk="10 minutes")) == _rows(session_counts(events))


def test_chunked_sessions_chain_across_chunks(spark):
    import datetime as dt

    from ridelake.streaming.windows import chunked_session_counts
    # Made-up events: one zone busy every 4 minutes across three hours, so one session
    # spans several chunks; a second zone with events exactly 5 minutes apart, and one
    # 5 minutes and 1 second later.
    base = dt.datetime(2024, 10, 1, 0, 0, 0)
    rows = [(base + dt.timedelta(minutes=4 * i), 1) for i in range(45)]
    rows += [(base, 2), (base + dt.timedelta(minutes=5), 2), (base + dt.timedelta(minutes=10, seconds=1), 2)]
    df = spark.createDataFrame(rows, "t timestamp, PULocationID int").withColumnRenamed("t", "event_time")
    got = _rows(chunked_session_counts(df, chunk="1 hour"))
    assert got == _rows(session_counts(df))
    assert any(r[3] == 45 for r in got)


def test_late_event_counts_while_window_open_and_drops_after(spark, scratch_dir):
    import datetime as dt
    import json

    from ridelake.sources.messages import TopicSource
    from ridelake.sources.tables import RIDE_MESSAGES
    # Made-up rides messages in three micro-batches. Late rows are filtered with the
    # watermark of the batch before, so the 00:01 event in batch 2 still counts,
    # while the 00:07 event in batch 3 falls in a window closed by then and is dropped.
    base = dt.datetime(2024, 10, 1)

    def msg(i, minute, second=0, zone=1):
        ms = int((base + dt.timedelta(minutes=minute, seconds=second) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
        value = json.dumps({"PULocationID": zone, "DOLocationID": 2, "trip_distance": 1.0,
                            "total_amount": 10.0, "tpep_pickup_datetime": ms})
        return (i, "rides", 0, i, base, None, value)

    batches = [[msg(1, 0, 30), msg(2, 6), msg(3, 11)],
               [msg(4, 1), msg(5, 12), msg(6, 30)],
               [msg(7, 7), msg(8, 40)]]
    topic = f"{scratch_dir}/topic"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RIDE_MESSAGES).coalesce(1).write.parquet(f"{topic}/{i:04d}")
    source = TopicSource(topic="rides", folder=f"{topic}/*", max_files_per_trigger=1)
    target = j.StreamTarget(f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint")
    with run_totals(spark) as totals:
        sink, _ = j.run_window_revenue(spark, source, target)
    counts = {(r.window_start.minute, r.num_trips) for r in sink.collect()}
    assert counts == {(0, 2), (5, 1), (10, 2), (30, 1)}
    summary = j.late_drop_summary(totals)
    events = spark.read.schema(RIDE_MESSAGES).parquet(f"{topic}/*")
    from ridelake.streaming.windows import trip_events
    report = j.dropped_late_events(trip_events(decode_messages(events), "rides"), sink, "5 minutes",
                                   summary["watermark"]).collect()[0]
    assert (report.events, report.events_counted, report.events_open, report.late_rows_dropped) == (8, 6, 1, 1)


def test_publish_writes_nan_and_null_as_null(spark):
    import datetime as dt
    import json
    # Made-up trip with a missing passenger count and a NaN tip.
    pickup = dt.datetime(2024, 10, 1, 8, 0, 5)
    green = spark.createDataFrame(
        [(pickup, pickup, 7, 8, None, 1.5, float("nan"), 9.0)],
        "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, PULocationID int, "
        "DOLocationID int, passenger_count int, trip_distance double, tip_amount double, total_amount double")
    msg = json.loads(j.green_messages(green).collect()[0].msg_value)
    assert msg["passenger_count"] is None and msg["tip_amount"] is None
    assert msg["lpep_pickup_datetime"] == "2024-10-01 08:00:05" and len(msg) == 8


def test_topic_stored_as_a_folder(spark, sf0001, scratch_dir):
    messages = spark.read.parquet(f"{sf0001}/ride_messages.parquet")
    messages.repartition(5).write.parquet(f"{scratch_dir}/ride_messages.parquet")
    for job in (j.ride_stream_pass_through_job, j.green_stream_to_table_job):
        one, many = job(spark, sf0001), job(spark, scratch_dir)
        assert one.count() > 0 and one.exceptAll(many).count() == many.exceptAll(one).count() == 0


def test_stream_without_closed_window_is_empty(spark, sf0001, scratch_dir):
    messages = spark.read.parquet(f"{sf0001}/ride_messages.parquet")
    messages.filter("topic = 'rides'").limit(1).write.parquet(f"{scratch_dir}/ride_messages.parquet")
    found = j.ride_stream_window_revenue_job(spark, scratch_dir)
    assert found.columns[:2] == ["window_start", "PULocationID"] and found.count() == 0


def test_only_single_json_objects_are_accepted(spark):
    from ridelake.sources.messages import is_json_object
    # Made-up message values.
    good = ['{"a":1}', ' {"a": {"b": [1, "}"]}} ', "{}"]
    bad = ['{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "{'a':1}", '{"a":', "[1]", "1", "null", "", None, '"x"']
    df = spark.createDataFrame([(v,) for v in good + bad], "v string")
    assert [r[0] for r in df.select(is_json_object("v")).collect()] == [True] * len(good) + [False] * len(bad)


def test_late_trips_correct_stored_windows(spark, sf0001, scratch_dir):
    # The topic arrives in three parts, latest first, with a restart after each.
    messages = read_table(spark, sf0001, "ride_messages")
    whole = j.ride_stream_late_correction_job(spark, sf0001)
    assert_same_rows(whole, j.RIDE_STREAM_LATE_CORRECTION_SQL, sf0001)
    source = j.TopicSource(topic="rides", folder=f"{scratch_dir}/topic/*")
    target = j.StreamTarget(f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint")
    for part in (2, 1, 0):
        messages.filter(F.col("msg_id") % 3 == part).write.parquet(f"{scratch_dir}/topic/{part}")
        found = j.run_corrected_revenue(spark, source, target)
    assert_same_rows(found, j.RIDE_STREAM_LATE_CORRECTION_SQL, sf0001)


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_late_green_trips_correct_stored_sessions(spark, data, request):
    folder = request.getfixturevalue(data)
    assert_same_rows(j.green_session_correction_job(spark, folder), j.GREEN_SESSION_CORRECTION_SQL, folder)


def test_published_yellow_trips_decode_to_the_same_trips(spark, odd):
    from ridelake.sources.messages import refused_messages
    sent = j.yellow_rides_publish_job(spark, odd).withColumns({
        "msg_id": F.monotonically_increasing_id(), "topic": F.lit("rides")})
    given = read_table(spark, odd, "yellow_trips").select(
        F.date_trunc("MILLISECOND", F.col("tpep_pickup_datetime").cast("timestamp")).cast("timestamp_ntz").alias("t"),
        "PULocationID", "DOLocationID", "trip_distance", "total_amount")
    decoded = decode_messages(sent)
    assert decoded.filter("status <> 'ok'").isEmpty() and refused_messages(sent).isEmpty()
    found = decoded.select("pickup_time", "pu_location_id", "do_location_id", "trip_distance", "total_amount")
    assert given.exceptAll(found).isEmpty() and found.exceptAll(given).isEmpty()


def test_epoch_millis_are_rounded_down(spark):
    from ridelake.functions.time import to_epoch_millis
    times = spark.createDataFrame([("2024-01-01 00:00:00.001999",), ("1969-12-31 23:59:59.999500",), (None,)], "t string")
    found = [r[0] for r in times.select(to_epoch_millis(F.col("t").cast("timestamp_ntz"))).collect()]
    assert found == [1704067200001, -1, None]


def test_micro_batches_get_their_share_of_the_partitions(spark):
    key, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(key)
    try:
        for whole, steps, share in [(10 * cores, 5, 2 * cores), (10 * cores, 100, cores), (10 * cores, 1, 10 * cores), (1, 5, 1)]:
            spark.conf.set(key, str(whole))
            with step_partitions(spark, steps):
                assert int(spark.conf.get(key)) == share
            assert int(spark.conf.get(key)) == whole
    finally:
        spark.conf.set(key, before)
