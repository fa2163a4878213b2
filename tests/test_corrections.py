import datetime as dt

from pyspark.sql import functions as F

from ridelake.streaming import corrections
from ridelake.streaming.windows import watermarked

EVENT = "event_time timestamp, PULocationID int, total_amount double"
NOON = dt.datetime(2024, 10, 1, 12)


def at(minutes):
    return NOON + dt.timedelta(minutes=minutes)


def arrive(spark, folder, part, events):
    rows = [(at(minutes), zone, amount) for minutes, zone, amount in events]
    spark.createDataFrame(rows, EVENT).coalesce(1).write.parquet(f"{folder}/topic/{part}")


def run(spark, folder):
    events = watermarked(spark.readStream.schema(EVENT).option("maxFilesPerTrigger", 1).parquet(f"{folder}/topic/*"))
    found = corrections.run_corrected_totals(events, f"{folder}/sink", f"{folder}/checkpoint")
    return in_plain(found), in_plain(corrections.StoredTotals(f"{folder}/sink").read(spark))


def in_plain(rows):
    return {(int((r.window_start - NOON).total_seconds() / 60), r.PULocationID): (r.num_trips, r.total_revenue)
            for r in rows.collect()}


def test_windows_are_stored_when_they_close_and_corrected_later(spark, scratch_dir):
    arrive(spark, scratch_dir, 0, [(1, 7, 1.5), (2, 7, 2.0), (3, None, None), (6, 7, 4.0)])
    found, stored = run(spark, scratch_dir)
    assert found == {(0, 7): (2, 3.5), (0, None): (1, None), (5, 7): (1, 4.0)}
    assert stored == {(0, 7): (2, 3.5), (0, None): (1, None)}

    # A late trip for a stored window, one for a zone that had none, and one for the open window.
    arrive(spark, scratch_dir, 1, [(4, 7, 10.0), (0, 9, 1.0), (4, None, 3.0), (7, 7, None)])
    found, stored = run(spark, scratch_dir)
    assert found == {(0, 7): (3, 13.5), (0, None): (2, 3.0), (0, 9): (1, 1.0), (5, 7): (2, 4.0)}
    assert (5, 7) not in stored and stored[0, 7] == (3, 13.5)

    arrive(spark, scratch_dir, 2, [(60, 7, 1.0)])
    found, stored = run(spark, scratch_dir)
    assert stored[5, 7] == (2, 4.0)
    # Only the one open window is left in the state.
    assert corrections.open_windows(spark, f"{scratch_dir}/checkpoint").count() == 1


def test_a_repeated_batch_is_added_once(spark, scratch_dir):
    table = corrections.StoredTotals(f"{scratch_dir}/totals")
    noon = int(NOON.replace(tzinfo=dt.timezone.utc).timestamp()) * 1000
    later = noon + 2000 * 60_000
    first = spark.createDataFrame([(noon, 0, 1, 2, 5.0), (noon, 0, None, 1, None)], corrections.TOTALS)
    second = spark.createDataFrame([(noon, 0, 1, 1, 1.0), (later, 0, 1, 1, 1.0)], corrections.TOTALS)
    table.add(first, 0)
    table.add(first, 0)
    table.add(second, 1)
    # As after a failure between the two days: one of them lacks the batch, the other has it.
    table.add(second.unionByName(second.withColumn("PULocationID", F.lit(3))), 1)
    assert in_plain(table.read(spark)) == {(0, 1): (3, 6.0), (0, None): (1, None), (2000, 1): (1, 1.0),
                                           (0, 3): (1, 1.0), (2000, 3): (1, 1.0)}


def test_empty_topic(spark, scratch_dir):
    spark.createDataFrame([], EVENT).write.parquet(f"{scratch_dir}/topic/0")
    assert run(spark, scratch_dir) == ({}, {})
