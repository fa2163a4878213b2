import datetime as dt
import random

from ridelake.streaming import sessions
from ridelake.streaming.windows import watermarked

EVENT = "event_time timestamp, PULocationID int"
START = dt.datetime(2024, 10, 1, 23)
GAP = dt.timedelta(minutes=5)


def arrive(spark, folder, part, events):
    rows = [(START + dt.timedelta(minutes=minutes), zone) for minutes, zone in events]
    spark.createDataFrame(rows, EVENT).coalesce(1).write.parquet(f"{folder}/topic/{part}")


def run(spark, folder):
    events = watermarked(spark.readStream.schema(EVENT).option("maxFilesPerTrigger", 1).parquet(f"{folder}/topic/*"))
    found = sessions.run_corrected_sessions(events, f"{folder}/sink", f"{folder}/checkpoint")
    return in_plain(found), in_plain(sessions.StoredSessions(f"{folder}/sink").read(spark))


def in_plain(found):
    return sorted((r.PULocationID, (r.session_start - START).total_seconds() / 60,
                   (r.session_end - START).total_seconds() / 60, r.num_trips) for r in found.collect())


def by_hand(events):
    """Sessions by going through each zone's trips in order."""
    found = []
    for minutes, zone in sorted(((m, z) for m, z in events if z is not None), key=lambda e: (e[1], e[0])):
        if found and found[-1][0] == zone and minutes <= found[-1][2]:
            _, start, _, trips = found.pop()
            found.append((zone, start, minutes + 5, trips + 1))
        else:
            found.append((zone, minutes, minutes + 5, 1))
    return found


def test_a_late_trip_joins_two_stored_sessions(spark, scratch_dir):
    arrive(spark, scratch_dir, 0, [(0, 7), (5, 7), (14, 7), (15, None), (40, 7)])
    found, stored = run(spark, scratch_dir)
    assert found == [(7, 0, 10, 2), (7, 14, 19, 1), (7, 40, 45, 1)]
    assert stored == found[:2]

    # Minute 10 touches both stored sessions, 20 touches none, and 36 the open one.
    arrive(spark, scratch_dir, 1, [(10, 7), (20, 7), (36, 7), (1, 9)])
    found, stored = run(spark, scratch_dir)
    assert found == [(7, 0, 19, 4), (7, 20, 25, 1), (7, 36, 45, 2), (9, 1, 6, 1)]
    assert stored == [(7, 0, 19, 4), (7, 20, 25, 1), (9, 1, 6, 1)]


def test_any_order_of_arrival_gives_the_same_sessions(spark, scratch_dir):
    # Trips over midnight, with repeats and without a zone, in random order.
    draw = random.Random(5)
    events = [(draw.randrange(0, 400), draw.choice([1, 2, 65, None])) for _ in range(260)]
    events += [(minute, 3) for minute in range(50, 1600, 5)]
    draw.shuffle(events)
    for part in range(4):
        arrive(spark, scratch_dir, part, events[part::4])
        if part % 2:
            found, _ = run(spark, scratch_dir)
    assert found == by_hand(events)


def test_a_repeated_batch_is_added_once(spark, scratch_dir):
    table = sessions.StoredSessions(f"{scratch_dir}/table")
    start = int(START.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    minute = 60_000_000

    def parts(*rows):
        return spark.createDataFrame([(z, start + a * minute, start + b * minute, n) for z, a, b, n in rows], sessions.PARTS)

    table.add(parts((1, 50, 62, 3), (1, 61, 70, 2)), 0)
    table.add(parts((1, 50, 62, 3), (1, 61, 70, 2)), 0)
    assert in_plain(table.read(spark)) == [(1, 50, 70, 5)]
    # As after a failure between the two days: only the first has the batch.
    table.add(parts((1, 40, 51, 1)), 1)
    table.add(parts((1, 40, 51, 1), (1, 65, 75, 1)), 1)
    assert in_plain(table.read(spark)) == [(1, 40, 75, 7)]


def test_empty_topic(spark, scratch_dir):
    spark.createDataFrame([], EVENT).write.parquet(f"{scratch_dir}/topic/0")
    assert run(spark, scratch_dir) == ([], [])
