"""Sessions per pickup zone that stay right in whatever order their trips arrive.

A session is a chain of trips of one zone, none more than a gap after the one
before. Open sessions live in the query's keyed state. Once the watermark has
passed the end of a session, it moves to a stored table. A trip that comes
later goes there as well, where it starts a session, extends one or joins two.

The table holds a session in parts, one for each day on which it has trips.
So every day can be rewritten by itself, and a day knows the last batch added
to it: a batch that is repeated after a failure counts no trip twice. Reading
the table puts the parts together.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from ridelake.operators.tables import (
    folder_exists,
    matching_keys,
    read_partitioned,
    staged,
    touched_partitions,
    write_partitions,
)
from ridelake.streaming.corrections import ZONE_GROUPS, keyed_state
from ridelake.streaming.sinks import run_to_end
from ridelake.streaming.windows import join_over_chunks, touching_joined

# Parts of sessions on their way to the table, in epoch microseconds; a part ends one gap after its last trip.
PARTS = "zone int, start long, end long, trips long"
PART_NAMES = [field.split()[0] for field in PARTS.split(", ")]
OPEN = "zones array<int>, starts array<long>, ends array<long>, trips array<long>"
STORED = "PULocationID int, _start timestamp_ntz, _end timestamp_ntz, num_trips long, _day date"
DAY = 86_400_000_000


def joined_parts(parts: pd.DataFrame) -> pd.DataFrame:
    """Parts of one zone and day that touch become one; ``session_end`` is the end of the whole session.

    A part belongs to the day of its first trip and has no trip on another day.
    """
    parts = parts.sort_values(["zone", "start"], ignore_index=True)
    before = parts.groupby("zone")["end"].cummax().groupby(parts["zone"]).shift()
    parts["session"] = (~(parts["start"] <= before)).cumsum()
    parts["day"] = parts["start"] // DAY
    whole = parts.groupby(["session", "day"], as_index=False).agg(
        zone=("zone", "first"), start=("start", "min"), end=("end", "max"), trips=("trips", "sum"))
    whole["session_end"] = whole.groupby("session")["end"].transform("max")
    return whole


def session_parts(events: DataFrame, gap: str) -> DataFrame:
    """The parts of sessions within every batch of rows: a zone's task gets few rows, however many trips there are."""
    def run(batches):
        for batch in batches:
            if len(batch):
                yield joined_parts(batch)[PART_NAMES]

    start = F.unix_micros("event_time")
    end = F.unix_micros(F.col("event_time") + F.expr(f"INTERVAL {gap}"))
    return (events.filter("PULocationID IS NOT NULL")
            .select(F.col("PULocationID").alias("zone"), start.alias("start"), end.alias("end"), F.lit(1).cast("long").alias("trips"))
            .mapInPandas(run, PARTS))


class OpenSessions(StatefulProcessor):
    """Keeps the open sessions of some zones, and gives out those that the watermark has passed."""

    def init(self, handle):
        self.handle = handle
        self.parts = handle.getValueState("parts", OPEN)

    def handleInputRows(self, key, rows, timerValues):
        yield from self._settle(list(rows), timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield from self._settle([], timerValues)

    def close(self):
        pass

    def _settle(self, parts: list[pd.DataFrame], timerValues):
        if self.parts.exists():
            parts.append(pd.DataFrame(dict(zip(PART_NAMES, self.parts.get()))))
        if not parts:
            return
        sessions = joined_parts(pd.concat([part[PART_NAMES] for part in parts]))
        closed = sessions["session_end"] <= timerValues.getCurrentWatermarkInMs() * 1000
        still_open = sessions[~closed]
        if still_open.empty:
            self.parts.clear()
        else:
            self.parts.update(tuple(still_open[name].tolist() for name in PART_NAMES))
            # Rounded up to the next millisecond.
            self.handle.registerTimer(-int(-still_open["session_end"].min() // 1000))
        if closed.any():
            yield sessions.loc[closed, PART_NAMES]


def _as_stored(parts: DataFrame) -> DataFrame:
    start, end = (F.timestamp_micros(c).cast("timestamp_ntz") for c in ("start", "end"))
    return parts.select(F.col("zone").alias("PULocationID"), start.alias("_start"), end.alias("_end"),
                        F.col("trips").alias("num_trips"), F.to_date(start).alias("_day"))


class StoredSessions:
    """A Parquet table of closed sessions, to which each micro-batch adds its parts once.

    Batches are told apart by their number, so a table belongs to one checkpoint.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def add(self, parts: DataFrame, batch: int) -> None:
        spark = parts.sparkSession
        with staged(_as_stored(parts), f"{self.path}_changes") as new:
            if new.isEmpty():
                return
            current = read_partitioned(spark, self.path)
            if current is not None:
                near = touched_partitions(current, new, ["_day"])
                done = near.filter(F.col("_batch") >= batch).select(F.col("_day").alias("_new__day")).distinct()
                new = near.drop("_batch").unionByName(new).join(done, matching_keys(["_day"]), "left_anti")
            # A zone has few sessions in a day, so its task stays small.
            merged = touching_joined(new, "PULocationID", "_day").withColumn("_batch", F.lit(batch).cast("long"))
            with staged(merged, f"{self.path}_staging") as result:
                write_partitions(result, self.path, ["_day"])

    def parts(self, spark: SparkSession) -> DataFrame:
        stored = read_partitioned(spark, self.path)
        return spark.createDataFrame([], STORED) if stored is None else stored.drop("_batch")

    def read(self, spark: SparkSession) -> DataFrame:
        return whole_sessions(self.parts(spark))


def whole_sessions(parts: DataFrame) -> DataFrame:
    """One row per session from its parts, stored or still open."""
    daily = touching_joined(parts, "PULocationID", "_day").withColumnRenamed("_day", "_chunk")
    return join_over_chunks(daily).select("PULocationID", F.col("_start").alias("session_start"),
                                          F.col("_end").alias("session_end"), "num_trips")


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Parts of the sessions still open after the last batch, read from the query's state."""
    if not folder_exists(spark, f"{checkpoint}/state/0/_metadata"):
        return spark.createDataFrame([], STORED)
    state = spark.read.format("statestore").option("stateVarName", "parts").load(checkpoint)
    columns = [f"value.{part.split()[0]}" for part in OPEN.split(", ")]
    return _as_stored(state.select(F.inline(F.arrays_zip(*columns))).toDF(*PART_NAMES))


def run_corrected_sessions(events: DataFrame, sink: str, checkpoint: str, gap: str = "5 minutes",
                           available_now: bool = True) -> DataFrame:
    """Store sessions per pickup zone as they close, and let every later trip extend or join them.

    ``events`` is a stream with a watermark on ``event_time``; those without a
    zone are left out. Returned are all sessions, also those still open when
    the input ended. The latter are kept in ``<sink>_open``, replaced by each
    run: a later run from the same checkpoint goes on with them.
    """
    spark = events.sparkSession
    stored = StoredSessions(sink)
    parts = session_parts(events, gap).withColumn("zone_group", F.pmod("zone", F.lit(ZONE_GROUPS)))
    closed = parts.groupBy("zone_group").transformWithStateInPandas(OpenSessions(), PARTS, "Update", "EventTime")
    with keyed_state(spark):
        run_to_end(closed.writeStream.outputMode("update").foreachBatch(stored.add)
                   .option("checkpointLocation", checkpoint), available_now)
        open_sessions(spark, checkpoint).write.mode("overwrite").parquet(f"{sink}_open")
    still_open = spark.read.schema(STORED).parquet(f"{sink}_open")
    return whole_sessions(stored.parts(spark).unionByName(still_open))
