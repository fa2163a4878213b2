"""Totals per window that stay right when events arrive after their window closed.

A window's totals live in the query's keyed state while it is open. When the
watermark passes its end, a timer moves them into a stored table and clears the
state, so state holds open windows only. Events that come later are summed up
per batch and added to the stored row.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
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
from ridelake.streaming.sinks import run_to_end

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Timers and several state variables need this store.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

KEYS = ["window_start", "PULocationID"]
SUMS = ["num_trips", "total_revenue"]
# Totals on their way to the table; windows are given in epoch milliseconds.
TOTALS = "window_start long, window_end long, PULocationID int, num_trips long, total_revenue double"
TOTALS_NAMES = [field.split()[0] for field in TOTALS.split(", ")]
OPEN = "starts array<long>, ends array<long>, zones array<int>, trips array<long>, revenues array<double>"
# Zones are dealt over so many keys of the state: enough to use all tasks, few enough to read each quickly.
ZONE_GROUPS = 64


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Run queries inside the ``with`` block on the state store that timers need."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def partial_totals(events: DataFrame, size: str) -> DataFrame:
    """Totals per window and zone of every batch of rows: a window's task gets few rows, however many trips there are."""
    def run(batches):
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(["window_start", "window_end", "PULocationID"])
            totals = grouped.aggregate([([], "count_all"), ("total_amount", "sum")])
            yield from totals.select([*TOTALS_NAMES[:3], "count_all", "total_amount_sum"]
                                     ).rename_columns(TOTALS_NAMES).to_batches()

    window = F.window("event_time", size)
    return events.select(F.unix_millis(window.start).alias("window_start"), F.unix_millis(window.end).alias("window_end"),
                         "PULocationID", "total_amount").mapInArrow(run, TOTALS)


class OpenWindows(StatefulProcessor):
    """Keeps the totals of the open windows of some zones; gives them out at a window's end, later trips at once."""

    def init(self, handle):
        self.handle = handle
        self.totals = handle.getValueState("totals", OPEN)

    def _stored(self) -> dict:
        if not self.totals.exists():
            return {}
        starts, ends, zones, trips, revenues = self.totals.get()
        return dict(zip(zip(starts, ends, zones), zip(trips, revenues)))

    def _store(self, totals: dict) -> None:
        if totals:
            self.totals.update(tuple(map(list, (*zip(*totals), *zip(*totals.values())))))
        else:
            self.totals.clear()

    def handleInputRows(self, key, rows, timerValues):
        totals, late, watermark = self._stored(), {}, timerValues.getCurrentWatermarkInMs()
        timer = self._next_end(totals)
        for part in rows:
            part = part.astype(object).where(part.notna(), None)
            for start, end, zone, trips, revenue in part[TOTALS_NAMES].itertuples(index=False):
                window = int(start), int(end), None if zone is None else int(zone)
                found = late if end <= watermark and window not in totals else totals
                before, earned = found.get(window, (0, None))
                amounts = [float(r) for r in (earned, revenue) if r is not None]
                found[window] = before + int(trips), sum(amounts) if amounts else None
        self._store(totals)
        if totals and (timer is None or self._next_end(totals) < timer):
            self.handle.registerTimer(self._next_end(totals))
        if late:
            yield self._rows(late)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        totals = self._stored()
        closed = {w: t for w, t in totals.items() if w[1] <= timerValues.getCurrentWatermarkInMs()}
        if closed:
            still_open = {w: t for w, t in totals.items() if w not in closed}
            self._store(still_open)
            if still_open:
                self.handle.registerTimer(self._next_end(still_open))
            yield self._rows(closed)

    def close(self):
        pass

    @staticmethod
    def _next_end(totals: dict) -> int | None:
        return min((end for _, end, _ in totals), default=None)

    @staticmethod
    def _rows(totals: dict) -> pd.DataFrame:
        starts, ends, zones = zip(*totals)
        trips, revenues = zip(*totals.values())
        return pd.DataFrame({"window_start": starts, "window_end": ends, "PULocationID": pd.array(zones, dtype="Int32"),
                             "num_trips": trips, "total_revenue": pd.array(revenues, dtype="Float64")})


def _wall_clock(column: str) -> Column:
    return F.timestamp_millis(column).cast("timestamp_ntz").alias("window_start")


class StoredTotals:
    """A Parquet table of totals per window and zone, to which each micro-batch adds its changes once.

    A row keeps the number of the last batch that changed it. If a batch is
    repeated after a failure, rows that already hold it are left alone.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def add(self, changes: DataFrame, batch: int) -> None:
        spark = changes.sparkSession
        rows = changes.select(_wall_clock("window_start"), *changes.columns[2:]).withColumn(
            "_day", F.to_date("window_start")).withColumn("_batch", F.lit(batch).cast("long"))
        with staged(rows, f"{self.path}_changes") as new:
            if new.isEmpty():
                return
            current = read_partitioned(spark, self.path)
            if current is not None:
                near = touched_partitions(current, new, ["_day"])
                done = near.filter(F.col("_batch") >= batch).select(*[F.col(k).alias(f"_new_{k}") for k in KEYS])
                new = near.unionByName(new.join(done, matching_keys(KEYS), "left_anti").select(*near.columns))
            merged = new.groupBy(*KEYS, "_day").agg(F.sum("num_trips").alias("num_trips"),
                                                    F.sum("total_revenue").alias("total_revenue"),
                                                    F.max("_batch").alias("_batch"))
            with staged(merged, f"{self.path}_staging") as result:
                write_partitions(result, self.path, ["_day"])

    def read(self, spark: SparkSession) -> DataFrame:
        stored = read_partitioned(spark, self.path)
        if stored is None:
            return spark.createDataFrame([], "window_start timestamp_ntz, PULocationID int, num_trips long, total_revenue double")
        return stored.select(*KEYS, *SUMS)


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Totals of the windows still open after the last batch, read from the query's state."""
    if not folder_exists(spark, f"{checkpoint}/state/0/_metadata"):
        return StoredTotals(f"{checkpoint}/none").read(spark)
    state = spark.read.format("statestore").option("stateVarName", "totals").load(checkpoint)
    windows = state.select(F.inline(F.arrays_zip(*[f"value.{part.split()[0]}" for part in OPEN.split(", ")])))
    return windows.select(_wall_clock("starts"), F.col("zones").alias("PULocationID"), F.col("trips").alias("num_trips"),
                          F.col("revenues").alias("total_revenue"))


def run_corrected_totals(events: DataFrame, sink: str, checkpoint: str, size: str = "5 minutes",
                         available_now: bool = True) -> DataFrame:
    """Store totals per window and zone as windows close, and correct them by every later event.

    ``events`` is a stream with a watermark on ``event_time``. Returned are the
    stored totals with those of windows still open when the input ended. The
    latter are kept in ``<sink>_open``, replaced by each run: a later run from
    the same checkpoint goes on with them.
    """
    spark = events.sparkSession
    stored = StoredTotals(sink)
    group = F.pmod(F.coalesce("PULocationID", F.lit(0)), F.lit(ZONE_GROUPS))
    totals = partial_totals(events, size).withColumn("zone_group", group).groupBy("zone_group").transformWithStateInPandas(
        OpenWindows(), TOTALS, "Update", "EventTime")
    with keyed_state(spark):
        run_to_end(totals.writeStream.outputMode("update").foreachBatch(stored.add)
                   .option("checkpointLocation", checkpoint), available_now)
        open_windows(spark, checkpoint).write.mode("overwrite").parquet(f"{sink}_open")
    closed = stored.read(spark)
    return closed.unionByName(spark.read.schema(closed.schema).parquet(f"{sink}_open"))
