"""Streaming sinks: exactly-once Parquet append, and a keyed upsert table."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.types import StructType

from ridelake.operators.tables import read_partitioned, upsert_partitioned


class KeyedParquetSink:
    """A Parquet table kept one row per key; every micro-batch is upserted.

    Rows are partitioned by the day of ``time_key`` so a batch rewrites only the
    days it touches. Replaying a batch, or a whole topic into the same table,
    leaves one row per key: the latest written.
    """

    def __init__(self, path: str, keys: Sequence[str], time_key: str):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.time_key = time_key

    def upsert(self, batch: DataFrame, epoch_id: int | None = None) -> None:
        # The batch is read several times below; keep it so the stateful plan behind
        # it runs once per micro-batch.
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            rows = batch.withColumn("_day", F.to_date(self.time_key))
            upsert_partitioned(batch.sparkSession, self.path, rows, self.keys, ["_day"], f"{self.path}_staging")
        finally:
            batch.unpersist()

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The stored rows; an empty table of ``schema`` before the first row is written."""
        stored = read_partitioned(spark, self.path)
        return spark.createDataFrame([], schema) if stored is None else stored.drop("_day")


class RunTotals(StreamingQueryListener):
    """Micro-batches, input rows and the latest watermark of a streaming query, added up as it runs."""

    def __init__(self):
        self.batches: dict[int, int] = {}
        self.watermark: str | None = None
        self.ended = threading.Event()

    def onQueryStarted(self, event):
        pass

    def onQueryIdle(self, event):
        pass

    def onQueryProgress(self, event):
        progress = event.progress
        self.batches[progress.batchId] = max(progress.numInputRows, self.batches.get(progress.batchId, 0))
        self.watermark = max(filter(None, (progress.eventTime.get("watermark"), self.watermark)), default=None)

    def onQueryTerminated(self, event):
        self.ended.set()


@contextmanager
def run_totals(spark: SparkSession) -> Iterator[RunTotals]:
    """Totals of the one query that runs to its end inside the ``with`` block; complete after it."""
    totals = RunTotals()
    spark.streams.addListener(totals)
    try:
        yield totals
        if not totals.ended.wait(timeout=60):
            raise TimeoutError("the streaming query sent no final report")
    finally:
        spark.streams.removeListener(totals)


@contextmanager
def step_partitions(spark: SparkSession, steps: int) -> Iterator[None]:
    """Shuffle partitions for a query started in the ``with`` block that reads its input in ``steps`` micro-batches.

    The session's number suits the whole input, but every micro-batch loads and
    stores the state of each partition, however few rows it has. So a micro-batch
    gets its share of the partitions, at least one for each core.
    """
    key = "spark.sql.shuffle.partitions"
    whole = int(spark.conf.get(key))
    share = max(spark.sparkContext.defaultParallelism, math.ceil(whole / steps))
    spark.conf.set(key, str(min(whole, share)))
    try:
        yield
    finally:
        spark.conf.set(key, str(whole))


def run_to_end(writer, available_now: bool = True, processing_time: str | None = None):
    """Start a stream writer and, for a run-once trigger, wait until it has drained its input."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime=processing_time or "10 seconds").start()
    if query.exception():
        raise query.exception()
    return query
