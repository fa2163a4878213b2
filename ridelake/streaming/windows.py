"""Event-time windows that work on batch and streaming DataFrames alike.

Streaming callers add a watermark first; the same aggregation then emits each
window once it has closed (append mode).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WATERMARK_DELAY = "5 seconds"


def trip_events(decoded: DataFrame, topic: str) -> DataFrame:
    """Decodable events of one topic that carry an event time, as ``event_time``.

    Watermarks need an instant, so the wall-clock pickup (UTC) becomes a timestamp.
    """
    ok = decoded.filter((F.col("status") == "ok") & (F.col("topic") == topic))
    return ok.select(F.col("pickup_time").cast("timestamp").alias("event_time"),
                     F.col("pu_location_id").alias("PULocationID"),
                     "trip_distance", "tip_amount", "total_amount")


def watermarked(events: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    return events.withWatermark("event_time", delay)


def _wall(col: Column) -> Column:
    return col.cast("timestamp_ntz")


def window_counts(events: DataFrame, size: str, keyed: bool = True, revenue: bool = False,
                  tips: bool = False, slide: str | None = None, with_end: bool = False) -> DataFrame:
    """Trips (and optionally revenue and tips) per tumbling or sliding window [and zone]."""
    win = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    keys = [win.alias("w")] + ([F.col("PULocationID")] if keyed else [])
    measures = [F.count(F.lit(1)).alias("num_trips")]
    if tips:
        measures.append(F.sum("tip_amount").alias("total_tips"))
    if revenue:
        measures.append(F.sum("total_amount").alias("total_revenue"))
    agg = events.groupBy(*keys).agg(*measures)
    cols = [_wall(F.col("w.start")).alias("window_start")]
    if with_end:
        cols.append(_wall(F.col("w.end")).alias("window_end"))
    if keyed:
        cols.append("PULocationID")
    return agg.select(*cols, *[m for m in ("num_trips", "total_tips", "total_revenue") if m in agg.columns])


def session_counts(events: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """Sessions per pickup zone, closed by a gap longer than ``gap``.

    A session runs from its first event to its last event plus the gap; events
    exactly one gap apart belong to the same session.
    """
    agg = (events.filter(F.col("PULocationID").isNotNull())
           .groupBy(F.session_window("event_time", gap).alias("s"), "PULocationID")
           .agg(F.count(F.lit(1)).alias("num_trips")))
    return agg.select(_wall(F.col("s.start")).alias("session_start"), _wall(F.col("s.end")).alias("session_end"),
                      "PULocationID", "num_trips")


def chunked_session_counts(events: DataFrame, gap: str = "5 minutes", chunk: str = "1 hour") -> DataFrame:
    """``session_counts`` for batch data, without gathering a zone's events in one task.

    Sessions are first formed within each (zone, time chunk), in parallel across
    chunks. Only the first and last session of a chunk can continue into a
    neighbouring chunk, so just those (at most two per zone and chunk, however
    many events there are) are ordered per zone and merged where a session
    starts no later than the previous one ends. Interior sessions are final.
    """
    zoned = events.filter(F.col("PULocationID").isNotNull()).withColumn(
        "_chunk", F.window("event_time", chunk).start)
    pieces = (zoned.groupBy("PULocationID", "_chunk", F.session_window("event_time", gap).alias("s"))
              .agg(F.count(F.lit(1)).alias("num_trips"))
              .select("PULocationID", "_chunk", F.col("s.start").alias("_start"),
                      F.col("s.end").alias("_end"), "num_trips"))
    out = join_over_chunks(pieces)
    return out.select(_wall(F.col("_start")).alias("session_start"), _wall(F.col("_end")).alias("session_end"),
                      "PULocationID", "num_trips")


def touching_joined(pieces: DataFrame, *keys: str) -> DataFrame:
    """Pieces of sessions (``_start``, ``_end``, ``num_trips``) of equal keys that touch or overlap, as one each."""
    w = Window.partitionBy(*keys).orderBy("_start")
    before = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    chained = (pieces.withColumn("_new", F.coalesce(F.col("_start") > before, F.lit(True)).cast("int"))
               .withColumn("_group", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return chained.groupBy(*keys, "_group").agg(
        F.min("_start").alias("_start"), F.max("_end").alias("_end"),
        F.sum("num_trips").cast("bigint").alias("num_trips")).drop("_group")


def join_over_chunks(pieces: DataFrame) -> DataFrame:
    """Whole sessions from pieces that touch no other piece of their zone and ``_chunk`` of time.

    Only the first and last piece of a chunk can go on in another chunk, so only those are put in order per zone.
    """
    edges = pieces.groupBy("PULocationID", "_chunk").agg(F.min("_start").alias("_first"),
                                                       F.max("_start").alias("_last"))
    marked = pieces.join(edges, ["PULocationID", "_chunk"]).withColumn(
        "_edge", (F.col("_start") == F.col("_first")) | (F.col("_start") == F.col("_last")))
    interior = marked.filter(~F.col("_edge")).select("PULocationID", "_start", "_end", "num_trips")
    return interior.unionByName(touching_joined(marked.filter("_edge"), "PULocationID"))
