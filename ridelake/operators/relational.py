"""Dedup, lookup joins and unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lookup(df: DataFrame, key: str) -> DataFrame:
    """A lookup table ready to join: one row per non-NULL key, the smallest in column order.

    Lookups promise unique keys; this keeps a join with them from multiplying
    rows when a copy of the lookup repeats a key. Whether the lookup is broadcast
    is left to the planner, which knows its size.
    """
    keyed = df.filter(F.col(key).isNotNull())
    others = [c for c in df.columns if c != key]
    if not others:
        return keyed.distinct()
    packed = F.min(F.struct(*[F.col(c) for c in others])).alias("_row")
    return keyed.groupBy(key).agg(packed).select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order``.

    Planned as row_number over a window with a filter on 1; Spark inserts a
    partial group limit before the shuffle, so a hot key is cut down on the
    map side instead of arriving whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def nulls_last_order(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def union_common_columns(frames: Mapping[str, DataFrame], tag: str = "service_type") -> DataFrame:
    """Append frames on the columns they all share, in the first frame's order, tagged.

    Column types widen where they differ (an int column meets a double one as double).
    """
    tables = list(frames.items())
    first = tables[0][1]
    common = [c for c in first.columns if all(c in f.columns for _, f in tables[1:])]
    result = None
    for name, frame in tables:
        part = frame.select(*common, F.lit(name).alias(tag))
        result = part if result is None else result.unionByName(part)
    return result


def union_with_defaults(frames: Sequence[DataFrame], columns: Sequence[str],
                        defaults: Mapping[str, Column]) -> DataFrame:
    """``UNION ALL`` on ``columns``; a frame lacking a column gets its default."""
    result = None
    for frame in frames:
        part = frame.select(*[F.col(c) if c in frame.columns else defaults[c].alias(c)
                              for c in columns])
        result = part if result is None else result.unionByName(part)
    return result
