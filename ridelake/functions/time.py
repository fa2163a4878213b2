"""Time arithmetic on wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_seconds(col: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            _c(col).cast("timestamp_ntz"))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from start to end (00:00:50 to 00:01:10 is 1)."""
    return F.floor(epoch_seconds(end) / 60) - F.floor(epoch_seconds(start) / 60)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end divided by 3600, as double."""
    return F.timestamp_diff("SECOND", _c(start), _c(end)).cast("double") / F.lit(3600.0)


def month_start_date(col: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(_c(col).cast("date"), "month")


def month_start_ts(col: Column | str) -> Column:
    """First instant of the month, as a wall-clock timestamp."""
    return month_start_date(col).cast("timestamp_ntz")


def from_epoch_millis(col: Column | str) -> Column:
    """Epoch milliseconds to the UTC wall-clock time."""
    return F.timestamp_add("MILLISECOND", _c(col).cast("long"),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def to_epoch_millis(col: Column | str) -> Column:
    """Milliseconds since 1970-01-01 00:00:00 of a wall-clock timestamp taken as UTC, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                              _c(col).cast("timestamp_ntz"))
    return ((micros - F.pmod(micros, F.lit(1000))) / 1000).cast("long")


def parse_wall_clock(col: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text to a wall-clock timestamp; text that does not parse gives NULL."""
    return F.try_to_timestamp(_c(col), F.lit(fmt)).cast("timestamp_ntz")


def format_wall_clock(col: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    return F.date_format(_c(col), fmt)
