"""Strict and safe casts used by the staging models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,3)"


def to_money(col: Column | str) -> Column:
    """Exact decimal(18,3), rounded half up; a value that does not fit fails the job."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def safe_int(col: Column | str) -> Column:
    """Whole-number value to int, anything else (1.5, NULL, text, overflow) to NULL.

    Numbers pass through a decimal so that ``'1.0'`` and ``1.0`` both become 1 and
    a fractional code is rejected instead of being truncated.
    """
    c = F.col(col) if isinstance(col, str) else col
    as_decimal = c.try_cast("decimal(38,9)")
    return F.when(as_decimal == F.floor(as_decimal), as_decimal.try_cast("int"))
