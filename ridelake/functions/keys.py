"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands in for NULL inside a key, so a NULL field is its own value.
NULL_TOKEN = "_ridelake_null_"


def surrogate_key(*cols: str | Column) -> Column:
    """MD5 hex of the dash-joined fields; equal fields give equal keys."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_TOKEN))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))
