"""Row order for skipping files by any of several columns.

Sorted by one column after another, rows help filters on the first column only.
Here every column's values are cut into ranges of about as many rows, and the
bits of the range numbers are interleaved. Rows that lie close together in this
order have similar values in every column, so each file holds a small block of
them and a filter on any one column skips most files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^5 ranges per column; with two columns that tells 1,024 blocks of rows apart.
BITS = 5


def _ordered(df: DataFrame, name: str) -> Column:
    """The column as a type that has quantiles; texts are ordered by their first seven bytes."""
    kind, column = dict(df.dtypes)[name], F.col(name)
    if kind == "boolean":
        return column.cast("int")
    if kind == "string":
        start = F.rpad(F.substring(column.cast("binary"), 1, 7), 7, F.lit(b"\0"))
        return F.conv(F.hex(start), 16, 10).cast("long")
    return column


def _spread(number: int, step: int) -> int:
    """The bits of ``number``, each ``step`` places after the one before."""
    return sum(((number >> bit) & 1) << (bit * step) for bit in range(BITS))


def _code(column: Column, bounds: Sequence, codes: Sequence[int]) -> Column:
    """``codes[i]`` for values from ``bounds[i - 1]`` up to, not including, ``bounds[i]``; found by halving."""
    if not bounds:
        return F.lit(codes[0]).cast("long")
    middle = len(bounds) // 2
    return F.when(column < F.lit(bounds[middle]), _code(column, bounds[:middle], codes[:middle + 1])
                  ).otherwise(_code(column, bounds[middle + 1:], codes[middle + 1:]))


def interleaved_order(df: DataFrame, columns: Sequence[str]) -> Column:
    """A number per row that keeps rows together which are alike in all of ``columns`` (four at most); NULL is least.

    The range bounds are approximate quantiles, read in one pass over these columns alone.
    """
    if not 1 <= len(columns) <= 4:
        raise ValueError("rows can be clustered by one to four columns")
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    quantiles = df.agg(*[F.percentile_approx(_ordered(df, c), shares, 10_000).alias(f"q{i}")
                         for i, c in enumerate(columns)]).first()
    order = F.lit(0).cast("long")
    for place, name in enumerate(reversed(columns)):
        # A frequent value is the bound of several ranges; it needs only one.
        bounds = sorted(set(quantiles[f"q{len(columns) - 1 - place}"] or []))
        codes = [_spread(i, len(columns)) << place for i in range(len(bounds) + 1)]
        column = _ordered(df, name)
        order = order + F.when(column.isNull(), F.lit(0).cast("long")).otherwise(_code(column, bounds, codes))
    return order


def clustered(df: DataFrame, first: str, columns: Sequence[str]) -> DataFrame:
    """Rows in ranges of ``first``, then of ``columns``, each task with a range of its own and sorted.

    By one column rows are in its order, NULL first. Rows that are alike may be
    split over tasks by the hash of the whole row, so a frequent value fills no
    task alone. Finding the ranges reads the input once more.
    """
    keys = [F.col(c).asc_nulls_first() for c in columns]
    if len(columns) > 1:
        keys.insert(0, interleaved_order(df, columns).asc())
    order = [F.col(first).asc_nulls_first(), *keys]
    return df.repartitionByRange(*order, F.xxhash64(*df.columns).asc()).sortWithinPartitions(*order)
