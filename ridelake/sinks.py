"""Database sink: replace a table, then append rows in batches over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_load(df: DataFrame, url: str, table: str, batch_size: int = 100_000,
              properties: dict | None = None, column_types: str | None = None) -> None:
    """Create ``table`` empty with ``df``'s columns (replacing it), then append every row.

    Executors write their partitions in parallel, sending ``batch_size`` rows per
    round trip; no index or row-number column is added. ``column_types`` overrides
    the database types of chosen columns (for example ``"store_and_fwd_flag VARCHAR(1)"``).
    """
    props = dict(properties or {})
    empty = df.limit(0).write.mode("overwrite")
    if column_types:
        empty = empty.option("createTableColumnTypes", column_types)
    empty.jdbc(url, table, properties=props)
    df.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=props)
