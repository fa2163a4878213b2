"""SQL over DataFrames and published tables, for reports that read better as a query."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def sql_over(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run ``query`` as it stands, with each frame bound to the table name it is passed as.

    The frames become part of one plan, so Catalyst optimises across them. A
    temporary view that has one of the names is there again afterwards.
    """
    hidden = {view.name: spark.table(view.name) for view in spark.catalog.listTables()
              if view.isTemporary and view.name in frames}
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    try:
        return spark.sql(query)
    finally:
        for name in frames:
            spark.catalog.dropTempView(name)
        for name, frame in hidden.items():
            frame.createOrReplaceTempView(name)


@contextmanager
def namespace_of(spark: SparkSession, namespace: str) -> Iterator[None]:
    """Tables without a namespace in their name are looked up in ``namespace`` inside the ``with`` block."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(namespace)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(before)
