"""Reading files of one table whose columns, types and letter case changed over the years.

Columns are matched by name, whatever their case or place in the file. A value
must come through unchanged: one that its declared type cannot hold exactly
stops the load before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ridelake.operators.tables import store_table

DRIFT = "file string, column string, found string, declared string"


class InexactValues(ValueError):
    """Raised when a file holds values that their declared type cannot hold exactly."""


def columns_by_name(schema: StructType) -> dict[str, str]:
    """The names in ``schema`` by their lower-case form."""
    names = {name.lower(): name for name in schema.fieldNames()}
    if len(names) < len(schema.fieldNames()):
        raise ValueError(f"column names differ only by case: {', '.join(schema.fieldNames())}")
    return names


def schema_drift(found: StructType, declared: StructType) -> list[tuple[str, str | None, str | None]]:
    """Columns of a file that are missing (found is None), retyped or not declared (declared is None)."""
    names, known = columns_by_name(found), columns_by_name(declared)
    drift = []
    for lower, name in known.items():
        was = found[names[lower]].dataType.simpleString() if lower in names else None
        if was != declared[name].dataType.simpleString():
            drift.append((name, was, declared[name].dataType.simpleString()))
    return drift + [(name, found[name].dataType.simpleString(), None) for lower, name in names.items() if lower not in known]


def _inexact(column: Column, found: DataType, declared: DataType) -> Column:
    """Whether a value changes on its way to the declared type and back."""
    back = column.try_cast(declared).try_cast(found)
    return column.isNotNull() & ~F.coalesce(back == column, F.lit(False))


class DriftingFiles:
    """Parquet files of one table; those with the same columns are read together, in one scan."""

    def __init__(self, spark: SparkSession, paths: Sequence[str], declared: StructType):
        self.spark, self.declared = spark, declared
        # Only the footers are read here.
        self.schemas = {path: spark.read.parquet(path).schema for path in paths}
        self.groups: dict[str, list[str]] = {}
        for path, schema in self.schemas.items():
            self.groups.setdefault(schema.json(), []).append(path)

    def drift(self) -> DataFrame:
        """Every file's missing, retyped and undeclared columns."""
        rows = [(path, *change) for path, schema in self.schemas.items() for change in schema_drift(schema, self.declared)]
        return self.spark.createDataFrame(rows, DRIFT)

    def _scans(self):
        for paths in self.groups.values():
            schema = self.schemas[paths[0]]
            yield self.spark.read.schema(schema).parquet(*paths), schema, columns_by_name(schema)

    def check(self) -> None:
        """Look for values that do not fit; only the retyped columns are read."""
        for scan, schema, names in self._scans():
            retyped = [(names[field.name.lower()], field.dataType) for field in self.declared
                       if field.name.lower() in names and schema[names[field.name.lower()]].dataType != field.dataType]
            if not retyped:
                continue
            tests = {name: _inexact(F.col(f"`{name}`"), schema[name].dataType, declared) for name, declared in retyped}
            first = scan.filter(reduce(Column.__or__, tests.values())).select(
                F.col("_metadata.file_path").alias("file"), *[F.when(test, F.col(f"`{name}`").cast("string")).alias(name)
                                                             for name, test in tests.items()]).first()
            if first is not None:
                wrong = {name: first[name] for name in tests if first[name] is not None}
                raise InexactValues(f"{first['file']} holds values that do not fit their declared type: {wrong}")

    def rows(self) -> DataFrame:
        """All rows with the declared columns; a column that a file lacks is NULL."""
        parts = [scan.select(*[(F.col(f"`{names[field.name.lower()]}`") if field.name.lower() in names else F.lit(None))
                               .cast(field.dataType).alias(field.name) for field in self.declared])
                 for scan, _, names in self._scans()]
        return reduce(DataFrame.unionAll, parts) if parts else self.spark.createDataFrame([], self.declared)


def load_drifting_files(spark: SparkSession, paths: Sequence[str], declared: StructType, table: str) -> DataFrame:
    """Load all files into ``table`` with the declared columns, and report their differences in ``<table>_drift``."""
    files = DriftingFiles(spark, paths, declared)
    files.check()
    store_table(files.drift(), f"{table}_drift")
    return store_table(files.rows(), table)
