"""Data checks. A check yields its failing rows and passes when there are none."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class QualityCheckFailed(RuntimeError):
    """Raised when a run must stop because checks found failing rows."""

    def __init__(self, message: str, report: list | None = None):
        super().__init__(message)
        self.report = report or []


class ContractViolation(RuntimeError):
    """Raised when a table's columns differ from its declared contract."""


def failing_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def failing_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-NULL values (or combinations) that occur twice or more, with their count."""
    cols = list(columns)
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return (df.filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def failing_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose value is outside ``values``; NULL passes."""
    return df.filter(~F.col(column).isin(list(values)))


def failing_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-NULL key that has no parent row."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return (child.filter(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


@dataclass(frozen=True)
class Check:
    """One declared check. Row checks also carry their failing condition and table,
    so that all row checks of a table are counted in a single pass over it."""

    model: str
    column: str
    test: str
    failing: DataFrame
    condition: Column | None = None
    source: DataFrame | None = None


def not_null(model: str, df: DataFrame, column: str) -> Check:
    return Check(model, column, "not_null", failing_not_null(df, column),
                 F.col(column).isNull(), df)


def unique(model: str, df: DataFrame, column: str) -> Check:
    return Check(model, column, "unique", failing_unique(df, [column]))


def unique_combination(model: str, df: DataFrame, columns: Sequence[str]) -> Check:
    return Check(model, ",".join(columns), "unique_combination", failing_unique(df, columns))


def accepted_values(model: str, df: DataFrame, column: str, values: Sequence) -> Check:
    return Check(model, column, "accepted_values", failing_accepted_values(df, column, values),
                 ~F.col(column).isin(list(values)), df)


def relationships(model: str, child: DataFrame, column: str, parent: DataFrame, field: str) -> Check:
    return Check(model, column, "relationships", failing_relationships(child, column, parent, field))


def _labelled(check: Check, count: Column) -> Column:
    return F.struct(F.lit(check.model).alias("model"), F.lit(check.column).alias("column"),
                    F.lit(check.test).alias("test"), count.cast("bigint").alias("failing_rows"))


def check_report(checks: Sequence[Check]) -> DataFrame:
    """One row per check with its failing-row count, in check order.

    Row checks on the same table share one aggregate (one scan, ``count_if`` per
    check); keyed checks (unique, relationships) each aggregate their own plan.
    """
    parts = []
    by_source: dict[int, list[tuple[int, Check]]] = {}
    for i, c in enumerate(checks):
        if c.condition is not None and c.source is not None:
            by_source.setdefault(id(c.source), []).append((i, c))
        else:
            counted = c.failing.agg(F.count(F.lit(1)).alias("_n"))
            parts.append(counted.select(F.inline(F.array(
                F.struct(F.lit(i).alias("_order"), _labelled(c, F.col("_n")).alias("r"))))))
    for group in by_source.values():
        source = group[0][1].source
        counted = source.agg(*[F.count_if(c.condition).alias(f"_n{i}") for i, c in group])
        parts.append(counted.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("_order"), _labelled(c, F.col(f"_n{i}")).alias("r"))
            for i, c in group]))))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.orderBy("_order").select("r.*")


def failures(report_rows) -> list:
    """Collected report rows whose check failed."""
    return [r for r in report_rows if r["failing_rows"]]


def contract_mismatches(df: DataFrame, contract: StructType) -> list[str]:
    """Contract columns that are missing or typed differently, then columns the contract lacks."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = [f.name for f in contract.fields if actual.get(f.name) != f.dataType]
    declared = set(contract.fieldNames())
    problems.extend(name for name in df.columns if name not in declared)
    return problems


def meets_contract(df: DataFrame, contract: StructType) -> bool:
    """Same names, types and order as the contract."""
    return not contract_mismatches(df, contract) and df.columns == contract.fieldNames()


def enforce_contract(df: DataFrame, contract: StructType) -> DataFrame:
    """Return ``df`` unchanged if it matches the contract exactly, else raise.

    Nothing is cast, dropped or padded to make a table fit.
    """
    problems = contract_mismatches(df, contract)
    if problems:
        raise ContractViolation(f"columns differ from the contract: {', '.join(problems)}")
    if df.columns != contract.fieldNames():
        raise ContractViolation("columns are not in the contract's order")
    return df
