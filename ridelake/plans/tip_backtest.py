"""Month-by-month test of the tip model, from sums that add up over months.

Least squares needs only sums of products of the columns. Those of each month are
stored, so the model for a new month is fitted without reading older trips.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.time import month_start_date
from ridelake.operators.tables import read_partitioned, write_partitions
from ridelake.plans.ml import FEATURES, LABEL
from ridelake.plans.reports import in_range
from ridelake.session import configure, run_dir
from ridelake.sources.tables import read_table

COLUMNS = ["intercept", *FEATURES, LABEL]
MODELS = "month date, train_rows long, coefficients array<double>, mean_tip double"


def known_tips(yellow: DataFrame, first: str = "2023-01-01", after: str = "2025-01-01") -> DataFrame:
    """Credit-card trips with every feature and a tip, with their month."""
    rows = yellow.filter((F.col("payment_type") == 1) & in_range("tpep_pickup_datetime", first, after))
    return rows.dropna(subset=[*FEATURES, LABEL]).select(
        month_start_date("tpep_pickup_datetime").alias("month"), F.lit(1.0).alias("intercept"),
        *[F.col(c).cast("double").alias(c) for c in (*FEATURES, LABEL)])


def store_month_sums(trips: DataFrame, folder: str) -> None:
    """Store the sums of products of all column pairs, one row per month; the months of ``trips`` are replaced."""
    sums = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(COLUMNS) for b in COLUMNS[i:]]
    write_partitions(trips.groupBy("month").agg(F.array(*sums).alias("sums")), folder, ["month"])


def _solve(products: np.ndarray) -> tuple[list[float] | None, float | None]:
    """Coefficients and mean tip; no coefficients if the rows do not determine them."""
    if not products[0, 0]:
        return None, None
    mean = float(products[0, -1] / products[0, 0])
    scale = np.sqrt(np.diag(products)[:-1])
    if not scale.all():
        return None, mean
    scaled = products[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.matrix_rank(scaled, tol=1e-11, hermitian=True) < len(scale):
        return None, mean
    return [float(c) for c in np.linalg.solve(scaled, products[:-1, -1] / scale) / scale], mean


def models_by_month(sums: DataFrame) -> DataFrame:
    """For every stored month the model fitted on all earlier ones. There is one small row per month."""
    total, models = np.zeros((len(COLUMNS), len(COLUMNS))), []
    upper = np.triu_indices(len(COLUMNS))
    for row in sums.orderBy("month").collect():
        models.append((row.month, int(total[0, 0]), *_solve(total)))
        month = np.zeros_like(total)
        month[upper] = row.sums
        total = total + month + np.triu(month, 1).T
    return sums.sparkSession.createDataFrame(models, MODELS)


def backtest(trips: DataFrame, models: DataFrame) -> DataFrame:
    """Error of each month's model on the trips of that month, beside that of the mean tip."""
    predicted = sum((F.get("coefficients", F.lit(i)) * F.col(c) for i, c in enumerate(COLUMNS[:-1])), F.lit(0.0))
    error = predicted - F.col(LABEL)
    return trips.join(F.broadcast(models), "month").groupBy("month", "train_rows").agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(F.col("mean_tip") - F.col(LABEL))).alias("baseline_mae"))


def add_months(trips: DataFrame, folder: str) -> DataFrame:
    """Store the sums of new months and test the models on their trips; older trips are not read."""
    spark = trips.sparkSession
    store_month_sums(trips, f"{folder}/sums")
    models = models_by_month(read_partitioned(spark, f"{folder}/sums"))
    models.write.mode("overwrite").parquet(f"{folder}/models")
    return backtest(trips, spark.read.parquet(f"{folder}/models"))


def tip_model_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip model error per month from the second one on, each fitted on all months before."""
    configure(spark)
    trips = known_tips(read_table(spark, data_dir, "yellow_trips"))
    return add_months(trips, run_dir(spark, "tip_backtest")).filter("month > DATE'2023-01-01'")
