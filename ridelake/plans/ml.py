"""Tip regression: ordinary least squares of tip on passenger count, distance and fare.

The fit uses Spark ML's normal-equation solver: executors add up the small
feature cross-product matrix and the driver solves a 4x4 system, so training
scales with the rows without moving them.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.reports import in_range
from ridelake.session import configure, run_dir
from ridelake.sources.tables import read_table

FEATURES = ["passenger_count", "trip_distance", "fare_amount"]
LABEL = "tip_amount"


def credit_trips(yellow: DataFrame, year: int) -> DataFrame:
    """Credit-card yellow trips picked up in ``year`` with every feature set; the tip may be missing."""
    rows = yellow.filter((F.col("payment_type") == 1)
                         & in_range("tpep_pickup_datetime", f"{year:04d}-01-01", f"{year + 1:04d}-01-01"))
    for c in FEATURES:
        rows = rows.filter(F.col(c).isNotNull())
    return rows.select(*FEATURES, LABEL)


def fit_tip_model(train: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="skip")
    ols = LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="predicted_tip",
                           regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=False,
                           solver="normal")
    return Pipeline(stages=[assembler, ols]).fit(train.filter(F.col(LABEL).isNotNull()))


def predict_tips(model: PipelineModel, trips: DataFrame) -> DataFrame:
    return model.transform(trips).select(*FEATURES, LABEL, "predicted_tip")


def tip_regression_job(spark: SparkSession, data_dir: str, train_year: int = 2023,
                       predict_year: int = 2024) -> DataFrame:
    """Fit on credit-card trips of one year, store the model, predict the next year's trips."""
    configure(spark)
    yellow = read_table(spark, data_dir, "yellow_trips")
    model = fit_tip_model(credit_trips(yellow, train_year))
    path = f"{run_dir(spark, 'tip_model')}/model"
    model.write().save(path)
    return predict_tips(PipelineModel.load(path), credit_trips(yellow, predict_year))
