"""Predicting arrival delay of departed flights with Spark ML."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.time import minutes_between
from tarmac.plans.reports import ARRIVED

TRAIN_UNTIL = dt.datetime(2016, 3, 15, tzinfo=dt.timezone.utc)


def delay_features(flights: DataFrame) -> DataFrame:
    """Arrived flights with both actual times, their label and model features.

    Features never use the actual arrival: departure delay, scheduled block
    time, departure hour and the route's airports.
    """
    rows = flights.where(
        (F.col("status") == F.lit(ARRIVED)) & F.col("actual_departure").isNotNull() & F.col("actual_arrival").isNotNull()
    )
    return rows.select(
        "flight_id",
        "scheduled_departure",
        F.coalesce(F.col("departure_airport"), F.lit("?")).alias("departure_airport"),
        F.coalesce(F.col("arrival_airport"), F.lit("?")).alias("arrival_airport"),
        minutes_between(F.col("actual_departure"), F.col("scheduled_departure")).alias("dep_delay"),
        minutes_between(F.col("scheduled_arrival"), F.col("scheduled_departure")).alias("block_min"),
        F.hour("scheduled_departure").cast("double").alias("dep_hour"),
        minutes_between(F.col("actual_arrival"), F.col("scheduled_arrival")).alias("label"),
    )


def arrival_delay_model(flights: DataFrame, train_until: dt.datetime = TRAIN_UNTIL) -> DataFrame:
    """Train on flights scheduled before ``train_until`` and predict the later ones."""
    data = delay_features(flights)
    train = data.where(F.col("scheduled_departure") < F.lit(train_until))
    score = data.where(F.col("scheduled_departure") >= F.lit(train_until))
    stages = [
        StringIndexer(inputCols=["departure_airport", "arrival_airport"], outputCols=["_dep_ix", "_arr_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_dep_ix", "_arr_ix"], outputCols=["_dep_vec", "_arr_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["dep_delay", "block_min", "dep_hour", "_dep_vec", "_arr_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, maxIter=100),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(score)
    return scored.select("flight_id", F.col("prediction").alias("predicted_delay_min"))
