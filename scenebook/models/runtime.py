"""Predict job runtime with a linear regression on log runtime."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    rint,
    sqrt,
)

from scenebook.models.features import runtime_features

# Default prediction when there is no history, and the upper bound on any prediction.
PRIOR_MS = 600_000
MAX_RUNTIME_MS = 2**53


def fit(jobs: DataFrame) -> PipelineModel:
    """Train the model on jobs with a `run_ms`. The normal equation solver avoids repeated passes over the data.

    The mean in log space approximates the median, which minimizes absolute error and is robust to outliers.
    """
    features = runtime_features()
    history = jobs.withColumns(features).select(
        *features, "run_ms", lit(1.0).alias("weight")
    )
    prior = jobs.sparkSession.range(1, numPartitions=1).select(
        lit(PRIOR_MS).alias("run_ms"), lit(1e-6).alias("weight")
    )
    train_df = history.unionByName(prior, allowMissingColumns=True).withColumn(
        "label", log1p("run_ms")
    )
    stages = [
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=1 << 8
        ),
        LinearRegression(weightCol="weight", solver="normal", regParam=1e-4),
    ]
    return Pipeline(stages=stages).fit(train_df)


def score(model: PipelineModel, jobs: DataFrame) -> DataFrame:
    """Add `predicted_ms`, clamped to be finite and non-negative for any input."""
    log_ms = least(greatest("prediction", lit(0.0)), lit(math.log(MAX_RUNTIME_MS)))
    predictions = model.transform(jobs.withColumns(runtime_features()))
    return predictions.select(*jobs.columns, rint(expm1(log_ms)).alias("predicted_ms"))


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the job count, MAE, RMSE and bias (mean error)."""
    error = col("predicted_ms") - col("run_ms")
    return predictions.agg(
        count("*").alias("jobs"),
        avg(F.abs(error)).alias("mae_ms"),
        sqrt(avg(error * error)).alias("rmse_ms"),
        avg(error).alias("bias_ms"),
    )
