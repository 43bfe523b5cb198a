"""Logistic regression model for the probability that a job fails permanently."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from scenebook.models.features import risk_features
from scenebook.session import materialize


def fit(jobs: DataFrame) -> PipelineModel:
    """Train the model on `jobs`, using `failed` as the label.

    The jobs are read once and counted per feature combination, so the solver iterates only over those counts.
    """
    features = risk_features()
    counts = (
        jobs.withColumns(features)
        .groupBy(*features, "failed")
        .agg(count("*").alias("weight"))
    )
    # A prior of one job per class keeps the fit well defined when the history is empty or has no failures.
    prior = jobs.sparkSession.range(2, numPartitions=1).select(
        (col("id") == 1).alias("failed"), lit(1).alias("weight")
    )
    train_df = counts.unionByName(prior, allowMissingColumns=True).withColumn(
        "label", col("failed").cast("double")
    )
    stages = [
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=1 << 13
        ),
        LogisticRegression(
            weightCol="weight",
            regParam=0.0003,
            standardization=False,
            maxIter=25,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(
        materialize(train_df.sortWithinPartitions(*features, "failed"))
    )


def score(model: PipelineModel, jobs: DataFrame) -> DataFrame:
    """Add `risk`, rounded to six decimals. Feature hashing allows missing and unseen values to be scored."""
    predictions = model.transform(jobs.withColumns(risk_features()))
    return predictions.select(
        *jobs.columns, F.round(vector_to_array("probability")[1], 6).alias("risk")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the job count, failure rate, mean risk and exact ROC AUC."""
    counts_by_risk = predictions.groupBy("risk").agg(
        count_if("failed").alias("failed"), count_if(~col("failed")).alias("passed")
    )
    # Risk is rounded, which bounds the size of this unpartitioned window.
    # A failed job outranks every passed job with a lower risk, and ties count as half.
    outranked_count = F.sum("passed").over(Window.orderBy("risk")) - col("passed") / 2
    job_count = col("failed") + col("passed")
    pair_count = F.sum("failed").cast("double") * F.sum("passed")
    return counts_by_risk.withColumn("beaten", outranked_count).agg(
        coalesce(F.sum(job_count), lit(0)).alias("jobs"),
        try_divide(F.sum("failed"), F.sum(job_count)).alias("failed_share"),
        try_divide(F.sum(col("risk") * job_count), F.sum(job_count)).alias("mean_risk"),
        try_divide(F.sum(col("failed") * col("beaten")), pair_count).alias("auc"),
    )
