"""Machine learning jobs that train on the history of finished jobs."""

from datetime import UTC, date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scenebook.functions import utc
from scenebook.models import (
    anomalies,
    failure_causes,
    failure_risk,
    features,
    runtime,
    store,
)
from scenebook.plans.inputs import InputTables
from scenebook.session import materialize
from scenebook.settings import DEFAULT_SETTINGS, Settings
from scenebook.sinks.folders import Folder, resolve_output_folder
from scenebook.sinks.tables import SnapshotTable
from scenebook.states import FAILURE_NONRETRYABLE, PAIR_KEY, SUCCESS

TRAINING_CUTOFF = datetime(2025, 3, 27, tzinfo=UTC)

_SUBMISSION_COLUMNS = (
    "event_time",
    *PAIR_KEY,
    "attempt",
    "vcpus",
    "memory_mb",
    "created_at",
)


def _train_and_score(
    model: ModuleType,
    jobs: DataFrame,
    granules: DataFrame,
    learn_until: datetime,
    folder: Folder,
) -> DataFrame:
    """Train on jobs before `learn_until`, score the rest with the saved model, and write evaluation metrics."""
    jobs = materialize(features.with_scene_size(jobs, granules))
    is_training = col("event_time") < utc.timestamp_literal(learn_until)
    store.save(model.fit(jobs.filter(is_training)), folder / "model")
    predictions = model.score(store.load(folder / "model"), jobs.filter(~is_training))
    scores = SnapshotTable(folder / "scores").replace(
        predictions.drop(*_SUBMISSION_COLUMNS, "size_bytes")
    )
    SnapshotTable(folder / "quality").replace(model.quality(scores))
    return scores


def failure_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    learn_until: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict non-retryable failures at submission time, to avoid filling the queue with jobs that will fail."""
    inputs = InputTables(spark, data_dir, settings)
    folder = resolve_output_folder(spark, out_dir) / "failure_risk"
    label = (col("state") == FAILURE_NONRETRYABLE).alias("failed")
    jobs = inputs.finished_jobs().select("job_id", *_SUBMISSION_COLUMNS, label)
    return _train_and_score(
        failure_risk, jobs, inputs.landed_granules(), learn_until, folder
    )


def runtime_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    learn_until: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the runtime of successful jobs from scene size and job resources, for capacity planning."""
    inputs = InputTables(spark, data_dir, settings)
    folder = resolve_output_folder(spark, out_dir) / "runtime"
    successful_jobs = inputs.finished_jobs().filter(
        (col("state") == SUCCESS) & col("run_ms").isNotNull()
    )
    jobs = successful_jobs.select("job_id", *_SUBMISSION_COLUMNS, "run_ms")
    return _train_and_score(
        runtime, jobs, inputs.landed_granules(), learn_until, folder
    )


def failure_reason_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Cluster failed jobs by their free-text failure reasons, so that dead letters can be triaged by cause."""
    failures = (
        InputTables(spark, data_dir, settings)
        .finished_jobs()
        .filter(col("state") != SUCCESS)
    )
    return failure_causes.cluster_failures(failures, min_similarity)


def failure_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    threshold: float = 3.5,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compute baseline landing counts and failure rates per zone, job definition and hour, and flag anomalies.

    The service is expected to run from `first_day` to `last_day`, so hours with no activity are scored too. The bounds
    default to the first and last landing dates; set `last_day` to detect an outage that extends past the day it began.
    """
    inputs = InputTables(spark, data_dir, settings)
    landings = anomalies.hourly_landings(inputs.landed_granules(), first_day, last_day)
    return anomalies.score(
        landings.unionByName(anomalies.hourly_failures(inputs.finished_jobs())),
        threshold,
    )
