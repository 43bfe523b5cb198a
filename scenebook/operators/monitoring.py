"""Classify the batch service's status change events as job outcomes and route failures to queues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from scenebook.functions import granule_events, granule_ids, job_details
from scenebook.settings import Settings
from scenebook.states import (
    FAILURE_NONRETRYABLE,
    FAILURE_RETRYABLE,
    FINAL_STATUSES,
    PAIR_KEY,
)

RETRY = "retry"
DEAD_LETTER = "dead_letter"

# Columns that `classify_events` derives for a valid event.
OUTCOME_COLUMNS = (
    *PAIR_KEY,
    "attempt",
    "exit_code",
    "status_reason",
    "tries",
    "max_tries",
    "state",
    "destination",
)


def is_monitored_event(settings: Settings) -> Column:
    """Check whether an event reports a terminal status for one of the service's jobs. Null if a field is missing."""
    return (
        (col("source") == job_details.BATCH_SOURCE)
        & (col("detail.jobQueue") == settings.job_queue)
        & col("detail.jobDefinition").contains(settings.job_definition)
        & col("detail.status").isin(*FINAL_STATUSES)
    )


def classify_events(events: DataFrame, settings: Settings) -> DataFrame:
    """Return monitored events with their granule event fields, `state` and `destination`, or a rejection `reason`.

    An interrupted job is routed to the retry queue only on its last allowed try, since the batch service retries
    earlier ones itself.
    """
    detail = col("detail")
    parsed = events.filter(is_monitored_event(settings)).withColumns(
        {
            **job_details.summary_columns(detail),
            "granule_id": job_details.get_env_var(detail, "GRANULE_ID"),
            "source_granule_id": job_details.get_env_var(detail, "SOURCE_GRANULE_ID"),
            "attempt": job_details.get_env_var(detail, "ATTEMPT"),
        }
    )
    attempt = col("attempt")
    reason = (
        when(col("job_id").isNull(), "no_job_id")
        .when(
            col("granule_id").isNull()
            | col("source_granule_id").isNull()
            | attempt.isNull(),
            "missing_variable",
        )
        .when(~attempt.rlike(rf"^{granule_events.ATTEMPT_PATTERN}\z"), "bad_attempt")
        .when(~granule_ids.is_valid("granule_id"), "bad_granule_id")
    )
    state = job_details.outcome(col("exit_code"), col("status_reason"))
    retries_exhausted = (state == FAILURE_RETRYABLE) & (
        col("tries") == col("max_tries")
    )
    destination = when(state == FAILURE_NONRETRYABLE, DEAD_LETTER).when(
        retries_exhausted, RETRY
    )
    return parsed.withColumns(
        {
            "attempt": attempt.try_cast("int"),
            "state": state,
            "destination": destination,
            "reason": reason,
        }
    )


def kept(examined: DataFrame) -> DataFrame:
    return examined.filter(col("reason").isNull()).drop("reason")


def rejected(examined: DataFrame) -> DataFrame:
    """Return the events that failed validation, with their full payload and rejection reason."""
    return (
        examined.filter(col("reason").isNotNull())
        .withColumn("job_name", col("detail.jobName"))
        .drop(*OUTCOME_COLUMNS)
    )


def routed(outcomes: DataFrame) -> DataFrame:
    """Return the outcomes that have a destination, with the `failure_type` and `body` of their queue message."""
    failure_type = when(col("destination") == RETRY, "RETRYABLE").otherwise(
        "NONRETRYABLE"
    )
    body = granule_events.to_json(
        *map(col, PAIR_KEY), col("attempt"), debug_bucket=lit(None)
    )
    return outcomes.filter(col("destination").isNotNull()).withColumns(
        {"failure_type": failure_type, "body": body}
    )


def build_queue_messages(destination: str, outcomes: DataFrame) -> DataFrame:
    """Build the queue messages for one destination. Each message reuses its event ID, so IDs are stable across runs."""
    return routed(outcomes.filter(col("destination") == destination)).select(
        col("event_id").alias("message_id"),
        col("event_time").alias("sent_at"),
        "failure_type",
        "body",
    )
