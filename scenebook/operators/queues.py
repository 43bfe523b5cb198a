"""Parse retry and dead-letter queue messages, and track message retention for any queue."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from scenebook.functions import granule_events, strict_json, utc
from scenebook.functions.columns import with_columns_once
from scenebook.operators import admission
from scenebook.settings import Settings

MESSAGE_COLUMNS = ("message_id", "sent_at", "failure_type", "body")


def examine(messages: DataFrame) -> DataFrame:
    """Parse each message body into granule event fields, setting `reason` if validation fails."""
    parsed = strict_json.with_parsed_json(messages, "_body", col("body"))
    validated = with_columns_once(
        parsed, reason=granule_events.validation_error(col("_body"))
    )
    return validated.withColumns(granule_events.from_json(col("_body"))).drop("_body")


def readable(examined: DataFrame) -> DataFrame:
    return examined.filter(col("reason").isNull()).select(
        "message_id", "sent_at", *granule_events.FIELDS
    )


def unreadable(examined: DataFrame) -> DataFrame:
    """Return the malformed messages unchanged, with their rejection reason."""
    return examined.filter(col("reason").isNotNull()).select(*MESSAGE_COLUMNS, "reason")


def get_next_attempts(examined: DataFrame) -> DataFrame:
    """Return the valid messages with `attempt` incremented to the attempt they request."""
    return readable(examined).withColumn("attempt", col("attempt") + 1)


def resubmissions(examined: DataFrame, settings: Settings) -> DataFrame:
    return admission.submissions(
        get_next_attempts(examined), settings, settings.retry_bucket
    )


def has_expired(now: datetime, retention_days: int) -> Column:
    """Check whether a message was sent more than `retention_days` before `now`."""
    return col("sent_at") < utc.timestamp_literal(now - timedelta(days=retention_days))


def summarize_retention(
    messages: DataFrame, now: datetime, retention_days: int
) -> DataFrame:
    """Return one row with counts of expired messages, retained messages, and retained ones expiring within a day."""
    is_expired = has_expired(now, retention_days)
    return (
        messages.groupBy("message_id")
        .agg(F.min("sent_at").alias("sent_at"))
        .agg(
            count_if(is_expired).alias("expired"),
            count_if(~is_expired).alias("kept"),
            count_if(~is_expired & has_expired(now + utc.DAY, retention_days)).alias(
                "expiring"
            ),
            F.min(when(~is_expired, col("sent_at"))).alias("oldest_kept"),
        )
    )
