"""Serialization and validation of granule events.

An event identifies one processing attempt for a (granule, source granule) pair. It is serialized as JSON in queue
messages and as environment variables in jobs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    coalesce,
    concat,
    lit,
    replace,
    struct,
    when,
)

from scenebook.functions import strict_json

# JSON field names of an event.
FIELDS = ("granule_id", "source_granule_id", "attempt", "debug_bucket")

MAX_ATTEMPT = 999_999_999
ATTEMPT_PATTERN = "[0-9]{1,9}"


def to_json(
    granule_id: Column, source_id: Column, attempt: Column, debug_bucket: Column
) -> Column:
    """Serialize an event as a queue message body. All four fields are written, including nulls."""
    values = (granule_id, source_id, attempt, debug_bucket.cast("string"))
    event = struct(
        *(value.alias(name) for name, value in zip(FIELDS, values, strict=True))
    )
    return F.to_json(event, {"ignoreNullFields": "false"})


def from_json(body: Column) -> dict[str, Column]:
    """Extract the event fields from a parsed message body that has no `validation_error`."""
    return {
        "granule_id": strict_json.text(body, "$.granule_id"),
        "source_granule_id": strict_json.text(body, "$.source_granule_id"),
        "attempt": coalesce(strict_json.get_integer(body, "$.attempt"), lit(0)),
        "debug_bucket": strict_json.text(body, "$.debug_bucket"),
    }


def validation_error(body: Column) -> Column:
    """Return the error code for a parsed message body, or null if it is a valid event."""
    granule_id_type, source_id_type, attempt_type, debug_bucket_type = (
        strict_json.kind(body, f"$.{name}") for name in FIELDS
    )
    has_valid_types = (
        (granule_id_type == "STRING")
        & source_id_type.isin("STRING", "VOID")
        & (
            strict_json.get_integer(body, "$.attempt").between(
                -MAX_ATTEMPT, MAX_ATTEMPT
            )
            | (attempt_type == "MISSING")
        )
        & debug_bucket_type.isin("STRING", "VOID", "MISSING")
    )
    return (
        when(~strict_json.is_object(body), "not_object")
        .when(
            array_size(array_except(strict_json.names(body), lit(list(FIELDS)))) > 0,
            "unknown_name",
        )
        .when(has_valid_types, None)
        .when(
            (granule_id_type == "MISSING") | (source_id_type == "MISSING"),
            "missing_name",
        )
        .otherwise("bad_value")
    )


def job_name(granule_id: Column, attempt: Column) -> Column:
    """Build the job name, replacing dots because AWS Batch does not allow them."""
    return concat(
        replace(granule_id, lit("."), lit("-")), lit("_"), attempt.cast("string")
    )


def environment(
    output_bucket: str,
    granule_id: Column,
    source_id: Column,
    attempt: Column,
    debug_bucket: Column,
) -> Column:
    """Build a job's environment variables. DEBUG_BUCKET and SOURCE_GRANULE_ID are omitted when null or empty."""

    def env_var(name: str, value: Column) -> Column:
        return struct(lit(name).alias("name"), value.cast("string").alias("value"))

    return array_compact(
        array(
            env_var("OUTPUT_BUCKET", lit(output_bucket)),
            env_var("GRANULE_ID", granule_id),
            env_var("ATTEMPT", attempt),
            when(debug_bucket != "", env_var("DEBUG_BUCKET", debug_bucket)),
            when(source_id != "", env_var("SOURCE_GRANULE_ID", source_id)),
        )
    )
