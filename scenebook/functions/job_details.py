"""Accessors for AWS Batch job details, with defaults for fields that the service omits."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    get,
    lit,
    reverse,
    when,
)

from scenebook.functions import strict_json
from scenebook.states import FAILURE_NONRETRYABLE, FAILURE_RETRYABLE, SUCCESS

# AWS Batch event source, and the status reason prefix reported when a job's host is terminated.
BATCH_SOURCE = "aws.batch"
HOST_FAILURE_PREFIX = "Host EC2"

# Defaults for jobs that do not override them.
DEFAULT_MAX_TRIES = 1
DEFAULT_VCPUS = 1
DEFAULT_MEMORY_MB = 2000


def outcome(exit_code: Column, status_reason: Column) -> Column:
    """Return the ledger state of a finished job or try. Only host failures are retried automatically."""
    return (
        when(exit_code == 0, SUCCESS)
        .when(
            exit_code.isNull() & status_reason.startswith(HOST_FAILURE_PREFIX),
            FAILURE_RETRYABLE,
        )
        .otherwise(FAILURE_NONRETRYABLE)
    )


def tries(detail: Column) -> Column:
    # Count a single nested field so that schema pruning can skip the others.
    return coalesce(array_size(detail["attempts"]["startedAt"]), lit(0))


def summary_columns(detail: Column) -> dict[str, Column]:
    """Extract the fields that determine a job's outcome and retry handling from a detail struct."""
    return {
        "job_id": detail["jobId"],
        "exit_code": detail["container"]["exitCode"],
        "status_reason": coalesce(detail["statusReason"], lit("")),
        "tries": tries(detail),
        "max_tries": coalesce(
            detail["retryStrategy"]["attempts"], lit(DEFAULT_MAX_TRIES)
        ),
    }


def logged_summary_columns(job_info: Column) -> dict[str, Column]:
    """Extract the `summary_columns` fields from a detail logged as JSON. Values of the wrong type count as missing."""
    return {
        "job_id": strict_json.text(job_info, "$.jobId"),
        "exit_code": strict_json.get_integer(job_info, "$.container.exitCode"),
        "status_reason": coalesce(
            strict_json.text(job_info, "$.statusReason"), lit("")
        ),
        "tries": coalesce(
            array_size(strict_json.elements(job_info, "$.attempts")), lit(0)
        ),
        "max_tries": coalesce(
            strict_json.get_integer(job_info, "$.retryStrategy.attempts"),
            lit(DEFAULT_MAX_TRIES),
        ),
    }


def get_env_var(detail: Column, name: str) -> Column:
    """Return the value of an environment variable. For duplicate names, use the last entry even if its value is null."""
    environment = detail["container"]["environment"]
    position_from_end = array_position(reverse(environment["name"]), name).cast("int")
    return get(environment["value"], array_size(environment) - position_from_end)
