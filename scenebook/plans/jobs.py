"""Reports built from batch job events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scenebook.operators import granule_trace, job_links, runs
from scenebook.plans.inputs import InputTables
from scenebook.settings import DEFAULT_SETTINGS, LAST_REPORT_DAY, Settings
from scenebook.sinks.folders import resolve_output_folder
from scenebook.sinks.tables import SnapshotTable
from scenebook.sources.tables import read_table
from scenebook.states import PAIR_KEY


def job_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write one row per finished job, with its outcome, timings and resources."""
    outcome_columns = (
        "job_id",
        "event_id",
        "event_time",
        *PAIR_KEY,
        "attempt",
        "state",
        "exit_code",
        "status_reason",
    )
    timing_columns = ("created_at", "started_at", "stopped_at", "wait_ms", "run_ms")
    jobs = (
        InputTables(spark, data_dir, settings)
        .finished_jobs()
        .select(*outcome_columns, *timing_columns, "vcpus", "memory_mb")
    )
    return SnapshotTable(resolve_output_folder(spark, out_dir) / "job_runs").replace(
        jobs
    )


def job_tries(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the batch service's internal tries for each finished job, with host, duration and outcome."""
    return runs.tries(InputTables(spark, data_dir, settings).finished_jobs()).drop(
        "platform", "vcpus"
    )


def compute_usage(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute vCPU hours per day and platform, and the share lost to interruptions and failures."""
    return runs.compute_processor_hours(
        runs.tries(InputTables(spark, data_dir, settings).finished_jobs())
    )


def failure_triage(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group failed jobs by exit code and reason, with numbers and ids masked."""
    return runs.group_failure_patterns(
        InputTables(spark, data_dir, settings).finished_jobs()
    )


def job_status_durations(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how long jobs stay in each active status, per day, to separate queue time from runtime."""
    changes = runs.extract_status_changes(read_table(spark, data_dir, "job_events"))
    return runs.compute_status_durations(
        changes.filter(col("job_queue") == settings.job_queue)
    )


def active_jobs_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    first_day: date = date(2025, 3, 14),
    last_day: date = LAST_REPORT_DAY,
) -> DataFrame:
    """Reconstruct hourly job concurrency, for sizing the active job limit."""
    return runs.compute_hourly_load(
        InputTables(spark, data_dir, settings).finished_jobs(), first_day, last_day
    )


def duplicate_submissions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find jobs submitted while another job for the same attempt was still active, e.g. after a message redelivery."""
    return job_links.find_duplicate_jobs(
        InputTables(spark, data_dir, settings).finished_jobs()
    )


def retry_lineage(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Trace each job back through its failed predecessors to the root of its retry chain."""
    return job_links.trace_retry_lineage(
        InputTables(spark, data_dir, settings).finished_jobs()
    )


def interruption_incidents(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group interrupted jobs into incidents, linking jobs that ran on the same lost host."""
    return job_links.group_into_incidents(
        runs.tries(InputTables(spark, data_dir, settings).finished_jobs())
    )


def release_comparison(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each job definition revision with the previous one to inform rollback decisions."""
    return runs.compare_revisions(
        InputTables(spark, data_dir, settings).finished_jobs()
    )


def granule_timeline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    granule_id: str | None = None,
    source_id: str | None = None,
) -> DataFrame:
    """Write a timeline of each pair's landings, jobs, puts, dead letters and retries, for failure triage.

    Returns the timeline, optionally filtered by `granule_id` or by both `granule_id` and `source_id`.
    """
    inputs = InputTables(spark, data_dir, settings)
    messages = map(inputs.readable_messages, ("dead_letters", "retry_messages"))
    entries = granule_trace.trace(
        inputs.landed_granules(), inputs.finished_jobs(), inputs.valid_puts(), *messages
    )
    timeline = SnapshotTable(
        resolve_output_folder(spark, out_dir) / "granule_timeline"
    ).replace(entries)
    return (
        granule_trace.filter_by_granule(timeline, granule_id, source_id)
        if granule_id
        else timeline
    )
