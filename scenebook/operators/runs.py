"""Timing, retry, cost and failure metrics for finished batch jobs."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lag,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    stack,
    struct,
    substring_index,
    translate,
    trim,
    try_divide,
    when,
)

from scenebook.functions import granule_ids, job_details, utc
from scenebook.functions.columns import position_in, sum_where
from scenebook.operators import calendars, monitoring
from scenebook.operators.quantiles import summarize_durations
from scenebook.operators.skew import first_row_per_key
from scenebook.operators.timeline import Timeline, nearest
from scenebook.settings import Settings
from scenebook.states import (
    ACTIVE_STATUSES,
    FAILURE_NONRETRYABLE,
    FAILURE_RETRYABLE,
    STATUSES,
    SUCCESS,
)

# Sort order of a job's status changes. Timestamps have one-second precision, so tie-breakers are often needed.
CHANGE_ORDER = ("event_time", "tries", "status_place", "event_id")

# Matches the revision number at the end of a job definition name.
REVISION_PATTERN = r":([0-9]{1,9})\z"


def finished_jobs(events: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per job, taken from its first terminal event, with timing and resource columns."""
    created, started, stopped = (
        col(f"detail.{name}") for name in ("createdAt", "startedAt", "stoppedAt")
    )
    enriched = monitoring.kept(
        monitoring.classify_events(events, settings)
    ).withColumns(
        {
            "created_at": utc.from_epoch_ms(created),
            "started_at": utc.from_epoch_ms(started),
            "stopped_at": utc.from_epoch_ms(stopped),
            "wait_ms": utc.duration_ms(created, started),
            "run_ms": utc.duration_ms(started, stopped),
            "vcpus": coalesce("detail.container.vcpus", lit(job_details.DEFAULT_VCPUS)),
            "memory_mb": coalesce(
                "detail.container.memory", lit(job_details.DEFAULT_MEMORY_MB)
            ),
            "job_definition": col("detail.jobDefinition"),
            "try_list": col("detail.attempts"),
        }
    )
    jobs = first_row_per_key(
        enriched.drop("detail"), ["job_id"], ["event_time", "event_id"]
    )
    return jobs.withColumn("platform", granule_ids.platform("granule_id"))


def tries(jobs: DataFrame) -> DataFrame:
    """Explode each job into one row per try made by the batch service."""
    exploded = jobs.select(
        "job_id", "platform", "vcpus", posexplode("try_list").alias("pos", "try")
    )
    started = col("try.startedAt")
    stopped = col("try.stoppedAt")
    exit_code = col("try.container.exitCode")
    return exploded.select(
        "job_id",
        (col("pos") + 1).alias("try_no"),
        col("try.container.containerInstanceArn").alias("host"),
        exit_code.alias("exit_code"),
        utc.from_epoch_ms(started).alias("started_at"),
        utc.from_epoch_ms(stopped).alias("stopped_at"),
        utc.duration_ms(started, stopped).alias("run_ms"),
        job_details.outcome(exit_code, col("try.statusReason")).alias("try_state"),
        "platform",
        "vcpus",
    )


def compute_processor_hours(job_tries: DataFrame) -> DataFrame:
    """Sum vCPU hours per day and platform, split by try outcome. Each try is attributed to the day it stopped."""
    state_by_metric = {
        "useful_hours": SUCCESS,
        "interrupted_hours": FAILURE_RETRYABLE,
        "failed_hours": FAILURE_NONRETRYABLE,
    }
    vcpu_ms = col("run_ms").cast("double") * col("vcpus")
    usage = (
        job_tries.filter(col("run_ms").isNotNull())
        .groupBy(utc.day("stopped_at").alias("day"), "platform")
        .agg(
            count("*").alias("tries"),
            count_distinct("job_id").alias("jobs"),
            *(
                (sum_where(col("try_state") == state, vcpu_ms) / 3_600_000).alias(name)
                for name, state in state_by_metric.items()
            ),
        )
    )
    lost_hours = col("interrupted_hours") + col("failed_hours")
    return usage.withColumn(
        "lost_share", try_divide(lost_hours, lost_hours + col("useful_hours"))
    )


def normalize_and_mask(text: Column) -> Column:
    """Collapse whitespace, lowercase ASCII letters, and replace each token that contains a digit with '#'."""
    collapsed = trim(regexp_replace(text, r"[ \t\r\n]+", " "))
    masked = regexp_replace(collapsed, "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", "#")
    return translate(masked, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def group_failure_patterns(jobs: DataFrame) -> DataFrame:
    """Group failed jobs by state, exit code and the first line of the status reason after `normalize_and_mask`."""
    pattern = normalize_and_mask(substring_index("status_reason", "\n", 1)).alias(
        "pattern"
    )
    return (
        jobs.filter(col("state") != SUCCESS)
        .groupBy("state", "exit_code", pattern)
        .agg(
            count("*").alias("jobs"),
            count_distinct("granule_id").alias("granules"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.max(struct("event_time", "job_id"))["job_id"].alias("example_job_id"),
        )
    )


def extract_status_changes(events: DataFrame) -> DataFrame:
    """Return the batch events that have a job ID and a known status, across all queues."""
    status = col("detail.status")
    is_batch_event = col("source") == job_details.BATCH_SOURCE
    return events.filter(
        is_batch_event & col("detail.jobId").isNotNull() & status.isin(*STATUSES)
    ).select(
        col("detail.jobId").alias("job_id"),
        col("detail.jobQueue").alias("job_queue"),
        status,
        "event_time",
        job_details.tries(col("detail")).alias("tries"),
        position_in(STATUSES, status).alias("status_place"),
        "event_id",
    )


def get_latest_status(changes: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each job's latest status change plus any extra `aggregates`. Supports batch and streaming input."""
    last_change = F.max(struct(*CHANGE_ORDER, "status", "job_queue")).alias("last")
    latest = changes.groupBy("job_id").agg(
        last_change, *(value.alias(name) for name, value in aggregates.items())
    )
    is_active = col("last.status").isin(*ACTIVE_STATUSES).alias("active")
    fields = (f"last.{name}" for name in ("job_queue", "status", "event_time", "tries"))
    return latest.select("job_id", *fields, is_active, *aggregates)


def compute_status_durations(changes: DataFrame) -> DataFrame:
    """Summarize the time jobs spend in each active status, grouped by the day they entered it."""
    timeline = Timeline(changes, ["job_id"], CHANGE_ORDER)
    deduplicated = changes.select("job_id", "status", *CHANGE_ORDER).distinct()
    durations = (
        timeline.scan(deduplicated, after={"left_at": nearest(col("event_time"))})
        .filter(col("status").isin(*ACTIVE_STATUSES) & col("left_at").isNotNull())
        .select(
            utc.day("event_time").alias("day"),
            "status",
            utc.elapsed(utc.SECOND, "event_time", "left_at").alias("seconds"),
        )
    )
    return summarize_durations(
        durations, ["day", "status"], {"median_seconds": 50}
    ).select(
        "day",
        "status",
        col("rows").alias("stays"),
        "total_seconds",
        "median_seconds",
        "max_seconds",
    )


def filter_positive_lifetime(jobs: DataFrame) -> DataFrame:
    """Keep the jobs whose half-open active interval [`created_at`, `stopped_at`) is non-empty."""
    return jobs.filter(col("created_at") < col("stopped_at"))


def explode_start_stop_events(jobs: DataFrame) -> DataFrame:
    """Emit two rows per job, timestamped by `at`: `step` is 1 at creation and -1 at stop."""
    return jobs.select(
        "*",
        stack(lit(2), "created_at", lit(1), "stopped_at", lit(-1)).alias("at", "step"),
    )


def compute_hourly_load(jobs: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute hourly counts of created, stopped and carried-over jobs, along with peak concurrency.

    Deltas are pre-aggregated per millisecond, so the running sum within an hour covers at most 3.6 million rows.
    Events before the period are clamped to a single timestamp just before it.
    """
    start = utc.start_of_day(lit(first_day))
    end = utc.start_of_day(lit(last_day + utc.DAY))
    deltas = explode_start_stop_events(filter_positive_lifetime(jobs)).select(
        greatest("at", utc.add_interval(start, -utc.HOUR)).alias("at"), "step"
    )
    hour_boundaries = calendars.build_hourly_calendar(
        jobs.sparkSession, first_day, last_day
    ).select("hour_start", lit(0))
    counts_by_timestamp = (
        deltas.filter(col("at") < end)
        .union(hour_boundaries)
        .groupBy("at")
        .agg(
            count_if(col("step") == 1).alias("created"),
            count_if(col("step") == -1).alias("stopped"),
        )
        .withColumn("hour_start", utc.period_start(utc.HOUR, "at"))
    )
    net_change = col("created") - col("stopped")
    hourly_counts = (
        counts_by_timestamp.withColumn(
            "rise",
            F.sum(net_change).over(Window.partitionBy("hour_start").orderBy("at")),
        )
        .groupBy("hour_start")
        .agg(
            F.sum("created").alias("created"),
            F.sum("stopped").alias("stopped"),
            F.max("rise").alias("rise"),
        )
    )
    carried_in = F.sum(net_change).over(Window.orderBy("hour_start")) - net_change
    load = hourly_counts.withColumns(
        {"carried_in": carried_in, "peak_active": carried_in + col("rise")}
    )
    return load.filter(col("hour_start") >= start).drop("rise")


def compare_revisions(jobs: DataFrame) -> DataFrame:
    """Compare the failure rates and runtimes of each job definition revision with the previous revision."""
    jobs_with_revision = jobs.select(
        regexp_replace("job_definition", REVISION_PATTERN, "").alias("definition"),
        regexp_extract("job_definition", REVISION_PATTERN, 1)
        .try_cast("int")
        .alias("revision"),
        "state",
        when(col("state") == SUCCESS, col("run_ms")).alias("run_ms"),
    )
    by_state = summarize_durations(
        jobs_with_revision,
        ["definition", "revision", "state"],
        {"p50": 50, "p95": 95},
        "run_ms",
    )
    failure_states = {
        "retryable": FAILURE_RETRYABLE,
        "nonretryable": FAILURE_NONRETRYABLE,
    }
    failure_rates = {
        name: sum_where(col("state") == state, col("rows")) / F.sum("rows")
        for name, state in failure_states.items()
    }
    revisions = by_state.groupBy("definition", "revision").agg(
        F.sum("rows").alias("jobs"),
        *(rate.alias(f"{name}_share") for name, rate in failure_rates.items()),
        *(F.max(name).alias(f"{name}_run_ms") for name in ("p50", "p95")),
    )

    def lag_by_revision(name: str) -> Column:
        return lag(name).over(
            Window.partitionBy("definition", isnull("revision")).orderBy("revision")
        )

    return revisions.withColumns(
        {
            "previous_revision": lag_by_revision("revision"),
            **{
                f"{name}_change": col(f"{name}_share")
                - lag_by_revision(f"{name}_share")
                for name in failure_states
            },
            **{
                f"{name}_ratio": try_divide(
                    f"{name}_run_ms", lag_by_revision(f"{name}_run_ms")
                )
                for name in ("p50", "p95")
            },
        }
    )
