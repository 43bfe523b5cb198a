"""Admission control: submit jobs without exceeding the cap on active jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, greatest, lit, struct, when

from scenebook.functions import granule_events
from scenebook.operators import ancillary
from scenebook.session import materialize_with_metrics
from scenebook.settings import Settings
from scenebook.states import ACTIVE_STATUSES, AWAITING, DEFERRED, PAIR_KEY, SUBMITTED


def _is_active() -> Column:
    return col("status").isin(*ACTIVE_STATUSES)


def compute_queue_capacity(
    jobs: DataFrame, service_queue: str, thresholds: Sequence[int]
) -> DataFrame:
    """Count active jobs and free slots per queue and threshold. `service_queue` is always included."""
    default_row = jobs.sparkSession.range(1, numPartitions=1).select(
        lit(service_queue).alias("job_queue")
    )
    queue_jobs = (
        jobs.select("job_queue", "status")
        .dropna(subset="job_queue")
        .unionByName(default_row, allowMissingColumns=True)
    )
    counts = queue_jobs.groupBy("job_queue").agg(
        count_if(_is_active()).alias("active_jobs")
    )
    free_slots = col("threshold") - col("active_jobs")
    limits = counts.select(
        "job_queue", explode(lit(list(thresholds))).alias("threshold"), "active_jobs"
    )
    return limits.withColumns(
        {"below": free_slots > 0, "free_slots": greatest(free_slots, lit(0))}
    )


def counts_against_cap(settings: Settings) -> Column:
    """Return whether a job counts against the cap of the service's queue."""
    return (col("job_queue") == settings.job_queue) & _is_active()


def check(granules: DataFrame, aux_listing: DataFrame) -> tuple[DataFrame, int]:
    """Return the granules with an `available` flag for ancillary data, and the number of rows where it is true."""
    flagged = ancillary.with_availability(granules, aux_listing).select(
        *granules.columns, "available"
    )
    candidates, metrics = materialize_with_metrics(flagged, ready=count_if("available"))
    return candidates, metrics["ready"]


def decide_admission(
    candidates: DataFrame, order_by: Sequence[str], free_slots: int, ready_count: int
) -> DataFrame:
    """Add `decision` and `job_name` to the rows returned by `check`, of which `ready_count` are available.

    Available rows are sorted by `order_by`, which must be unique: the first `free_slots` are SUBMITTED and the rest
    DEFERRED. Unavailable rows are AWAITING, and rows without a granule id get a null decision. To avoid a global
    ranking when slots are limited, a top-k query finds the last admitted row and each row is compared with that cutoff.
    """
    sort_key = struct(*order_by)
    cutoff = (
        candidates.filter("available")
        .orderBy(*order_by)
        .limit(free_slots)
        .agg(F.max(sort_key))
        .scalar()
    )
    has_slot = (
        sort_key <= cutoff if 0 < free_slots < ready_count else lit(free_slots > 0)
    )
    decision = (
        when(~col("available"), AWAITING).when(has_slot, SUBMITTED).otherwise(DEFERRED)
    )
    job_name = when(
        col("decision") == SUBMITTED, granule_events.job_name(col("granule_id"), lit(0))
    )
    decisions = candidates.withColumn(
        "decision", when(col("granule_id").isNotNull(), decision)
    )
    return decisions.withColumn("job_name", job_name)


def submissions(events: DataFrame, settings: Settings, output_bucket: str) -> DataFrame:
    """Build a batch job request for each granule event, including the id of the originating message."""
    granule_id, source_id, attempt, debug_bucket = map(col, granule_events.FIELDS)
    return events.select(
        "message_id",
        *PAIR_KEY,
        attempt,
        granule_events.job_name(granule_id, attempt).alias("job_name"),
        lit(settings.job_queue).alias("job_queue"),
        lit(settings.job_definition).alias("job_definition"),
        granule_events.environment(
            output_bucket, granule_id, source_id, attempt, debug_bucket
        ).alias("environment"),
    )


def first_submissions(decisions: DataFrame, settings: Settings) -> DataFrame:
    """Build the initial job requests (attempt 0) for the rows that `decide_admission` marked SUBMITTED."""
    events = decisions.filter(col("decision") == SUBMITTED).withColumns(
        {"attempt": lit(0), "debug_bucket": lit(None).cast("string")}
    )
    return submissions(events, settings, settings.output_bucket)
