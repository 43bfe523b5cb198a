"""Reconcile records across the service's stages to find delayed or lost work.

Inputs are the landed granules, valid puts, valid messages and finished jobs produced by the other operators.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from scenebook.functions import strict_json, utc
from scenebook.functions.columns import with_columns_once
from scenebook.operators import bloom
from scenebook.operators.monitoring import DEAD_LETTER, RETRY
from scenebook.operators.quantiles import summarize_durations
from scenebook.operators.timeline import asof_join
from scenebook.session import materialize
from scenebook.states import ATTEMPT, OUTCOMES, PAIR_KEY, SUCCESS

OUTCOME_KEY = ("job_id", *ATTEMPT, "state")


def find_lost_granules(granules: DataFrame, puts: DataFrame) -> DataFrame:
    """Return the pairs that have had no put since their latest landing."""
    landings = granules.groupBy(*PAIR_KEY).agg(
        F.max("sent_at").alias("last_sent_at"),
        count_distinct("message_id").alias("messages"),
    )
    last_puts = puts.groupBy(*PAIR_KEY).agg(F.max("put_at").alias("last_put_at"))
    has_put = col("last_put_at").isNotNull()
    lost = landings.join(last_puts, list(PAIR_KEY), "left").filter(
        ~has_put | (col("last_put_at") < col("last_sent_at"))
    )
    return lost.select(*landings.columns, has_put.alias("known_before"))


def _with_next_success(
    pairs: DataFrame, puts: DataFrame, start_col: str, *, inclusive: bool
) -> DataFrame:
    successes = puts.filter(col("state") == SUCCESS).select(*PAIR_KEY, "put_at")
    matched = asof_join(
        materialize(pairs),
        successes,
        PAIR_KEY,
        at=col(start_col),
        candidate_at="put_at",
        direction="after",
        inclusive=inclusive,
    )
    return matched.select(*pairs.columns, col("match.put_at").alias("success_at"))


def compute_success_latency(granules: DataFrame, puts: DataFrame) -> DataFrame:
    """Summarize the latency from each pair's first landing to its first success, per landing day."""
    landings = granules.groupBy(*PAIR_KEY).agg(F.min("sent_at").alias("landed_at"))
    latencies = _with_next_success(landings, puts, "landed_at", inclusive=True).select(
        utc.day("landed_at").alias("day"),
        utc.elapsed(utc.SECOND, "landed_at", "success_at").alias("seconds"),
    )
    percentiles = {"p50_seconds": 50, "p95_seconds": 95}
    return summarize_durations(latencies, ["day"], percentiles).select(
        "day",
        col("rows").alias("landed"),
        col("measured").alias("succeeded"),
        *percentiles,
        "max_seconds"
    )


def summarize_dead_letters(dead_letters: DataFrame, puts: DataFrame) -> DataFrame:
    """Aggregate dead-letter messages by pair. `settled_at` is the first success after the latest message, if any."""
    backlog = (
        dead_letters.filter(col("source_granule_id").isNotNull())
        .groupBy(*PAIR_KEY)
        .agg(
            count_distinct("message_id").alias("messages"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            F.max("attempt").alias("max_attempt"),
        )
    )
    with_success = _with_next_success(backlog, puts, "last_sent_at", inclusive=False)
    return with_success.withColumnRenamed("success_at", "settled_at")


def compute_requeue_delays(requests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Match each requested attempt to the first job for it that was created after the message was sent."""
    matched = asof_join(
        materialize(requests.select("message_id", *ATTEMPT, "sent_at").distinct()),
        materialize(jobs.select(*ATTEMPT, "created_at", "job_id", "state")),
        ATTEMPT,
        at=col("sent_at"),
        candidate_at="created_at",
        direction="after",
    )
    delay = utc.elapsed(utc.MILLISECOND, "sent_at", "match.created_at").alias(
        "delay_ms"
    )
    return matched.select(
        "message_id", *ATTEMPT, "sent_at", "match.job_id", "match.state", delay
    )


def _with_routed_flag(
    jobs: DataFrame, messages: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Add `routed`: whether the job's message was sent within `tolerance`, or null if the job has no destination."""
    needs_message = col("destination").isNotNull()
    matched = asof_join(
        jobs.filter(needs_message),
        materialize(messages.select(*ATTEMPT, "destination", "sent_at")),
        [*ATTEMPT, "destination"],
        at=utc.add_interval("event_time", -tolerance),
        candidate_at="sent_at",
        direction="after",
    )
    within_tolerance = (
        col("match.sent_at") <= utc.add_interval("event_time", tolerance)
    ).eqNullSafe(True)
    flagged = matched.select(*jobs.columns, within_tolerance.alias("routed"))
    return flagged.unionByName(jobs.filter(~needs_message), allowMissingColumns=True)


def _with_logged_flag(jobs: DataFrame, puts: DataFrame) -> DataFrame:
    """Add `logged`: whether a put matches the job's attempt and state and has its job ID in `job_info`."""
    parsed = strict_json.with_parsed_json(puts, "_job", col("job_info"))
    logged = (
        with_columns_once(parsed, job_id=strict_json.text(col("_job"), "$.jobId"))
        .select(*OUTCOME_KEY)
        .distinct()
    )
    return jobs.join(
        logged.withColumn("logged", lit(True)), list(OUTCOME_KEY), "left"
    ).fillna(False, ["logged"])


def find_unhandled_outcomes(
    jobs: DataFrame,
    puts: DataFrame,
    retries: DataFrame,
    dead_letters: DataFrame,
    tolerance: timedelta,
) -> DataFrame:
    """Return the jobs whose outcome has no put, or no message in its destination queue within `tolerance`."""
    jobs = materialize(jobs.select(*OUTCOME_KEY, "destination", "event_time"))
    retries = retries.withColumn("destination", lit(RETRY))
    dead_letters = dead_letters.withColumn("destination", lit(DEAD_LETTER))
    # The put log has a longer history than the events, so prefiltering avoids parsing most of its `job_info` JSON.
    candidates = bloom.prefilter(
        puts.filter(col("state").isin(*OUTCOMES)), jobs, ATTEMPT
    )
    flagged = _with_logged_flag(
        _with_routed_flag(jobs, retries.unionByName(dead_letters), tolerance),
        candidates,
    )
    return flagged.filter(~col("logged") | ~col("routed")).select(
        *OUTCOME_KEY, "destination", "logged", "routed"
    )
