"""Relationships between finished jobs: duplicates, retry lineage and host loss incidents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
    when,
)

from scenebook.operators import graphs, runs
from scenebook.operators.skew import salted_lookup_join
from scenebook.operators.timeline import Timeline, asof_join, max_aggregate, total
from scenebook.session import materialize
from scenebook.states import ATTEMPT, FAILURE_RETRYABLE, PAIR_KEY, SUCCESS


def find_duplicate_jobs(jobs: DataFrame) -> DataFrame:
    """Find jobs created while an earlier job for the same attempt was still active.

    A sweep line over creation and stop events counts the active jobs, avoiding a pairwise self-join.
    """
    lifetimes = materialize(
        runs.filter_positive_lifetime(jobs).select(
            "job_id", *ATTEMPT, "created_at", "stopped_at"
        )
    )
    events = runs.explode_start_stop_events(lifetimes)
    is_start = col("step") == 1
    with_overlaps = Timeline(events, ATTEMPT, ["at", "step", "job_id"]).scan(
        events,
        before={
            "overlapping": total(col("step")),
            "last_to_stop": max_aggregate(
                when(is_start, struct("stopped_at", "job_id"))
            ),
        },
    )
    return with_overlaps.filter(is_start & (col("overlapping") > 0)).select(
        "job_id",
        *ATTEMPT,
        "created_at",
        "overlapping",
        col("last_to_stop.job_id").alias("duplicate_of")
    )


def trace_retry_lineage(jobs: DataFrame) -> DataFrame:
    """Trace each job back to the root of its retry chain.

    A job's parent is the most recently stopped failed job of the previous attempt, as of the job's creation.
    """
    run_ms = coalesce("run_ms", lit(0)).alias("run_ms")
    jobs = materialize(
        jobs.select("job_id", *ATTEMPT, "state", "created_at", "stopped_at", run_ms)
    )
    failures = jobs.filter(col("state") != SUCCESS).select(
        *PAIR_KEY,
        (col("attempt") + 1).alias("attempt"),
        "stopped_at",
        "job_id",
        "run_ms"
    )
    retries = asof_join(
        jobs.filter(col("attempt") > 0).select("job_id", *ATTEMPT, "created_at"),
        failures,
        ATTEMPT,
        at=col("created_at"),
        candidate_at="stopped_at",
        direction="before",
    )
    edges = retries.filter(col("match").isNotNull()).select(
        col("job_id").alias("node"),
        col("match.job_id").alias("parent"),
        col("match.run_ms").alias("weight"),
    )
    chains = graphs.trace_to_roots(edges).withColumnRenamed("node", "job_id")
    return jobs.join(chains, "job_id", "left").select(
        "job_id",
        "attempt",
        col("parent").alias("parent_job_id"),
        coalesce("root", "job_id").alias("root_job_id"),
        coalesce("depth", lit(0)).alias("depth"),
        (col("run_ms") + coalesce("weight", lit(0))).alias("chain_run_ms"),
    )


def group_into_incidents(job_tries: DataFrame) -> DataFrame:
    """Group interrupted jobs into incidents: connected components of jobs and hosts linked by interruptions.

    Each job contributes edges from its first host to its other hosts, so components are computed on the much
    smaller host graph.
    """
    interrupted = job_tries.filter(
        (col("try_state") == FAILURE_RETRYABLE) & col("host").isNotNull()
    )
    # A job's hosts all come from one event, which bounds the size of the collected set.
    jobs = materialize(
        interrupted.groupBy("job_id").agg(
            F.min("host").alias("node"), collect_set("host").alias("hosts")
        )
    )
    components = graphs.connected_components(
        jobs.select(col("node").alias("a"), explode("hosts").alias("b"))
    )
    job_components = salted_lookup_join(jobs, components, ["node"], spread_by="job_id")
    members = materialize(
        job_components.select(
            "job_id", coalesce("component", "node").alias("component")
        )
    )
    # Add 1 to the host count because the representative host has no row in `components`.
    incident_stats = (
        members.unionByName(components, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min("job_id").alias("incident_id"),
            count("job_id").alias("incident_jobs"),
            (count("node") + 1).alias("incident_hosts"),
        )
    )
    return salted_lookup_join(
        members, incident_stats, ["component"], spread_by="job_id"
    ).drop("component")
