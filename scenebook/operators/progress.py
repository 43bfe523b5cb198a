"""Report processing progress per pair, day, tile and granule, and plan the next submissions."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    max_by,
    struct,
    trunc,
    when,
)

from scenebook.functions import granule_ids, job_details, strict_json, utc
from scenebook.functions.columns import position_in, value_at
from scenebook.operators.granules import with_granule_id_fields
from scenebook.operators.timeline import Timeline, total
from scenebook.states import (
    AWAITING,
    FAILURES,
    OUTCOMES,
    PAIR_KEY,
    SLOT_KEY,
    STATES,
    SUBMITTED,
    SUCCESS,
)

# Maps each progress report column to the statuses it counts.
STATUS_GROUPS = {
    "succeeded": (SUCCESS,),
    "failed": FAILURES,
    "awaiting": (AWAITING,),
    "submitted": (SUBMITTED,),
}


def _first_in_lookup_order(state: Column) -> Column:
    return value_at(STATES, F.min(position_in(STATES, state)))


def summarize_pairs(records: DataFrame) -> DataFrame:
    """Aggregate the current ledger by pair. `status` is the first state, in lookup order, that has a record."""
    summary = records.groupBy(*PAIR_KEY).agg(
        _first_in_lookup_order(col("path_state")).alias("status"),
        count("*").alias("records"),
        count_if(col("logged_state").isin(*FAILURES)).alias("failed_records"),
        F.max("attempt").alias("max_attempt"),
        F.min(when(col("path_state") == AWAITING, col("put_at"))).alias(
            "waiting_since"
        ),
        bool_or(col("path_state") != AWAITING).alias("ever_submitted"),
    )
    return with_granule_id_fields(summary)


def compute_pair_status(puts: DataFrame) -> DataFrame:
    """Compute each pair's `status` (as in `summarize_pairs`) and first put time from valid puts in one aggregation.

    No replay is needed: an outcome persists until a success supersedes it. Without one, the latest put sets the status.
    """
    state = col("state")
    outcome = _first_in_lookup_order(when(state.isin(*OUTCOMES), state))
    status = coalesce(outcome, max_by(state, struct("put_at", "put_id")))
    return with_granule_id_fields(
        puts.groupBy(*PAIR_KEY).agg(
            status.alias("status"), F.min("put_at").alias("first_put_at")
        )
    )


def find_open_failures(records: DataFrame) -> DataFrame:
    """Return the failures not yet migrated to SUCCESS, with their logged job ID, exit code and status reason."""
    failures = strict_json.with_parsed_json(
        records.filter(col("path_state").isin(*FAILURES)), "_job", col("job_info")
    )
    enriched = with_granule_id_fields(failures).withColumns(
        job_details.logged_summary_columns(col("_job"))
    )
    return enriched.select(
        *SLOT_KEY,
        "put_at",
        "platform",
        "acquisition_date",
        "job_id",
        "exit_code",
        "status_reason",
    )


def find_stale_submissions(
    records: DataFrame, now: datetime, max_age: timedelta
) -> DataFrame:
    """Return SUBMITTED records older than `max_age`, each with the ledger's outcome for the same attempt, if any."""
    state = col("path_state")
    attempts = records.groupBy(*PAIR_KEY, "attempt").agg(
        F.max(when(state == SUBMITTED, col("put_at"))).alias("put_at"),
        _first_in_lookup_order(when(state.isin(*OUTCOMES), state)).alias(
            "outcome_state"
        ),
    )
    age = utc.elapsed(utc.HOUR, "put_at", utc.timestamp_literal(now)).alias("age_hours")
    stale = attempts.filter(col("put_at") < utc.timestamp_literal(now - max_age))
    return stale.select(*PAIR_KEY, "attempt", "put_at", age, "outcome_state")


def summarize_by_period(statuses: DataFrame) -> DataFrame:
    """Count pairs by status per platform and acquisition day, with subtotals per month, per platform and overall."""
    count_cols = ("pairs", *STATUS_GROUPS)
    granules = statuses.groupBy("granule_id").agg(
        count("*").alias("pairs"),
        *(
            count_if(col("status").isin(*group)).alias(name)
            for name, group in STATUS_GROUPS.items()
        ),
    )
    # Each granule belongs to one platform and day, so daily granule counts are additive in the rollup.
    daily_counts = (
        with_granule_id_fields(granules)
        .groupBy(
            "platform",
            trunc("acquisition_date", "month").alias("month"),
            "acquisition_date",
        )
        .agg(
            count("*").alias("granules"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
    )
    level = value_at(("day", "month", "platform", "all"), bit_count(grouping_id()) + 1)
    rolled_up = daily_counts.rollup("platform", "month", "acquisition_date").agg(
        level.alias("level"),
        *(F.sum(name).alias(name) for name in ("granules", *count_cols)),
    )
    return rolled_up.select(
        "level",
        "platform",
        coalesce("acquisition_date", "month").alias("period"),
        "pairs",
        "granules",
        *STATUS_GROUPS,
        (col("succeeded") / col("pairs")).alias("success_share"),
    )


def summarize_by_tile(statuses: DataFrame) -> DataFrame:
    """Count each tile's total and completed acquisition days, and find its longest run of incomplete days."""
    tile_key = ("platform", "tile")
    day = col("acquisition_date")
    is_done = col("done")
    days = statuses.groupBy(*tile_key, day).agg(
        bool_or(col("status") == SUCCESS).alias("done")
    )
    # A tile has at most one row per calendar day. Each completed day starts a run including the incomplete days after it.
    run_id = count_if(is_done).over(
        Window.partitionBy(*tile_key)
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    runs = (
        days.withColumn("run", run_id)
        .groupBy(*tile_key, "run")
        .agg(
            count("*").alias("days"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            count_if(~is_done).alias("hole"),
            F.min(when(~is_done, day)).alias("hole_start"),
        )
    )
    return runs.groupBy(*tile_key).agg(
        F.sum("days").alias("days"),
        F.max("run").alias("days_done"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.max("hole").alias("longest_hole"),
        max_by("hole_start", struct("hole", -col("run"))).alias("hole_start"),
    )


def find_reprocessed_granules(statuses: DataFrame) -> DataFrame:
    """Return granules with multiple sources, flagged `outdated` if an older source succeeded but the newest has not."""
    granules = statuses.groupBy("granule_id").agg(
        count("*").alias("sources"),
        count_if(col("status") == SUCCESS).alias("succeeded_sources"),
        F.max(struct("first_put_at", "source_granule_id", "status")).alias("newest"),
    )
    return granules.filter(col("sources") > 1).select(
        "granule_id",
        "sources",
        "succeeded_sources",
        col("newest.source_granule_id").alias("newest_source"),
        col("newest.status").alias("newest_status"),
        ((col("newest.status") != SUCCESS) & (col("succeeded_sources") > 0)).alias(
            "outdated"
        ),
    )


def find_unfinished_pairs(summary: DataFrame) -> DataFrame:
    """Return the pairs from `summarize_pairs` that have not succeeded, each with its next attempt number."""
    next_attempt = when(
        col("ever_submitted"), col("max_attempt").cast("bigint") + 1
    ).otherwise(0)
    return summary.filter(col("status") != SUCCESS).select(
        *PAIR_KEY, next_attempt.alias("attempt")
    )


def assign_waves(pairs: DataFrame, wave_size: int) -> DataFrame:
    """Number unfinished pairs from 1, oldest acquisition first, and batch them into waves. Avoids a single-task sort."""
    timestamped = pairs.withColumn(
        "acquired_at", granule_ids.acquisition_time("granule_id")
    )
    ranked = Timeline(timestamped, [], ["acquired_at", *PAIR_KEY]).scan(
        timestamped, before={"ahead": total(lit(1))}
    )
    row_index = coalesce("ahead", lit(0))
    wave = call_function("div", row_index, lit(wave_size)) + 1
    return ranked.select(
        *PAIR_KEY, (row_index + 1).alias("plan_pos"), wave.alias("wave"), "attempt"
    )
