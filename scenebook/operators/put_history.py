"""Service metrics derived from the history of valid puts: state transitions, backlog and retries."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    min_by,
    stack,
    struct,
    unix_micros,
    when,
)

from scenebook.functions import granule_ids, utc
from scenebook.functions.columns import sum_where
from scenebook.operators import calendars, ledger
from scenebook.operators.puts import PUT_ORDER
from scenebook.operators.timeline import Timeline, nearest
from scenebook.states import (
    AWAITING,
    FAILURE_RETRYABLE,
    FAILURES,
    OUTCOMES,
    PAIR_KEY,
    STATES,
    SUBMITTED,
    SUCCESS,
)

START = "START"


def transitions(puts: DataFrame) -> DataFrame:
    """Count state transitions between each pair's consecutive puts. `foreseen` marks normal starts and cleanups."""
    with_previous = Timeline(puts, PAIR_KEY, PUT_ORDER).scan(
        puts, before={"previous": nearest(struct("state", "put_at"))}
    )
    elapsed_micros = unix_micros("put_at") - unix_micros("previous.put_at")
    from_state = coalesce("previous.state", lit(START))
    counts = with_previous.groupBy(
        from_state.alias("from_state"), col("state").alias("to_state")
    ).agg(
        count("*").alias("moves"),
        count_distinct(*PAIR_KEY).alias("pairs"),
        (avg(elapsed_micros) / 1e6).alias("mean_seconds"),
    )
    is_expected = lit(False)
    for from_states, to_states in {
        (START,): (AWAITING, SUBMITTED),
        **ledger.CLEANED_BY,
    }.items():
        is_expected |= col("from_state").isin(*from_states) & col("to_state").isin(
            *to_states
        )
    return counts.withColumn("foreseen", is_expected)


def compute_daily_backlog(
    puts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count the records and pairs in each state at the end of each day.

    The ledger is replayed once, not once per day. A slot is occupied from its first put until its cleanup put, as is a
    pair's state as a whole. Each interval contributes +1 to a running total on its start day and -1 on its end day.
    """
    entries = ledger.with_cleanup_put(puts, Timeline(puts, PAIR_KEY, PUT_ORDER))
    writes = ledger.expand_to_slot_writes(entries, PUT_ORDER).withColumn(
        "cleaner", col("cleaner").dropFields("state")
    )
    interval_key = (*PAIR_KEY, "path_state", "cleaner")
    boundaries = (
        writes.groupingSets(
            [[*interval_key, "attempt"], interval_key], *interval_key, "attempt"
        )
        .agg(F.min("put_at").alias("since"))
        .select(
            "path_state",
            col("attempt").isNull().alias("of_pair"),
            stack(lit(2), "since", lit(1), col("cleaner.put_at"), lit(-1)).alias(
                "at", "step"
            ),
        )
    )
    deltas = boundaries.filter(utc.day("at") <= last_day).withColumn(
        "day", greatest(utc.day("at"), lit(first_day))
    )
    days = calendars.days(puts.sparkSession, first_day, last_day)
    day_state_grid = days.withColumn("path_state", explode(lit(list(STATES))))
    daily_deltas = (
        deltas.unionByName(day_state_grid, allowMissingColumns=True)
        .groupBy("day", "path_state")
        .agg(
            sum_where(~col("of_pair"), col("step")).alias("records"),
            sum_where(col("of_pair"), col("step")).alias("pairs"),
        )
    )
    cumulative_window = Window.partitionBy("path_state").orderBy("day")
    return daily_deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ("records", "pairs")}
    )


def find_failure_streaks(puts: DataFrame, min_attempts: int) -> DataFrame:
    """Return runs of failures with no intervening success that span at least `min_attempts` attempts."""
    outcomes = puts.filter(col("state").isin(*OUTCOMES))
    failures = ledger.with_cleanup_put(
        outcomes, Timeline(outcomes, PAIR_KEY, PUT_ORDER)
    ).filter(col("state").isin(*FAILURES))
    streaks = failures.groupBy(*PAIR_KEY, "cleaner").agg(
        min_by("put_id", struct(*PUT_ORDER)).alias("first_put_id"),
        count_distinct("attempt").alias("attempts"),
        count("*").alias("failures"),
        count_if(col("state") == FAILURE_RETRYABLE).alias("retryable"),
        F.min("put_at").alias("started_at"),
        F.max("put_at").alias("last_failed_at"),
    )
    return streaks.filter(col("attempts") >= min_attempts).select(
        "first_put_id",
        *PAIR_KEY,
        "attempts",
        "failures",
        "retryable",
        "started_at",
        "last_failed_at",
        col("cleaner.put_at").alias("ended_at"),
    )


def compute_success_rate_by_attempt(puts: DataFrame) -> DataFrame:
    """Compute the success rate by platform, attempt number and result of the previous attempt."""
    # Explode each outcome into its own attempt and the next one to avoid a self-join.
    exploded = puts.filter(col("state").isin(*OUTCOMES)).withColumn(
        "ahead", explode(lit([0, 1]))
    )

    def latest_state(offset: int) -> Column:
        return F.max(when(col("ahead") == offset, struct(*PUT_ORDER, "state")))["state"]

    attempts = exploded.groupBy(
        *PAIR_KEY, (col("attempt").cast("bigint") + col("ahead")).alias("attempt")
    ).agg(
        latest_state(0).alias("result"),
        coalesce(latest_state(1), lit("NONE")).alias("previous_result"),
    )
    return (
        attempts.filter(col("result").isNotNull())
        .groupBy(
            granule_ids.platform("granule_id").alias("platform"),
            col("attempt").cast("int").alias("attempt"),
            "previous_result",
        )
        .agg(
            count("*").alias("pairs"),
            count_if(col("result") == SUCCESS).alias("succeeded"),
        )
        .withColumn("success_share", col("succeeded") / col("pairs"))
    )
