"""The ledger's state machine.

A put writes the record at (state, attempt) for its pair and then runs cleanup across all attempts of the pair:
SUBMITTED deletes the AWAITING records, any outcome deletes the SUBMITTED records, and SUCCESS also migrates each
failure to (SUCCESS, its attempt). Nonretryable failures migrate first, and a migration overwrites any existing record.

Puts are not replayed sequentially. What happens to a record depends only on its *cleanup put* (the `cleaner` column),
the first later put that cleans up its state, and one scan of the pair's timeline finds all of them. Each put then
expands to one or two *slot writes*, and the latest write to a slot is the current record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, least, lit, struct, when

from scenebook.functions.columns import position_in
from scenebook.operators.puts import PUT_ORDER
from scenebook.operators.skew import first_row_per_key
from scenebook.operators.timeline import Timeline, nearest
from scenebook.states import (
    AWAITING,
    FAILURE_NONRETRYABLE,
    FAILURE_RETRYABLE,
    FAILURES,
    OUTCOMES,
    PAIR_KEY,
    SLOT_KEY,
    SUBMITTED,
    SUCCESS,
)

# Maps record states to the put states that clean them up.
CLEANED_BY = {(AWAITING,): (SUBMITTED,), (SUBMITTED,): OUTCOMES, FAILURES: (SUCCESS,)}

# The order in which a single SUCCESS put writes records under SUCCESS.
WRITE_ORDER = (SUCCESS, FAILURE_NONRETRYABLE, FAILURE_RETRYABLE)


def with_cleanup_put(
    entries: DataFrame, timeline: Timeline, cleanup_filter: Column | None = None
) -> DataFrame:
    """Add `cleaner`: the order columns and state of the entry's cleanup put, or null if it has none.

    If `cleanup_filter` is given, only matching entries can act as cleanup puts.
    """
    state = col("state")
    put_ref = struct(*timeline.order, state)
    if cleanup_filter is not None:
        put_ref = when(cleanup_filter, put_ref)
    next_puts = {
        f"_cleaner_of_{record_states[0]}": nearest(
            when(state.isin(*cleanup_states), put_ref)
        )
        for record_states, cleanup_states in CLEANED_BY.items()
    }
    cases = (
        when(state.isin(*states), col(name))
        for states, name in zip(CLEANED_BY, next_puts, strict=True)
    )
    return (
        timeline.scan(entries, after=next_puts)
        .withColumn("cleaner", coalesce(*cases))
        .drop(*next_puts)
    )


def expand_to_slot_writes(entries: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return one row per slot an entry is written to: its own, plus a SUCCESS slot for a migrated failure.

    `order_cols` take the values of the put that performs the write. The original values are kept in `content_order`.
    """
    state = col("state")
    cleanup_put = col("cleaner")
    is_migrated = col("_moved")
    flags = when(
        state.isin(*FAILURES) & cleanup_put.isNotNull(), lit([False, True])
    ).otherwise(lit([False]))
    writes = entries.withColumn("_moved", explode(flags)).withColumns(
        {
            "path_state": when(is_migrated, SUCCESS).otherwise(state),
            "phase": position_in(WRITE_ORDER, state),
            "content_order": struct(*order_cols),
            "cleaner": when(~is_migrated, cleanup_put),
            **{
                name: when(is_migrated, cleanup_put[name]).otherwise(col(name))
                for name in order_cols
            },
        }
    )
    return writes.drop("_moved")


def _latest_per_slot(writes: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    latest = first_row_per_key(
        writes,
        SLOT_KEY,
        [desc(name) for name in (*order_cols, "phase", "content_order")],
    )
    return latest.withColumns({name: col("content_order")[name] for name in order_cols})


def build_current_records(
    puts: DataFrame, order_cols: Sequence[str] = PUT_ORDER
) -> DataFrame:
    """Return the records that remain after applying valid puts to an empty ledger.

    `path_state` is the state a record is stored under. `logged_state` and all later columns come from its source put.
    """
    writes = expand_to_slot_writes(
        with_cleanup_put(puts, Timeline(puts, PAIR_KEY, order_cols)), order_cols
    )
    records = _latest_per_slot(writes.filter(col("cleaner").isNull()), order_cols)
    content_cols = [name for name in puts.columns if name not in (*SLOT_KEY, "state")]
    return records.select(*SLOT_KEY, col("state").alias("logged_state"), *content_cols)


def compute_slot_changes(entries: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return the upserts and deletes (flagged by `deleted`) to apply to a ledger table.

    `entries` must have a `cleaner` column and a `known` column that is true for entries already applied to the table.
    """
    is_applied = col("known")
    is_cleaned = col("cleaner").isNotNull()
    # A new entry that is cleaned up immediately never reaches the table, and an unchanged existing one needs no write.
    latest = _latest_per_slot(
        expand_to_slot_writes(entries, order_cols).filter(is_applied | ~is_cleaned),
        order_cols,
    )
    changes = latest.filter(~is_applied | is_cleaned | (col("path_state") == SUCCESS))
    return changes.withColumn("deleted", is_cleaned).drop(
        "known", "phase", "content_order", "cleaner"
    )


def find_essential_puts(puts: DataFrame) -> DataFrame:
    """Return the `put_id` of each put required to rebuild the ledger, with the reason in `kept_as`.

    The reason is 'content' if a current record came from the put, or 'mover' if it is the success that migrated one.
    """
    writes = expand_to_slot_writes(
        with_cleanup_put(puts, Timeline(puts, PAIR_KEY, PUT_ORDER)), PUT_ORDER
    )
    records = _latest_per_slot(
        writes.filter(col("cleaner").isNull()).withColumn("mover", col("put_id")),
        PUT_ORDER,
    )
    roles = records.select(col("put_id").alias("content"), "mover").unpivot(
        [], None, "kept_as", "put_id"
    )
    return roles.groupBy("put_id").agg(F.min("kept_as").alias("kept_as"))


def find_cleaned_records(puts: DataFrame) -> DataFrame:
    """Return the records that cleanup deletes or migrates, each with its cleanup put."""
    entries = with_cleanup_put(puts, Timeline(puts, PAIR_KEY, PUT_ORDER)).filter(
        col("cleaner").isNotNull()
    )
    return _drop_overwritten(entries).select(
        "put_id",
        *PAIR_KEY,
        "state",
        "attempt",
        col("cleaner.put_id").alias("cleaned_by"),
        col("cleaner.state").alias("cleaned_by_state"),
        col("cleaner.put_at").alias("cleaned_at"),
        col("state").isin(*FAILURES).alias("migrated"),
    )


def _drop_overwritten(entries: DataFrame) -> DataFrame:
    """Keep the latest entry per slot and cleanup put, since earlier ones are overwritten before cleanup runs."""
    keyed = entries.withColumn("_until", coalesce("cleaner.put_id", "put_id"))
    latest_first = [desc(name) for name in PUT_ORDER]
    return first_row_per_key(
        keyed, [*PAIR_KEY, "state", "attempt", "_until"], latest_first
    ).drop("_until")


def find_migrations(puts: DataFrame) -> DataFrame:
    """Return each migration of a failure to SUCCESS, the record it overwrote, and whether it is still current."""
    timeline = Timeline(puts, PAIR_KEY, PUT_ORDER)
    entries = _drop_overwritten(
        with_cleanup_put(puts.filter(col("state").isin(*OUTCOMES)), timeline)
    )
    writes = timeline.scan(
        expand_to_slot_writes(entries, PUT_ORDER).filter(col("path_state") == SUCCESS),
        before={"replaced": nearest(struct("content_order.put_id", "state"))},
        after={"overwritten": nearest(lit(True))},
        within=["attempt"],
        ties=["phase"],
    )
    return writes.filter(col("state") != SUCCESS).select(
        "content_order.put_id",
        *PAIR_KEY,
        "attempt",
        col("state").alias("logged_state"),
        col("put_id").alias("moved_by"),
        col("replaced.put_id").alias("replaced_put_id"),
        col("replaced.state").alias("replaced_state"),
        col("overwritten").isNull().alias("survives"),
    )


def build_record_history(puts: DataFrame) -> DataFrame:
    """Return every record that was ever visible, with its validity interval."""
    timeline = Timeline(puts, PAIR_KEY, PUT_ORDER)
    writes = expand_to_slot_writes(with_cleanup_put(puts, timeline), PUT_ORDER)
    # If a put writes to the same slot more than once, only its last write is ever visible.
    visible = first_row_per_key(
        writes, [*SLOT_KEY, "put_id"], [desc("phase"), desc("content_order")]
    )
    with_successor = timeline.scan(
        visible,
        after={"successor": nearest(struct(*PUT_ORDER))},
        within=["path_state", "attempt"],
    )
    closing_put = least("successor", col("cleaner").dropFields("state"))
    return with_successor.select(
        "content_order.put_id",
        "path_state",
        *PAIR_KEY,
        "attempt",
        col("state").alias("logged_state"),
        col("put_at").alias("valid_from"),
        closing_put["put_at"].alias("valid_to"),
        closing_put["put_id"].alias("ended_by"),
    )


def snapshot_as_of(history: DataFrame, as_of: Column) -> DataFrame:
    """Filter the output of `build_record_history` to the ledger snapshot after all puts at or before `as_of`."""
    return history.filter(
        (col("valid_from") <= as_of)
        & (col("valid_to").isNull() | (col("valid_to") > as_of))
    )
