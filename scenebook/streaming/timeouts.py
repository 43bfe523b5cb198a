"""Alerts for submissions that time out without an outcome."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from scenebook.functions import utc
from scenebook.operators import puts, skew
from scenebook.sinks.bucketed import BucketLayout
from scenebook.sinks.folders import Folder
from scenebook.sinks.tables import DELETED, KeyedTable
from scenebook.states import ATTEMPT, AWAITING, SUBMITTED, SUCCESS
from scenebook.streaming.runner import StreamRunner
from scenebook.streaming.seen_puts import SeenPuts

MONTH_COLUMN = "deadline_month"


class _EventTimeClock:
    """Tracks the maximum `put_at` seen so far and persists it to a file between batches."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._micros = int(folder.read_text("clock")) if folder.has("clock") else None

    def time(self) -> Column:
        return timestamp_micros(lit(self._micros).cast("bigint"))

    def advance(self, batch_df: DataFrame) -> None:
        self._micros = batch_df.agg(
            unix_micros(greatest(F.max("put_at"), self.time()))
        ).first()[0]

    def save(self) -> None:
        if self._micros is not None:
            self._folder.replace_text("clock", str(self._micros))


def _extract_submissions_and_outcomes(batch_df: DataFrame) -> DataFrame:
    """Select submissions and outcomes, mapping every outcome to SUCCESS so it immediately resolves its submission."""
    state = when(col("state") == SUBMITTED, SUBMITTED).otherwise(SUCCESS)
    return (
        batch_df.filter(col("state") != AWAITING)
        .drop("job_info")
        .withColumn("state", state)
    )


def _compute_alert_changes(
    submissions_df: DataFrame, deadline: Column, now: Column
) -> DataFrame:
    """Return alert upserts for submissions that missed their deadline, and deletes for known ones that met it."""
    answered_at = col("cleaner.put_at")
    met_deadline = (answered_at <= deadline).eqNullSafe(True)
    return submissions_df.filter(
        (deadline < now) & (~met_deadline | col("known"))
    ).select(
        "put_id",
        *ATTEMPT,
        deadline.alias("deadline"),
        answered_at.alias("answered_at"),
        met_deadline.alias(DELETED)
    )


def alerts_table(out: Folder) -> KeyedTable:
    return KeyedTable(
        out / "timeout_alerts",
        ["put_id"],
        BucketLayout(["put_id"], ATTEMPT, [MONTH_COLUMN]),
    )


def start_alerts(
    runner: StreamRunner, put_stream: DataFrame, timeout: timedelta
) -> StreamingQuery:
    """Maintain an alert for each submission that has no outcome within `timeout`.

    Deadlines are checked against the latest put's event time. An outcome timestamped within the deadline retracts the
    alert, no matter how late it arrives.
    """
    state_dir = runner.out / "timeout_alerts_puts"
    seen_puts = SeenPuts(state_dir)
    clock = _EventTimeClock(state_dir)
    table = alerts_table(runner.out)
    deadline = utc.add_interval("put_at", timeout)

    def update_alerts(batch_id: int, batch_df: DataFrame) -> None:
        if seen_puts.includes(batch_id):
            return
        with seen_puts.replaying(
            _extract_submissions_and_outcomes(batch_df)
        ) as replayed_df:
            submissions_df = replayed_df.filter(col("state") == SUBMITTED)
            if not seen_puts.is_new():
                # Pending submissions can time out as event time advances, even if their pair is not in this batch.
                replayed_ids_df = skew.with_join_hint(
                    replayed_df.select("put_id"), replayed_df.count()
                )
                pending_df = seen_puts.unsettled(
                    utc.add_interval(clock.time(), -timeout)
                ).join(replayed_ids_df, "put_id", "left_anti")
                submissions_df = submissions_df.unionByName(
                    pending_df, allowMissingColumns=True
                )
            clock.advance(batch_df)
            changes_df = _compute_alert_changes(submissions_df, deadline, clock.time())
            table.apply(
                batch_id, changes_df.withColumn(MONTH_COLUMN, utc.month("deadline"))
            )
            clock.save()
            seen_puts.remember(batch_id, replayed_df)

    return runner.for_each_batch(
        "timeout_alerts", puts.valid(put_stream), update_alerts
    )
