"""Reports on the state and history of the ledger."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from scenebook.operators import ancillary, progress, put_history
from scenebook.plans.inputs import InputTables
from scenebook.session import materialize
from scenebook.settings import DEFAULT_SETTINGS, LAST_REPORT_DAY, REPORT_TIME, Settings
from scenebook.sinks.folders import resolve_output_folder
from scenebook.sinks.tables import SnapshotTable
from scenebook.states import PAIR_KEY


def granule_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ledger to one status per granule and source."""
    summary = progress.summarize_pairs(InputTables(spark, data_dir).current_ledger())
    return summary.select(
        *PAIR_KEY,
        "platform",
        "tile",
        "acquisition_date",
        "status",
        "records",
        "failed_records",
        "max_attempt"
    )


def open_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failures not resolved by a success, with their exit codes and reasons."""
    return progress.find_open_failures(InputTables(spark, data_dir).current_ledger())


def stale_submitted(
    spark: SparkSession, data_dir: str, *, now: datetime = REPORT_TIME, hours: int = 24
) -> DataFrame:
    """Find SUBMITTED records older than `hours`: the job never reported, or they were written after its outcome."""
    return progress.find_stale_submissions(
        InputTables(spark, data_dir).current_ledger(), now, timedelta(hours=hours)
    )


def processing_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize processing progress per platform and acquisition day, with subtotals."""
    return progress.summarize_by_period(
        progress.compute_pair_status(InputTables(spark, data_dir).valid_puts())
    )


def tile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tile's number of processed acquisition days and the largest gap in its time series."""
    return progress.summarize_by_tile(
        progress.compute_pair_status(InputTables(spark, data_dir).valid_puts())
    )


def reprocessed_granules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find granules delivered under multiple source IDs and flag whether the latest source has been processed."""
    return progress.find_reprocessed_granules(
        progress.compute_pair_status(InputTables(spark, data_dir).valid_puts())
    )


def backfill_waves(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Plan the resubmission of all unfinished pairs that have ancillary data, in waves of at most `max_active_jobs`."""
    inputs = InputTables(spark, data_dir)
    unfinished = progress.find_unfinished_pairs(
        progress.summarize_pairs(inputs.current_ledger())
    )
    ready = ancillary.with_availability(unfinished, inputs.table("aux_objects")).filter(
        "available"
    )
    plan = progress.assign_waves(
        materialize(ready.select(*unfinished.columns)), settings.max_active_jobs
    )
    return SnapshotTable(
        resolve_output_folder(spark, out_dir) / "backfill_plan", partition_by=["wave"]
    ).replace(plan)


def ledger_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the state transitions of pairs and flag those that the state machine does not define."""
    return put_history.transitions(InputTables(spark, data_dir).valid_puts())


def ledger_backlog_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2025, 2, 1),
    last_day: date = LAST_REPORT_DAY
) -> DataFrame:
    """Count the records and pairs in each state at the end of each day."""
    return put_history.compute_daily_backlog(
        InputTables(spark, data_dir).valid_puts(), first_day, last_day
    )


def retry_loops(
    spark: SparkSession, data_dir: str, *, min_attempts: int = 3
) -> DataFrame:
    """Find pairs that fail repeatedly. Requeueing does not enforce a retry limit."""
    return put_history.find_failure_streaks(
        InputTables(spark, data_dir).valid_puts(), min_attempts
    )


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate per retry attempt, after retryable and after nonretryable failures."""
    return put_history.compute_success_rate_by_attempt(
        InputTables(spark, data_dir).valid_puts()
    )
