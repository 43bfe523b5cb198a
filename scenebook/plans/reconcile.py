"""Reconciliation reports across the service's components."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from scenebook.operators import queues, reconciliation
from scenebook.plans.inputs import InputTables
from scenebook.settings import DEFAULT_SETTINGS, Settings


def lost_granules(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find landed granules with no subsequent ledger record, as happens when intake is throttled."""
    inputs = InputTables(spark, data_dir, settings)
    return reconciliation.find_lost_granules(
        inputs.landed_granules(), inputs.valid_puts()
    )


def landing_to_success_latency(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the latency from granule landing to successful processing, per landing day."""
    inputs = InputTables(spark, data_dir, settings)
    return reconciliation.compute_success_latency(
        inputs.landed_granules(), inputs.valid_puts()
    )


def dead_letter_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dead-letter queue per pair and flag entries resolved by a later success."""
    inputs = InputTables(spark, data_dir)
    return reconciliation.summarize_dead_letters(
        inputs.readable_messages("dead_letters"), inputs.valid_puts()
    )


def requeue_delay(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match each retry message to the job it triggered, reporting the delay and any unmatched messages."""
    inputs = InputTables(spark, data_dir, settings)
    retry_requests = queues.get_next_attempts(
        queues.examine(inputs.table("retry_messages"))
    )
    return reconciliation.compute_requeue_delays(retry_requests, inputs.finished_jobs())


def monitor_reconcile(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    tolerance_minutes: int = 10
) -> DataFrame:
    """Find outcomes that the monitor failed to log or route, e.g. after a crash between its two writes."""
    inputs = InputTables(spark, data_dir, settings)
    return reconciliation.find_unhandled_outcomes(
        inputs.finished_jobs(),
        inputs.valid_puts(),
        inputs.readable_messages("retry_messages"),
        inputs.readable_messages("dead_letters"),
        timedelta(minutes=tolerance_minutes),
    )
