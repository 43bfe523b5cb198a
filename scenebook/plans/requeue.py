"""Jobs that resubmit queued messages and enforce queue retention."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scenebook.functions import utc
from scenebook.operators import queues
from scenebook.operators.skew import first_row_per_key, deduplicate_by_key
from scenebook.session import run_concurrently
from scenebook.settings import DEFAULT_SETTINGS, REPORT_TIME, RETENTION_DAYS, Settings
from scenebook.sinks import outputs
from scenebook.sinks.folders import resolve_output_folder
from scenebook.sinks.journal import Journal
from scenebook.sinks.tables import SnapshotTable
from scenebook.sources.tables import read_table

DEBUG_SETTINGS = Settings(debug_bucket="scene-debug")

# Sort columns per queue, which determine the row to keep when deduplicating messages.
QUEUE_ORDER_COLUMNS = {
    "landing_messages": ("sent_at", "receipt_id"),
    "retry_messages": ("sent_at",),
    "dead_letters": ("sent_at",),
}


def _resubmit(journal: Journal, messages: DataFrame) -> DataFrame:
    journal.commit_new(
        queues.examine(deduplicate_by_key(messages, "message_id")), ["message_id"]
    )
    return journal.output(outputs.SUBMISSIONS).read_own()


def job_requeue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    before: datetime | None = None,
) -> DataFrame:
    """Submit each retry message as the next attempt of its granule. Malformed messages go to the dead-letter queue.

    Reruns with the same output folder submit only new messages, optionally limited to those sent before the `before`
    cutoff. Returns all of this job's submissions so far.
    """
    journal = outputs.requeue_journal(resolve_output_folder(spark, out_dir), settings)
    return _resubmit(
        journal,
        read_table(spark, data_dir, "retry_messages").filter(
            utc.is_before("sent_at", before)
        ),
    )


def dead_letter_redrive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEBUG_SETTINGS,
    now: datetime = REPORT_TIME,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Resubmit unexpired dead letters. By default the jobs write to the debug bucket."""
    journal = outputs.redrive_journal(resolve_output_folder(spark, out_dir), settings)
    return _resubmit(
        journal,
        read_table(spark, data_dir, "dead_letters").filter(
            ~queues.has_expired(now, retention_days)
        ),
    )


def requeue_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine retry messages that contain no well-formed granule event, with the rejection reason."""
    malformed = queues.unreadable(
        queues.examine(read_table(spark, data_dir, "retry_messages"))
    )
    table = SnapshotTable(
        resolve_output_folder(spark, out_dir) / "unreadable_dead_letters"
    )
    return table.replace(deduplicate_by_key(malformed, "message_id"))


def queue_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = REPORT_TIME,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write each queue's unexpired messages to `kept_<queue>` and count expired, retained and soon-to-expire messages."""
    output_folder = resolve_output_folder(spark, out_dir)

    def apply_retention(queue: str) -> DataFrame:
        deliveries = read_table(spark, data_dir, queue)
        messages = first_row_per_key(
            deliveries, ["message_id"], QUEUE_ORDER_COLUMNS[queue]
        )
        SnapshotTable(output_folder / f"kept_{queue}").replace(
            messages.filter(~queues.has_expired(now, retention_days))
        )
        return queues.summarize_retention(deliveries, now, retention_days).select(
            lit(queue).alias("queue_name"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(apply_retention, queue) for queue in QUEUE_ORDER_COLUMNS]
        ),
    )
