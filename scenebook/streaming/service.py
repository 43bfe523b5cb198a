"""Streaming jobs for intake, monitoring and requeueing.

Stateful deduplication drops redeliveries no matter how late they arrive, and a journal writes each batch's outputs
exactly once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scenebook.functions import utc
from scenebook.operators import landings, monitoring, queues
from scenebook.settings import Settings
from scenebook.sinks import outputs
from scenebook.sinks.gate import AdmissionGate
from scenebook.sinks.journal import Journal
from scenebook.sinks.slots import SlotPool
from scenebook.sinks.tables import BatchLog
from scenebook.sources import event_feed
from scenebook.streaming.handover import SourceFactory, start_deduplicated_stream
from scenebook.streaming.runner import StreamRunner

EVENT_ARCHIVE = "event_archive"


def table(data_dir: str, name: str, order_by: tuple[str, ...] = ()) -> SourceFactory:
    return lambda runner: runner.read_table(data_dir, name, order_by)


def start_intake(
    runner: StreamRunner, messages: SourceFactory, data_dir: str, settings: Settings
) -> StreamingQuery:
    """Run admission control on granules as they land. Each batch re-lists the ancillary files and claims its slots."""
    gate = AdmissionGate(
        outputs.intake_journal(runner.out, settings),
        SlotPool(runner.out, settings),
        data_dir,
    )

    def read_work_items(source_runner: StreamRunner) -> DataFrame:
        return landings.build_work_items(
            landings.parse_messages(messages(source_runner), settings.product)
        )

    def admit_batch(batch_id: int, deduplicated_df: DataFrame) -> None:
        if not gate.finish(batch_id):
            gate.admit(
                batch_id,
                outputs.exclude_recovered(deduplicated_df, runner.out),
                landings.ARRIVAL_ORDER,
            )

    return start_deduplicated_stream(
        runner,
        gate.journal,
        read_work_items,
        landings.ITEM_KEY,
        admit_batch,
        landings.ARRIVAL_ORDER,
    )


def start_feed_quarantine(
    runner: StreamRunner, parsed_lines_df: DataFrame
) -> StreamingQuery:
    """Quarantine event feed lines that are not valid events."""
    quarantine = BatchLog(runner.out / "feed_quarantine", "stream")
    return runner.for_each_batch(
        "feed_quarantine", event_feed.rejected(parsed_lines_df), quarantine.append
    )


def start_monitor(
    runner: StreamRunner, events: SourceFactory, settings: Settings
) -> StreamingQuery:
    """Log each job outcome, then route it."""
    journal = outputs.monitor_journal(runner.out)

    def read_classified_events(source_runner: StreamRunner) -> DataFrame:
        return monitoring.classify_events(events(source_runner), settings)

    return start_deduplicated_stream(
        runner, journal, read_classified_events, ["event_id"], journal.commit
    )


def start_requeue(
    runner: StreamRunner, messages: SourceFactory, settings: Settings
) -> StreamingQuery:
    """Submit the next attempt for each retry message."""
    journal = outputs.requeue_journal(runner.out, settings)

    def submit_batch(batch_id: int, deduplicated_df: DataFrame) -> None:
        journal.commit(batch_id, queues.examine(deduplicated_df))

    return start_deduplicated_stream(
        runner, journal, messages, ["message_id"], submit_batch
    )


def start_archive(runner: StreamRunner, events: SourceFactory) -> StreamingQuery:
    """Append the first delivery of each event to an archive whose batches are partitioned by day."""
    archive = BatchLog(runner.out / EVENT_ARCHIVE, "archive", ["event_day"])
    if archive.folder.has("_spark_metadata"):
        raise ValueError(
            f"{archive.folder.path} belongs to a file sink, whose readers would not see new batches"
        )
    archive.folder.create()

    def append_batch(batch_id: int, deduplicated_df: DataFrame) -> None:
        archive.append(
            batch_id, deduplicated_df.withColumn("event_day", utc.day("event_time"))
        )

    return start_deduplicated_stream(
        runner,
        Journal(runner.out, "archive", [], archive),
        events,
        ["event_id"],
        append_batch,
    )
