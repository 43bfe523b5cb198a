"""Monitoring jobs that log and route job outcomes from batch service events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scenebook.functions import job_details, utc
from scenebook.operators import monitoring
from scenebook.operators.skew import deduplicate_by_key
from scenebook.settings import DEFAULT_SETTINGS, Settings
from scenebook.sinks import outputs
from scenebook.sinks.folders import Folder, WorkFolder, resolve_output_folder
from scenebook.sinks.journal import Journal
from scenebook.sinks.tables import SnapshotTable
from scenebook.sources import event_feed
from scenebook.sources.tables import read_table
from scenebook.states import PAIR_KEY


def _commit_outcomes(journal: Journal, classified: DataFrame) -> DataFrame:
    journal.commit_new(deduplicate_by_key(classified, "event_id"), ["event_id"])
    return monitoring.kept(journal.log.read())


def _read_feed(feed_dir: str, out: Folder) -> DataFrame:
    """Parse the feed once into the `parsed_feed` table, quarantine invalid lines, and return the events."""
    parsed = SnapshotTable(out / "parsed_feed").replace(
        event_feed.parse_lines(out.spark.read.text(feed_dir))
    )
    SnapshotTable(out / "quarantined_lines").replace(event_feed.rejected(parsed))
    return event_feed.events(parsed)


def job_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    feed_dir: str | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Classify each finished job, log its outcome, and route failures to the retry or dead-letter table.

    Events are read from the JSON files in `feed_dir` if set, otherwise from the `job_events` table. Events that do not
    identify a granule are quarantined. A rerun into the same folder processes only new events. If `before` is set, only
    events before that time are processed. Returns all outcomes logged so far.
    """
    out = resolve_output_folder(spark, out_dir)
    events = (
        _read_feed(feed_dir, out)
        if feed_dir
        else read_table(spark, data_dir, "job_events")
    )
    events = events.filter(utc.is_before("event_time", before))
    outcomes = _commit_outcomes(
        outputs.monitor_journal(out), monitoring.classify_events(events, settings)
    )
    return outcomes.select(
        "event_id", "event_time", "job_id", *monitoring.OUTCOME_COLUMNS
    )


def route_failures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the retry and dead-letter messages for failed jobs, without writing to the put log."""
    classified = monitoring.classify_events(
        read_table(spark, data_dir, "job_events"), settings
    )
    failures = classified.filter(col("destination").isNotNull()).select(
        "event_id", "event_time", *PAIR_KEY, "attempt", "destination", "reason"
    )
    routed = monitoring.routed(
        _commit_outcomes(
            outputs.routing_journal(resolve_output_folder(spark, out_dir)), failures
        )
    )
    return routed.select(
        "event_id", "destination", "failure_type", *PAIR_KEY, "attempt", "body"
    )


def monitor_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Quarantine finished-job events that do not identify a granule, with the full event and rejection reason."""
    rejected = monitoring.rejected(
        monitoring.classify_events(read_table(spark, data_dir, "job_events"), settings)
    )
    table = SnapshotTable(resolve_output_folder(spark, out_dir) / "quarantined_events")
    return table.replace(deduplicate_by_key(rejected, "event_id")).select(
        "event_id", "event_time", "job_id", "job_name", "reason"
    )


def job_events_read(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    feed_dir: str | None = None,
) -> DataFrame:
    """Read job events from JSON files and return each job's fields with defaults applied.

    Lines that are not valid events are quarantined. If `feed_dir` is not set, the `job_events` table is first exported
    as a feed.
    """
    out = resolve_output_folder(spark, out_dir)
    if feed_dir is None:
        feed_dir = WorkFolder(out, "feed").path
        event_feed.writer(read_table(spark, data_dir, "job_events")).save(feed_dir)
    return (
        _read_feed(feed_dir, out)
        .withColumns(job_details.summary_columns(col("detail")))
        .select(
            "event_id",
            "event_time",
            "detail_type",
            "job_id",
            col("detail.jobQueue").alias("job_queue"),
            "detail.status",
            "exit_code",
            "status_reason",
            "tries",
            "max_tries",
            monitoring.is_monitored_event(settings).eqNullSafe(True).alias("watched"),
        )
    )
