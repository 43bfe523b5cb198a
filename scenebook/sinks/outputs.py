"""Output tables shared by the batch and streaming versions of each job.

Jobs with the same output folder append to the same put log, submissions table and queues. The put log and queues
match the names and schemas of the input tables, so one job's output folder can be another's data folder.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_json

from scenebook.operators import admission, landings, monitoring, puts, queues
from scenebook.operators.skew import salted_lookup_join
from scenebook.session import materialize, run_concurrently
from scenebook.settings import Settings
from scenebook.sinks.folders import Folder
from scenebook.sinks.journal import Journal, OutputTransforms, journal_name
from scenebook.sinks.tables import BatchLog, SnapshotTable
from scenebook.states import AWAITING, DEFERRED, PAIR_KEY, SUBMITTED

PUT_LOG = "ledger_puts.parquet"
SUBMISSIONS = "submissions"
DEFERRALS = "deferred"
RETRY_QUEUE = "retry_messages.parquet"
DEAD_LETTERS = "dead_letters.parquet"
LEDGER = "ledger"

# Jobs that submit first attempts and therefore share the active job limit.
INTAKE = "intake"
BACKLOG = "backlog"
PROMOTION = "promotion"
RECOVERY = "recovery"


def _build_decision_puts(
    origin: str, origin_id: str, put_at: str, decisions: DataFrame
) -> DataFrame:
    return puts.build_log_entries(
        decisions.filter(col("decision").isin(SUBMITTED, AWAITING)),
        origin,
        origin_id=col(origin_id),
        put_at=col(put_at),
        attempt=lit(0),
        state=col("decision"),
        job_info=lit(None),
    )


def _admission_outputs(settings: Settings) -> OutputTransforms:
    return {
        SUBMISSIONS: partial(admission.first_submissions, settings=settings),
        PUT_LOG: partial(_build_decision_puts, INTAKE, "message_id", "received_at"),
    }


def intake_journal(out: Folder, settings: Settings) -> Journal:
    """Build the journal for admission decisions on the output of `landings.build_work_items`."""
    unadmitted_outputs = {
        DEFERRALS: lambda items: items.filter(col("decision") == DEFERRED).select(
            "message_id", *PAIR_KEY, "received_at"
        ),
        "intake_quarantine": landings.rejected,
    }
    return Journal(
        out, INTAKE, [{**_admission_outputs(settings), **unadmitted_outputs}]
    )


def backlog_journal(out: Folder, settings: Settings) -> Journal:
    """Build the journal for landings that were deferred by intake and later granted a slot."""
    return Journal(out, BACKLOG, [_admission_outputs(settings)])


def catch_up_journal(out: Folder, job: str, settings: Settings) -> Journal:
    """Build the journal for pairs whose admission `job` decides some time after landing, at `decided_at`."""

    def build_submissions(pairs: DataFrame) -> DataFrame:
        return admission.first_submissions(
            pairs.withColumn("message_id", lit(None).cast("string")), settings
        )

    outputs = {
        SUBMISSIONS: build_submissions,
        PUT_LOG: partial(_build_decision_puts, job, "source_granule_id", "decided_at"),
    }
    return Journal(out, job, [outputs])


def read_other_jobs_puts(out: Folder, job: str) -> DataFrame | None:
    """Read the puts logged in `out` by jobs other than `job`, or return None if there is no log."""
    log = BatchLog(out / PUT_LOG, job)
    return log.read().filter(col("origin") != job) if log.folder.names() else None


def exclude_recovered(items: DataFrame, out: Folder) -> DataFrame:
    """Filter out landings that the recovery job already handled in `out` ahead of intake."""
    log = BatchLog(out / journal_name(RECOVERY), RECOVERY)
    if not log.numbers():
        return items
    recovered = (
        log.read()
        .groupBy(*PAIR_KEY)
        .agg(F.max("waiting_since").alias("recovered_through"))
    )
    joined = salted_lookup_join(
        materialize(items), recovered, PAIR_KEY, spread_by="message_id"
    )
    return joined.filter(
        "recovered_through IS NULL OR sent_at > recovered_through"
    ).select(*items.columns)


def _build_outcome_puts(examined: DataFrame) -> DataFrame:
    return puts.build_log_entries(
        monitoring.kept(examined),
        "monitor",
        origin_id=col("event_id"),
        put_at=col("event_time"),
        attempt=col("attempt"),
        state=col("state"),
        job_info=(
            col("detail_json")
            if "detail_json" in examined.columns
            else to_json("detail")
        ),
    )


def _build_retry_messages(examined: DataFrame) -> DataFrame:
    return monitoring.build_queue_messages(monitoring.RETRY, monitoring.kept(examined))


def _build_dead_letters(examined: DataFrame) -> DataFrame:
    messages = monitoring.build_queue_messages(
        monitoring.DEAD_LETTER, monitoring.kept(examined)
    )
    return messages.withColumn("reason", lit("job_failed"))


_ROUTING_OUTPUTS: OutputTransforms = {
    RETRY_QUEUE: _build_retry_messages,
    DEAD_LETTERS: _build_dead_letters,
}


def monitor_journal(out: Folder) -> Journal:
    """Build the journal for events from `monitoring.classify_events`. Outcomes reach the put log before being enqueued."""
    return Journal(
        out,
        "monitor",
        [
            {PUT_LOG: _build_outcome_puts, "monitor_quarantine": monitoring.rejected},
            _ROUTING_OUTPUTS,
        ],
    )


def read_logged_outcomes(out: Folder) -> DataFrame:
    """Read the monitor's put log entries, adding the queue that each was routed to as `destination`."""
    journal = monitor_journal(out)

    def read_routes(queue: str, destination: str) -> DataFrame:
        return (
            journal.written(queue)
            .select("message_id", lit(destination))
            .toDF("origin_id", "destination")
        )

    routes = read_routes(RETRY_QUEUE, monitoring.RETRY).union(
        read_routes(DEAD_LETTERS, monitoring.DEAD_LETTER)
    )
    return journal.written(PUT_LOG).join(routes, "origin_id", "left")


def routing_journal(out: Folder) -> Journal:
    """Build a routing-only variant of `monitor_journal` for deployments that log outcomes elsewhere."""
    return Journal(out, "routing", [_ROUTING_OUTPUTS])


def _resubmission_outputs(settings: Settings) -> OutputTransforms:
    return {
        SUBMISSIONS: partial(queues.resubmissions, settings=settings),
        DEAD_LETTERS: queues.unreadable,
    }


def requeue_journal(out: Folder, settings: Settings) -> Journal:
    """Build the journal for retry messages parsed by `queues.examine`."""
    return Journal(out, "requeue", [_resubmission_outputs(settings)])


def redrive_journal(out: Folder, settings: Settings) -> Journal:
    """Build the journal for dead letters parsed by `queues.examine`.

    Redriven messages go to a separate retry table so that the requeue job does not submit them again.
    """
    redrive_outputs = {
        "redriven_retry_messages": lambda messages: messages.select(
            *queues.MESSAGE_COLUMNS
        )
    }
    return Journal(out, "redrive", [redrive_outputs, _resubmission_outputs(settings)])


def replace_with_quarantine(
    table: SnapshotTable, valid_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Overwrite a table and its sibling `<name>_quarantine` table. Return the rows read back from the main table."""
    spark = table.folder.spark
    quarantine = SnapshotTable(Folder(spark, f"{table.folder.path}_quarantine"))
    return run_concurrently(
        spark,
        [partial(table.replace, valid_df), partial(quarantine.replace, rejected_df)],
    )[0]
