"""Cutover of the service from batch jobs to streaming queries."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from scenebook.plans.intake import job_intake
from scenebook.plans.monitor import job_monitor
from scenebook.plans.requeue import job_requeue
from scenebook.session import run_concurrently
from scenebook.settings import DEFAULT_SETTINGS, REPORT_TIME, Settings
from scenebook.sinks import outputs
from scenebook.sinks.folders import Folder, resolve_output_folder
from scenebook.sinks.journal import Journal
from scenebook.states import DEFERRED, PAIR_KEY, SUBMITTED
from scenebook.streaming import handover, service
from scenebook.streaming.runner import (
    REPLAY_TRIGGER,
    TriggerConfig,
    StreamRunner,
    await_all,
)

HANDOVER_TIME = REPORT_TIME - timedelta(days=9)
RESULT_COLUMNS = ("item_id", *PAIR_KEY, "attempt", "result", "destination")


def service_handover(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    handover_at: datetime = HANDOVER_TIME,
    pace: TriggerConfig = REPLAY_TRIGGER,
) -> DataFrame:
    """Run intake, monitoring and requeueing as batch jobs up to `handover_at`, then switch to streaming.

    The streams read the full input and use the journals to skip items already processed. A rerun resumes the streams,
    optionally with a different number of `partitions`. Returns each item as written to the outputs, labeled with
    whether a batch job or a stream processed it.
    """
    runner = StreamRunner(resolve_output_folder(spark, out_dir), pace)
    batch_jobs = {
        job_intake: outputs.intake_journal(runner.out, settings),
        job_monitor: outputs.monitor_journal(runner.out),
        job_requeue: outputs.requeue_journal(runner.out, settings),
    }
    pending_jobs = (
        job for job, journal in batch_jobs.items() if not handover.terms(journal)
    )
    job_kwargs = {
        "out_dir": runner.out.path,
        "settings": settings,
        "before": handover_at,
    }
    run_concurrently(
        spark, [partial(job, spark, data_dir, **job_kwargs) for job in pending_jobs]
    )

    messages = service.table(
        data_dir, "landing_messages", ("received_at", "receipt_id")
    )
    stream_starters = [
        partial(service.start_intake, runner, messages, data_dir, settings),
        partial(
            service.start_monitor,
            runner,
            service.table(data_dir, "job_events"),
            settings,
        ),
        partial(
            service.start_requeue,
            runner,
            service.table(data_dir, "retry_messages"),
            settings,
        ),
    ]
    await_all(*run_concurrently(spark, stream_starters))
    return _read_results(runner.out, settings)


def _read_results(out: Folder, settings: Settings) -> DataFrame:
    intake = outputs.intake_journal(out, settings)
    requeue = outputs.requeue_journal(out, settings)
    monitor = outputs.monitor_journal(out)
    null_destination = lit(None).cast("string")

    def select_results(journal: Journal, df: DataFrame, *columns) -> DataFrame:
        is_streamed = journal.log.number() >= handover.terms(journal)[0].first_batch
        done_by = when(is_streamed, "stream").otherwise("batch")
        return df.select(lit(journal.job), *columns, done_by).toDF(
            "job", *RESULT_COLUMNS, "done_by"
        )

    results = [
        select_results(
            intake,
            intake.written(outputs.PUT_LOG),
            "origin_id",
            *PAIR_KEY,
            "attempt",
            "state",
            null_destination,
        ),
        select_results(
            intake,
            intake.written(outputs.DEFERRALS),
            "message_id",
            *PAIR_KEY,
            lit(0),
            lit(DEFERRED),
            null_destination,
        ),
        select_results(
            monitor,
            outputs.read_logged_outcomes(out),
            "origin_id",
            *PAIR_KEY,
            "attempt",
            "state",
            "destination",
        ),
        select_results(
            requeue,
            requeue.written(outputs.SUBMISSIONS),
            "message_id",
            *PAIR_KEY,
            "attempt",
            lit(SUBMITTED),
            null_destination,
        ),
    ]
    return reduce(DataFrame.union, results)
