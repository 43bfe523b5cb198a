import json
from pathlib import Path

import pytest

from scenebook import Settings
from scenebook.plans.monitor import job_events_read, job_monitor, route_failures
from scenebook.plans.progress import granule_status
from scenebook.plans.requeue import job_requeue
from scenebook.sinks.folders import Folder
from scenebook.sinks.tables import SnapshotTable
from tests import builders as make
from tests.support import rows, stop_before_writing, values, write_tables

EVENTS = [
    make.event("cancelled", None, statusReason="Withdrawn by hand"),
    make.event("crashed", 1, statusReason=make.HOST_LOST_REASON),
    make.event("done", 0, status="FAILED"),
    make.event("lost", None),
    make.event("lost", None),
    make.event("lost-early", None, attempts=[make.job_attempt()]),
    make.event("lost-often", None, attempts=[make.job_attempt()] * 4),
    make.event("nameless", 1, variables=make.environment(source_id=None)),
    make.event("running", None, status="RUNNING"),
    make.event("foreign", 1, jobQueue="other"),
]


@pytest.fixture
def tables(data):
    return write_tables(data, job_events=EVENTS)


def assert_events_routed(spark, output_dir):
    retries_df, dead_letters_df = (
        spark.read.parquet(f"{output_dir}/{name}.parquet")
        for name in ("retry_messages", "dead_letters")
    )
    assert values(retries_df, "message_id", "failure_type") == [("lost", "RETRYABLE")]
    assert values(dead_letters_df, "message_id", "failure_type") == [
        ("cancelled", "NONRETRYABLE"),
        ("crashed", "NONRETRYABLE"),
    ]
    expected_event = {
        "granule_id": make.granule(),
        "source_granule_id": make.source(),
        "attempt": 0,
        "debug_bucket": None,
    }
    assert [json.loads(body) for body in values(retries_df, "body")] == [expected_event]


def test_outcomes_are_classified_logged_and_routed(spark, tables, out):
    assert values(
        job_monitor(spark, tables, out), "event_id", "state", "destination"
    ) == [
        ("cancelled", "FAILURE_NONRETRYABLE", "dead_letter"),
        ("crashed", "FAILURE_NONRETRYABLE", "dead_letter"),
        ("done", "SUCCESS", None),
        ("lost", "FAILURE_RETRYABLE", "retry"),
        ("lost-early", "FAILURE_RETRYABLE", None),
        ("lost-often", "FAILURE_RETRYABLE", None),
    ]
    assert_events_routed(spark, out)

    [job_info] = values(
        spark.read.parquet(f"{out}/ledger_puts.parquet").filter("origin_id = 'done'"),
        "job_info",
    )
    assert json.loads(job_info)["container"] == EVENTS[2]["detail"]["container"]
    [rejected] = rows(spark.read.parquet(f"{out}/monitor_quarantine"))
    assert (rejected["reason"], rejected["detail"]["jobId"]) == (
        "missing_variable",
        "job-nameless",
    )


def test_downstream_jobs_can_read_monitor_output(spark, tables, out):
    job_monitor(spark, tables, out)
    assert values(job_requeue(spark, out, out), "message_id", "attempt") == [
        ("lost", 1)
    ]
    assert values(granule_status(spark, out), "status") == ["SUCCESS"]


def test_monitored_queue_is_configurable(spark, tables):
    assert values(
        job_monitor(spark, tables, settings=Settings(job_queue="other")), "event_id"
    ) == ["foreign"]


def test_route_failures_writes_both_queues_idempotently(spark, tables, out):
    for _ in range(2):
        route_failures(spark, tables, out)
    assert_events_routed(spark, out)


@pytest.mark.parametrize("monitor", [job_monitor])
def test_puts_are_written_before_messages_and_restart_completes_routing(
    spark, tables, out, monitor
):
    with stop_before_writing("ledger_puts.parquet"):
        monitor(spark, tables, out)
    assert not [
        *Path(out).glob("retry_messages*/batch=*"),
        *Path(out).glob("dead_letters*/batch=*"),
    ]

    with stop_before_writing("dead_letters.parquet"):
        monitor(spark, tables, out)
    assert monitor(spark, tables, out).count() == 6
    assert spark.read.parquet(f"{out}/ledger_puts.parquet").count() == 6
    assert_events_routed(spark, out)


def test_json_feed_preserves_unknown_fields_and_quarantines_malformed_lines(
    spark, tmp_path, out
):
    detail = make.event("e1")["detail"] | {"tags": {"team": "masks"}}
    event = {
        "id": "e1",
        "time": "2025-03-20T00:00:00Z",
        "source": "aws.batch",
        "detail-type": "Changed",
        "detail": detail,
    }
    feed_path = tmp_path / "feed.json"
    # The malformed lines are synthetic test data.
    feed_path.write_text("\n".join([json.dumps(event), "", '{"id": "cut', "[1]"]))

    events_df = job_events_read(spark, "unused", out, feed_dir=str(feed_path))
    assert values(events_df, "event_id", "event_time", "detail_type", "watched") == [
        ("e1", make.T0, "Changed", True)
    ]
    quarantine_df = SnapshotTable(Folder(spark, out) / "quarantined_lines").read()
    assert values(quarantine_df, "line", "reason") == [
        ("[1]", "not_an_event"),
        ('{"id": "cut', "not_json"),
    ]

    job_monitor(spark, "unused", out, feed_dir=str(feed_path))
    [job_info] = values(spark.read.parquet(f"{out}/ledger_puts.parquet"), "job_info")
    assert json.loads(job_info) == detail
