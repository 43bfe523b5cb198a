"""Test batch job reports against hand-computed rows covering ties, nulls and interval boundaries."""

from datetime import date

from scenebook.plans import jobs, reconcile
from scenebook.states import FAILURE_NONRETRYABLE, FAILURE_RETRYABLE, SUCCESS
from tests import builders as make
from tests.support import values, write_tables


def job(name, exit_code=0, created=None, stopped=None, attempt=0, minute=0, **detail):
    """Build an event for a finished job whose start time equals its creation time. Times are in minutes."""
    times = {
        "createdAt": make.epoch_millis(created),
        "startedAt": make.epoch_millis(created),
        "stoppedAt": make.epoch_millis(stopped),
    }
    return make.event(
        name,
        exit_code,
        minute,
        make.environment(attempt=attempt),
        **{"jobId": name, **times, **detail},
    )


def test_job_runs_uses_earliest_event_and_nulls_negative_durations(spark, data):
    events = [
        job("b", 1, 9, 8, jobId="j"),
        job("c", 0, 0, 1, jobId="j"),
        job("a", 0, 0, 1, minute=1, jobId="j"),
    ]
    runs_df = jobs.job_runs(spark, write_tables(data, job_events=events))
    assert values(runs_df, "event_id", "wait_ms", "run_ms", "vcpus", "memory_mb") == [
        ("b", 0, None, 1, 2000)
    ]


def test_job_tries_and_compute_usage(spark, data):
    overnight_try = make.job_attempt(start=-60, stop=0)
    negative_duration_try = make.job_attempt(reason="host ec2", start=5, stop=4)
    tries = [
        overnight_try,
        None,
        negative_duration_try,
        make.job_attempt(exit_code=0, start=0, stop=180),
    ]
    zero_duration_try = make.job_attempt(exit_code=1, start=-1, stop=-1)
    events = [
        *[job("a", attempts=tries)] * 2,
        job("b", attempts=None),
        job("c", attempts=[zero_duration_try]),
    ]
    tables = write_tables(data, job_events=events)
    assert values(
        jobs.job_tries(spark, tables), "job_id", "try_no", "run_ms", "try_state"
    ) == [
        ("a", 1, 3_600_000, FAILURE_RETRYABLE),
        ("a", 2, None, FAILURE_NONRETRYABLE),
        ("a", 3, None, FAILURE_NONRETRYABLE),
        ("a", 4, 10_800_000, SUCCESS),
        ("c", 1, 0, FAILURE_NONRETRYABLE),
    ]
    assert values(
        jobs.compute_usage(spark, tables),
        "day",
        "tries",
        "jobs",
        "useful_hours",
        "lost_share",
    ) == [
        (date(2025, 3, 19), 1, 1, 0, None),
        (date(2025, 3, 20), 2, 1, 3, 0.25),
    ]


def test_triage_masks_numbers_and_reads_only_the_first_line(spark, data):
    reasons = {
        "a": "Disk  sda1\tFULL\nmore",
        "b": "disk 7 full",
        "c": "ÉTAT",
        "d": None,
    }
    events = [
        job(name, None, statusReason=reason) for name, reason in reasons.items()
    ] + [job("fine")]
    triage_df = jobs.failure_triage(spark, write_tables(data, job_events=events))
    assert values(triage_df, "pattern", "jobs", "example_job_id") == [
        ("", 1, "d"),
        ("disk # full", 2, "b"),
        ("État", 1, "c"),
    ]


def test_status_durations_break_timestamp_ties_by_try_count_and_status(spark, data):
    transitions = [
        (0, 0, "RUNNING"),
        (0, 0, "RUNNABLE"),
        (2, 1, "RUNNABLE"),
        (2, 0, "RUNNING"),
        (5, 1, "FAILED"),
    ]
    events = [
        job(
            f"e{n}",
            minute=minute,
            jobId="j",
            attempts=[make.job_attempt()] * try_count,
            status=status,
        )
        for n, (minute, try_count, status) in enumerate(transitions)
    ]
    durations_df = jobs.job_status_durations(
        spark, write_tables(data, job_events=[*events, job("open", status="RUNNING")])
    )
    assert values(
        durations_df, "status", "stays", "total_seconds", "median_seconds"
    ) == [
        ("RUNNABLE", 2, 180, 0),
        ("RUNNING", 2, 120, 0),
    ]


def test_adjacent_job_intervals_do_not_overlap(spark, data):
    spans = {
        "a": (-30, 10),
        "b": (10, 60),
        "c": (70, 90),
        "d": (70, 90),
        "e": (80, 85),
        "f": (75, 75),
        "g": (None, 99),
    }
    tables = write_tables(
        data, job_events=[job(name, 0, *span) for name, span in spans.items()]
    )
    hourly_rows = values(
        jobs.active_jobs_timeline(spark, tables),
        "hour_start",
        "created",
        "stopped",
        "carried_in",
        "peak_active",
    )
    assert len(hourly_rows) == 432
    assert [row for row in hourly_rows if any(row[1:])] == [
        (make.at(-60), 1, 0, 0, 1),
        (make.at(0), 1, 1, 1, 1),
        (make.at(60), 3, 4, 1, 3),
    ]
    duplicates_df = jobs.duplicate_submissions(spark, tables)
    assert values(duplicates_df, "job_id", "overlapping", "duplicate_of") == [
        ("d", 1, "c"),
        ("e", 2, "d"),
    ]


def test_retry_parent_is_latest_failure_stopped_by_retry_creation_time(spark, data):
    first_attempts = [
        job("a", 1, 0, 1),
        job("b", 1, 0, 1),
        job("success", 0, 0, 1),
        job("too late", 1, 0, 2),
    ]
    events = [
        *first_attempts,
        job("c", 1, 1, 3, attempt=1),
        job("d", 0, 4, None, attempt=2),
        job("e", 0, None, 9, attempt=2),
    ]
    lineage_df = jobs.retry_lineage(
        spark, write_tables(data, job_events=events)
    ).filter("attempt > 0")
    assert values(
        lineage_df, "job_id", "parent_job_id", "root_job_id", "depth", "chain_run_ms"
    ) == [
        ("c", "b", "b", 1, 180_000),
        ("d", "c", "b", 2, 180_000),
        ("e", None, "e", 0, 0),
    ]


def test_incidents_group_jobs_by_shared_hosts_without_job_and_host_id_collisions(
    spark, data
):
    hosts_by_job = {
        "a": ["x", "x"],
        "b": ["x", "y"],
        "c": ["y"],
        "x": ["a"],
        "none": [None],
    }
    events = [
        job(name, None, attempts=[make.job_attempt(host) for host in hosts])
        for name, hosts in hosts_by_job.items()
    ]
    incidents_df = jobs.interruption_incidents(
        spark, write_tables(data, job_events=events)
    )
    expected = [(name, "a", 3, 2) for name in "abc"] + [("x", "x", 1, 1)]
    assert (
        values(incidents_df, "job_id", "incident_id", "incident_jobs", "incident_hosts")
        == expected
    )


def test_release_comparison_uses_previous_revision_in_numeric_order(spark, data):
    runs = [
        (":2", 0, 0),
        (":9", 0, 2),
        (":09", 0, 4),
        (":10", 0, 3),
        (":10", 1, 9),
        ("", None, 1),
        (":1234567890", 0, 1),
    ]
    events = [
        job(f"j{n}", code, 0, end, jobDefinition=f"cloud-mask{suffix}")
        for n, (suffix, code, end) in enumerate(runs)
    ]
    comparison_df = jobs.release_comparison(
        spark, write_tables(data, job_events=events)
    )
    assert values(
        comparison_df,
        "definition",
        "revision",
        "previous_revision",
        "nonretryable_change",
        "p50_ratio",
    ) == [
        ("cloud-mask", None, None, None, None),
        ("cloud-mask", 2, None, None, None),
        ("cloud-mask", 9, 2, 0, None),
        ("cloud-mask", 10, 9, 0.5, 1.5),
        ("cloud-mask:1234567890", None, None, None, None),
    ]


def test_timeline_breaks_timestamp_ties_by_kind_then_lexicographic_id(spark, data):
    tables = write_tables(
        data,
        landing_messages=[
            make.landing(1, "T18TYN", minute=3),
            make.landing(2, "T18TYN", message_id="m1"),
        ],
        job_events=[job("j")] * 2,
        ledger_puts=[make.put(n, SUCCESS, minute=0) for n in (9, 10)]
        + [make.put(1, SUCCESS, source_granule_id="other")],
        dead_letters=[make.queue_message("d", attempt=4)] * 2
        + [make.queue_message("sourceless", source_granule_id=None)],
        retry_messages=[
            make.queue_message("r", minute=0.5, debug_bucket="b"),
            make.queue_message("unreadable", "{"),
        ],
    )
    timeline_df = jobs.granule_timeline(
        spark, tables, granule_id=make.granule(), source_id=make.source()
    )
    assert values(timeline_df, "entry_no", "entry_id", "attempt", "gap_ms") == [
        (1, "m1", None, None),
        (2, "j", 0, 0),
        (3, "10", 0, 0),
        (4, "9", 0, 0),
        (5, "d", 4, 0),
        (6, "r", 0, 30_000),
    ]


def test_reconciliation_matches_put_to_landing_with_same_timestamp(spark, data):
    def make_success_put(put_id, tile, minute):
        return make.put(
            put_id,
            SUCCESS,
            0,
            minute,
            granule_id=make.granule(tile),
            source_granule_id=make.source(tile),
        )

    landings = [
        make.landing(n, tile, minute=minute)
        for n, (tile, minute) in enumerate([("TA", 0), ("TB", 0), ("TB", 9)])
    ]
    landings += [make.landing(n, "TC", minute=-1, message_id="again") for n in (7, 8)]
    tables = write_tables(
        data,
        landing_messages=landings,
        ledger_puts=[
            make_success_put(1, "TA", 0),
            make_success_put(2, "TB", -1),
            make_success_put(3, "TB", 2),
        ],
    )
    assert values(
        reconcile.lost_granules(spark, tables), "granule_id", "messages", "known_before"
    ) == [
        (make.granule("TB"), 2, True),
        (make.granule("TC"), 1, False),
    ]
    latency_df = reconcile.landing_to_success_latency(spark, tables)
    assert values(latency_df, "landed", "succeeded", "p50_seconds", "p95_seconds") == [
        (1, 0, None, None),
        (2, 2, 0, 120),
    ]


def test_dead_letter_is_resolved_only_by_strictly_later_success(spark, data):
    messages = [
        *[make.queue_message("a", minute=1, attempt=3)] * 2,
        make.queue_message("b", minute=5, debug_bucket=None),
    ]
    tables = write_tables(
        data,
        dead_letters=messages,
        ledger_puts=[make.put(n, SUCCESS) for n in (4, 5, 6, 7)],
    )
    backlog_df = reconcile.dead_letter_backlog(spark, tables)
    assert values(backlog_df, "messages", "max_attempt", "settled_at") == [
        (2, 3, make.at(6))
    ]


def test_retry_message_matches_first_job_created_at_or_after_it(spark, data):
    events = [
        job(name, 0, created, 99, attempt=1)
        for name, created in [("early", -1), ("c", 5), ("b", 5), ("a", 6)]
    ]
    messages = [
        make.queue_message(f"m{minute}", minute=minute, attempt=0)
        for minute in (0, 5, 7)
    ]
    delays_df = reconcile.requeue_delay(
        spark, write_tables(data, job_events=events, retry_messages=messages)
    )
    assert values(delays_df, "message_id", "job_id", "delay_ms") == [
        ("m0", "b", 300_000),
        ("m5", "b", 0),
        ("m7", None, None),
    ]


def test_failure_is_routed_if_message_reaches_expected_queue_within_ten_minutes(
    spark, data
):
    failures = {"in time": -10, "late": 10.1, "unlogged": 10}
    logged_jobs = enumerate(["in time", "late", "another job", "wrong queue"])
    tables = write_tables(
        data,
        job_events=[
            job(name, 1, attempt=n) for n, name in enumerate([*failures, "wrong queue"])
        ]
        + [job("success")],
        ledger_puts=[
            make.put(n, FAILURE_NONRETRYABLE, n, job_info=f'{{"jobId": "{name}"}}')
            for n, name in logged_jobs
        ],
        dead_letters=[
            make.queue_message(name, minute=minute, attempt=n)
            for n, (name, minute) in enumerate(failures.items())
        ],
        retry_messages=[make.queue_message("r", attempt=3)],
    )
    assert values(
        reconcile.monitor_reconcile(spark, tables), "job_id", "logged", "routed"
    ) == [
        ("late", True, False),
        ("success", False, None),
        ("unlogged", False, True),
        ("wrong queue", True, False),
    ]
