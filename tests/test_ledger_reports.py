"""Test the ledger put, stored object and inventory reports against hand-computed expected rows."""

from datetime import UTC, date, datetime

from scenebook.plans import intake, inventory, ledger, progress, requeue
from scenebook.states import (
    AWAITING,
    FAILURE_NONRETRYABLE,
    FAILURE_RETRYABLE,
    SUBMITTED,
    SUCCESS,
)
from tests import builders as make
from tests.support import values, write_tables

MINUTES_PER_DAY = 1440


def history(data, *steps):
    """Write ledger puts for one granule/source pair, one minute apart. Each step is a (state, attempt) tuple."""
    return write_tables(
        data, ledger_puts=[make.put(put_id, *step) for put_id, step in enumerate(steps)]
    )


def test_only_failures_after_the_last_success_are_open(spark, data):
    mistyped_info = '{"jobId": 1, "container": {"exitCode": "1"}, "statusReason": null}'
    puts = [
        make.put(0, FAILURE_RETRYABLE),
        make.put(1, SUCCESS, 1),
        make.put(2, FAILURE_RETRYABLE, 2, job_info=mistyped_info),
    ]
    tables = write_tables(data, ledger_puts=puts)
    assert values(
        progress.open_failures(spark, tables),
        "attempt",
        "job_id",
        "exit_code",
        "status_reason",
    ) == [(2, None, None, "")]
    assert values(
        ledger.ledger_as_of(spark, tables, time=make.at(1)), "path_state", "put_id"
    ) == [(SUCCESS, 0), (SUCCESS, 1)]


def test_submission_is_stale_only_after_more_than_24_hours(spark, data):
    puts = [
        make.put(0, SUCCESS),
        make.put(1, SUBMITTED, 0, 11 * MINUTES_PER_DAY - 59),
        make.put(2, SUBMITTED, 1, 11 * MINUTES_PER_DAY),
    ]
    stale_df = progress.stale_submitted(
        spark,
        write_tables(
            data, ledger_puts=[*puts, make.put(3, SUBMITTED, 2, 10 * MINUTES_PER_DAY)]
        ),
    )
    assert values(stale_df, "attempt", "age_hours", "outcome_state") == [
        (0, 24, SUCCESS),
        (2, 48, None),
    ]


def test_progress_rolls_up_by_level_and_coverage_reports_earliest_longest_gap(
    spark, data
):
    state_by_day = {
        1: AWAITING,
        9: FAILURE_RETRYABLE,
        10: SUCCESS,
        31: SUBMITTED,
        32: FAILURE_NONRETRYABLE,
    }
    puts = [
        make.put(day, state, granule_id=make.granule(day=day))
        for day, state in state_by_day.items()
    ]
    puts += [
        make.put(50, AWAITING, source_granule_id="other"),
        make.put(51, SUCCESS, granule_id=make.granule(platform="s30")),
    ]
    tables = write_tables(data, ledger_puts=puts)
    rollup_df = progress.processing_progress(spark, tables).filter("level <> 'day'")
    assert values(
        rollup_df,
        "level",
        "platform",
        "period",
        "pairs",
        "granules",
        "failed",
        "success_share",
    ) == [
        ("all", None, None, 7, 6, 2, 2 / 7),
        ("month", "S30", date(2024, 1, 1), 5, 4, 1, 0.2),
        ("month", "S30", date(2024, 2, 1), 1, 1, 1, 0),
        ("month", "s30", date(2024, 1, 1), 1, 1, 0, 1),
        ("platform", "S30", None, 6, 5, 2, 1 / 6),
        ("platform", "s30", None, 1, 1, 0, 1),
    ]
    coverage_df = progress.tile_coverage(spark, tables)
    assert values(
        coverage_df, "platform", "days", "days_done", "longest_hole", "hole_start"
    ) == [
        ("S30", 5, 1, 2, date(2024, 1, 1)),
        ("s30", 1, 1, 0, None),
    ]


def test_newest_source_uses_latest_start_time_with_greatest_id_as_tiebreaker(
    spark, data
):
    steps = [
        ("a", SUBMITTED, 0),
        ("a", SUCCESS, 9),
        ("b", SUCCESS, 5),
        ("c", AWAITING, 5),
    ]
    puts = [
        make.put(n, state, 0, minute, source_granule_id=source_id)
        for n, (source_id, state, minute) in enumerate(steps)
    ]
    tables = write_tables(
        data, ledger_puts=[*puts, make.put(9, SUCCESS, granule_id=make.granule("TB"))]
    )
    reprocessed_df = progress.reprocessed_granules(spark, tables)
    assert values(
        reprocessed_df, "sources", "succeeded_sources", "newest_source", "outdated"
    ) == [(3, 2, "c", True)]


def test_transitions_count_repeated_puts(spark, data):
    transitions_df = progress.ledger_transitions(
        spark, history(data, (SUBMITTED, 0), (SUCCESS, 0), (SUCCESS, 0), (SUCCESS, 1))
    )
    assert values(
        transitions_df,
        "from_state",
        "to_state",
        "moves",
        "pairs",
        "mean_seconds",
        "foreseen",
    ) == [
        ("START", SUBMITTED, 1, 1, None, True),
        (SUBMITTED, SUCCESS, 1, 1, 60, True),
        (SUCCESS, SUCCESS, 2, 1, 60, False),
    ]


def test_daily_backlog_assigns_midnight_put_to_new_day(spark, data):
    puts = [
        make.put(n, FAILURE_RETRYABLE, n, -400 * MINUTES_PER_DAY) for n in (0, 1)
    ] + [make.put(2, SUCCESS, 1, 11 * MINUTES_PER_DAY)]
    backlog_df = progress.ledger_backlog_daily(
        spark, write_tables(data, ledger_puts=puts)
    )
    rows = values(backlog_df, "day", "path_state", "records", "pairs")
    assert len(rows) == 295
    assert [row[1:] for row in rows if row[2]] == [(FAILURE_RETRYABLE, 2, 1)] * 58 + [
        (SUCCESS, 2, 1)
    ]


def test_retry_loops_require_three_distinct_attempts_and_yield_uses_latest_result_per_attempt(
    spark, data
):
    failures = [
        (FAILURE_RETRYABLE, 0),
        (SUBMITTED, 1),
        (FAILURE_NONRETRYABLE, 1),
        (FAILURE_RETRYABLE, 2),
    ]
    tables = history(
        data,
        *failures,
        (SUCCESS, 2),
        *[(FAILURE_RETRYABLE, attempt) for attempt in (4, 4, 5)]
    )
    loops_df = progress.retry_loops(spark, tables)
    assert values(
        loops_df, "first_put_id", "attempts", "failures", "retryable", "ended_at"
    ) == [(0, 3, 3, 2, make.at(4))]
    assert values(
        progress.retry_yield(spark, tables),
        "attempt",
        "previous_result",
        "pairs",
        "succeeded",
    ) == [
        (0, "NONE", 1, 0),
        (1, FAILURE_RETRYABLE, 1, 0),
        (2, FAILURE_NONRETRYABLE, 1, 1),
        (4, "NONE", 1, 0),
        (5, FAILURE_RETRYABLE, 1, 0),
    ]


def test_ids_are_parsed_strictly_and_checked_against_both_ancillary_products(
    spark, data
):
    ids = [make.granule(day=day) for day in (10, 11, 12, 366, 367)]
    wrong_case_file = make.aux_file_row(11, product="vj104anc")
    files = [
        make.aux_file_row(10, 5),
        make.aux_file_row(10, 2, "VNP04ANC"),
        wrong_case_file,
        make.aux_file_row(13, 0),
    ]
    tables = write_tables(
        data,
        aux_objects=files,
        ledger_puts=[
            make.put(n, AWAITING, granule_id=granule_id)
            for n, granule_id in enumerate([*ids, None])
        ],
    )
    assert values(
        intake.granule_id_parse(spark, tables),
        "granule_id",
        "valid",
        "begin_datetime",
        "formatted",
    )[3:] == [
        (ids[3], True, datetime(2024, 12, 31, 15, 49, 21, tzinfo=UTC), ids[3]),
        (ids[4], False, None, None),
    ]
    availability = values(
        intake.aux_available(spark, tables),
        "granule_id",
        "has_vj104",
        "available",
        "available_since",
    )
    assert availability == [(ids[0], True, True, make.at(2))] + [
        (granule_id, False, False, None) for granule_id in ids[1:4]
    ]
    assert values(
        intake.aux_gaps(spark, tables),
        "gap_start",
        "gap_end",
        "waiting_pairs",
        "waiting_tiles",
    ) == [
        (date(2021, 1, 1), date(2024, 1, 9), 0, 0),
        (date(2024, 1, 11), date(2024, 1, 12), 2, 1),
        (date(2024, 1, 14), date(2025, 3, 31), 1, 1),
    ]


def test_unparseable_first_message_does_not_fall_back_to_second(spark, data):
    receipts = [
        make.receipt_row(2, make.s3_notification_body("a", "b"), delivery_id=1),
        make.receipt_row(1, None),
    ]
    first_records_df = intake.first_record_per_delivery(
        spark, write_tables(data, landing_messages=receipts)
    )
    assert values(
        first_records_df,
        "receipt_id",
        "skipped_messages",
        "handled_objects",
        "skipped_objects",
    ) == [(1, 1, 0, 2)]


def test_malformed_retry_message_is_quarantined_with_first_matching_reason(spark, data):
    messages = [
        make.queue_message("a", "[]"),
        make.queue_message("b", {"ATTEMPT": 1}),
        make.queue_message("c", {"attempt": "1"}),
    ]
    messages += [
        *[make.queue_message("d", attempt="1")] * 2,
        make.queue_message("fine", attempt=1),
    ]
    quarantined_df = requeue.requeue_quarantine(
        spark, write_tables(data, retry_messages=messages)
    )
    assert values(quarantined_df, "message_id", "reason") == list(
        zip("abcd", ["not_object", "unknown_name", "missing_name", "bad_value"])
    )


def test_inventory_reports_are_compared_by_live_keys(spark, data):
    retained_key, removed_key, added_key, null_timestamp_key = (
        make.ledger_key(state)
        for state in (SUCCESS, SUBMITTED, AWAITING, FAILURE_RETRYABLE)
    )
    first_report = [
        make.listed("1", key)
        for key in (retained_key, retained_key, removed_key, null_timestamp_key)
    ] + [make.listed("1", added_key, is_latest=None)]
    second_report = [
        make.listed("2", retained_key, last_modified_date=make.at(1)),
        make.listed("2", removed_key, is_delete_marker=True),
    ]
    second_report += [
        make.listed("2", added_key),
        make.listed("2", null_timestamp_key, last_modified_date=None),
    ]
    stored_objects = [
        make.stored(SUCCESS, minute=1),
        make.stored(SUBMITTED),
        make.stored(FAILURE_RETRYABLE),
    ]
    tables = write_tables(
        data,
        ledger_inventory=first_report + second_report,
        ledger_objects=stored_objects,
    )

    changes = values(inventory.inventory_changes(spark, tables), "change", "key")
    assert changes == [
        ("added", added_key),
        ("removed", removed_key),
        ("rewritten", retained_key),
    ]
    assert values(
        inventory.inventory_state_trend(spark, tables),
        "dt",
        "outcome",
        "objects",
        "objects_change",
    ) == [
        ("1", "awaiting", 0, None),
        *(
            ("1", outcome, 1, None)
            for outcome in ("failure_retryable", "submitted", "success")
        ),
        ("2", "awaiting", 1, 1),
        ("2", "failure_retryable", 1, 0),
        ("2", "submitted", 0, -1),
        ("2", "success", 1, 0),
    ]
    differences = values(
        inventory.inventory_reconcile(spark, tables), "difference", "key"
    )
    assert differences == [
        ("not_listed", removed_key),
        ("not_stored", added_key),
        ("time_differs", null_timestamp_key),
    ]
