import pytest

from scenebook import Settings
from scenebook.plans.intake import (
    awaiting_promotion,
    job_intake,
    lost_granule_recovery,
    notifications_flatten,
)
from scenebook.plans.ledger import landing_to_ledger, ledger_current
from scenebook.plans.progress import backfill_waves
from scenebook.sources.tables import read_table
from tests import builders as make
from tests.support import (
    assert_same_rows,
    physical_plan,
    rows,
    run_reference_sql,
    stop_before_writing,
    values,
    write_tables,
)

TWO_SLOT_SETTINGS = Settings(max_active_jobs=5)


@pytest.fixture
def tables(data):
    return write_tables(
        data,
        landing_messages=[
            make.landing(1, "TC", minute=3),
            make.landing(2, "TA", minute=1),
            make.landing(3, "TA", minute=9, message_id="m2"),
            make.landing(4, "TW", day=11),
            make.receipt_row(
                5,
                make.s3_notification_body(
                    None, "notes.txt", f"a/b/{make.source('TB')}.zip"
                ),
                minute=2,
            ),
            make.receipt_row(6, None),
            make.receipt_row(7, make.s3_notification_body()),
        ],
        aux_objects=[make.aux_file_row(10)],
        queue_jobs=make.batch_job_rows(3)
        + make.batch_job_rows(4, "FAILED")
        + make.batch_job_rows(4, queue="other"),
    )


def assert_outputs(spark, out):
    def read_output(name):
        return spark.read.parquet(f"{out}/{name}")

    assert values(read_output("submissions"), "message_id", "attempt") == [
        ("m2", 0),
        ("m5", 0),
    ]
    assert values(read_output("ledger_puts.parquet"), "origin_id", "state") == [
        ("m2", "SUBMITTED"),
        ("m4", "AWAITING"),
        ("m5", "SUBMITTED"),
    ]
    assert values(read_output("deferred"), "message_id") == ["m1"]
    assert values(read_output("intake_quarantine"), "receipt_id", "reason") == [
        (5, "bad_key"),
        (5, "bad_record"),
        (6, "bad_body"),
    ]


def test_intake_submits_ready_granules_in_arrival_order_up_to_capacity(
    spark, tables, out
):
    decisions_df = job_intake(spark, tables, out, settings=TWO_SLOT_SETTINGS)
    assert values(decisions_df, "message_id", "decision", "job_name") == [
        ("m1", "DEFERRED", None),
        ("m2", "SUBMITTED", "SCN-S30-TA-2024010T154921-v2-0_0"),
        ("m4", "AWAITING", None),
        ("m5", "SUBMITTED", "SCN-S30-TB-2024010T154921-v2-0_0"),
    ]
    assert_outputs(spark, out)


def test_intake_submits_nothing_when_queue_exceeds_capacity(spark, tables):
    decisions_df = job_intake(spark, tables, settings=Settings(max_active_jobs=2))
    assert values(decisions_df, "decision") == [
        "AWAITING",
        "DEFERRED",
        "DEFERRED",
        "DEFERRED",
    ]


def test_settings_propagate_to_submission(spark, tables, out):
    settings = Settings(
        "other",
        "mask-2",
        max_active_jobs=5,
        output_bucket="results",
        debug_bucket="unused",
        product="ABC",
    )
    job_intake(spark, tables, out, settings=settings)
    [submission] = rows(spark.read.parquet(f"{out}/submissions"))
    assert (submission["job_queue"], submission["job_definition"]) == (
        "other",
        "mask-2",
    )
    assert [tuple(entry.values()) for entry in submission["environment"]] == [
        ("OUTPUT_BUCKET", "results"),
        ("GRANULE_ID", "ABC.S30.TA.2024010T154921.v2.0"),
        ("ATTEMPT", "0"),
        ("SOURCE_GRANULE_ID", make.source("TA")),
    ]


def test_intake_rerun_reuses_original_decisions_after_listings_change(
    spark, data, tables, out
):
    with stop_before_writing("ledger_puts.parquet"):
        job_intake(spark, tables, out, settings=TWO_SLOT_SETTINGS)
    write_tables(
        data, aux_objects=[make.aux_file_row(11)], queue_jobs=make.batch_job_rows(2)
    )
    for _ in range(2):
        job_intake(spark, tables, out, settings=TWO_SLOT_SETTINGS)
        assert_outputs(spark, out)


def test_first_message_only_skips_later_messages_in_delivery(spark, data, tables):
    write_tables(
        data, landing_messages=[make.landing(8, "TD", delivery_id=1, delivery_pos=1)]
    )
    assert "m8" in values(job_intake(spark, tables), "message_id")
    assert "m8" not in values(
        job_intake(spark, tables, first_message_only=True), "message_id"
    )


def test_duplicate_json_key_uses_last_value(spark, data):
    body = make.s3_notification_body("first").replace(
        '\\"size\\"', '\\"key\\": \\"last\\", \\"size\\"'
    )
    tables = write_tables(data, landing_messages=[make.receipt_row(1, body)])
    assert values(notifications_flatten(spark, tables), "object_key") == ["last"]


@pytest.mark.parametrize("table", ["submissions", "dead_letters.parquet", "ledger"])
def test_pipeline_recovers_from_failure_at_any_stage(spark, data, tables, out, table):
    failure_event = make.event(
        "e1",
        exit_code=1,
        minute=30,
        variables=make.environment(make.granule("TA"), make.source("TA")),
    )
    write_tables(data, job_events=[failure_event])
    with stop_before_writing(table):
        landing_to_ledger(spark, tables, out)
    assert_same_rows(
        landing_to_ledger(spark, tables, out),
        run_reference_sql(tables, "landing_to_ledger"),
    )
    assert values(spark.read.parquet(f"{out}/ledger_puts.parquet"), "origin_id") == [
        "e1",
        "m1",
        "m2",
        "m4",
        "m5",
    ]
    assert values(spark.read.parquet(f"{out}/submissions"), "message_id") == [
        "m1",
        "m2",
        "m5",
    ]
    assert values(spark.read.parquet(f"{out}/dead_letters.parquet"), "message_id") == [
        "e1"
    ]


def make_awaiting_puts(count):
    return [
        make.put(
            n,
            "AWAITING",
            minute=-n,
            granule_id=make.granule(f"T{n:02d}", day=10 + n % 2),
        )
        for n in range(count)
    ]


def test_promotion_submits_oldest_first_and_is_idempotent(spark, data, tables, out):
    write_tables(data, ledger_puts=make_awaiting_puts(6))
    for _ in range(2):
        decisions = [
            decision
            for _, decision in values(
                awaiting_promotion(spark, tables, out, settings=TWO_SLOT_SETTINGS),
                "granule_id",
                "decision",
            )
        ]
        assert decisions == [
            "DEFERRED",
            "AWAITING",
            "SUBMITTED",
            "AWAITING",
            "SUBMITTED",
            "AWAITING",
        ]
        for table in ("submissions", "ledger_puts.parquet"):
            output_df = spark.read.parquet(f"{out}/{table}")
            assert values(output_df, "granule_id") == [
                make.granule("T02"),
                make.granule("T04"),
            ]


def test_backfill_wave_filter_prunes_partitions(spark, data, tables, small_slices):
    write_tables(data, ledger_puts=make_awaiting_puts(64))
    wave_df = backfill_waves(spark, tables, settings=TWO_SLOT_SETTINGS).filter(
        "wave = 7"
    )
    assert values(wave_df, "plan_pos", "granule_id") == [
        (31, make.granule("T60")),
        (32, make.granule("T62")),
    ]
    assert "PartitionFilters: [isnotnull(wave" in physical_plan(wave_df)


def test_intake_promotion_and_recovery_share_capacity_without_duplicate_submissions(
    spark, data
):
    data_dir = str(data)
    settings = Settings(max_active_jobs=3)
    landings = [
        make.landing(n, f"T{n}", day=day, minute=n)
        for n, day in enumerate([10, 10, 11, 11])
    ]
    write_tables(
        data,
        landing_messages=landings,
        aux_objects=[make.aux_file_row(10)],
        queue_jobs=[],
    )
    (data / "ledger_puts.parquet").mkdir()

    def run_and_get_tiles(*jobs):
        for job in jobs:
            job(spark, data_dir, data_dir, settings=settings)
        return [
            granule.split(".")[2]
            for granule in values(
                spark.read.parquet(f"{data_dir}/submissions"), "granule_id"
            )
        ]

    assert run_and_get_tiles(lost_granule_recovery, job_intake) == ["T0", "T1"]
    write_tables(
        data,
        landing_messages=[make.landing(4, "T4", minute=4)],
        aux_objects=[make.aux_file_row(11)],
    )
    assert run_and_get_tiles(awaiting_promotion, job_intake, lost_granule_recovery) == [
        "T0",
        "T1",
        "T2",
    ]
    write_tables(data, queue_jobs=make.batch_job_rows(3, "SUCCEEDED"))
    assert run_and_get_tiles(lost_granule_recovery, awaiting_promotion, job_intake) == [
        "T0",
        "T1",
        "T2",
        "T3",
        "T4",
    ]
    assert values(ledger_current(spark, data_dir), "path_state") == ["SUBMITTED"] * 5


def test_promotion_is_ordered_after_records_with_equal_or_later_timestamps(spark, data):
    data_dir = str(data)
    landings = [make.landing(n, f"T{n % 10}", minute=n // 15) for n in range(20)]
    job_intake(
        spark,
        write_tables(data, landing_messages=landings, aux_objects=[], queue_jobs=[]),
        data_dir,
    )
    awaiting_promotion(
        spark,
        write_tables(data, aux_objects=[make.aux_file_row(10)]),
        data_dir,
        now=make.at(0),
    )
    assert values(ledger_current(spark, data_dir), "path_state") == ["SUBMITTED"] * 10


def test_put_log_orders_outcome_after_submission_with_same_timestamp(spark, data):
    tiles = [f"T{n}" for n in range(12)]
    events = [
        make.event(
            tile, variables=make.environment(make.granule(tile), make.source(tile))
        )
        for tile in tiles
    ]
    landings = [make.landing(n, tile) for n, tile in enumerate(tiles)]
    data_dir = write_tables(
        data,
        landing_messages=landings,
        job_events=events,
        aux_objects=[make.aux_file_row(10)],
        queue_jobs=[],
    )
    assert (
        values(landing_to_ledger(spark, data_dir, data_dir), "path_state")
        == ["SUCCESS"] * 12
    )
    assert values(ledger_current(spark, data_dir), "path_state") == ["SUCCESS"] * 12


def test_recovery_skips_recent_landings(spark, data):
    landings = [make.landing(1, "TA", minute=0), make.landing(2, "TB", minute=1)]
    tables = write_tables(
        data, landing_messages=landings, aux_objects=[], queue_jobs=[], ledger_puts=[]
    )
    assert values(
        lost_granule_recovery(spark, tables, now=make.at(360)), "granule_id"
    ) == [make.granule("TA")]
