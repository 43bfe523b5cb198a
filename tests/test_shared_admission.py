"""Test that concurrent jobs enforce a shared limit on active jobs."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from scenebook import Settings
from scenebook.plans.intake import shared_admission
from scenebook.sinks.folders import Folder
from scenebook.sinks.slots import SlotPool
from scenebook.sources.tables import LISTED_JOB_SCHEMA
from tests import builders as make
from tests.support import rows, stop_before_writing, values, write_tables

THREE_SLOT_SETTINGS = Settings(max_active_jobs=3)
FAR_FUTURE = make.at(1e7)

# Maps each origin to the job that supplies its candidates and the timestamp column that orders them.
ORIGINS = {
    "intake": ("job_intake", "received_at"),
    "promotion": ("awaiting_promotion", "waiting_since"),
}


def test_concurrent_claims_never_allocate_a_slot_twice(spark, out):
    def claim_slots(job: str) -> int:
        slot_pool = SlotPool(Folder(spark, out), Settings(max_active_jobs=100))
        return sum(
            slot_pool.claim(job, batch_id, 3).granted(job, batch_id)
            for batch_id in range(6)
        )

    with ThreadPoolExecutor(8) as executor:
        assert sum(executor.map(claim_slots, "abcdefgh")) == 100


def test_claim_holds_slots_until_first_listing_after_confirmation(spark, out):
    slot_pool = SlotPool(Folder(spark, out), THREE_SLOT_SETTINGS, lambda: make.at(20))
    empty_listing_df = spark.createDataFrame([], LISTED_JOB_SCHEMA)

    def count_free_slots_after_listing(minute: int) -> int:
        slot_pool.take_listing(empty_listing_df, make.at(minute))
        return slot_pool.claim("other", 0, 0).free(3)

    assert [
        slot_pool.claim("job", 0, requested).granted("job", 0) for requested in (5, 2)
    ] == [3, 2]
    assert count_free_slots_after_listing(10) == 1
    slot_pool.confirm("job", 0)
    assert [count_free_slots_after_listing(minute) for minute in (5, 20, 21)] == [
        1,
        1,
        3,
    ]


@pytest.fixture
def tables(data) -> str:
    """Write five candidates per origin: four that are ready and one without ancillary data."""
    days = [10, 10, 10, 10, 11]
    return write_tables(
        data,
        landing_messages=[
            make.landing(n, f"TA{n}", day, minute=n) for n, day in enumerate(days)
        ],
        ledger_puts=[
            make.put(n, "AWAITING", granule_id=make.granule(f"TB{n}", day))
            for n, day in enumerate(days)
        ],
        aux_objects=[make.aux_file_row(10)],
        queue_jobs=[],
    )


@pytest.mark.parametrize("table", ["intake_journal", "submissions"])
def test_interrupted_job_retains_slots_and_stale_listing_releases_none(
    spark, tables, out, table
):
    def admit_and_get_submitted_tiles(listing_minute: int, *origins: str) -> list[str]:
        listing_options = {
            "listing_dir": f"{tables}/queue_jobs.parquet",
            "listed_at": make.at(listing_minute),
        }
        decisions_df = shared_admission(
            spark,
            tables,
            out,
            settings=THREE_SLOT_SETTINGS,
            origins=origins,
            **listing_options,
        )
        return [
            granule_id.split(".")[2]
            for granule_id in values(
                decisions_df.filter("decision = 'SUBMITTED'"), "granule_id"
            )
        ]

    with stop_before_writing(table):
        admit_and_get_submitted_tiles(10, "intake")
    assert admit_and_get_submitted_tiles(10, "promotion") == []
    assert admit_and_get_submitted_tiles(5, "intake", "promotion") == [
        "TA0",
        "TA1",
        "TA2",
    ]
    assert admit_and_get_submitted_tiles(20, "promotion") == ["TB0", "TB1", "TB2"]
    assert len(admit_and_get_submitted_tiles(30, "intake", "promotion")) == 8
    assert spark.read.parquet(f"{out}/submissions").count() == 8
    assert Counter(
        values(spark.read.parquet(f"{out}/ledger_puts.parquet"), "state")
    ) == {"SUBMITTED": 8, "AWAITING": 1}
