"""Test the set-based ledger computation against a reference implementation that applies puts sequentially."""

from pathlib import Path
from random import Random

import pytest

from scenebook.functions import utc
from scenebook.operators import ledger
from scenebook.plans.ledger import (
    ledger_cleaned,
    ledger_current,
    ledger_merge,
    ledger_migrated,
    ledger_record_history,
    put_log_compaction,
)
from scenebook.sinks.folders import Folder
from scenebook.sinks.tables import SnapshotTable
from scenebook.sources.tables import read_table
from scenebook.states import (
    AWAITING,
    FAILURE_NONRETRYABLE,
    FAILURE_RETRYABLE,
    STATES,
    SUBMITTED,
    SUCCESS,
)
from tests import builders as make
from tests.support import stop_before_writing, values, write_tables

RECORD_COLUMNS = ("granule_id", "path_state", "attempt", "logged_state", "put_id")

SUPERSEDED_STATES = {
    AWAITING: [],
    SUBMITTED: [AWAITING],
    FAILURE_RETRYABLE: [SUBMITTED],
    FAILURE_NONRETRYABLE: [SUBMITTED],
    SUCCESS: [SUBMITTED, FAILURE_NONRETRYABLE, FAILURE_RETRYABLE],
}


class ReferenceLedger:
    def __init__(self, puts, slots=()):
        self.slots = {slot: {"state": slot[1], "put_id": None} for slot in slots}
        self.cleaned = []
        self.moves = []
        self.periods = {}
        for put in sorted(puts, key=lambda put: (put["put_at"], put["put_id"])):
            visible_before = self._visible()
            self._apply(put)
            for record_key in self._visible() - visible_before:
                self.periods[record_key] = (put["put_at"], None, None)
            for record_key in (visible_before - self._visible()) & self.periods.keys():
                self.periods[record_key] = (
                    self.periods[record_key][0],
                    put["put_at"],
                    put["put_id"],
                )

    def _visible(self):
        return {
            (record["put_id"], state) for (_, state, _), record in self.slots.items()
        }

    def _apply(self, put):
        granule_id = put["granule_id"]
        self.slots[granule_id, put["state"], put["attempt"]] = put
        for state in SUPERSEDED_STATES[put["state"]]:
            for slot in [
                slot for slot in self.slots if slot[:2] == (granule_id, state)
            ]:
                record = self.slots.pop(slot)
                self.cleaned.append((record["put_id"], put["put_id"]))
                if state.startswith("FAILURE"):
                    target = (granule_id, SUCCESS, slot[2])
                    self.moves.append(
                        (
                            record["put_id"],
                            put["put_id"],
                            self.slots.get(target, {}).get("put_id"),
                        )
                    )
                    self.slots[target] = record

    def records(self):
        return sorted(
            (*slot, record["state"], record["put_id"])
            for slot, record in self.slots.items()
        )


def make_random_puts(seed, count=600):
    """Generate put histories of varying length over four days, with many timestamp ties and out-of-order IDs."""
    rng = Random(seed)
    puts = []
    for put_id in rng.sample(range(count), count):
        tile = f"T{rng.choice([0, rng.randrange(5), rng.randrange(60)])}"
        ids = {"granule_id": make.granule(tile), "source_granule_id": make.source(tile)}
        puts.append(
            make.put(
                put_id,
                rng.choice(STATES),
                rng.randrange(3),
                rng.randrange(48) * 120,
                **ids,
            )
        )
    return puts


@pytest.mark.parametrize(
    ("history", "left"),
    [
        ([(AWAITING, 0), (SUBMITTED, 0)], [(SUBMITTED, 0, SUBMITTED)]),
        (
            [(AWAITING, 0), (SUBMITTED, 0), (FAILURE_RETRYABLE, 0)],
            [(FAILURE_RETRYABLE, 0, FAILURE_RETRYABLE)],
        ),
        (
            [(AWAITING, 0), (SUCCESS, 0)],
            [(AWAITING, 0, AWAITING), (SUCCESS, 0, SUCCESS)],
        ),
        (
            [(SUCCESS, 0), (SUBMITTED, 0)],
            [(SUBMITTED, 0, SUBMITTED), (SUCCESS, 0, SUCCESS)],
        ),
        (
            [(FAILURE_RETRYABLE, 0), (FAILURE_NONRETRYABLE, 1), (SUCCESS, 2)],
            [
                (SUCCESS, 0, FAILURE_RETRYABLE),
                (SUCCESS, 1, FAILURE_NONRETRYABLE),
                (SUCCESS, 2, SUCCESS),
            ],
        ),
        (
            [(FAILURE_RETRYABLE, 0), (FAILURE_NONRETRYABLE, 0), (SUCCESS, 0)],
            [(SUCCESS, 0, FAILURE_RETRYABLE)],
        ),
        (
            [(FAILURE_RETRYABLE, 0), (SUCCESS, 1), (SUCCESS, 0)],
            [(SUCCESS, 0, SUCCESS), (SUCCESS, 1, SUCCESS)],
        ),
    ],
)
def test_granule_state_transitions(spark, data, history, left):
    tables = write_tables(
        data,
        ledger_puts=[make.put(put_id, *step) for put_id, step in enumerate(history)],
    )
    assert (
        values(ledger_current(spark, tables), "path_state", "attempt", "logged_state")
        == left
    )


def test_random_histories_match_reference_ledger(spark, data, any_slices):
    puts = make_random_puts(seed=1)
    tables = write_tables(data, ledger_puts=puts)
    reference = ReferenceLedger(puts)

    assert values(ledger_current(spark, tables), *RECORD_COLUMNS) == reference.records()
    assert values(ledger_cleaned(spark, tables), "put_id", "cleaned_by") == sorted(
        reference.cleaned
    )
    assert values(
        ledger_migrated(spark, tables), "put_id", "moved_by", "replaced_put_id"
    ) == sorted(reference.moves)

    history_df = ledger_record_history(spark, tables)
    expected_periods = sorted(
        (*record_key, *period) for record_key, period in reference.periods.items()
    )
    assert (
        values(history_df, "put_id", "path_state", "valid_from", "valid_to", "ended_by")
        == expected_periods
    )
    as_of = make.at(2160)
    reference_as_of = ReferenceLedger(p for p in puts if p["put_at"] <= as_of)
    assert (
        values(
            ledger.snapshot_as_of(history_df, utc.timestamp_literal(as_of)),
            *RECORD_COLUMNS,
        )
        == reference_as_of.records()
    )


def test_invalid_puts_are_quarantined_and_interrupted_rerun_preserves_snapshot(
    spark, data, out
):
    invalid_puts = [
        make.put(2, "success"),
        make.put(3, SUCCESS, -1),
        make.put(4, SUCCESS, source_granule_id=None),
        make.put(5, None, granule_id=None),
    ]
    tables = write_tables(data, ledger_puts=[make.put(1, SUBMITTED), *invalid_puts])
    table = SnapshotTable(Folder(spark, out) / "ledger")

    ledger_current(spark, tables, out)
    quarantined = values(
        SnapshotTable(Folder(spark, out) / "ledger_quarantine").read(),
        "put_id",
        "reason",
    )
    assert quarantined == [
        (2, "bad_state"),
        (3, "bad_attempt"),
        (4, "no_source"),
        (5, "bad_granule_id"),
    ]
    assert list(Path(out).glob("ledger/v*/path_state=SUBMITTED"))

    write_tables(data, ledger_puts=[make.put(6, SUCCESS)])
    with stop_before_writing("ledger"):
        ledger_current(spark, tables, out)
    assert values(table.read(), "put_id") == [1]
    ledger_current(spark, tables, out)
    assert values(table.read(), "put_id") == [6]


def test_merge_applies_same_day_and_late_arriving_puts(spark, data, out):
    rng = Random(6)
    slots = {
        (f"T{rng.randrange(5)}", rng.choice(STATES), rng.randrange(3))
        for _ in range(30)
    }
    write_tables(
        data,
        ledger_objects=[
            make.stored(state, attempt, tile) for tile, state, attempt in slots
        ],
    )
    initial_slots = [
        (make.granule(tile), state, attempt) for tile, state, attempt in slots
    ]
    incoming_puts = sorted(
        make_random_puts(7, 200),
        key=lambda put: put["put_at"].timestamp() + rng.uniform(0, 2 * 86_400),
    )
    for start, end in [(0, 120), (120, 180), (180, 200)]:
        merged_df = ledger_merge(
            spark, write_tables(data, ledger_puts=incoming_puts[start:end]), out
        )
        assert (
            values(merged_df, *RECORD_COLUMNS)
            == ReferenceLedger(incoming_puts[:end], initial_slots).records()
        )


def test_log_compaction_preserves_ledger_and_is_idempotent(spark, data, out):
    puts = make_random_puts(seed=8)
    cutoff = make.at(4080)
    retained_ids = values(
        put_log_compaction(
            spark, write_tables(data, ledger_puts=puts), out, cutoff=cutoff
        ),
        "put_id",
    )
    assert {put["put_id"] for put in puts if put["put_at"] >= cutoff} < set(
        retained_ids
    ) and len(retained_ids) < 400
    [compacted_dir] = map(str, Path(out).glob("compacted/v*"))
    assert (
        values(ledger_current(spark, compacted_dir), *RECORD_COLUMNS)
        == ReferenceLedger(puts).records()
    )
    assert (
        values(put_log_compaction(spark, compacted_dir, cutoff=cutoff), "put_id")
        == retained_ids
    )
