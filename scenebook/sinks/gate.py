"""Admission control that enforces the active job limit."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, timestamp_micros, when

from scenebook.operators import admission
from scenebook.session import run_concurrently
from scenebook.sinks.journal import Journal
from scenebook.sinks.slots import SlotPool
from scenebook.sources.tables import read_table

# Columns that admission adds to a candidate. `listed_at` is the time of the job listing used to allocate its slot.
DECISION_COLUMNS = ("available", "decision", "job_name", "listed_at")


class AdmissionGate:
    """Admission control for one job: each batch claims slots, commits to the journal, then confirms the claim.

    A batch interrupted before its journal write is retried with the same batch ID, so it recovers its existing claim.
    """

    def __init__(self, journal: Journal, slots: SlotPool, data_dir: str):
        self.journal = journal
        self._slots = slots
        self._table = partial(read_table, journal.out.spark, data_dir)

    def resume(self) -> int:
        """Complete the last batch and return the next batch ID."""
        next_batch_id = self.journal.resume()
        self._slots.confirm(self.journal.job, next_batch_id - 1)
        return next_batch_id

    def finish(self, batch_id: int) -> bool:
        """Complete the batch and return True if it is already in the journal; otherwise return False."""
        if is_journaled := self.journal.log.has(batch_id):
            self.journal.write_outputs(batch_id)
            self._slots.confirm(self.journal.job, batch_id)
        return is_journaled

    def admit(
        self,
        batch_id: int,
        candidates: DataFrame,
        order_by: Sequence[str],
        journal_transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Commit and return admission decisions for `candidates`. `journal_transform` applies only to what is committed."""
        setup_actions = [
            partial(admission.check, candidates, self._table("aux_objects")),
            partial(
                self._slots.take_undated_listing, partial(self._table, "queue_jobs")
            ),
        ]
        (checked, ready_count), _ = run_concurrently(
            self.journal.out.spark, setup_actions
        )
        slot_state = self._slots.claim(self.journal.job, batch_id, ready_count)

        listed_at = when(
            isnotnull("job_name"),
            timestamp_micros(lit(slot_state.listed_at).cast("bigint")),
        )
        decisions = admission.decide_admission(
            checked,
            order_by,
            slot_state.granted(self.journal.job, batch_id),
            ready_count,
        )
        decisions = decisions.withColumn("listed_at", listed_at)
        self.journal.commit(
            batch_id, journal_transform(decisions) if journal_transform else decisions
        )
        self._slots.confirm(self.journal.job, batch_id)
        return decisions
