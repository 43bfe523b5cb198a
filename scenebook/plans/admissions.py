"""Admission control for jobs that submit first attempts to one output folder and so share the active job limit."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, greatest, when

from scenebook.functions import utc
from scenebook.operators import landings
from scenebook.operators.landings import ARRIVAL_ORDER, ITEM_KEY
from scenebook.plans.inputs import InputTables
from scenebook.sinks import outputs
from scenebook.sinks.folders import Folder
from scenebook.sinks.gate import DECISION_COLUMNS, AdmissionGate
from scenebook.sinks.slots import WALL_CLOCK, Clock, SlotPool
from scenebook.states import AWAITING, DEFERRED, PAIR_KEY, SUBMITTED

WAITING_ORDER = ("waiting_since", *PAIR_KEY)


class AdmissionController:
    def __init__(
        self, inputs: InputTables, output_folder: Folder, clock: Clock = WALL_CLOCK
    ):
        self.inputs = inputs
        self.out = output_folder
        self.slots = SlotPool(output_folder, inputs.settings, clock)
        self._intake = AdmissionGate(
            outputs.intake_journal(output_folder, inputs.settings),
            self.slots,
            inputs.data_dir,
        )
        self._backlog = AdmissionGate(
            outputs.backlog_journal(output_folder, inputs.settings),
            self.slots,
            inputs.data_dir,
        )

    def take_in(self, messages: DataFrame) -> None:
        """Make admission decisions for the landings that intake has not yet processed, in arrival order."""
        batch_number = self._intake.resume()
        items = landings.deduplicate_work_items(
            landings.build_work_items(
                landings.parse_messages(messages, self.inputs.settings.product)
            )
        )
        new_items = outputs.exclude_recovered(
            self._intake.journal.undecided(items, ITEM_KEY), self.out
        )
        self._intake.admit(batch_number, new_items, ARRIVAL_ORDER)

    def work_off_deferred(self) -> None:
        """Submit the landings that intake deferred, in arrival order."""
        if not self._intake.journal.log.numbers():
            return
        batch_number = self._backlog.resume()
        deferred = (
            self._intake.journal.log.read_own()
            .filter(col("decision") == DEFERRED)
            .drop(*DECISION_COLUMNS)
        )
        pending = outputs.exclude_recovered(
            self._backlog.journal.undecided(deferred, ITEM_KEY), self.out
        )
        self._backlog.admit(
            batch_number,
            pending,
            ARRIVAL_ORDER,
            lambda rows: rows.filter(col("decision") == SUBMITTED),
        )

    def landing_decisions(self) -> DataFrame:
        """Return the latest decision for each landing."""
        intake_decisions = self._intake.journal.log.read_own().filter(
            col("decision").isNotNull()
        )
        backlog = self._backlog.journal
        return (
            backlog.undecided(intake_decisions, ITEM_KEY).unionByName(
                backlog.log.read_own()
            )
            if backlog.log.numbers()
            else intake_decisions
        )

    def waiting_pairs(self) -> DataFrame:
        """Return the pairs that are AWAITING in the ledger and have no outcome."""
        state = col("path_state")
        pairs = self.inputs.current_ledger().groupBy(*PAIR_KEY)
        summary = pairs.agg(
            F.min(when(state == AWAITING, col("put_at"))).alias("waiting_since"),
            F.max("put_at").alias("last_seen_at"),
            (
                bool_and(state.isin(AWAITING, SUBMITTED)) & bool_or(state == AWAITING)
            ).alias("waits"),
        )
        return summary.filter("waits").drop("waits")

    def catch_up(
        self,
        job_name: str,
        pending: DataFrame,
        now: datetime,
        decisions_to_log: Sequence[str],
    ) -> DataFrame:
        """Make admission decisions for pairs in `waiting_since` order, and record those in `decisions_to_log`.

        Each put is timestamped `now`, or just after the pair's `last_seen_at` if that is later, so that it cleans up
        the records it supersedes.
        """
        gate = AdmissionGate(
            outputs.catch_up_journal(self.out, job_name, self.inputs.settings),
            self.slots,
            self.inputs.data_dir,
        )
        batch_number = gate.resume()
        previous_decisions = (
            gate.journal.decided(pending, WAITING_ORDER) if batch_number else None
        )
        decided_at = greatest(
            utc.add_interval("last_seen_at", timedelta(microseconds=1)),
            utc.timestamp_literal(now),
        )

        def to_journal_rows(decisions: DataFrame) -> DataFrame:
            return decisions.filter(col("decision").isin(*decisions_to_log)).withColumn(
                "decided_at", decided_at
            )

        decisions = gate.admit(
            batch_number,
            gate.journal.undecided(pending, WAITING_ORDER),
            WAITING_ORDER,
            to_journal_rows,
        )
        return (
            decisions
            if previous_decisions is None
            else decisions.unionByName(previous_decisions.select(*decisions.columns))
        )
