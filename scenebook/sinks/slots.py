"""Tracks the batch queue's free slots across jobs that may run concurrently.

Queue listings lag behind the service's own submissions, so the free slots are the spare capacity in the latest listing
minus the slots *claimed* since it was taken. A job claims slots for a batch before deciding what to submit, and confirms
the claim once the batch's submissions are written. An unconfirmed claim stays reserved regardless of new listings. A
confirmed claim counts until a listing is taken after its confirmation.

The listing and claims are stored in a small, versioned `SlotState` with optimistic concurrency control. Each update
publishes the next version, which only one writer can do; the others read that version and retry. There are no locks,
so a crashed job never blocks other jobs.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import partial
from typing import Self
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, xxhash64, zeroifnull

from scenebook.functions import utc
from scenebook.operators import admission
from scenebook.settings import Settings
from scenebook.sinks.folders import Folder

SLOT_STATE_FILE = "book.json"

Clock = Callable[[], datetime]
WALL_CLOCK: Clock = partial(datetime.now, UTC)


@dataclass(frozen=True)
class SlotClaim:
    job: str
    batch: int
    slots: int
    confirmed_at: int | None = None


@dataclass(frozen=True)
class SlotState:
    """The latest listing and the claims. A listing has either `listed_at` or a `checksum`. Times are epoch microseconds."""

    active_jobs: int = 0
    listed_at: int | None = None
    checksum: str | None = None
    claims: tuple[SlotClaim, ...] = ()

    @classmethod
    def parse(cls, text: str) -> Self:
        fields = json.loads(text)
        return cls(
            **fields
            | {"claims": tuple(SlotClaim(**claim) for claim in fields["claims"])}
        )

    def free(self, cap: int) -> int:
        return max(
            0, cap - self.active_jobs - sum(claim.slots for claim in self.claims)
        )

    def granted(self, job: str, batch_id: int) -> int:
        return sum(
            claim.slots
            for claim in self.claims
            if (claim.job, claim.batch) == (job, batch_id)
        )

    def keeping(self, predicate: Callable[[SlotClaim], bool]) -> Self:
        return replace(self, claims=tuple(filter(predicate, self.claims)))


class SlotPool:
    """Allocates the slots of `settings.job_queue` among jobs that write to `out`. `clock` timestamps their submissions."""

    def __init__(self, out: Folder, settings: Settings, clock: Clock = WALL_CLOCK):
        self._folder = out / f"slots/queue={quote(settings.job_queue, safe='')}"
        self._settings = settings
        self._clock = clock

    def take_listing(self, jobs: DataFrame, listed_at: datetime) -> None:
        """Record a listing with the `queue_jobs` schema, unless the stored listing is at least as recent."""
        listed_micros = utc.to_epoch_micros(listed_at)
        active_jobs = jobs.filter(admission.counts_against_cap(self._settings)).count()

        def apply_listing(state: SlotState) -> SlotState:
            if state.listed_at is not None and state.listed_at >= listed_micros:
                return state
            unlisted = state.keeping(
                lambda claim: claim.confirmed_at is None
                or claim.confirmed_at >= listed_micros
            )
            return SlotState(
                active_jobs, listed_at=listed_micros, claims=unlisted.claims
            )

        self._change(apply_listing)

    def take_undated_listing(self, read_jobs: Callable[[], DataFrame]) -> None:
        """Fall back to an undated listing until a dated one arrives, treating it as taken when its content is first seen."""
        if self._read(self._folder.latest_version()).listed_at is not None:
            return
        jobs = read_jobs()
        checksum_expr = zeroifnull(
            F.sum(xxhash64(*jobs.columns).cast("decimal(38)"))
        ).cast("string")
        active_jobs, checksum = jobs.agg(
            count_if(admission.counts_against_cap(self._settings)), checksum_expr
        ).first()

        def apply_listing(state: SlotState) -> SlotState:
            if state.listed_at is not None or state.checksum == checksum:
                return state
            return SlotState(
                active_jobs,
                checksum=checksum,
                claims=state.keeping(lambda claim: claim.confirmed_at is None).claims,
            )

        self._change(apply_listing)

    def claim(self, job: str, batch_id: int, requested_slots: int) -> SlotState:
        """Claim up to `requested_slots` free slots, replacing any earlier claim for the same batch."""

        def upsert_claim(state: SlotState) -> SlotState:
            others = state.keeping(
                lambda claim: (claim.job, claim.batch) != (job, batch_id)
            )
            slots = min(requested_slots, others.free(self._settings.max_active_jobs))
            return (
                replace(
                    others, claims=(*others.claims, SlotClaim(job, batch_id, slots))
                )
                if slots
                else others
            )

        return self._change(upsert_claim)

    def confirm(self, job: str, last_batch_id: int) -> None:
        """Mark the job's batches up to and including `last_batch_id` as submitted."""

        def confirm_claims(state: SlotState) -> SlotState:
            now = max(utc.to_epoch_micros(self._clock()), state.listed_at or 0)

            def confirm_if_submitted(claim: SlotClaim) -> SlotClaim:
                should_confirm = (
                    claim.job == job
                    and claim.batch <= last_batch_id
                    and claim.confirmed_at is None
                )
                return replace(claim, confirmed_at=now) if should_confirm else claim

            return replace(state, claims=tuple(map(confirm_if_submitted, state.claims)))

        self._change(confirm_claims)

    def _read(self, version: int) -> SlotState:
        if version < 0:
            return SlotState()
        return SlotState.parse(
            self._folder.read_text(f"{Folder.version_name(version)}/{SLOT_STATE_FILE}")
        )

    def _change(self, update: Callable[[SlotState], SlotState]) -> SlotState:
        while True:
            version = self._folder.latest_version()
            current = self._read(version)
            if (updated := update(current)) == current:
                return updated
            try:
                with self._folder.drafting(Folder.version_name(version + 1)) as staging:
                    staging.write_text(SLOT_STATE_FILE, json.dumps(asdict(updated)))
                return updated
            except FileExistsError:
                if self._folder.latest_version() == version:
                    raise
