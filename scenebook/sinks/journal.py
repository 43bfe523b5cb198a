"""Exactly-once writes to multiple outputs."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from scenebook.session import run_concurrently
from scenebook.sinks.folders import Folder
from scenebook.sinks.tables import BatchLog

# Subfolder of the output folder that holds streaming checkpoints.
CHECKPOINTS_DIR = "checkpoints"

OutputTransforms = Mapping[str, Callable[[DataFrame], DataFrame]]


def journal_name(job: str) -> str:
    return f"{job}_journal"


class Journal:
    """Write-ahead log of a job's decisions, from which all of its outputs are derived.

    Each batch of decisions is persisted first, and every output is derived from it under the same batch ID. An
    interrupted job therefore resumes with its original decisions, even if its input has changed.

    Each entry in `stages` maps output table names to their transforms. A stage completes before the next begins.
    If the decisions are themselves the job's output, pass that table as `log`.
    """

    def __init__(
        self,
        out: Folder,
        job: str,
        stages: Sequence[OutputTransforms],
        log: BatchLog | None = None,
    ):
        self.out = out
        self.job = job
        self.stages = stages
        self.log = log or BatchLog(out / journal_name(job), job)
        self.stream_folder = out / f"{CHECKPOINTS_DIR}/{job}"

    def output(self, name: str) -> BatchLog:
        return BatchLog(self.out / name, self.job)

    def written(self, name: str) -> DataFrame:
        """Read the rows that this job has appended to an output, including the `batch` column."""
        return self.output(name).read(self.output(name).numbers())

    def commit(self, batch_id: int, decisions: DataFrame) -> None:
        """Idempotently write a batch to the journal and its outputs, skipping completed writes."""
        self.log.append(batch_id, decisions)
        self.write_outputs(batch_id)

    def write_outputs(self, batch_id: int) -> None:
        decisions = self.log.read_batch(batch_id)
        for stage in self.stages:
            logs = ((self.output(name), transform) for name, transform in stage.items())
            writes = [
                partial(log.append, batch_id, transform(decisions))
                for log, transform in logs
                if not log.has(batch_id)
            ]
            run_concurrently(self.out.spark, writes)

    def finish(self) -> int:
        """Complete the last batch and return the next batch ID."""
        batch_ids = self.log.numbers()
        if not batch_ids:
            return 0
        self.write_outputs(batch_ids[-1])
        return batch_ids[-1] + 1

    def resume(self) -> int:
        """Like `finish`, for batch runs. Fails if a streaming checkpoint exists, as its state would miss the new batches."""
        if self.stream_folder.names():
            raise ValueError(
                f"{self.out.path} belongs to the streaming form of {self.job}"
            )
        return self.finish()

    def undecided(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose key is not yet in the journal."""
        return (
            df.join(self.log.read(), list(keys), "left_anti")
            if self.log.numbers()
            else df
        )

    def decided(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the journaled decisions whose key appears in `df`."""
        return self.log.read().join(df, list(keys), "left_semi")

    def commit_new(self, decisions: DataFrame, keys: Sequence[str]) -> None:
        """Commit only the decisions whose key is not yet in the journal."""
        self.commit(self.resume(), self.undecided(decisions, keys))
