"""Streams that process each key once and resume a journal where batch runs or other streams left off.

Spark's state store tracks the keys, but a checkpoint cannot be seeded with initial state or change its source or
partition count. A job's stream is therefore split into *epochs*, each with its own checkpoint. An epoch starts by
loading the keys of all earlier batches from the journal into its state.

A replay skips the files of epochs that processed all their planned batches, so changing the partition count does not
reread the history. The files of an interrupted epoch are read again, as is everything in a watched folder.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scenebook.sinks.folders import Folder
from scenebook.sinks.journal import Journal
from scenebook.streaming.repeats import deduplicate_stream_ordered, deduplicate_stream
from scenebook.streaming.runner import (
    SHUFFLE_PARTITIONS_CONF,
    TriggerConfig,
    StreamRunner,
    count_planned_batches,
)

EPOCH_FILE = "term.json"
KNOWN_KEYS = "known_keys"

# Marks an epoch whose first batch may contain only the known keys.
STARTED_IDLE = "began_idle"

# Creates the input stream using the current epoch's runner.
SourceFactory = Callable[[StreamRunner], DataFrame]


@dataclass(frozen=True)
class StreamEpoch:
    folder: Folder
    first_batch: int
    partitions: int
    takes_whole_files: bool = True

    def is_finished(self, next_batch_id: int) -> bool:
        """Return whether the journal's batches before `next_batch_id` include every batch this epoch planned."""
        num_processed = next_batch_id - self.first_batch - self.folder.has(STARTED_IDLE)
        return not self.takes_whole_files and num_processed >= count_planned_batches(
            self.folder
        )


def terms(journal: Journal) -> list[StreamEpoch]:
    """Return the journal's stream epochs, oldest first. Batches before the first epoch were written by batch runs."""
    folders = (
        journal.stream_folder / f"v{version}"
        for version in journal.stream_folder.names("v")
    )
    return [
        StreamEpoch(folder, **json.loads(folder.read_text(EPOCH_FILE)))
        for folder in folders
    ]


def _load_or_start_epochs(
    journal: Journal, keys: Sequence[str], trigger: TriggerConfig
) -> list[StreamEpoch]:
    """Return all epochs, starting a new one unless the latest matches the partition count and source type of `trigger`."""
    epochs = terms(journal)
    default_partitions = (
        epochs[-1].partitions
        if epochs
        else int(journal.out.spark.conf.get(SHUFFLE_PARTITIONS_CONF))
    )
    epoch_config = {
        "partitions": trigger.partitions or default_partitions,
        "takes_whole_files": trigger.takes_whole_files,
    }
    if epochs and epochs[-1] == replace(epochs[-1], **epoch_config):
        return epochs
    first_batch = journal.finish()
    with journal.stream_folder.drafting_next_version() as staging:
        if first_batch:
            staging.publish(KNOWN_KEYS, journal.log.read().select(*keys))
        staging.write_text(
            EPOCH_FILE, json.dumps({"first_batch": first_batch, **epoch_config})
        )
    return terms(journal)


def start_deduplicated_stream(
    runner: StreamRunner,
    journal: Journal,
    source_factory: SourceFactory,
    keys: Sequence[str],
    commit: Callable[[int, DataFrame], object],
    order_by: Sequence[str] = (),
) -> StreamingQuery:
    """Start a stream that calls `commit` with the journal's next batch ID and the rows with previously unseen `keys`.

    Among duplicates within a micro-batch, the first row by `order_by` is kept.
    """
    epochs = _load_or_start_epochs(journal, keys, runner.pace)
    epoch = epochs[-1]
    finished_folders = [
        old.folder for old, new in pairwise(epochs) if old.is_finished(new.first_batch)
    ]
    trigger = replace(runner.pace, partitions=epoch.partitions)
    runner = StreamRunner(
        runner.out,
        trigger,
        home=epoch.folder,
        copies=epochs[0].folder,
        finished_homes=finished_folders,
    )
    rows = source_factory(runner)
    if epoch.first_batch:
        if not (epoch.folder.has(STARTED_IDLE) or count_planned_batches(epoch.folder)):
            epoch.folder.write_text(STARTED_IDLE, "")
        # This source has no rate limit, so all known keys arrive in the epoch's first micro-batch.
        known_keys = runner.spark.readStream.schema(
            epoch.folder.schema(KNOWN_KEYS)
        ).parquet((epoch.folder / KNOWN_KEYS).path)
        rows = rows.unionByName(known_keys, allowMissingColumns=True)

    def process_batch(batch_id: int, batch: DataFrame) -> None:
        if epoch.first_batch and batch_id == 0:
            batch = batch.join(
                epoch.folder.read(KNOWN_KEYS), list(keys), "left_anti"
            ).select(*batch.columns)
        commit(epoch.first_batch + batch_id, batch)

    deduplicated = (
        deduplicate_stream_ordered(rows, keys, order_by)
        if order_by
        else deduplicate_stream(rows, keys)
    )
    return runner.for_each_batch(journal.job, deduplicated, process_batch)
