"""Table sinks for the three write modes: append, overwrite and upsert by key.

Each table supports a single writer at a time. Append-only tables support one per writer name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    desc,
    lit,
    row_number,
    substring_index,
)

from scenebook.operators import skew
from scenebook.sinks.bucketed import (
    BucketedSnapshots,
    BucketLayout,
    parquet_lookup_options,
)
from scenebook.sinks.folders import Folder

DELETED = "deleted"

# Marks a change whose key is known to be new. It supersedes no row, so a read can safely filter it out before merging.
INSERTED = "inserted"

# More batches between compactions mean fewer rewrites, but more changes to merge into the snapshot on every read.
COMPACTION_INTERVAL = 16


class BatchLog:
    """An append-only table with one `batch=<writer>-<batch_id>` folder per append. Any Parquet reader can read it."""

    def __init__(self, folder: Folder, writer: str, partition_by: Sequence[str] = ()):
        self.folder = folder
        self.writer = writer
        self.partition_by = partition_by

    def _name(self, batch_id: int) -> str:
        return f"batch={self.writer}-{batch_id:010d}"

    def numbers(self) -> list[int]:
        """Return this writer's batch IDs, oldest first."""
        return [
            int(batch_id) for batch_id in self.folder.names(f"batch={self.writer}-")
        ]

    def has(self, batch_id: int) -> bool:
        return self.folder.has(self._name(batch_id))

    @staticmethod
    def number() -> Column:
        """Extract the batch ID from the `batch` column."""
        return substring_index("batch", "-", -1).cast("bigint")

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch, unless it already exists."""
        if not self.has(batch_id):
            self.folder.publish(self._name(batch_id), rows, self.partition_by)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.folder.read(self._name(batch_id))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read this writer's `batch_ids`, or all writers' batches by default. The `batch` column holds the batch name."""
        names = (
            self.folder.names()
            if batch_ids is None
            else [self._name(batch_id) for batch_id in batch_ids]
        )
        if not names:
            raise FileNotFoundError(f"Nothing has been written to {self.folder.path}")
        schema = self.folder.schema(names[0]).add("batch", "string")
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(f"{self.folder.path}/{name}" for name in names)).select(
            *schema.names
        )

    def read_own(self) -> DataFrame:
        """Read all rows appended by this writer."""
        return self.read(self.numbers()).drop("batch")


class SnapshotTable:
    """A table that is overwritten in full. Each version has a `v<number>` folder, and the highest is current.

    A writer deletes its own old versions except the previous one, which readers may still be using. A filter on the
    `searched_by` column reads only a few Parquet pages.
    """

    def __init__(
        self,
        folder: Folder,
        partition_by: Sequence[str] = (),
        searched_by: str | None = None,
    ):
        self.folder = folder
        self.partition_by = partition_by
        self.searched_by = searched_by

    def version(self) -> int:
        return self.folder.latest_version()

    def put(self, version: int, rows: DataFrame) -> None:
        """Publish `rows` as `version` if that is newer than the current version."""
        if version > self.version():
            self._publish(version, rows)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Publish `rows` as the next version and read them back."""
        self._publish(self.version() + 1, rows)
        return self.read()

    def _publish(self, version: int, rows: DataFrame) -> None:
        options = {}
        if self.searched_by:
            rows = rows.sortWithinPartitions(*self.partition_by, self.searched_by)
            options = parquet_lookup_options(self.searched_by)
        self.folder.publish(
            Folder.version_name(version), rows, self.partition_by, **options
        )
        self.folder.withdraw_own(keep=2)

    def read(self, version: int | None = None) -> DataFrame:
        version = self.version() if version is None else version
        if version < 0:
            raise FileNotFoundError(f"Nothing has been written to {self.folder.path}")
        return self.folder.read(Folder.version_name(version))


class KeyedTable:
    """A bucketed merge-on-read table, updated by key in numbered batches. Keys are never null.

    A batch writes only its own changes, which readers merge with the latest snapshot. Every `snapshot_every` batches,
    the changes are compacted into the affected partitions. Neither reads nor compactions shuffle the snapshot.

    A change only matches a row in the same partition and bucket, so those columns should be derived from the key. If
    they are not, move a row by deleting it from its old location. Partition values are dates, numbers or plain words.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        layout: BucketLayout | None = None,
        snapshot_every: int = COMPACTION_INTERVAL,
    ):
        self.layout = layout or BucketLayout(bucket_by=keys, sort_by=keys)
        self.snapshot_every = snapshot_every
        self._address = list(
            dict.fromkeys([*self.layout.partition_by, *self.layout.bucket_by, *keys])
        )
        self._snapshots = BucketedSnapshots(folder / "snapshots", self.layout)
        self._changes = BatchLog(folder / "changes", "change")

    def version(self) -> int:
        """Return the ID of the last applied batch, or -1 if there is none."""
        snapshot_version, pending_ids = self._versions()
        return max([snapshot_version, *pending_ids])

    def _versions(self) -> tuple[int, list[int]]:
        """Return the latest snapshot version and the IDs of the batches pending compaction."""
        snapshot_version = self._snapshots.folder.latest_version()
        return snapshot_version, [
            batch_id
            for batch_id in self._changes.numbers()
            if batch_id > snapshot_version
        ]

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert one row per key, or delete the key where the `deleted` column is true. Old batch IDs are ignored."""
        snapshot_version, pending_ids = self._versions()
        if batch_id <= max([snapshot_version, *pending_ids]):
            return
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, lit(False))
        if snapshot_version < 0:
            initial_rows = changes.filter(~col(DELETED)).drop(DELETED, INSERTED)
            num_buckets = self._snapshots.next_buckets()
            self._snapshots.publish(
                batch_id, self._snapshots.deal(initial_rows, num_buckets), num_buckets
            )
            return
        self._changes.append(
            batch_id, changes.sortWithinPartitions(*self.layout.sort_by)
        )
        if len(pending_ids) + 1 >= self.snapshot_every:
            self.fold()

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current rows. The optional `predicate` is pushed down to the snapshot scan, as are later key filters."""
        snapshot_version, pending_ids = self._versions()
        if snapshot_version < 0:
            raise FileNotFoundError(
                f"Nothing has been written to {self._snapshots.folder.path}"
            )
        predicate = lit(True) if predicate is None else predicate
        snapshot = self._snapshots.read(snapshot_version).filter(predicate)
        if not pending_ids:
            return snapshot

        changes = self._changes.read(pending_ids)
        if INSERTED in changes.columns:
            changes = changes.filter(predicate | ~col(INSERTED).eqNullSafe(True)).drop(
                INSERTED
            )
        bucketed = self._snapshots.deal(
            changes, self._snapshots.buckets(snapshot_version)
        )
        if not skew.fits_broadcast(
            changes.sparkSession, changes.count() * skew.TEXT_KEY_WEIGHT
        ):
            return self._latest(bucketed, snapshot).filter(predicate)
        # When there are few changes, a broadcast anti join avoids sorting the snapshot.
        join_condition = [
            snapshot[name].eqNullSafe(changes[name]) for name in self._address
        ]
        return (
            self._latest(bucketed)
            .filter(predicate)
            .unionByName(snapshot.join(broadcast(changes), join_condition, "left_anti"))
        )

    def candidates(self, predicate: Column) -> DataFrame:
        """Return a superset of `read` without a shuffle. It may include rows that have since been replaced or deleted."""
        snapshot_version, pending_ids = self._versions()
        rows = self._snapshots.read(snapshot_version)
        if pending_ids:
            rows = rows.union(
                self._changes.read(pending_ids)
                .filter(~col(DELETED))
                .select(*rows.columns)
            )
        return rows.filter(predicate)

    def _latest(
        self, bucketed_changes: DataFrame, snapshot: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest version of each row. Both inputs are bucketed identically, so no shuffle is needed."""
        # A union only preserves partitioning if its first input expresses it in terms of its own output columns.
        rows = bucketed_changes.toDF(*bucketed_changes.columns)
        if snapshot is not None:
            rows = rows.unionByName(
                snapshot.withColumns({"batch": lit(""), DELETED: lit(False)})
            )
        recency_rank = row_number().over(
            Window.partitionBy(*self._address).orderBy(desc("batch"))
        )
        return (
            rows.withColumn("batch", recency_rank)
            .filter(col("batch") == 1)
            .filter(~col(DELETED))
            .drop("batch", DELETED)
        )

    def fold(self) -> None:
        """Compact pending changes into a new snapshot. Only affected partitions are read, unless the bucket count changes."""
        snapshot_version, pending_ids = self._versions()
        if not pending_ids:
            return
        changes = self._changes.read(pending_ids).drop(INSERTED)
        snapshot = self._snapshots.read(snapshot_version)
        partition_cols = [col(name).cast("string") for name in self.layout.partition_by]
        num_buckets = self._snapshots.next_buckets()
        if num_buckets != self._snapshots.buckets(snapshot_version):
            snapshot, affected = self._snapshots.deal(snapshot, num_buckets), list(
                self._snapshots.places(snapshot_version)
            )
        elif partition_cols:
            affected = [
                tuple(partition)
                for partition in changes.select(*partition_cols).distinct().collect()
            ]
            partition_keys = [
                "/".join(value or "" for value in partition) for partition in affected
            ]
            snapshot = snapshot.filter(
                array_join(array(*partition_cols), "/", "").isin(partition_keys)
            )
        else:
            affected = []
        merged = self._latest(self._snapshots.deal(changes, num_buckets), snapshot)
        self._snapshots.publish(pending_ids[-1], merged, num_buckets, affected)
        self._changes.folder.withdraw_own(keep=len(pending_ids))
