"""Read tables as streams and start streaming queries on them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from scenebook.session import materialize, with_options
from scenebook.sinks.folders import Folder
from scenebook.sinks.journal import CHECKPOINTS_DIR
from scenebook.sources import event_feed, file_systems
from scenebook.sources.arrivals import IncrementalSource
from scenebook.sources.tables import SCHEMAS, table_path
from scenebook.streaming.replay import BATCH_FILES, SLICE, Replay, batch_size

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

ROCKSDB_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config on startup, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger mode and micro-batch size limits for a streaming job. The limits apply regardless of backlog size.

    By default, a run replays a table's new data and stops. Each batch has at most `rows_per_batch` rows, even if that
    splits a file, and is made smaller if needed to produce `replay_batches` batches. With `watch`, the table is a
    directory that receives new files: a run reads them whole, up to `bytes_per_batch` per batch but always at least one
    file, and stops. With `continuous`, the run keeps polling for new files every `interval`.

    `partitions` is the number of state partitions and defaults to the shuffle partition count of the job's first run.
    Intake, monitoring, requeueing and the event archive can resume with a different count; other jobs keep the original.
    """

    watch: bool = False
    continuous: bool = False
    interval: str = "1 minute"
    rows_per_batch: int = 1_000_000
    bytes_per_batch: int = 256 << 20
    replay_batches: int = 3
    partitions: int | None = None

    @property
    def takes_whole_files(self) -> bool:
        return self.watch or self.continuous


REPLAY_TRIGGER = TriggerConfig()


def count_planned_batches(home: Folder) -> int:
    """Return the number of replay batches planned by runners that use this `home`."""
    return len(home.find(f"replay/*/batches/v*/{BATCH_FILES}"))


class StreamRunner:
    """Runs streaming queries, storing checkpoints alongside outputs in `out` so both are retained or lost together.

    `home` is the directory under `out` for checkpoints and batch plans, and defaults to `out`. It also holds copies of
    the input, unless several homes share them through `copies`. Replays skip data already planned in `finished_homes`.
    """

    def __init__(
        self,
        out: Folder,
        pace: TriggerConfig = REPLAY_TRIGGER,
        home: Folder | None = None,
        copies: Folder | None = None,
        finished_homes: Sequence[Folder] = (),
    ):
        self.spark = out.spark
        self.out = out
        self.pace = pace
        self._home = home or out
        self._copies = copies or self._home
        self._finished_homes = finished_homes

    def read_table(
        self, data_dir: str, table: str, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Read an input table as a stream, oldest files first. Replaying with `order_by` requires a sorted copy.

        On a file system that only Spark can access, a replay reads whole files, as in watch mode.
        """
        if self.pace.takes_whole_files:
            return self.read_folder(
                Folder(self.spark, table_path(data_dir, table)), SCHEMAS[table]
            )
        copy_dir = self._copies / f"replay/{table}"
        parent = Folder(self.spark, data_dir)
        name = f"{table}.parquet"
        file_order = ["modified_ms", "file"]
        if order_by:
            parent = copy_dir
            name = "sorted"
            file_order = ["file"]
            self._copy_new_rows(
                data_dir,
                table,
                copy_dir / name,
                lambda df: df.orderBy(*order_by).write.format("parquet"),
            )

        if (filesystem := file_systems.get_executor_filesystem(parent)) is None:
            # Use a glob pattern so that the path can also refer to a single file.
            return self.read_folder(parent / f"{{{name}}}", SCHEMAS[table])
        plan_dir, *finished_plan_dirs = (
            home / f"replay/{table}/batches"
            for home in (self._home, *self._finished_homes)
        )
        replay = Replay(parent, name, filesystem, plan_dir)
        replay.plan_new_files(
            self.pace.rows_per_batch,
            self.pace.replay_batches,
            file_order,
            finished_plan_dirs,
        )
        slices_df = (
            self._reader(maxFilesPerTrigger=1).schema(SLICE).parquet(replay.plan.path)
        )
        return replay.rows(slices_df, SCHEMAS[table])

    def read_feed(self, data_dir: str, feed_dir: str | None) -> DataFrame:
        """Stream the JSON event lines in `feed_dir`, or replay the event table as JSON lines if it is not set."""
        if feed_dir:
            return self._reader(maxBytesPerTrigger=self.pace.bytes_per_batch).text(
                feed_dir
            )
        feed = self._copies / "replay/job_events/feed"
        self._copy_new_rows(data_dir, "job_events", feed, event_feed.writer)
        max_bytes = batch_size(
            feed.size(), self.pace.bytes_per_batch, self.pace.replay_batches
        )
        return self._reader(maxBytesPerTrigger=max_bytes).text(feed.path)

    def _copy_new_rows(
        self,
        data_dir: str,
        table: str,
        target_dir: Folder,
        make_writer: Callable[[DataFrame], DataFrameWriter],
    ) -> None:
        """Append rows from the table's new files to `target_dir`, writing at most one batch per file.

        An interrupted run may cause rows to be appended twice.
        """
        target_dir.create()
        if source := IncrementalSource(
            Folder(self.spark, f"{target_dir.path}_sources"), data_dir, table
        ):
            max_records = batch_size(
                source.rows().count(),
                self.pace.rows_per_batch,
                self.pace.replay_batches,
            )
            with target_dir.drafting_next_version() as staging_dir:
                make_writer(source.rows()).option(
                    "maxRecordsPerFile", max_records
                ).save(staging_dir.path)
                staging_dir.stamp_in_name_order("part-*")
            source.acknowledge()

    def read_folder(self, folder: Folder, schema: str) -> DataFrame:
        """Stream Parquet files from `folder` and its subdirectories."""
        return (
            self._reader(maxBytesPerTrigger=self.pace.bytes_per_batch)
            .schema(schema)
            .parquet(folder.path)
        )

    def _reader(self, **rate_limits: int) -> DataStreamReader:
        # By default, Spark ignores files that are a week older than the newest file it has seen.
        return self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d", **rate_limits
        )

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start or resume the query `name`.

        None of these jobs drop late rows, so there is no watermark to bound the state. State is stored off-heap in
        RocksDB unless the session configures another state store provider.
        """
        options = {
            option: self.spark.conf.get(option, value)
            for option, value in ROCKSDB_OPTIONS.items()
        }
        if self.pace.partitions:
            options[SHUFFLE_PARTITIONS_CONF] = str(self.pace.partitions)
        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.continuous
            else {"availableNow": True}
        )
        checkpoint = f"{self._home.path}/{CHECKPOINTS_DIR}/{name}"
        with _QUERY_START_LOCK, with_options(self.spark, options):
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )

    def for_each_batch(
        self, name: str, stream_df: DataFrame, handler: Callable[[int, DataFrame], None]
    ) -> StreamingQuery:
        """Call `handler` with each batch's ID and its new or updated rows. A restart may redeliver a batch."""
        may_be_retry = self._home.has(f"{CHECKPOINTS_DIR}/{name}")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal may_be_retry
            # Handlers skip batches they already wrote, but Spark only commits state if the batch is computed.
            handler(batch_id, materialize(batch_df) if may_be_retry else batch_df)
            may_be_retry = False

        return self.start(
            name, stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        )


def collect_time_literal(df: DataFrame, agg_expr: Column) -> Column | None:
    """Eagerly evaluate a timestamp aggregate as a literal so later scans can skip files. Return None if it is null."""
    micros = df.agg(unix_micros(agg_expr)).first()[0]
    return None if micros is None else timestamp_micros(lit(micros))


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()
