"""Jobs that build the ledger from the put log."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scenebook.functions import utc
from scenebook.operators import ledger, puts, stored_ledger
from scenebook.plans.inputs import InputTables
from scenebook.plans.intake import job_intake
from scenebook.plans.monitor import job_monitor
from scenebook.plans.put_batches import MERGED_LEDGER, STORE_MIRROR, PutBatches
from scenebook.session import materialize
from scenebook.settings import DEFAULT_SETTINGS, REPORT_TIME, Settings
from scenebook.sinks import file_store, outputs
from scenebook.sinks.folders import Folder, resolve_output_folder
from scenebook.sinks.tables import BatchLog, SnapshotTable

ONE_MONTH_AGO = REPORT_TIME - timedelta(days=31)
TWO_WEEKS_AGO = REPORT_TIME - timedelta(days=14)


def _ledger_table(out: Folder) -> SnapshotTable:
    # Partition by state because most queries filter for failures.
    return SnapshotTable(
        out / outputs.LEDGER, partition_by=["path_state"], searched_by="granule_id"
    )


def ledger_current(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay all puts into the table of current records. Invalid puts are quarantined."""
    inputs = InputTables(spark, data_dir)
    table = _ledger_table(resolve_output_folder(spark, out_dir))
    return outputs.replace_with_quarantine(
        table, inputs.current_ledger(), puts.filter_invalid(inputs.table("ledger_puts"))
    )


def ledger_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    days_per_batch: int = 21,
    last_day: date = date.max,
) -> DataFrame:
    """Load the stored ledger into a table and merge the puts up to `last_day` into it, in batches of whole days.

    Each batch is logged before it is applied, so a rerun can complete an interrupted batch. Reruns read only new files
    and process the puts not yet assigned to a batch. Late-arriving puts produce the same result as if they had arrived
    on time.
    """
    batches = PutBatches(data_dir, resolve_output_folder(spark, out_dir), MERGED_LEDGER)
    batches.merge(
        InputTables(spark, data_dir, settings).stored_records(),
        days_per_batch,
        last_day,
    )
    return batches.ledger.records().drop("put_at", "job_info")


def landing_to_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run intake and monitoring with a shared put log, and build the ledger from that log."""
    out = resolve_output_folder(spark, out_dir)
    job_intake(spark, data_dir, out.path, settings=settings)
    job_monitor(spark, data_dir, out.path, settings=settings)
    put_log = BatchLog(out / outputs.PUT_LOG, "ledger").read().drop("batch", "put_id")
    records = _ledger_table(out).replace(
        ledger.build_current_records(put_log, puts.LOG_ORDER)
    )
    return records.drop("job_info")


def ledger_export_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    as_files: bool = False,
) -> DataFrame:
    """Export the current ledger in the object store's layout: a key and a JSON body per record.

    With `as_files`, each body is also written as a file at its key. Every export is a full snapshot in a new version,
    so no stale keys carry over. The `superseded` file lists older versions for the storage lifecycle rule to expire.
    Records whose ids or attempt are not valid in an object key are quarantined.
    """
    out = resolve_output_folder(spark, out_dir)
    current = materialize(InputTables(spark, data_dir).current_ledger())
    objects = stored_ledger.to_store_objects(
        current.filter(stored_ledger.has_valid_key_fields()), settings.log_prefix
    )
    exported = outputs.replace_with_quarantine(
        SnapshotTable(out / "export"),
        objects.select("key", "put_id", "logged_state", "body"),
        stored_ledger.find_invalid_key_rows(current),
    )
    superseded = [f"export/{name}" for name in (out / "export").names()[:-1]]
    superseded += [f"export_files/{name}" for name in (out / "export_files").names()]
    if as_files:
        file_store.publish(exported, out / "export_files")
    out.replace_text("superseded", "".join(f"{path}\n" for path in superseded))
    return exported


def ledger_store_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the requests that sync the stored ledger with new puts, at most one per key.

    This supports readers that still use the object store. The first run into `out_dir` mirrors the store. Each run
    applies only unprocessed puts to that mirror, so a run without new puts emits no requests, nor do records created
    and deleted between two runs. Puts that are invalid or cannot form a valid object key are quarantined.

    Execute requests in run order. Within a run, execute copies first, because their sources get overwritten or deleted.
    """
    batches = PutBatches(
        data_dir,
        resolve_output_folder(spark, out_dir),
        STORE_MIRROR,
        stored_ledger.screen,
    )
    requests = batches.sync(
        InputTables(spark, data_dir, settings).stored_records(), settings.log_prefix
    )
    return requests.read_batch(requests.numbers()[-1])


def put_log_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: datetime = TWO_WEEKS_AGO,
) -> DataFrame:
    """Compact the put log to speed up replays, dropping puts before `cutoff` that no longer affect the ledger.

    Each run writes a new version under `compacted`, which the ledger jobs can use as their `data_dir`. It produces the
    same ledger as the full log, even if more puts from `cutoff` on are added. Invalid puts are quarantined beside it.
    """
    inputs = InputTables(spark, data_dir)
    versions = resolve_output_folder(spark, out_dir) / "compacted"
    valid_puts = inputs.valid_puts()
    is_old = col("put_at") < utc.timestamp_literal(cutoff)
    retained_puts = valid_puts.filter(is_old).join(
        ledger.find_essential_puts(valid_puts.filter(is_old)), "put_id"
    )
    retained_puts = retained_puts.unionByName(
        valid_puts.filter(~is_old).withColumn("kept_as", lit("recent"))
    )
    with versions.drafting_next_version() as staging:
        staging.publish(outputs.PUT_LOG, retained_puts)
        staging.publish("quarantine", puts.filter_invalid(inputs.table("ledger_puts")))
    return (versions / Folder.version_name(versions.latest_version())).read(
        outputs.PUT_LOG
    )


def ledger_as_of(
    spark: SparkSession, data_dir: str, *, time: datetime = ONE_MONTH_AGO
) -> DataFrame:
    """Return a point-in-time snapshot of the ledger, with all puts up to and including `time` applied."""
    return ledger.build_current_records(
        InputTables(spark, data_dir)
        .valid_puts()
        .filter(col("put_at") <= utc.timestamp_literal(time))
    )


def ledger_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records deleted or moved by ledger cleanup, with the put that triggered each change."""
    return ledger.find_cleaned_records(InputTables(spark, data_dir).valid_puts())


def ledger_migrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the failure records migrated to the SUCCESS path after a success, and the record each one overwrote."""
    return ledger.find_migrations(InputTables(spark, data_dir).valid_puts())


def ledger_record_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every record with its validity interval, to support point-in-time queries of the ledger."""
    history = ledger.build_record_history(InputTables(spark, data_dir).valid_puts())
    return SnapshotTable(
        resolve_output_folder(spark, out_dir) / "ledger_history"
    ).replace(history)
