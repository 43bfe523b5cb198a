"""Reports built from the daily inventories of the stored ledger."""

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from scenebook.operators import inventory, object_versions
from scenebook.settings import (
    DEFAULT_SETTINGS,
    INVENTORY_TIME,
    RETENTION_DAYS,
    Settings,
)
from scenebook.sinks.folders import Folder, resolve_output_folder
from scenebook.sinks.report_catalog import ReportCatalog
from scenebook.sinks.tables import SnapshotTable
from scenebook.sources import object_store
from scenebook.sources.inventory_reports import InventoryMirror, ReportStore
from scenebook.sources.tables import read_table

OLDEST_RETAINED_REPORT_TIME = INVENTORY_TIME - timedelta(days=RETENTION_DAYS)
SWEEP_TIME = INVENTORY_TIME - timedelta(hours=12)


def granule_processing_events(
    spark: SparkSession, data_dir: str, *, view_name: str = "granule_processing_events"
) -> DataFrame:
    """Return the latest inventory's live ledger objects with parsed key fields, and register them as a temp view."""
    events = inventory.get_processing_events(
        read_table(spark, data_dir, "ledger_inventory")
    )
    events.createOrReplaceTempView(view_name)
    return events


def reporting_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    database: str | None = None,
    table: str = "logs_s3_inventories",
    view: str = "granule_processing_events",
) -> DataFrame:
    """Publish the inventory to a catalog table, with a reporting view that later sessions can query by name.

    Returns summaries of the view 'before' the latest report is published and, from a new session, 'after'.
    Creates a new database if `database` is not set. How long the names persist depends on the session's catalog.
    """
    reports = read_table(spark, data_dir, "ledger_inventory")
    out = resolve_output_folder(spark, out_dir)
    catalog = ReportCatalog(
        out / "catalog", database or f"scenebook_{uuid.uuid4().hex}", table, view
    )
    catalog.define()
    is_latest = col("dt") == reports.agg(F.max("dt")).first()[0]

    def publish_and_summarize(
        stage: str, new_reports: DataFrame, session: SparkSession
    ) -> DataFrame:
        catalog.publish(new_reports)
        dt = session.table(catalog.table).agg(F.max("dt")).scalar().alias("dt")
        view_rows = session.table(catalog.view).select(
            "*", lit(stage).alias("stage"), dt
        )
        return SnapshotTable(out / f"view_{stage}").replace(
            view_rows.groupBy("stage", "outcome", "platform", "dt").agg(
                count("*").alias("objects"),
                count_distinct("granule_id").alias("granules"),
                F.max("last_modified_date").alias("last_modified_date"),
            )
        )

    before = publish_and_summarize("before", reports.filter(~is_latest), spark)
    return before.union(
        publish_and_summarize("after", reports.filter(is_latest), spark.newSession())
    )


def ledger_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    report_time: datetime = INVENTORY_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Build and publish an inventory of the stored ledger, and count its objects by outcome, platform and day.

    Objects are listed from `store_dir` if set, otherwise read from the `ledger_objects` table.
    """
    if store_dir:
        objects = object_store.list_objects(
            Folder(spark, store_dir), [settings.log_prefix]
        )
    else:
        objects = read_table(spark, data_dir, "ledger_objects")
    report_store = ReportStore(resolve_output_folder(spark, out_dir) / "inventories")
    dt = inventory.format_report_name(report_time)
    report_store.publish(dt, inventory.take(objects, settings))
    return inventory.build_attempts_report(
        inventory.get_processing_events(report_store.read_report(dt))
    )


def inventory_manifest_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reports_dir: str | None = None,
    start: datetime = OLDEST_RETAINED_REPORT_TIME,
    now: datetime = INVENTORY_TIME,
) -> DataFrame:
    """Read the reports from `start` to `now` using their manifests, and return the totals per report.

    If `reports_dir` is not set, the inventory table is first published as reports.
    """
    if reports_dir:
        report_store = ReportStore(Folder(spark, reports_dir))
    else:
        report_store = ReportStore(
            resolve_output_folder(spark, out_dir) / "inventories"
        )
        report_store.publish_all(read_table(spark, data_dir, "ledger_inventory"))
    return inventory.compute_report_totals(report_store.read(start, now))


def inventory_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = INVENTORY_TIME,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Add new reports to the job's inventory mirror, delete expired ones, and count rows before and after."""
    reports = read_table(spark, data_dir, "ledger_inventory")
    cutoff = inventory.format_report_name(now - timedelta(days=retention_days))
    mirror = InventoryMirror(resolve_output_folder(spark, out_dir) / "inventory")
    mirror.add_new(reports, cutoff)
    mirror.sweep(cutoff)

    before = reports.select("dt", lit(False).alias("swept"))
    after = mirror.read().select("dt", lit(True))
    return (
        before.union(after)
        .groupBy("dt", (col("dt") < cutoff).alias("expired"))
        .agg(
            count_if(~col("swept")).alias("rows_before"),
            count_if("swept").alias("rows_after"),
        )
    )


def store_version_expiry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = SWEEP_TIME,
    days: int = 1,
) -> DataFrame:
    """Free storage by expiring object versions `days` after they became noncurrent, plus orphaned delete markers.

    Object versions come from the latest inventory. Each run writes a new version under `version_sweeps`, containing
    the two-phase `delete_requests` and the retained inventory. That folder can be the next run's `data_dir`.
    Returns every object version with its lifecycle action.
    """
    reports = read_table(spark, data_dir, "ledger_inventory")
    sweeps = resolve_output_folder(spark, out_dir) / "version_sweeps"
    latest_dt = reports.agg(F.max("dt")).first()[0]
    versions = object_versions.versions(reports.filter(col("dt") == latest_dt))
    with sweeps.drafting_next_version() as staging:
        staging.publish(
            "versions",
            object_versions.with_lifecycle_action(versions, now - timedelta(days=days)),
        )
        classified = staging.read("versions")
        staging.publish(
            "delete_requests", object_versions.delete_requests(classified), ["phase"]
        )
        staging.publish(
            "ledger_inventory.parquet",
            object_versions.build_retained_inventory(classified, latest_dt),
        )
    return (sweeps / Folder.version_name(sweeps.latest_version())).read("versions")


def inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ledger objects added, removed or rewritten between consecutive reports."""
    return inventory.changes(read_table(spark, data_dir, "ledger_inventory"))


def inventory_state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the number of ledger objects per outcome across all reports."""
    return inventory.compute_outcome_trend(
        read_table(spark, data_dir, "ledger_inventory")
    )


def inventory_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest inventory with the stored ledger to measure the reporting view's lag."""
    events = inventory.get_processing_events(
        read_table(spark, data_dir, "ledger_inventory")
    )
    return inventory.find_mismatches(
        events, read_table(spark, data_dir, "ledger_objects")
    )
