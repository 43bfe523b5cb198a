"""Intake jobs that turn landing notifications into job submissions."""

from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from scenebook.functions import granule_ids, utc
from scenebook.operators import (
    admission,
    ancillary,
    granules,
    landings,
    progress,
    reconciliation,
)
from scenebook.plans.admissions import AdmissionController
from scenebook.plans.inputs import InputTables
from scenebook.session import run_concurrently
from scenebook.settings import DEFAULT_SETTINGS, LAST_REPORT_DAY, REPORT_TIME, Settings
from scenebook.sinks import outputs
from scenebook.sinks.folders import resolve_output_folder
from scenebook.sinks.outputs import INTAKE, PROMOTION, RECOVERY
from scenebook.sinks.tables import SnapshotTable
from scenebook.sources import queue_listings
from scenebook.sources.tables import LISTED_JOB_SCHEMA, read_table
from scenebook.states import AWAITING, PAIR_KEY, SUBMITTED

CATCH_UP_COLUMNS = (*PAIR_KEY, "waiting_since", "decision", "job_name")


def job_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    first_message_only: bool = False,
    before: datetime | None = None,
) -> DataFrame:
    """Submit a job for each landed granule whose ancillary data is available, up to the active job limit.

    Granules without ancillary data are logged as AWAITING, those over the limit go to the `deferred` table, and invalid
    input is quarantined. A rerun into the same folder processes only new input, and uses only the slots that no job
    in that folder has claimed since the queue was listed. If `before` is set, messages received from that time on are
    left for a later run. Returns all decisions made so far.
    """
    controller = AdmissionController(
        InputTables(spark, data_dir, settings), resolve_output_folder(spark, out_dir)
    )
    messages = controller.inputs.table("landing_messages").filter(
        utc.is_before("received_at", before)
    )
    controller.take_in(
        landings.first_message_per_delivery(messages)
        if first_message_only
        else messages
    )
    return controller.landing_decisions().select(
        "message_id",
        "source_granule_id",
        "granule_id",
        "received_at",
        "decision",
        "job_name",
    )


def notifications_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the double-encoded landing notifications into one row per announced object."""
    return landings.extract_announced_objects(
        read_table(spark, data_dir, "landing_messages")
    )


def landed_granules(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the source id and granule id of each announced object that is a scene."""
    return InputTables(spark, data_dir, settings).landed_granules()


def intake_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the landing messages and objects that intake cannot process, with the rejection reason."""
    parsed = landings.parse_messages(
        read_table(spark, data_dir, "landing_messages"), DEFAULT_SETTINGS.product
    )
    return SnapshotTable(
        resolve_output_folder(spark, out_dir) / "quarantined_landings"
    ).replace(landings.rejected(parsed))


def first_record_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and objects skipped if only the first message of each delivery is processed."""
    return landings.count_skipped_by_delivery(
        read_table(spark, data_dir, "landing_messages")
    )


def granule_id_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each granule id in the put log, parse it into fields and rebuild the id from them."""
    return granules.parse(
        granules.distinct_ids(read_table(spark, data_dir, "ledger_puts"))
    )


def aux_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each granule in the put log has ancillary data for its acquisition day."""
    valid_ids = granules.distinct_ids(
        read_table(spark, data_dir, "ledger_puts")
    ).filter(granule_ids.is_valid("granule_id"))
    availability = ancillary.with_availability(
        valid_ids, read_table(spark, data_dir, "aux_objects")
    )
    return availability.select(
        "granule_id",
        "acquisition_date",
        *ancillary.PRODUCTS,
        "available",
        "available_since",
    )


def aux_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2021, 1, 1),
    last_day: date = LAST_REPORT_DAY,
) -> DataFrame:
    """List the date ranges without ancillary data, and the waiting pairs that each gap blocks."""
    inputs = InputTables(spark, data_dir)
    waiting = progress.compute_pair_status(inputs.valid_puts()).filter(
        col("status") == AWAITING
    )
    return ancillary.find_coverage_gaps(
        inputs.table("aux_objects"), waiting, first_day, last_day
    )


def active_jobs_below_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    thresholds: tuple[int, ...] = (5, 200, 10_000),
) -> DataFrame:
    """Report whether each queue's active job count is below each threshold, and by how many jobs."""
    return admission.compute_queue_capacity(
        read_table(spark, data_dir, "queue_jobs"), settings.job_queue, thresholds
    )


def awaiting_promotion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Submit waiting pairs whose ancillary data has arrived by `now`, oldest first, up to the active job limit.

    Without this job, an AWAITING granule would wait indefinitely. Pairs that another job has since submitted in the
    same output folder are skipped.
    """
    controller = AdmissionController(
        InputTables(spark, data_dir, settings), resolve_output_folder(spark, out_dir)
    )
    waiting = controller.waiting_pairs()
    if (
        other_puts := outputs.read_other_jobs_puts(controller.out, PROMOTION)
    ) is not None:
        submitted = (
            other_puts.filter(col("state") == SUBMITTED)
            .groupBy(*PAIR_KEY)
            .agg(F.max("put_at").alias("submitted_at"))
        )
        waiting = waiting.join(submitted, list(PAIR_KEY), "left").filter(
            "submitted_at IS NULL OR submitted_at < last_seen_at"
        )
    return controller.catch_up(
        PROMOTION, waiting.drop("submitted_at"), now, [SUBMITTED]
    ).select(*CATCH_UP_COLUMNS)


def shared_admission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    listing_dir: str | None = None,
    listed_at: datetime = REPORT_TIME,
    now: datetime | None = None,
    origins: tuple[str, ...] = (INTAKE, PROMOTION),
) -> DataFrame:
    """Run intake and promotion concurrently under a shared job limit, draining their backlog as slots become free.

    The queue listing is the Parquet table at `listing_dir`, captured at `listed_at`. It defaults to `queue_jobs`,
    followed by each later listing in `queue_listings`. Submissions are timestamped with `now` if set, otherwise with
    the time of their listing. If `origins` names one job, only that job runs; the other may be running in a separate
    application.

    Returns each candidate with its latest decision and the time of the listing under which it was submitted.
    """
    inputs = InputTables(spark, data_dir, settings)
    controller = AdmissionController(
        inputs, resolve_output_folder(spark, out_dir), clock=lambda: now or listed_at
    )
    waiting_table = SnapshotTable(controller.out / "waiting_pairs")

    def run_intake(is_first: bool, _: datetime) -> DataFrame:
        controller.work_off_deferred()
        if is_first:
            controller.take_in(inputs.table("landing_messages"))
        return controller.landing_decisions()

    def run_promotion(is_first: bool, listing_time: datetime) -> DataFrame:
        pairs = (
            waiting_table.replace(controller.waiting_pairs())
            if is_first
            else waiting_table.read()
        )
        decisions = controller.catch_up(
            PROMOTION, pairs, now or listing_time, [SUBMITTED]
        )
        return decisions.withColumn("message_id", lit(None).cast("string"))

    if listing_dir:
        listings = [
            (listed_at, spark.read.schema(LISTED_JOB_SCHEMA).parquet(listing_dir))
        ]
    else:
        later_listings = queue_listings.iter_listings_after(
            inputs.table("queue_listings"), listed_at
        )
        listings = [(listed_at, inputs.table("queue_jobs")), *later_listings]
    handlers = {INTAKE: run_intake, PROMOTION: run_promotion}
    for index, (listing_time, listing) in enumerate(listings):
        controller.slots.take_listing(listing, listing_time)
        results = run_concurrently(
            spark,
            [partial(handlers[origin], index == 0, listing_time) for origin in origins],
        )

    columns = [
        "message_id",
        *PAIR_KEY,
        col("available").alias("ready"),
        "decision",
        "listed_at",
    ]
    labeled = (
        df.select(lit(name).alias("origin"), *columns)
        for name, df in zip(origins, results, strict=True)
    )
    return reduce(DataFrame.union, labeled)


def lost_granule_recovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    now: datetime = REPORT_TIME,
    grace_hours: int = 6,
) -> DataFrame:
    """Submit pairs that landed but are missing from the ledger, oldest first, up to the active job limit.

    This picks up granules deferred by intake once the queue has capacity. Landings within the last `grace_hours` are
    left to intake, as are those it has logged in the same output folder; intake likewise skips pairs recovered there.
    Pairs without ancillary data are logged as AWAITING so that the promotion job can pick them up.
    """
    inputs = InputTables(spark, data_dir, settings)
    out = resolve_output_folder(spark, out_dir)
    known_puts = inputs.valid_puts()
    if (other_puts := outputs.read_other_jobs_puts(out, RECOVERY)) is not None:
        known_puts = known_puts.union(other_puts.select(*known_puts.columns))
    landed_at = col("last_sent_at")
    lost = reconciliation.find_lost_granules(inputs.landed_granules(), known_puts)
    overdue = lost.filter(
        landed_at <= utc.timestamp_literal(now - timedelta(hours=grace_hours))
    )
    waiting = overdue.select(
        *PAIR_KEY, landed_at.alias("waiting_since"), landed_at.alias("last_seen_at")
    )
    return (
        AdmissionController(inputs, out)
        .catch_up(RECOVERY, waiting, now, [SUBMITTED, AWAITING])
        .select(*CATCH_UP_COLUMNS)
    )
