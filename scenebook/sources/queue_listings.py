"""Timestamped listings of the batch queues."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros

from scenebook.functions import utc
from scenebook.settings import DEFAULT_SETTINGS, Settings
from scenebook.sinks.folders import Folder
from scenebook.sinks.slots import SlotPool


def publish_listing(
    out_dir: str,
    jobs: DataFrame,
    listed_at: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Publish a listing with the `queue_jobs` schema to the jobs that write to `out_dir`, whether running or not."""
    SlotPool(Folder(jobs.sparkSession, out_dir), settings).take_listing(jobs, listed_at)


def iter_listings_after(
    listings: DataFrame, cutoff: datetime
) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield the timestamp and rows of each listing in `queue_listings` taken after `cutoff`, oldest first."""
    timestamps = (
        listings.filter(col("listed_at") > utc.timestamp_literal(cutoff))
        .select(unix_micros("listed_at"))
        .distinct()
    )
    for (micros,) in sorted(timestamps.collect()):
        listed_at = utc.EPOCH + micros * utc.MICROSECOND
        yield listed_at, listings.filter(
            col("listed_at") == utc.timestamp_literal(listed_at)
        )
