"""Approximate reports that accept a bounded error in exchange for much less data movement."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scenebook.functions import utc
from scenebook.operators import bloom, sketches
from scenebook.plans.inputs import InputTables
from scenebook.settings import DEFAULT_SETTINGS, Settings
from scenebook.sinks.folders import resolve_output_folder
from scenebook.sinks.tables import SnapshotTable
from scenebook.states import PAIR_KEY, SUCCESS

SUMMARY_TIME = datetime(2025, 3, 21, tzinfo=UTC)


def approx_distinct_granules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily granule sketches per state and estimate daily, weekly and cumulative distinct counts."""
    table = SnapshotTable(resolve_output_folder(spark, out_dir) / "granule_sketches")
    daily_sketches = table.replace(
        sketches.build_daily_granule_sketches(InputTables(spark, data_dir).valid_puts())
    )
    return sketches.estimate_rolling_distinct_granules(daily_sketches)


def approx_runtime_quantiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate wait time and runtime percentiles per platform and outcome, for setting timeouts."""
    return sketches.estimate_runtime_quantiles(
        InputTables(spark, data_dir, settings).finished_jobs()
    )


def approx_heavy_writers(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find the granules, tiles and acquisition days that account for more than `share` of all ledger writes."""
    return sketches.find_heavy_hitters(InputTables(spark, data_dir).valid_puts(), share)


def approx_already_processed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    as_of: datetime = SUMMARY_TIME,
) -> DataFrame:
    """Write a Bloom filter of the pairs that succeeded before `as_of`, and check later landings against it."""
    inputs = InputTables(spark, data_dir, settings)
    cutoff = utc.timestamp_literal(as_of)
    succeeded = inputs.valid_puts().filter(
        (col("state") == SUCCESS) & (col("put_at") < cutoff)
    )
    bloom_filter = SnapshotTable(
        resolve_output_folder(spark, out_dir) / "done_filter"
    ).replace(bloom.build(succeeded, PAIR_KEY))
    landed_pairs = (
        inputs.landed_granules()
        .filter(col("sent_at") >= cutoff)
        .select(*PAIR_KEY)
        .distinct()
    )
    return bloom.might_contain(bloom_filter, landed_pairs, PAIR_KEY, "maybe_done")
