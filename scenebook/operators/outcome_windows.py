"""Windowed aggregations of job outcomes per platform."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    when,
    window,
)

from scenebook.functions import granule_ids, utc
from scenebook.operators.monitoring import RETRY
from scenebook.operators.skew import broadcast_if_small
from scenebook.states import FAILURE_NONRETRYABLE, FAILURE_RETRYABLE


def compute_failure_rates(
    outcomes: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Compute outcome counts and failure rates over sliding windows. Supports both streaming and batch input."""
    state = col("state")
    platform = granule_ids.platform("granule_id").alias("platform")
    counts = outcomes.groupBy(
        window("event_time", window_duration, slide_duration), platform
    ).agg(
        count("*").alias("outcomes"),
        count_if(state == FAILURE_RETRYABLE).alias("retryable"),
        count_if(state == FAILURE_NONRETRYABLE).alias("nonretryable"),
    )
    rate = ((col("retryable") + col("nonretryable")) / col("outcomes")).alias(
        "failure_rate"
    )
    return counts.select(
        col("window.start").alias("window_start"), *counts.columns[1:], rate
    )


def sessionize_bursts(
    interruptions: DataFrame, gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Sessionize each platform's events into bursts, which end after more than `gap` of inactivity.

    A session window would sort all of a platform's events in one task. Instead, events are assigned to time buckets
    of length `gap`. Events in the same bucket always share a burst, so only one row per bucket has to be sorted.
    """
    bucket_key = ["platform", "cell"]
    bucketed = interruptions.withColumns(
        {
            "platform": granule_ids.platform("granule_id"),
            "cell": utc.period_number(gap, "event_time"),
        }
    )
    platform_window = Window.partitionBy("platform").orderBy("cell")
    continues_burst = (
        col("first") <= utc.add_interval(lag("last").over(platform_window), gap)
    ).eqNullSafe(True)
    burst_starts = (
        bucketed.groupBy(bucket_key)
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .withColumn("opens_at", when(~continues_burst, col("first")))
        .select(
            *bucket_key, F.max("opens_at").over(platform_window).alias("burst_start")
        )
    )
    return (
        bucketed.join(broadcast_if_small(burst_starts), bucket_key)
        .groupBy("platform", "burst_start")
        .agg(
            F.max("event_time").alias("burst_end"),
            count("*").alias("events"),
            count_distinct("granule_id").alias("granules"),
            count_if(col("destination") == RETRY).alias("requeued"),
            *extra_aggs,
        )
    )
