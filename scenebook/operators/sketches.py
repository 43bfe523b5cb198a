"""Approximate aggregations using sketches whose size is independent of the data distribution."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
)

from scenebook.functions import granule_ids, utc

# HyperLogLog with 2^14 registers: at most 16 kB, with a standard error of 0.8 percent.
HLL_PRECISION = 14

# Approximate quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

# A frequent-items sketch has an error of at most 3.5 * total rows / tracked items: here 1/14 of the requested share.
TRACKED_PER_SHARE = 50
MERGE_TASKS = 256


def build_daily_granule_sketches(puts: DataFrame) -> DataFrame:
    """Count valid puts and build an HLL sketch of their granule IDs, per day and state."""
    return puts.groupBy(utc.day("put_at").alias("day"), "state").agg(
        count("*").alias("puts"),
        hll_sketch_agg("granule_id", HLL_PRECISION).alias("sketch"),
    )


def estimate_distinct_granules(sketches: DataFrame) -> DataFrame:
    """Estimate distinct granules per state by merging the given sketches from `build_daily_granule_sketches`."""
    return sketches.groupBy("state").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("granules")
    )


def estimate_rolling_distinct_granules(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct granule counts per state."""
    by_day = Window.partitionBy("state").orderBy(unix_date("day"))
    windows = {"granules_week": by_day.rangeBetween(-6, 0), "granules_to_date": by_day}
    return sketches.select(
        "day",
        "state",
        "puts",
        hll_sketch_estimate("sketch").alias("granules_day"),
        *(
            hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(name)
            for name, window in windows.items()
        ),
    )


def estimate_runtime_quantiles(jobs: DataFrame) -> DataFrame:
    """Estimate wait time and runtime percentiles per platform and state."""
    durations = jobs.unpivot(
        ["platform", "state"], ["wait_ms", "run_ms"], "measure", "ms"
    ).dropna(subset="ms")
    estimates = percentile_approx("ms", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return durations.groupBy("platform", "state", "measure").agg(
        count("*").alias("jobs"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("ms").alias("max_ms"),
    )


def find_heavy_hitters(puts: DataFrame, share: float) -> DataFrame:
    """Find the granules, tiles and acquisition dates with more than `share` of the valid puts, in a single pass.

    There are no false negatives, and nothing below 0.8 * `share` is reported. Only sketches are shuffled, and they
    are merged in two stages so that no single task receives a sketch from every upstream task.
    """
    dimensions = {
        "granule": col("granule_id"),
        "tile": granule_ids.tile("granule_id"),
        "acquisition_date": granule_ids.acquisition_date("granule_id").cast("string"),
    }
    max_tracked = lit(math.ceil(TRACKED_PER_SHARE / share))
    top_k = lit(math.ceil(2 / share))
    sketches = (
        call_function("approx_top_k_accumulate", item, max_tracked).alias(name)
        for name, item in dimensions.items()
    )
    merge_bucket = (spark_partition_id() % MERGE_TASKS).alias("task")
    partial_sketches = puts.groupBy(merge_bucket).agg(
        count("*").alias("puts"), *sketches
    )
    merged = (
        partial_sketches.unpivot("puts", list(dimensions), "dimension", "sketch")
        .groupBy("dimension")
        .agg(
            F.sum("puts").alias("total_puts"),
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            ),
        )
    )
    top_items = inline(
        call_function("approx_top_k_estimate", col("sketch"), top_k)
    ).alias("value", "estimated_puts")
    is_heavy_hitter = col("estimated_puts") >= 0.9 * share * col("total_puts")
    return merged.select("dimension", top_items, "total_puts").filter(is_heavy_hitter)
