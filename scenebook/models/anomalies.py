"""Anomaly detection for hourly landing and failure counts.

A *series* is one metric within one scope: the whole service, a zone, or a job definition. After the first
aggregation each series has one row per hour, so window partition sizes are bounded by the date range.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    signum,
    sqrt,
    timestamp_seconds,
    when,
)

from scenebook.functions import granule_ids, utc
from scenebook.operators import calendars
from scenebook.session import materialize
from scenebook.states import SUCCESS

SERIES_KEYS = ("metric", "scope", "value")

# Smoothing prior: an hour of day needs about this many events before its own rate outweighs the series baseline.
HOUR_PRIOR = 10

# Residuals are clipped to this value when estimating the dispersion of a series.
NOISE_LIMIT = 3.0


def _zone_hour_keys(timestamp_col: str) -> list[Column]:
    return [
        granule_ids.zone("granule_id").alias("zone"),
        utc.period_number(utc.HOUR, timestamp_col).alias("hour"),
    ]


def _aggregate_by_scope(counts: DataFrame, metric: str, scopes: list[str]) -> DataFrame:
    with_global_scope = counts.withColumn("all", lit("all"))
    unpivoted = with_global_scope.unpivot(
        ["hour", "jobs", "observed"], ["all", *scopes], "scope", "value"
    )
    hour_start = timestamp_seconds(col("hour") * 3600).alias("hour_start")
    return unpivoted.groupBy(
        lit(metric).alias("metric"), "scope", "value", hour_start
    ).agg(F.sum("jobs").alias("jobs"), F.sum("observed").alias("observed"))


def hourly_landings(
    granules: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Count landed objects per hour and series. Missing hours are zero-filled so that outages can be detected."""
    landings = granules.select(
        "message_id", "source_granule_id", "granule_id", "sent_at"
    ).distinct()
    counts = materialize(
        landings.groupBy(_zone_hour_keys("sent_at")).agg(count("*").alias("observed"))
    )
    day = utc.day(timestamp_seconds(col("hour") * 3600))
    first_seen, last_seen = counts.agg(F.min(day), F.max(day)).first()
    hours = calendars.build_hourly_calendar(
        granules.sparkSession,
        first_day or first_seen or date.max,
        last_day or last_seen or date.min,
    )
    epoch_hours = hours.agg(
        collect_list(utc.period_number(utc.HOUR, "hour_start"))
    ).scalar()
    zero_counts = (
        counts.select("zone").distinct().select("zone", explode(epoch_hours), lit(0))
    )
    return _aggregate_by_scope(
        counts.union(zero_counts).withColumn("jobs", lit(None).cast("bigint")),
        "landings",
        ["zone"],
    )


def hourly_failures(jobs: DataFrame) -> DataFrame:
    """Count completed jobs, and how many of them failed, per hour and series."""
    counts = jobs.groupBy(*_zone_hour_keys("event_time"), "job_definition").agg(
        count("*").alias("jobs"), count_if(col("state") != SUCCESS).alias("observed")
    )
    return _aggregate_by_scope(counts, "failures", ["zone", "job_definition"])


def _poisson_deviance(observed: Column, expected: Column) -> Column:
    return 2 * (
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        - observed
        + expected
    )


def score(counts: DataFrame, threshold: float) -> DataFrame:
    """Add the `expected`, `score` and `anomalous` columns.

    The expected count is the series baseline times an hour-of-day seasonal factor. Both are leave-one-out estimates,
    so a spike does not inflate its own expected count. Days with no landings are excluded, so a long outage does not
    lower the baseline. The score is the Poisson or binomial deviance residual, which can be read as a z-score even for
    small counts, and is scaled down for overdispersed series.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    hour_of_day_window = Window.partitionBy(
        *SERIES_KEYS, pmod(utc.period_number(utc.HOUR, "hour_start"), lit(24))
    )
    observed = col("observed")
    jobs = col("jobs")
    expected = col("expected")
    exposure = coalesce(jobs, lit(1))
    day_window = Window.partitionBy("metric", utc.day("hour_start"))
    in_service = F.sum(coalesce(jobs, observed)).over(day_window) > 0

    def leave_one_out_sum(value: Column, window: WindowSpec) -> Column:
        in_service_value = when(col("in_service"), value).otherwise(0)
        return F.sum(in_service_value).over(window) - in_service_value

    baseline = (leave_one_out_sum(observed, series_window) + 0.5) / (
        leave_one_out_sum(exposure, series_window) + 1
    )
    seasonal_factor = (leave_one_out_sum(observed, hour_of_day_window) + HOUR_PRIOR) / (
        baseline * leave_one_out_sum(exposure, hour_of_day_window) + HOUR_PRIOR
    )
    deviance = _poisson_deviance(observed, expected) + coalesce(
        _poisson_deviance(jobs - observed, jobs - expected), lit(0)
    )
    clipped_deviance = when(col("in_service"), least("deviance", lit(NOISE_LIMIT**2)))
    dispersion = greatest(avg(clipped_deviance).over(series_window), lit(1))
    return (
        counts.withColumn("in_service", in_service)
        .withColumn(
            "expected", least(exposure * baseline * seasonal_factor, jobs * 0.999)
        )
        .withColumn("deviance", greatest(deviance, lit(0)))
        .withColumn(
            "score", signum(observed - expected) * sqrt(col("deviance") / dispersion)
        )
        .withColumn("anomalous", F.abs("score") >= threshold)
        .drop("deviance", "in_service")
    )
