"""Date and hour spines, so that reports include periods with no activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, timestamp_seconds, unix_seconds

from scenebook.functions import utc


def days(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Return one `day` row per date from `first_day` to `last_day`, inclusive."""
    offsets = spark.range((last_day - first_day).days + 1, numPartitions=1)
    return offsets.select(date_add(lit(first_day), col("id").cast("int")).alias("day"))


def build_hourly_calendar(
    spark: SparkSession, first_day: date, last_day: date
) -> DataFrame:
    """Return one `hour_start` row per UTC hour from `first_day` to `last_day`, inclusive."""
    offsets = spark.range(((last_day - first_day).days + 1) * 24, numPartitions=1)
    start_seconds = unix_seconds(utc.start_of_day(lit(first_day)))
    return offsets.select(
        timestamp_seconds(start_seconds + col("id") * 3600).alias("hour_start")
    )
