"""Ancillary data: a granule can only be processed once the atmosphere file of its acquisition day has arrived."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    lit,
    regexp_extract,
    row_number,
    unix_date,
)

from scenebook.functions import granule_ids
from scenebook.operators import calendars

# Each day's files have the key prefix {FOLDER}/{YYYY}/{product}.A{YYYYDDD}. Either product is sufficient.
FOLDER = "lasrc_aux/LADS"
PRODUCTS = {"has_vj104": "VJ104ANC", "has_vnp04": "VNP04ANC"}

_KEY = rf"^{FOLDER}/([0-9]{{4}})/({'|'.join(PRODUCTS.values())})\.A(?=\1)({granule_ids.YEAR_DAY_PATTERN})"


def filter_usable_files(listing: DataFrame) -> DataFrame:
    """Keep files with a valid ancillary key. Parsing the date from the key turns a prefix search into an equi-join."""
    return listing.filter(col("key").rlike(_KEY)).select(
        granule_ids.parse_year_day(regexp_extract("key", _KEY, 3)).alias(
            "acquisition_date"
        ),
        regexp_extract("key", _KEY, 2).alias("product"),
        "last_modified",
    )


def get_covered_days(listing: DataFrame) -> DataFrame:
    """Return one row per day that has a file. The calendar bounds the row count, so it is safe to broadcast."""
    return (
        filter_usable_files(listing)
        .groupBy("acquisition_date")
        .agg(
            *(
                bool_or(col("product") == product).alias(flag)
                for flag, product in PRODUCTS.items()
            ),
            F.min("last_modified").alias("available_since"),
        )
    )


def with_availability(granules: DataFrame, listing: DataFrame) -> DataFrame:
    """Add the acquisition date, a flag per product, `available` and `available_since` to rows with a granule id."""
    with_date = granules.withColumn(
        "acquisition_date", granule_ids.acquisition_date("granule_id")
    )
    covered_days = get_covered_days(listing).withColumn("available", lit(True))
    return with_date.join(broadcast(covered_days), "acquisition_date", "left").fillna(
        False, [*PRODUCTS, "available"]
    )


def find_coverage_gaps(
    listing: DataFrame, waiting_pairs: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Find date ranges with no ancillary file, and count the waiting pairs and tiles that each gap blocks."""
    all_days = calendars.days(listing.sparkSession, first_day, last_day).toDF(
        "acquisition_date"
    )
    missing_days = all_days.join(
        broadcast(get_covered_days(listing)), "acquisition_date", "left_anti"
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    # The date range bounds the size of these windows and the broadcast.
    gap_id = unix_date("acquisition_date") - row_number().over(
        Window.orderBy("acquisition_date")
    )
    gap_days = missing_days.withColumn("stretch", gap_id).select(
        "acquisition_date",
        F.min("acquisition_date")
        .over(Window.partitionBy("stretch"))
        .alias("gap_start"),
    )
    blocked_counts = (
        waiting_pairs.join(broadcast(gap_days), "acquisition_date")
        .groupBy("gap_start")
        .agg(
            count("*").alias("waiting_pairs"),
            count_distinct("tile").alias("waiting_tiles"),
        )
    )
    gaps = gap_days.groupBy("gap_start").agg(
        F.max("acquisition_date").alias("gap_end"), count("*").cast("int").alias("days")
    )
    return gaps.join(broadcast(blocked_counts), "gap_start", "left").fillna(0)
