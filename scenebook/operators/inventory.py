"""Inventory reports: the object store's daily listings of the ledger's files."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    stack,
    when,
)

from scenebook.functions import ledger_keys, utc
from scenebook.operators.skew import broadcast_if_small
from scenebook.settings import Settings

# Timestamp format of a report's `dt` partition value.
REPORT_TIME_FORMAT = "%Y-%m-%d-%H-%M"


def format_report_name(report_time: datetime) -> str:
    return utc.to_utc(report_time).strftime(REPORT_TIME_FORMAT)


def is_live() -> Column:
    """Return whether a row is an object's latest version and not a delete marker. May be null if a flag is null."""
    return col("is_latest") & ~col("is_delete_marker")


def take(objects: DataFrame, settings: Settings) -> DataFrame:
    """Build a new inventory report from an object listing with `key` and `last_modified` columns."""
    return objects.filter(
        col("key").startswith(ledger_keys.folder(settings.log_prefix))
    ).select(
        lit(settings.ledger_bucket).alias("bucket"),
        "key",
        lit(None).cast("string").alias("version_id"),
        lit(True).alias("is_latest"),
        lit(False).alias("is_delete_marker"),
        col("last_modified").alias("last_modified_date"),
    )


def _key_fields() -> dict[str, Column]:
    return {
        name: F.expr(expr)
        for name, expr in ledger_keys.lenient_field_exprs("key").items()
    }


def get_processing_events(inventory: DataFrame) -> DataFrame:
    """Return the live objects in the latest report, with the fields parsed from their keys.

    The latest `dt` is a scalar subquery, which Spark evaluates first and then uses for partition pruning.
    """
    latest_objects = inventory.filter(
        (col("dt") == inventory.select(F.max("dt")).scalar()) & is_live()
    )
    fields = (expr.alias(name) for name, expr in _key_fields().items())
    return latest_objects.select(*fields, "last_modified_date", "key")


def build_attempts_report(events: DataFrame) -> DataFrame:
    """Aggregate the output of `get_processing_events` by outcome, platform and acquisition date."""
    return events.groupBy("outcome", "platform", "acquisition_date").agg(
        count("*").alias("objects"),
        count_distinct("granule_id").alias("granules"),
        F.max("attempt").alias("max_attempt"),
        F.max("last_modified_date").alias("last_modified_date"),
    )


def compute_report_totals(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy("dt").agg(
        count("*").alias("listed"),
        count_if(is_live()).alias("live"),
        count_if("is_delete_marker").alias("delete_markers"),
        count_distinct("key").alias("distinct_keys"),
        F.max("last_modified_date").alias("last_modified_date"),
    )


def _number_reports(inventory: DataFrame) -> DataFrame:
    """Return one row per report with its `dt`, 1-based `number`, `previous_dt` and `next_dt`."""
    window = Window.orderBy("dt")
    numbered = (
        inventory.select("dt")
        .distinct()
        .withColumns(
            {
                "number": row_number().over(window),
                "previous_dt": lag("dt").over(window),
                "next_dt": lead("dt").over(window),
            }
        )
    )
    return broadcast_if_small(numbered)


def changes(inventory: DataFrame) -> DataFrame:
    """Return the keys added, removed or rewritten between consecutive reports.

    Each live row is the new side of its own report's diff and the old side of the next, so a single aggregation
    computes every diff.
    """
    diff_sides = stack(
        lit(2), "dt", "previous_dt", lit(True), "next_dt", "dt", lit(False)
    )
    stacked = (
        inventory.filter(is_live())
        .join(_number_reports(inventory), "dt")
        .select(
            "key", "last_modified_date", diff_sides.alias("dt", "previous_dt", "is_new")
        )
        .dropna(subset=["dt", "previous_dt"])
    )
    is_new = col("is_new")
    modified_at = col("last_modified_date")
    compared = stacked.groupBy("dt", "key", "previous_dt").agg(
        bool_and(is_new).alias("added"),
        bool_and(~is_new).alias("removed"),
        F.max(when(~is_new, modified_at)).alias("old_modified"),
        F.max(when(is_new, modified_at)).alias("new_modified"),
    )
    change_type = (
        when(col("added"), "added")
        .when(col("removed"), "removed")
        .when(col("old_modified") != col("new_modified"), "rewritten")
    )
    labelled = compared.select(
        "dt",
        "key",
        "previous_dt",
        change_type.alias("change"),
        "old_modified",
        "new_modified",
    )
    return labelled.filter(col("change").isNotNull())


def compute_outcome_trend(inventory: DataFrame) -> DataFrame:
    """Count live objects and granules per report and outcome, with the change in objects since the previous report."""
    fields = _key_fields()
    counts = (
        inventory.filter(is_live())
        .select("dt", "key")
        .distinct()
        .groupBy("dt", fields["outcome"].alias("outcome"))
        .agg(
            count("*").alias("objects"),
            count_distinct(fields["granule_id"]).alias("granules"),
        )
        .filter(col("outcome").isNotNull())
    )
    counts = broadcast_if_small(counts)
    reports = _number_reports(inventory)
    report_numbers = explode(sequence(lit(1), lit(reports.count()))).alias("number")
    grid = (
        counts.select("outcome")
        .distinct()
        .select("outcome", report_numbers)
        .join(reports, "number")
    )
    zero_filled = (
        grid.select("dt", "outcome").join(counts, ["dt", "outcome"], "left").fillna(0)
    )
    previous_count = lag("objects").over(Window.partitionBy("outcome").orderBy("dt"))
    return zero_filled.withColumn("objects_change", col("objects") - previous_count)


def find_mismatches(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Reconcile the output of `get_processing_events` with the stored objects and return the mismatched keys."""
    listed = events.groupBy("key").agg(
        F.max("last_modified_date").alias("listed_modified"), lit(True).alias("listed")
    )
    stored = objects.select(
        "key", col("last_modified").alias("stored_modified"), lit(True).alias("stored")
    )
    mismatch_type = (
        when(col("listed").isNull(), "not_listed")
        .when(col("stored").isNull(), "not_stored")
        .when(
            ~col("listed_modified").eqNullSafe(col("stored_modified")), "time_differs"
        )
    )
    compared = listed.join(stored, "key", "full").select(
        "key", mismatch_type.alias("difference"), "listed_modified", "stored_modified"
    )
    return compared.filter(col("difference").isNotNull())
