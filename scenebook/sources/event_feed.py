"""Reads and writes job events in the event bus's delivery format: JSON Lines files with one event per line."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, try_variant_get, when

from scenebook.functions import strict_json, utc
from scenebook.functions.columns import with_columns_once
from scenebook.sources.tables import JOB_DETAIL_SCHEMA

# Maps column names to feed field names where they differ.
FEED_FIELD_NAMES = {
    "event_id": "id",
    "event_time": "time",
    "detail_type": "detail-type",
    "cloud_region": "region",
}

FEED_SCHEMA = (
    "struct<id: string, time: timestamp, source: string, `detail-type`: string, account: string, region: string, "
    f"resources: array<string>, detail: {JOB_DETAIL_SCHEMA}>"
)

# The fields required for a line to be a valid event.
IDENTITY_SCHEMA = "struct<id: string, time: timestamp>"


def writer(events: DataFrame) -> DataFrameWriter:
    """Return a writer that serializes `events` in the feed format."""
    return (
        events.withColumnsRenamed(FEED_FIELD_NAMES)
        .write.format("json")
        .options(**utc.JSON_OPTIONS)
    )


def prefilter_by_keywords(lines: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Keep the lines that may contain one of the plain-text `keywords`, without parsing them.

    Lines with a Unicode escape are kept too, as that is the only other way JSON can encode a letter.
    """
    return lines.filter(
        reduce(or_, (col("value").contains(text) for text in (*keywords, r"\u")))
    )


def parse_lines(lines: DataFrame, schema: str = FEED_SCHEMA) -> DataFrame:
    """Parse text lines from a batch or streaming source, skipping blank lines.

    Valid events get the event table's columns plus `detail_json`, which also preserves fields missing from the schema.
    Invalid lines are kept in `line` with a rejection `reason`. `IDENTITY_SCHEMA` is enough if only those are needed.
    """
    text, variant = col("value"), col("_line")
    parsed = strict_json.with_parsed_json(
        lines.filter(text.rlike(r"\S")), "_line", text
    )
    is_incomplete = col("event.id").isNull() | col("event.time").isNull()
    reason = when(variant.isNull(), "not_json").when(is_incomplete, "not_an_event")
    typed = with_columns_once(
        parsed, event=try_variant_get(variant, "$", schema)
    ).select(
        "event.*",
        strict_json.fragment(text, variant, "detail").alias("detail_json"),
        when(is_incomplete, text).alias("line"),
        reason.alias("reason"),
    )
    return typed.withColumnsRenamed(
        {feed_name: name for name, feed_name in FEED_FIELD_NAMES.items()}
    )


def events(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.filter(col("reason").isNull()).drop("line", "reason")


def rejected(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.filter(col("reason").isNotNull()).select("line", "reason")
