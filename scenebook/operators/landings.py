"""Parse landing notifications into granule records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    format_string,
    lit,
    posexplode,
    struct,
    when,
)

from scenebook.functions import granule_ids, strict_json
from scenebook.functions.columns import with_columns_once
from scenebook.operators.skew import first_row_per_key
from scenebook.states import PAIR_KEY

RECORD_COLUMNS = ("receipt_id", "record_pos", "message_id", "sent_at", "received_at")
ITEM_KEY = ("message_id", "item")
ARRIVAL_ORDER = ("received_at", "receipt_id", "record_pos")


def _with_records(messages: DataFrame) -> DataFrame:
    """Add the `records` array from the double-encoded JSON body: empty if absent, null if the body is malformed."""
    envelopes = strict_json.with_parsed_json(messages, "_envelope", col("body"))
    payloads = strict_json.with_parsed_json(
        envelopes, "_notice", strict_json.text(col("_envelope"), "$.Message")
    )
    payload = col("_notice")
    has_no_records = (
        strict_json.is_object(payload)
        & strict_json.member(payload, "$.Records").isNull()
    )
    records = coalesce(
        strict_json.elements(payload, "$.Records"),
        when(has_no_records, array().cast("array<variant>")),
    )
    return payloads.withColumn("records", records).drop("_envelope", "_notice")


def explode_records(messages: DataFrame) -> DataFrame:
    """Return one row per S3 event record, plus one with a null `record_pos` per malformed message."""
    placeholder = array(lit(None).cast("variant"))
    records = _with_records(messages).select(
        *messages.columns,
        col("records").isNotNull().alias("_readable"),
        posexplode(coalesce("records", placeholder)).alias("_pos", "_record"),
    )
    record = col("_record")
    return with_columns_once(
        records,
        record_pos=when(col("_readable"), col("_pos")),
        bucket=strict_json.text(record, "$.s3.bucket.name"),
        object_key=strict_json.text(record, "$.s3.object.key"),
        size_bytes=strict_json.get_integer(record, "$.s3.object.size", "bigint"),
    ).drop("_readable", "_pos", "_record")


def extract_announced_objects(messages: DataFrame) -> DataFrame:
    """Return one row per object in each well-formed message."""
    objects = explode_records(messages).filter(col("record_pos").isNotNull())
    return objects.select(*RECORD_COLUMNS, "bucket", "object_key", "size_bytes")


def parse_messages(messages: DataFrame, product: str) -> DataFrame:
    """Return the rows of `explode_records`, each with its parsed granule or a rejection `reason`."""
    with_source_id = with_columns_once(
        explode_records(messages),
        source_granule_id=granule_ids.source_id_of_key("object_key"),
    )
    with_acquired_at = with_columns_once(
        with_source_id, acquired_at=granule_ids.source_time("source_granule_id")
    )
    tile = granule_ids.source_tile("source_granule_id")
    acquired_at = col("acquired_at")
    platform = lit(granule_ids.INTAKE_PLATFORM)
    version = lit(granule_ids.VERSION)
    rejection_reason = (
        when(col("record_pos").isNull(), "bad_body")
        .when(col("bucket").isNull() | col("object_key").isNull(), "bad_record")
        .when(acquired_at.isNull(), "bad_key")
    )
    granule_id = granule_ids.build_granule_id(
        lit(product), platform, tile, acquired_at, version
    )
    return with_acquired_at.withColumns(
        {"tile": tile, "granule_id": granule_id, "reason": rejection_reason}
    )


def landed(examined: DataFrame) -> DataFrame:
    valid_records = examined.filter(col("reason").isNull())
    return valid_records.select(
        *RECORD_COLUMNS,
        "size_bytes",
        "source_granule_id",
        "granule_id",
        "tile",
        "acquired_at",
    )


def rejected(examined: DataFrame) -> DataFrame:
    invalid_records = examined.filter(col("reason").isNotNull())
    return invalid_records.select(
        "receipt_id", "record_pos", "message_id", "reason", "object_key", "body"
    )


def build_work_items(examined: DataFrame) -> DataFrame:
    """Build the intake work items: granules that need an admission decision and invalid records to quarantine.

    `ITEM_KEY` is the deduplication key. A source granule counts once per message, so a redelivery adds no work but a
    new message does. An invalid record counts once per receipt; the slash in its key avoids collisions with source ids.
    """
    is_valid = col("reason").isNull()
    quarantine_key = format_string("%s/%s", "receipt_id", "record_pos")
    return examined.select(
        "message_id",
        when(is_valid, col("source_granule_id"))
        .otherwise(quarantine_key)
        .alias("item"),
        *ARRIVAL_ORDER,
        "sent_at",
        *(when(is_valid, col(name)).alias(name) for name in PAIR_KEY),
        *(
            when(~is_valid, col(name)).alias(name)
            for name in ("reason", "object_key", "body")
        ),
    )


def deduplicate_work_items(items: DataFrame) -> DataFrame:
    return first_row_per_key(items, ITEM_KEY, ARRIVAL_ORDER)


def first_message_per_delivery(messages: DataFrame) -> DataFrame:
    """Return the first message of each delivery, as seen by a consumer that ignores the rest."""
    return first_row_per_key(messages, ["delivery_id"], ["delivery_pos", "receipt_id"])


def count_skipped_by_delivery(messages: DataFrame) -> DataFrame:
    """Count, per delivery, the objects `first_message_per_delivery` handles and the messages and objects it skips."""
    with_counts = _with_records(messages).withColumn(
        "objects", coalesce(array_size("records"), lit(0)).cast("bigint")
    )
    deliveries = with_counts.groupBy("delivery_id").agg(
        F.min(struct("delivery_pos", "receipt_id", "message_id", "objects")).alias(
            "first"
        ),
        count("*").alias("messages"),
        F.sum("objects").alias("objects"),
    )
    return deliveries.select(
        "delivery_id",
        "first.receipt_id",
        "first.message_id",
        (col("messages") - 1).alias("skipped_messages"),
        col("first.objects").alias("handled_objects"),
        (col("objects") - col("first.objects")).alias("skipped_objects"),
    )
