"""Strict JSON parsing using the VARIANT type.

`from_json` coerces numbers to strings, accepts single quotes and cannot distinguish a null from a missing key. Message
validation depends on all of these distinctions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    map_keys,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from scenebook.functions.columns import with_columns_once

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def with_parsed_json(df: DataFrame, name: str, raw_json: Column) -> DataFrame:
    """Parse `raw_json` into a new column `name`, which is null unless the entire string is a single JSON value.

    For duplicate keys, the last value is used. Spark only supports this through a session config, which this function
    enables as a side effect.
    """
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    # The parser ignores trailing content after the first value. Parse [text, checksum] to verify that there is none.
    checksum = xxhash64("_text")
    framed = try_parse_json(
        concat(lit("["), "_text", lit(","), checksum.cast("string"), lit("]"))
    )
    parsed_df = with_columns_once(with_columns_once(df, _text=raw_json), _framed=framed)
    is_single_value = try_variant_get("_framed", "$[1]", "bigint") == checksum
    return with_columns_once(
        parsed_df, **{name: when(is_single_value, member(col("_framed"), "$[0]"))}
    ).drop("_text", "_framed")


def member(document: Column, path: str) -> Column:
    """Return the VARIANT at `path`. The result is SQL null only if the path is missing; JSON nulls are preserved."""
    return try_variant_get(document, path, "variant")


def kind(document: Column, path: str) -> Column:
    """Return the type name at `path`, such as STRING, BIGINT or VOID (JSON null), or MISSING if the path is absent."""
    return coalesce(schema_of_variant(member(document, path)), lit("MISSING"))


def text(document: Column, path: str) -> Column:
    """Return the string at `path`, or null for any other type."""
    return when(
        kind(document, path) == "STRING", try_variant_get(document, path, "string")
    )


def get_integer(document: Column, path: str, sql_type: str = "int") -> Column:
    """Return the integer at `path`, or null if the value has another type or overflows `sql_type`."""
    return when(
        kind(document, path) == "BIGINT", try_variant_get(document, path, sql_type)
    )


def is_integer(document: Column, path: str) -> Column:
    """Check whether the value at `path` is an integer, including integers wider than 64 bits."""
    return kind(document, path).rlike(r"^(BIGINT|DECIMAL\((19|[23][0-9]),0\))$")


def elements(document: Column, path: str) -> Column:
    """Return the array at `path`, or null for any other type."""
    return try_variant_get(document, path, "array<variant>")


def names(document: Column, path: str = "$") -> Column:
    """Return the keys of the object at `path`, or null for any other type."""
    return map_keys(try_variant_get(document, path, "map<string,variant>"))


def is_object(document: Column, path: str = "$") -> Column:
    return try_variant_get(document, path, "struct<>").isNotNull()


def fragment(raw_json: Column, document: Column, key: str) -> Column:
    """Return the value of a top-level key in `document` as a JSON string, or null if it is missing or a JSON null.

    Objects are extracted from `raw_json`, the string that `document` was parsed from. This preserves key order and is
    much faster than serializing a VARIANT.
    """
    path = f"$.{key}"
    serialized = when(kind(document, path) != "VOID", to_json(member(document, path)))
    return when(
        is_object(document, path), from_json(raw_json, f"`{key}` string")[key]
    ).otherwise(serialized)
