"""Deduplicate, validate and parse granule ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from scenebook.functions import granule_ids
from scenebook.functions.columns import with_columns_once


def distinct_ids(df: DataFrame) -> DataFrame:
    return df.select("granule_id").dropna().distinct()


def parse(df: DataFrame) -> DataFrame:
    """Add a `valid` flag and, for valid ids, the parsed fields and the id rebuilt from them (`formatted`)."""
    validated = with_columns_once(df, valid=granule_ids.is_valid("granule_id"))
    valid_id = when(col("valid"), col("granule_id"))
    parsed = with_columns_once(
        validated,
        product=granule_ids.product(valid_id),
        platform=granule_ids.platform(valid_id),
        tile=granule_ids.tile(valid_id),
        begin_datetime=granule_ids.acquisition_time(valid_id),
    )
    fields = parsed.withColumns(
        {
            "stamp": granule_ids.stamp("begin_datetime"),
            "version": granule_ids.version(valid_id),
        }
    )
    formatted = granule_ids.build_granule_id(
        *map(col, ("product", "platform", "tile", "begin_datetime", "version"))
    )
    return fields.withColumn("formatted", when(col("valid"), formatted))


def with_granule_id_fields(df: DataFrame) -> DataFrame:
    """Add the platform, tile and acquisition date parsed from `granule_id`, which must be valid."""
    return df.withColumns(
        {
            "platform": granule_ids.platform("granule_id"),
            "tile": granule_ids.tile("granule_id"),
            "acquisition_date": granule_ids.acquisition_date("granule_id"),
        }
    )
