"""Deduplication of redelivered records in a stream."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, current_timestamp, struct


def deduplicate_within_batches(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch of a task. Nothing is shuffled, and only the keys leave the JVM."""

    @arrow_udf("boolean")
    def is_first(key: pa.Array) -> pa.Array:
        indexed = pa.Table.from_struct_array(key).append_column(
            "_row", pa.array(np.arange(len(key)))
        )
        first_indices = indexed.group_by(list(keys), use_threads=False).aggregate(
            [("_row", "min")]
        )["_row_min"]
        mask = np.zeros(len(key), dtype=bool)
        mask[first_indices.to_numpy()] = True
        return pa.array(mask)

    return rows.filter(is_first.asNondeterministic()(struct(*keys)))


def deduplicate_stream(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key across the whole stream, no matter how late a duplicate arrives.

    Spark's stateful `dropDuplicates` has no map-side step, so on its own it would send every duplicate of a hot key to
    a single task.
    """
    return deduplicate_within_batches(rows, keys).dropDuplicates(list(keys))


def deduplicate_stream_ordered(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like `deduplicate_stream`, for narrow rows whose duplicates differ. Within a micro-batch, keep the first by `order_by`.

    The state stores each key's first row with its batch timestamp, and the row is emitted only in that micro-batch.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    timestamped = rows.withColumn("batch_time", current_timestamp())
    first_per_key = timestamped.groupBy(*keys).agg(
        F.min(struct("batch_time", *order_by, *other_cols)).alias("first")
    )
    new_rows = first_per_key.filter(col("first.batch_time") == current_timestamp())
    return new_rows.select(*keys, "first.*").select(*rows.columns)
