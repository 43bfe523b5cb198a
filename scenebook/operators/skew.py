"""Data skew utilities that keep tasks balanced when one key holds a large share of the rows."""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from scenebook.functions import utc
from scenebook.functions.columns import unique_column_name
from scenebook.session import materialize_with_metrics, with_options

# Session option: the approximate row count above which a key is considered hot.
HOT_KEY_ROWS_CONF = "spark.scenebook.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# A key is hot if sampled at least this often. The sample is capped, so the effective threshold rises on huge inputs.
HOT_KEY_SAMPLES = 8
MAX_SAMPLE = 131_072

# Slices are hash-partitioned, so balancing partitions takes many. The cap limits the boundary list sent to each task.
SLICES_PER_PARTITION = 16
MAX_SLICES = 16_384

MAX_SALTS = 1024
MAX_BROADCAST_ROWS = 500_000

# Approximate memory use of a row with string keys, such as granule and source IDs, relative to a narrow row.
TEXT_KEY_WEIGHT = 5

# A task can sort this many records, including their job details, in a few hundred MB.
ROWS_PER_TASK = 400_000


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def _sample_hot_keys(positions: DataFrame) -> list[dict]:
    """Sample `positions` and return those that belong to hot keys, sorted.

    If the sample exceeds `MAX_SAMPLE`, collection stops early and the sample is counted on the executors and
    downsampled to that size.
    """
    spark = positions.sparkSession
    fraction = min(1.0, HOT_KEY_SAMPLES / _get_hot_key_threshold(spark))
    sampled_df = positions.sample(fraction, seed=0).select(
        "position._key", to_json("position", utc.JSON_OPTIONS)
    )
    if len(sample := sampled_df.take(MAX_SAMPLE + 1)) > MAX_SAMPLE:
        sampled_df, metrics = materialize_with_metrics(sampled_df)
        sample = sampled_df.sample(
            min(1.0, MAX_SAMPLE / metrics["rows"]), seed=1
        ).collect()

    counts = Counter(key for key, _ in sample)
    if not (
        hot_positions_json := ",".join(
            position for key, position in sample if counts[key] >= HOT_KEY_SAMPLES
        )
    ):
        return []
    hot_positions = from_json(
        lit(f"[{hot_positions_json}]"),
        ArrayType(positions.schema["position"].dataType),
        utc.JSON_OPTIONS,
    )
    return json.loads(
        spark.sql("SELECT 1")
        .select(to_json(sort_array(hot_positions), utc.JSON_OPTIONS))
        .first()[0]
    )


class HotKeys:
    """The keys of `rows` that are too large for one task, with range boundaries that slice each by `order`.

    Both are estimated from a bounded sample, which affects only partitioning and never results. If `row_count` is
    given and is too small for any key to be hot, sampling is skipped.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        row_count: int | None = None,
    ):
        self.key_hash = xxhash64(*keys) if keys else lit(0).cast("bigint")
        self._position = struct(self.key_hash.alias("_key"), *order)
        positions = rows.select(self._position.alias("position"))
        self._cuts_type = ArrayType(positions.schema["position"].dataType)

        skip_sampling = row_count is not None and row_count <= _get_hot_key_threshold(
            rows.sparkSession
        )
        sample = [] if skip_sampling else _sample_hot_keys(positions)
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        stride = (
            len(sample) // min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES) + 1
        )
        self._cuts = sample[stride - 1 :: stride]
        self.cut_count = len(self._cuts)

    def __bool__(self) -> bool:
        return self.cut_count > 0

    def is_hot(self) -> Column:
        return self.key_hash.isin(sorted({boundary["_key"] for boundary in self._cuts}))

    def salt_count(self) -> Column:
        """Return the number of salt buckets for the row's key: scaled to its size if hot, otherwise 1.

        Counts are powers of two, so a few set lookups suffice regardless of the number of hot keys.
        """
        keys_by_salt_count = defaultdict(list)
        for key, num_boundaries in Counter(
            boundary["_key"] for boundary in self._cuts
        ).items():
            keys_by_salt_count[min(2 << num_boundaries.bit_length(), MAX_SALTS)].append(
                key
            )
        counts = (
            when(self.key_hash.isin(keys), count)
            for count, keys in keys_by_salt_count.items()
        )
        return coalesce(*counts, lit(1)).cast("bigint")

    def slice_number(self) -> Column:
        """Return the slice index, non-decreasing per key: the count of boundaries up to the row, by binary search."""
        boundaries = from_json(
            lit(json.dumps(self._cuts)), self._cuts_type, utc.JSON_OPTIONS
        )
        strides = lit(
            [1 << bit for bit in reversed(range(self.cut_count.bit_length()))]
        )

        def bisect(position: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                return when(
                    get(boundaries, index + stride - 1) <= position, index + stride
                ).otherwise(index)

            return aggregate(strides, lit(0), advance)

        # Wrap the position in a single-element array so it is evaluated once instead of at every search step.
        return when(
            self.is_hot(), array_max(transform(array(self._position), bisect))
        ).otherwise(0)


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key when sorted by `order`.

    Spark also applies this rank filter before the shuffle, so each map task emits one row per key regardless of
    skew. Sorting by a hash first avoids comparing IDs that share a long prefix.
    """
    rank = row_number().over(Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order))
    return rows.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key`, assuming duplicates are exact copies. Unused columns can still be pruned."""
    return first_row_per_key(rows, [key], [key])


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    row_count: int | None = None,
) -> DataFrame:
    """Join `rows` to `lookup`, which has few rows per key. Hot keys are salted by hashing the `spread_by` column."""
    hot_keys = HotKeys(rows, keys, row_count=row_count)
    if not hot_keys:
        return rows.join(lookup, list(keys), how)
    salt_col = unique_column_name("_salt", rows, lookup)
    num_salts = hot_keys.salt_count()
    salted = rows.withColumn(salt_col, pmod(xxhash64(spread_by), num_salts))
    replicated = lookup.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def fits_broadcast(spark: SparkSession, n_rows: int) -> bool:
    """Return whether `n_rows` narrow rows are within the broadcast limit and the session allows broadcasts."""
    return n_rows <= MAX_BROADCAST_ROWS and not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def with_join_hint(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast or sort-merge hint to narrow `rows`, based on row count rather than Spark's size estimate."""
    return (
        broadcast(rows)
        if fits_broadcast(rows.sparkSession, n_rows)
        else rows.hint("merge")
    )


def scaled_parallelism(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Temporarily raise shuffle and scan parallelism to at least one task per `ROWS_PER_TASK` of `n_rows`."""
    num_tasks = math.ceil(n_rows / ROWS_PER_TASK)
    default_parallelism = spark.sparkContext.defaultParallelism
    options = ("spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum")
    return with_options(
        spark,
        {
            name: str(num_tasks)
            for name in options
            if num_tasks > int(spark.conf.get(name) or default_parallelism)
        },
    )


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    max_lookup_rows: int,
) -> DataFrame:
    """Inner-join a narrow `lookup`, using a broadcast join if `max_lookup_rows` is small and salting otherwise."""
    if max_lookup_rows <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys))
    return salted_lookup_join(rows, lookup, keys, spread_by, "inner")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize and count narrow `rows`, and mark them for broadcast if small. Otherwise rely on Spark's skew join."""
    rows, metrics = materialize_with_metrics(rows)
    return (
        broadcast(rows) if metrics["rows"] <= MAX_BROADCAST_ROWS else rows.hint("merge")
    )
