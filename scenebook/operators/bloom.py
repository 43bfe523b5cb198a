"""A blocked Bloom filter, stored as a table of 64-bit words so it can be built and probed in parallel at any size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Each key sets six bits within one word. At four keys per word, the false positive rate is about 1 in 250.
BITS_PER_KEY = 6
KEYS_PER_WORD = 4

# Size limits for broadcast filters. The largest is an 8 MB bitset, enough for four million keys.
MIN_BROADCAST_WORDS = 1 << 18
MAX_BROADCAST_WORDS = 1 << 20


def _place(keys: Sequence[str], num_words: int) -> dict[str, Column]:
    """Return expressions for a key's word index and its bitmask within that word."""
    key_hash = xxhash64(*keys)
    bit_hash = xxhash64(key_hash)
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(bit_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_KEY)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    return {"word": pmod(key_hash, lit(num_words)), "mask": mask}


def _build_bit_words(df: DataFrame, keys: Sequence[str], num_words: int) -> DataFrame:
    return (
        df.select(*keys)
        .withColumns(_place(keys, num_words))
        .groupBy("word")
        .agg(bit_or("mask").alias("bits"))
    )


def _probe(
    bloom: DataFrame,
    num_words: int,
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
) -> DataFrame:
    probes = df.withColumns(_place(keys, num_words)).join(bloom, "word", "left")
    return probes.select(
        *df.columns,
        col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask")).alias(output_col)
    )


def _estimate_word_count(df: DataFrame, keys: Sequence[str]) -> int:
    return (
        df.agg(approx_count_distinct(xxhash64(*keys))).first()[0] // KEYS_PER_WORD + 1
    )


def build(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter from the keys of `df`, at two bytes per key. The `words` column records its size."""
    num_words = _estimate_word_count(df, keys)
    return _build_bit_words(df, keys, num_words).withColumn(
        "words", lit(num_words).cast("bigint")
    )


def might_contain(
    bloom: DataFrame, df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the membership flag `output_col` to `df`. False positives are rare, and there are no false negatives."""
    size_row = bloom.select("words").first()
    return _probe(bloom, size_row["words"] if size_row else 1, df, keys, output_col)


def prefilter(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep all rows of `df` whose key is in `lookup_df`, possibly with a few false positives.

    The filter is sized for `lookup_df`. If it is small enough to broadcast, `df` is not shuffled. Otherwise, this
    falls back to a semi-join.
    """
    num_words = max(_estimate_word_count(lookup_df, keys), MIN_BROADCAST_WORDS)
    if num_words > MAX_BROADCAST_WORDS:
        return df.join(lookup_df.select(*keys), list(keys), "left_semi").select(
            *df.columns
        )
    bloom = broadcast(_build_bit_words(lookup_df, keys, num_words))
    return (
        _probe(bloom, num_words, df, keys, "_wanted").filter("_wanted").drop("_wanted")
    )
