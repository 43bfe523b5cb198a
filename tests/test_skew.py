"""Test that skew-handling operators match their naive equivalents and distribute the work for hot keys."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from scenebook.operators import bloom, skew
from scenebook.operators.timeline import (
    Timeline,
    asof_join,
    max_aggregate,
    nearest,
    total,
)
from scenebook.session import with_options
from scenebook.streaming import repeats
from tests.support import physical_plan, rows, values


def make_skewed_df(spark, row_count):
    """Build a DataFrame in which a third of the rows share the same key and time."""
    is_hot = col("id") % 3 == 0
    return spark.range(row_count).withColumns(
        {"key": when(is_hot, -1).otherwise(col("id")), "time": lit(7)}
    )


def test_hot_key_is_split_into_balanced_contiguous_slices_despite_tied_times(spark):
    with with_options(spark, {skew.HOT_KEY_ROWS_CONF: "2000"}):
        df = make_skewed_df(spark, 300_000)
        hot_keys = skew.HotKeys(df, ["key"], ["time", "id"])
    slices = df.filter(hot_keys.is_hot()).groupBy(
        hot_keys.slice_number().alias("slice")
    )
    slice_stats = rows(
        slices.agg(
            count("*").alias("size"),
            F.min("id").alias("low"),
            F.max("id").alias("high"),
        ).orderBy("slice")
    )

    assert sum(row["size"] for row in slice_stats) == 100_000
    assert max(row["size"] for row in slice_stats) < 4 * 2000
    assert all(
        earlier["high"] < later["low"]
        for earlier, later in zip(slice_stats, slice_stats[1:], strict=False)
    )


def test_oversized_sample_is_downsampled_uniformly(spark, small_slices, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SAMPLE", 150)
    df = make_skewed_df(spark, 30_000)
    hot_keys = skew.HotKeys(df, ["key"], ["id"])
    assert 30 < hot_keys.cut_count < 75
    assert (
        max(
            values(
                df.filter(hot_keys.is_hot()).groupBy(hot_keys.slice_number()).count(),
                "count",
            )
        )
        < 2000
    )


def test_slice_count_is_bounded(spark, small_slices, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SLICES", 30)
    assert (
        0 < skew.HotKeys(make_skewed_df(spark, 30_000), ["key"], ["id"]).cut_count <= 30
    )


def test_timeline_scan_matches_naive_per_key_scan(spark, any_slices):
    rng = Random(1)
    records = [
        (
            rng.choice(["hot"] * 5 + ["a", "b", None]),
            rng.randrange(20),
            seq,
            rng.choice([None, None, seq % 17]),
        )
        for seq in range(300)
    ]
    df = spark.createDataFrame(records, "key string, time int, turn int, value int")
    value = col("value")
    before = {"previous": nearest(value), "sum": total(value)}
    after = {"next": nearest(value), "max": max_aggregate(value)}
    scanned_df = Timeline(df, ["key"], ["time", "turn"]).scan(
        df, before=before, after=after
    )

    actual_rows = rows(scanned_df)
    assert len(actual_rows) == len(records)
    for row in actual_rows:
        history = sorted(
            entry[1:]
            for entry in records
            if entry[0] == row["key"] and entry[3] is not None
        )
        earlier = [
            entry[2] for entry in history if entry[:2] < (row["time"], row["turn"])
        ]
        later = [
            entry[2] for entry in history if entry[:2] > (row["time"], row["turn"])
        ]
        assert (row["previous"], row["sum"]) == (
            (earlier[-1], sum(earlier)) if earlier else (None, None)
        )
        assert (row["next"], row["max"]) == (
            (later[0], max(later)) if later else (None, None)
        )


@pytest.mark.parametrize("direction", ["before", "after"])
@pytest.mark.parametrize("inclusive", [True, False])
def test_asof_join_matches_brute_force_search(
    spark, small_slices, direction, inclusive
):
    rng = Random(2)
    left_rows, right_rows = (
        [
            (rng.choice(["hot", "hot", "a", None]), rng.choice([None, *range(30)]), n)
            for n in range(100)
        ]
        for _ in "ab"
    )
    joined_df = asof_join(
        spark.createDataFrame(left_rows, "key string, time int, number int"),
        spark.createDataFrame(right_rows, "key string, time int, offer int"),
        ["key"],
        at=col("time"),
        candidate_at="time",
        direction=direction,
        inclusive=inclusive,
    )

    def find_expected_match(key, time):
        if key is None or time is None:
            return None
        sign = 1 if direction == "after" else -1
        distances = [
            (sign * (right_time - time), sign * n)
            for right_key, right_time, n in right_rows
            if right_key == key and right_time is not None
        ]
        candidates = [
            entry
            for entry in distances
            if entry[0] > 0 or (inclusive and entry[0] == 0)
        ]
        return sign * min(candidates)[1] if candidates else None

    assert values(joined_df, "number", "match.offer") == [
        (n, find_expected_match(key, time)) for key, time, n in left_rows
    ]


def test_lookup_join_salts_hot_key_and_matches_left_join(spark, small_slices):
    df = make_skewed_df(spark, 3000)
    lookup_df = spark.range(-1, 1000).select(
        col("id").alias("key"), (col("id") * 2).alias("answer")
    )
    joined_df = skew.salted_lookup_join(df, lookup_df, ["key"], spread_by="id")
    assert "_salt" in physical_plan(joined_df)
    assert values(joined_df, "id", "answer") == values(
        df.join(lookup_df, "key", "left"), "id", "answer"
    )


def test_salt_count_scales_with_hot_key_size(spark):
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id < 50000, -1, if(id < 53000, -2, id)) AS key"
    )
    with with_options(spark, {skew.HOT_KEY_ROWS_CONF: "1000"}):
        hot_keys = skew.HotKeys(df, ["key"])
    salt_counts = dict(
        spark.range(-2, 1).toDF("key").select("key", hot_keys.salt_count()).collect()
    )
    assert salt_counts[0] == 1 < salt_counts[-2] <= salt_counts[-1] // 8


def test_first_row_per_key_applies_partial_limit_before_shuffle(spark):
    plan = physical_plan(
        skew.first_row_per_key(make_skewed_df(spark, 100), ["key"], ["id"])
    )
    assert plan.index("row_number(), 1, Partial") < plan.index("hashpartitioning")


def test_deduplicate_within_batches_reduces_duplicates_without_shuffle(spark):
    deduplicated_df = repeats.deduplicate_within_batches(
        make_skewed_df(spark, 90_000), ["key", "time"]
    )
    assert "Exchange" not in physical_plan(deduplicated_df)
    key_counts = Counter(row["key"] for row in rows(deduplicated_df))
    assert 1 <= key_counts.pop(-1) < 300
    assert key_counts == {key: 1 for key in range(90_000) if key % 3}


def test_large_table_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    small_table_plan, large_table_plan = (
        physical_plan(
            spark.range(100).join(skew.broadcast_if_small(spark.range(size)), "id")
        )
        for size in (10, 11)
    )
    assert "BroadcastHashJoin" in small_table_plan
    assert "BroadcastHashJoin" not in large_table_plan


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom.prefilter(
        spark.range(100_000), spark.range(0, 100_000, 100), ["id"]
    )
    assert filtered_df.filter(col("id") % 100 == 0).count() == 1000
    assert filtered_df.count() < 1100
