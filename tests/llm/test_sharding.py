import zlib
from collections import Counter
from random import Random

import pytest

from scenebook.llm import sharding
from tests.llm import corpus
from tests.support import rows, values


def make_skewed_docs(count=3000):
    """Generate skewed documents: a third have identical text and another third share one ID."""
    rng = Random(1)
    return [
        (n if n % 3 else 0, "é" * (300 if n % 3 == 1 else rng.randrange(2000)))
        for n in range(count)
    ]


def measure_shard_balance(assigned_rows):
    shard_sizes = Counter()
    for row in assigned_rows:
        shard_sizes[row["shard"]] += row["size"]
    return len(shard_sizes), max(shard_sizes.values()) / min(shard_sizes.values())


def test_shards_are_balanced_by_bytes_with_contiguous_slots(spark, out):
    docs = [
        *make_skewed_docs(),
        *((None, text) for text in corpus.EDGE_CASE_TEXTS * 2),
        (5, "x" * 100_000),
    ]
    assigned_rows = rows(
        sharding.shard(
            corpus.with_conflicting_columns(corpus.frame(spark, docs), "shard", "size"),
            out,
            16,
        )
    )
    expected = [
        (doc_id, len((text or "").encode()) + 1, zlib.crc32((text or "").encode()))
        for doc_id, text in docs
    ]
    assert Counter(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in assigned_rows
    ) == Counter(expected)
    assert measure_shard_balance(assigned_rows) == (16, pytest.approx(1, abs=0.01))
    for shard in range(16):
        slots = sorted(row["slot"] for row in assigned_rows if row["shard"] == shard)
        assert slots == list(range(len(slots)))
    corpus.assert_columns_preserved(assigned_rows[0])


def test_rebalance_updates_shard_map_with_limited_data_movement(spark, out):
    docs_df = corpus.frame(spark, make_skewed_docs())
    store = sharding.ShardMapStore(spark, out)
    loads = sharding.compute_slot_loads(docs_df)
    initial_map = store.rebalance(loads, 16)
    assert store.rebalance(loads, 16) == initial_map

    expanded_map = store.rebalance(loads, 17)
    assert (
        loads.sizes[list(expanded_map.moves_since(initial_map))].sum()
        < 1.5 * loads.sizes.sum() / 17
    )
    assert measure_shard_balance(
        rows(sharding.assign_shards(docs_df, expanded_map, loads))
    ) == (17, pytest.approx(1, abs=0.02))

    larger_df = corpus.frame(spark, make_skewed_docs(3300))
    assert measure_shard_balance(rows(sharding.shard(larger_df, out, 4))) == (
        4,
        pytest.approx(1, abs=0.02),
    )
    assert (store.read().version, store.read(0), store.read(1)) == (
        2,
        initial_map,
        expanded_map,
    )
    with pytest.raises(ValueError, match="virtual slots"):
        sharding.shard(docs_df, out, 4, n_slots=64)


def test_written_shards_contain_all_rows_regardless_of_input_partitioning(
    spark, tmp_path
):
    docs_df = corpus.frame(spark, make_skewed_docs(200))
    sharding.write_shards(
        sharding.shard(docs_df, str(tmp_path / "a"), 3), str(tmp_path / "shards")
    )
    columns = ("shard", "slot", "doc_id", "text")
    resharded_df = sharding.shard(docs_df.repartition(7), str(tmp_path / "b"), 3)
    assert values(spark.read.parquet(str(tmp_path / "shards")), *columns) == values(
        resharded_df, *columns
    )
