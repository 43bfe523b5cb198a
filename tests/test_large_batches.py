"""Test broadcasts, shuffles and on-disk output for batches too large to fit in a single process."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from scenebook.operators import skew
from scenebook.plans.ledger import ledger_store_sync
from scenebook.sinks.folders import Folder
from scenebook.sinks.tables import KeyedTable
from scenebook.streaming.runner import TriggerConfig
from tests.support import assert_same_rows, values, write_tables
from tests.test_ledger import make_random_puts

TWO_BATCH_PACE = TriggerConfig(replay_batches=2)


@pytest.fixture
def large_batches(monkeypatch):
    """Treat every batch as too large to broadcast."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)


@pytest.fixture
def late_puts(data) -> str:
    return write_tables(
        data, ledger_puts=Random(1).sample(make_random_puts(seed=9, count=300), 300)
    )


def filter_broadcast_plans(plans: list[str]) -> list[str]:
    return [plan for plan in plans if "BroadcastExchange" in plan]


def test_filtered_read_excludes_rows_superseded_by_nonmatching_updates(spark, out):
    table = KeyedTable(Folder(spark, out), ["id"])
    schema = "id int, wanted boolean, inserted boolean"
    table.apply(
        0,
        spark.createDataFrame(
            [(1, True, True), (2, True, True), (3, True, True)], schema
        ),
    )
    table.apply(
        1,
        spark.createDataFrame(
            [(1, False, False), (4, True, True), (5, False, True)], schema
        ),
    )
    table.apply(
        2,
        spark.createDataFrame(
            [(2, False, None), (4, False, False), (6, True, True)], schema
        ),
    )
    assert values(table.read(col("wanted")), "id") == [3, 6]
    table.fold()
    assert_same_rows(
        table.read(),
        [{"id": row_id, "wanted": row_id in (3, 6)} for row_id in range(1, 7)],
    )


def count_shuffled_rows(node) -> int:
    """Return the total shuffle records written by the Exchange nodes of an executed plan."""
    node_rows = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return node_rows + sum(
        count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )
