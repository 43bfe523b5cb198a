"""Test that batch, compaction and lookup costs scale with the data accessed rather than the ledger size."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, format_string, lit, timestamp_seconds
from scenebook.operators import ledger
from scenebook.plans.ledger import ledger_current, ledger_merge
from scenebook.session import with_options
from scenebook.sinks.bucketed import BUCKETS, BucketLayout
from scenebook.sinks.folders import Folder
from scenebook.sinks.tables import KeyedTable
from scenebook.sources.tables import read_table
from scenebook.states import FAILURE_RETRYABLE, SUCCESS
from tests import builders as make
from tests.support import (
    corrupt_file_preserving_metadata,
    values,
    write_tables,
    written_plans,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
PAGE_ROWS, SMALL, LARGE = 1000, 40_000, 400_000


def granule(index: int) -> str:
    return make.granule(f"T{index:06d}", day=index % 360 + 1)


def make_puts_df(spark, indices: range, state_expr: str, id_offset: int = 0):
    """Generate a synthetic put for each granule index, with timestamps advancing one second per index.

    `state_expr` is a SQL expression that can reference the index as `id`.
    """
    put_id = col("id") + id_offset
    return spark.range(indices.start, indices.stop, indices.step).select(
        put_id.alias("put_id"),
        timestamp_seconds(put_id + int(make.T0.timestamp())).alias("put_at"),
        format_string(
            "SCN.S30.T%06d.2024%03dT154921.v2.0", "id", col("id") % 360 + 1
        ).alias("granule_id"),
        lit("source").alias("source_granule_id"),
        lit(0).alias("attempt"),
        expr(state_expr).alias("state"),
        lit(None).cast("string").alias("job_info"),
    )


@pytest.fixture
def numbers(spark, out) -> KeyedTable:
    """Create a table of IDs 0-299 in three partitions of four buckets, with uncompacted changes to partition 0."""
    table = KeyedTable(
        Folder(spark, out), ["id"], BucketLayout(["id"], ["id"], ["part"])
    )
    with with_options(spark, {BUCKETS: "4"}):
        table.apply(
            0, spark.range(300).selectExpr("id", "id div 100 AS part", "0 AS value")
        )
    table.apply(
        1,
        spark.range(50).selectExpr(
            "id", "0L AS part", "1 AS value", "id < 10 AS deleted"
        ),
    )
    return table


def test_compaction_skips_unchanged_partitions_and_does_not_shuffle_snapshot(
    spark, out, numbers
):
    # Corrupt the unchanged partitions' files so that any attempt to read them fails.
    for file in Path(out).glob("snapshots/v*/part=[12]/*.parquet"):
        file.write_text("not Parquet")
    with with_options(spark, NO_BROADCAST_CONF), written_plans() as plans:
        numbers.fold()
    [plan] = plans
    assert plan.count("hashpartitioning") == 1 and "Bucketed: true" in plan
    assert len(list(Path(out).glob("snapshots/v*1/*/*.parquet"))) == 4
    assert values(numbers.read().filter("part = 0"), "id", "value") == [
        (n, int(n < 50)) for n in range(10, 100)
    ]


def test_compaction_rebuckets_to_configured_bucket_count(spark, out, numbers):
    with with_options(spark, {BUCKETS: "6"}):
        numbers.fold()
    assert len(list(Path(out).glob("snapshots/v*1/*/*.parquet"))) == 18
    assert values(numbers.read(), "id") == list(range(10, 300))
    assert values(numbers.read().filter("id = 250"), "part") == [2]


def test_table_is_readable_after_catalog_entry_is_dropped(spark, numbers):
    assert numbers.read().count() == 290
    for table in spark.catalog.listTables(pattern="scenebook_*"):
        spark.sql(f"DROP TABLE {table.name}")
    assert numbers.read().count() == 290


def test_merge_skips_already_ingested_files(spark, data, out):
    tables = write_tables(
        data,
        ledger_objects=[],
        ledger_puts=[make.put(1, FAILURE_RETRYABLE), make.put(2, "bad")],
    )
    ledger_merge(spark, tables, out)
    [ingested_file] = data.glob("ledger_puts.parquet/*")
    corrupt_file_preserving_metadata(ingested_file)

    merged_df = ledger_merge(
        spark,
        write_tables(data, ledger_puts=[make.put(3, SUCCESS, 1), make.put(2, "bad")]),
        out,
    )
    assert values(merged_df, "path_state", "put_id") == [(SUCCESS, 1), (SUCCESS, 3)]
    assert values(spark.read.parquet(f"{out}/merged_ledger_quarantine"), "put_id") == [
        2
    ]
