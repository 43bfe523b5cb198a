from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from scenebook.session import shared_folder
from scenebook.sinks.bucketed import BucketLayout
from scenebook.sinks.folders import Folder
from scenebook.sinks.scratch import short_lived_results, stage_result
from scenebook.sinks.tables import BatchLog, KeyedTable, SnapshotTable
from tests.support import values


@pytest.fixture
def folder(spark, out):
    return Folder(spark, out)


def test_batch_append_is_idempotent(spark, folder):
    first_log = BatchLog(folder, "first")
    second_log = BatchLog(folder, "second")
    for log, batch_id, start in [
        (first_log, 0, 0),
        (first_log, 0, 5),
        (first_log, 1, 1),
        (second_log, 0, 2),
    ]:
        log.append(batch_id, spark.range(start, start + 1))
    assert values(first_log.read(), "id") == [0, 1, 2]
    assert values(first_log.read_own(), "id") == [0, 1]


def test_partial_write_is_not_visible_to_readers(spark, folder):
    log = BatchLog(folder / "log", "job")
    snapshots = SnapshotTable(folder / "table")
    log.append(0, spark.range(1))
    snapshots.replace(spark.range(1))
    failing_df = spark.range(8).select(
        when(col("id") == 7, raise_error("broken")).otherwise(col("id")).alias("id")
    )
    for write in (
        lambda: log.append(1, failing_df),
        lambda: snapshots.replace(failing_df),
    ):
        with pytest.raises(Exception, match="broken"):
            write()
    assert (
        values(spark.read.parquet(log.folder.path), "id")
        == values(snapshots.read(), "id")
        == [0]
    )


def test_empty_partitioned_table_preserves_schema(spark, folder):
    empty_df = spark.range(0).select(lit("a").alias("part"), "id")
    assert SnapshotTable(folder, ["part"]).replace(empty_df).dtypes == empty_df.dtypes


def test_publish_rejects_existing_name(spark, folder):
    folder.publish("result", spark.range(1))
    with pytest.raises(FileExistsError):
        folder.publish("result", spark.range(2))
    assert folder.read("result").count() == 1


def test_keyed_table_returns_same_rows_before_and_after_compaction(spark, folder):
    table, expected = KeyedTable(folder, ["key"], snapshot_every=3), {}
    batches = [
        {"a": 1, "b": 1, "c": None},
        {"a": 2},
        {"a": None, "c": 3},
        {"b": None, "a": 4},
        {"b": 5, "c": None},
    ]
    for batch_id, batch in enumerate(batches):
        changes_df = spark.createDataFrame(list(batch.items()), "key string, value int")
        table.apply(batch_id, changes_df.withColumn("deleted", col("value").isNull()))
        table.apply(batch_id, changes_df.withColumn("value", lit(-1)))
        expected |= batch
        assert values(table.read(), "key", "value") == sorted(
            item for item in expected.items() if item[1] is not None
        )
    assert len(list(Path(folder.path).glob("snapshots/v*"))) == 2


def test_compaction_rewrites_only_changed_partitions(spark, folder):
    table, expected = (
        KeyedTable(
            folder, ["key"], BucketLayout(["key"], ["key"], ["part"]), snapshot_every=1
        ),
        {},
    )
    for batch_id, batch in enumerate(
        [
            {"a": "still", "b": None, "c": None},
            {"b": "new"},
            {},
            {"d": "last"},
            {"c": "last"},
        ]
    ):
        deletes = [(key, expected[key], True) for key in batch if key in expected]
        upserts = [(key, partition, False) for key, partition in batch.items()]
        table.apply(
            batch_id,
            spark.createDataFrame(
                deletes + upserts, "key string, part string, deleted boolean"
            ),
        )
        expected |= batch
        assert values(table.read(), "key", "part") == sorted(expected.items())
    written_partitions = {
        (int(path.parent.name[1:]), path.name[5:])
        for path in Path(folder.path).glob("snapshots/v*/part=[a-z]*")
    }
    assert written_partitions == {(0, "still"), (1, "new"), (3, "last"), (4, "last")}


def test_writer_deletes_only_its_own_old_versions(spark, out):
    SnapshotTable(Folder(spark, out)).replace(spark.range(1))
    table = SnapshotTable(Folder(spark, out))
    for _ in range(4):
        table.replace(spark.range(1))
    assert [int(version) for version in table.folder.names("v")] == [0, 3, 4]


def test_context_exit_deletes_only_results_staged_inside_it(spark):
    def exists_on_disk(staged_df):
        return Path(staged_df.inputFiles()[0].removeprefix("file:")).exists()

    with short_lived_results(spark):
        temp_df = stage_result(spark.range(1))
        assert exists_on_disk(temp_df)
    assert not exists_on_disk(temp_df) and exists_on_disk(stage_result(spark.range(1)))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
