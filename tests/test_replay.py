"""Test that a larger stream backlog increases the number of micro-batches rather than their size."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scenebook.sinks.folders import Folder
from scenebook.sources.tables import read_table
from scenebook.streaming.runner import TriggerConfig, StreamRunner
from tests import builders as make
from tests.support import assert_same_rows, rows, write_tables


def collect_replay_batches(
    spark,
    data_dir,
    output_dir: str,
    trigger: TriggerConfig,
    table="ledger_puts",
    order=(),
) -> list[list[dict]]:
    runner = StreamRunner(Folder(spark, output_dir), trigger)
    batches = []
    stream = runner.read_table(str(data_dir), table, order)
    runner.for_each_batch(
        "test", stream, lambda _, batch_df: batches.append(rows(batch_df))
    ).awaitTermination()
    return batches


def put_ids_by_batch(batches: list[list[dict]]) -> list[list[int]]:
    return [sorted(put["put_id"] for put in batch) for batch in batches]


def write_single_puts_file(data_dir: Path, put_ids: range) -> None:
    data_dir.mkdir(exist_ok=True)
    table = pa.table({"put_id": pa.array(put_ids, pa.int64())})
    pq.write_table(table, data_dir / "ledger_puts.parquet", row_group_size=30_000)


@pytest.mark.parametrize(
    ("backlog", "sizes"), [(0, []), (10, [4, 4, 2]), (100_000, [12_000] * 8 + [4000])]
)
def test_replays_single_file_in_ordered_bounded_batches_without_copying(
    spark, data, out, backlog, sizes
):
    write_single_puts_file(data, range(backlog))
    batches = put_ids_by_batch(
        collect_replay_batches(spark, data, out, TriggerConfig(rows_per_batch=12_000))
    )
    assert list(map(len, batches)) == sizes
    assert [put_id for batch in batches for put_id in batch] == list(range(backlog))
    assert not [
        file
        for file in Path(out).rglob("part-*.parquet")
        if "put_id" in pq.read_schema(file).names
    ]
    assert collect_replay_batches(spark, data, out, TriggerConfig()) == []


def test_replay_sorts_new_rows_by_order_columns(spark, data, out):
    write_single_puts_file(data, range(8, -1, -1))
    assert put_ids_by_batch(
        collect_replay_batches(spark, data, out, TriggerConfig(), order=["put_id"])
    ) == [[0, 1, 2], [3, 4, 5], [6, 7, 8]]


def test_replay_matches_batch_read_of_partitioned_table_with_int96_timestamps(
    spark, data, tmp_path, out
):
    events = [
        make.event(f"e{i}", minute=i) | {"account": f"a/{i % 2}"} for i in range(5)
    ]
    events_df = read_table(
        spark, write_tables(tmp_path / "plain", job_events=events), "job_events"
    ).drop("resources")
    pq.write_to_dataset(
        events_df.toArrow(),
        data / "job_events.parquet",
        ["account"],
        use_deprecated_int96_timestamps=True,
    )
    replayed = [
        event
        for batch in collect_replay_batches(
            spark, data, out, TriggerConfig(), "job_events"
        )
        for event in batch
    ]
    assert_same_rows(
        read_table(spark, str(data), "job_events").select(*replayed[0]), replayed
    )


def test_stream_fails_if_file_changes_before_read(spark, data, out):
    write_single_puts_file(data, range(5))
    StreamRunner(Folder(spark, out)).read_table(str(data), "ledger_puts")
    write_single_puts_file(data, range(500))
    with pytest.raises(Exception, match="changed or removed"):
        collect_replay_batches(spark, data, out, TriggerConfig())


def test_watch_mode_limits_batches_by_bytes(spark, data, out):
    for put_id in range(6):
        write_tables(data, ledger_puts=[make.put(put_id, "AWAITING")])
    max_file_bytes = max(
        file.stat().st_size for file in data.glob("ledger_puts.parquet/*")
    )
    assert list(
        map(
            len,
            collect_replay_batches(
                spark,
                data,
                out,
                TriggerConfig(watch=True, bytes_per_batch=2 * max_file_bytes),
            ),
        )
    ) == [2, 2, 2]


def test_table_on_spark_only_filesystem_is_replayed_file_by_file(
    spark, data, out, spark_only
):
    write_single_puts_file(data, range(5))
    assert put_ids_by_batch(
        collect_replay_batches(spark, f"{spark_only}/data", out, TriggerConfig())
    ) == [[0, 1, 2, 3, 4]]


def test_table_on_mounted_filesystem_is_replayed_in_bounded_batches(
    spark, data, out, mounted
):
    write_single_puts_file(data, range(5))
    assert put_ids_by_batch(
        collect_replay_batches(
            spark, f"{mounted}/data", out, TriggerConfig(rows_per_batch=2)
        )
    ) == [[0, 1], [2, 3], [4]]
