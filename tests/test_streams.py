"""Test streaming with late data, restarts and continuous execution."""

import json
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scenebook import Settings
from scenebook.sinks.folders import Folder
from scenebook.streaming import service
from scenebook.streaming.runner import TriggerConfig, StreamRunner
from tests import builders as make
from tests.support import values, write_tables

WATCH_PACE = TriggerConfig(watch=True, partitions=2)
SINGLE_BATCH_PACE = TriggerConfig(replay_batches=1, partitions=2)
MINUTES_PER_YEAR = 365 * 1440


def test_continuous_job_processes_files_as_they_arrive(spark, data, out):
    runner = StreamRunner(
        Folder(spark, out), TriggerConfig(continuous=True, interval="200 milliseconds")
    )
    tables = write_tables(data, retry_messages=[make.queue_message("a", attempt=0)])
    query = service.start_requeue(
        runner, service.table(tables, "retry_messages"), Settings()
    )
    try:
        query.processAllAvailable()
        write_tables(
            data,
            retry_messages=[
                make.queue_message("a", attempt=0),
                make.queue_message("b", attempt=0),
            ],
        )
        time.sleep(0.5)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(spark.read.parquet(f"{out}/submissions"), "message_id") == ["a", "b"]
