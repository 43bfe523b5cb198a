"""Test the handover from batch to streaming, and between streams with different partition counts."""

from pathlib import Path

import pytest

from scenebook.plans.handover import service_handover
from scenebook.plans.intake import job_intake
from scenebook.plans.monitor import job_monitor
from scenebook.plans.requeue import job_requeue
from scenebook.streaming.runner import TriggerConfig
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import (
    assert_same_rows,
    rows,
    stop_before_writing,
    values,
    write_tables,
)

OUTPUT_TABLES = (
    "submissions",
    "ledger_puts.parquet",
    "deferred",
    "retry_messages.parquet",
    "dead_letters.parquet",
    "intake_quarantine",
    "monitor_quarantine",
)


def test_handover_matches_batch_output_after_failure_repartitioning_and_duplicate_input(
    spark, data, tmp_path, out
):
    input_tables = EdgeCaseTableGenerator(seed=4).tables()
    data_dir = write_tables(data, **input_tables)
    batch_output_dir = str(tmp_path / "plain")
    for job in (job_intake, job_monitor, job_requeue):
        job(spark, data_dir, batch_output_dir)

    with stop_before_writing("deferred", after=2):
        service_handover(spark, data_dir, out, pace=TriggerConfig(partitions=2))
    write_tables(
        data,
        **{
            name: input_tables[name]
            for name in ("landing_messages", "job_events", "retry_messages")
        },
    )
    result_df = service_handover(
        spark, data_dir, out, pace=TriggerConfig(partitions=3, replay_batches=2)
    )

    assert len(values(result_df.select("job", "done_by").distinct(), "job")) == 6
    assert (
        len(
            list(
                Path(out).glob(
                    "checkpoints/intake/v*1/checkpoints/intake/state/0/[0-9]*"
                )
            )
        )
        == 3
    )
    for table in OUTPUT_TABLES:
        actual_df, expected_df = (
            spark.read.parquet(f"{output_dir}/{table}").drop("batch")
            for output_dir in (out, batch_output_dir)
        )
        assert_same_rows(actual_df.select(*expected_df.columns), rows(expected_df))
