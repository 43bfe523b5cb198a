from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id

from scenebook.llm import frames
from tests.support import physical_plan, values


@pytest.mark.parametrize("n_results", [1000, 3000])
def test_hash_table_size_per_task_stays_bounded_as_results_grow(spark, n_results):
    docs_df = spark.range(4000).select(
        col("id").alias("doc_id"), lit("same").alias("text")
    )
    results_df = docs_df.filter(col("doc_id") < n_results).select(
        frames.document_key(), (-col("doc_id")).alias("value")
    )
    with patch.object(frames, "HASHED_ROWS_PER_TASK", 100):
        joined_df, result_col = frames.join_as_struct(
            docs_df, frames.document_key(), results_df.toDF("doc", "value")
        )

    assert values(joined_df, "doc_id", f"{result_col}.value") == [
        (n, -n if n < n_results else None) for n in range(4000)
    ]
    task_counts_df = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count(result_col).alias("n"))
    )
    assert max(values(task_counts_df, "n")) < 150
    plan = physical_plan(joined_df)
    assert "ShuffledHashJoin" in plan and plan.count(") Exchange") == 2
