"""Spark session setup and checkpointing of intermediate results to a shared folder."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark's default Parquet timestamp type (INT96) has no statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every batch of a stream or merge runs the same plans. These options let batches reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended options. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("scenebook").config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session options, restoring the previous values on exit."""
    previous_values = {option: spark.conf.get(option, None) for option in options}
    for option, value in options.items():
        spark.conf.set(option, value)
    try:
        yield
    finally:
        for option, value in previous_values.items():
            if value is None:
                spark.conf.unset(option)
            else:
                spark.conf.set(option, value)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="scenebook-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder so that it is computed once and survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return the row count (as `rows`) and `aggregates` without an extra pass."""
    observation = Observation()
    metrics = (
        aggregate.alias(name)
        for name, aggregate in {"rows": count("*"), **aggregates}.items()
    )
    return materialize(df.observe(observation, *metrics)), observation.get


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently to improve cluster utilization, and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
