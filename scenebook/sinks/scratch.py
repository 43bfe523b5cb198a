"""Intermediate tables for a single run, stored in the shared folder so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from scenebook.session import shared_folder, with_options
from scenebook.sinks.folders import Folder, WorkFolder

# Upstream shuffle files are no longer needed once a table has been written.
SHUFFLE_CLEANUP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new Parquet folder, clean up the shuffle files, and read the table back."""
    with with_options(rows.sparkSession, SHUFFLE_CLEANUP_OPTIONS):
        rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Scratch:
    """Truncates lineage by staging tables in a dedicated folder. As a context manager, it deletes them on exit.

    Unlike a checkpoint, a staged table has accurate size statistics and supports column pruning. Iterative algorithms
    need accurate statistics: a checkpoint inherits its plan's size estimate, which is multiplied by every join.
    """

    def __init__(self, spark: SparkSession):
        self._folder = WorkFolder(Folder(spark, shared_folder(spark)), "scratch")
        self._tables: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()

    def stage(self, rows: DataFrame) -> DataFrame:
        self._tables.append(
            write_table(rows, f"{self._folder.path}/{len(self._tables)}")
        )
        return self._tables[-1]

    def stage_and_sum(self, rows: DataFrame, value: Column) -> tuple[DataFrame, int]:
        """Stage `rows` and sum `value` in the same pass. For a boolean column, this counts the true values."""
        observation = Observation()
        table = self.stage(
            rows.observe(observation, F.sum(value.cast("bigint")).alias("total"))
        )
        return table, observation.get["total"] or 0

    def stage_and_measure(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Stage `rows` and compute the row count and `aggregates` in the same pass."""
        observation = Observation()
        metrics = (
            aggregate.alias(name)
            for name, aggregate in {"rows": count("*"), **aggregates}.items()
        )
        return self.stage(rows.observe(observation, *metrics)), observation.get

    def new_folder(self) -> str:
        return WorkFolder(self._folder, "folder").path

    def release(self, *tables: DataFrame) -> None:
        """Delete staged tables that are no longer needed."""
        for index, table in enumerate(self._tables):
            if any(table is released for released in tables):
                self._folder.delete(str(index))


_result_scratch: ContextVar[Scratch | None] = ContextVar("results_owner", default=None)


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """Delete the results that operators stage inside the block on exit. Write any durable output before then."""
    with Scratch(spark) as scratch:
        token = _result_scratch.set(scratch)
        try:
            yield
        finally:
            _result_scratch.reset(token)


def get_result_scratch(spark: SparkSession) -> Scratch:
    """Return the scratch space for results returned to the caller. Only `short_lived_results` cleans it up."""
    return _result_scratch.get() or Scratch(spark)


def stage_result(rows: DataFrame) -> DataFrame:
    return get_result_scratch(rows.sparkSession).stage(rows)


def new_result_folder(spark: SparkSession) -> str:
    return get_result_scratch(spark).new_folder()
