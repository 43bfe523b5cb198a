"""Test helpers for writing input tables and comparing results."""

import os
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scenebook.plans import sql
from scenebook.sinks.folders import Folder
from scenebook.sources.tables import SCHEMAS


@contextmanager
def stop_before_writing(table: str, after: int = 0):
    """Allow `after` writes to `table`, then inject a failure on the next one and assert that the job raises it."""
    original_drafting = Folder.drafting
    write_counter = count()

    def draft_or_fail(folder, name):
        if f"/{table}/" in f"{folder.path}/" and next(write_counter) >= after:
            raise RuntimeError("stopped by the test")
        return original_drafting(folder, name)

    with patch.object(Folder, "drafting", draft_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file with the given rows to each named table in `data_dir`."""
    for name, table_rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(pa.Table.from_pylist(table_rows, schema), table_dir / "_draft")
        (table_dir / "_draft").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def corrupt_file_preserving_metadata(file: Path) -> None:
    """Zero-fill a file, preserving its size and timestamps so that only jobs that open it fail."""
    original_stat = file.stat()
    file.write_bytes(bytes(original_stat.st_size))
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or multiple columns as tuples, sorted with nulls first."""
    sorted_rows = [
        tuple(row.values())
        for row in rows(df.select(*columns).orderBy(*range(1, len(columns) + 1)))
    ]
    return sorted_rows if len(columns) > 1 else [value for (value,) in sorted_rows]


def physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plans of a job's writes and checkpoints, which may not appear in its final plan."""
    plans = []

    def patch_with_plan_capture(cls: type, method_name: str, get_df: Callable):
        original = getattr(cls, method_name)

        def capture_and_call(instance, *args, **kwargs):
            plans.append(physical_plan(get_df(instance)))
            return original(instance, *args, **kwargs)

        return patch.object(cls, method_name, capture_and_call)

    with (
        patch_with_plan_capture(DataFrameWriter, "parquet", attrgetter("_df")),
        patch_with_plan_capture(DataFrameWriter, "saveAsTable", attrgetter("_df")),
        patch_with_plan_capture(ClassicDataFrame, "checkpoint", lambda df: df),
    ):
        yield plans


class ScanMetrics(NamedTuple):
    """File and row counts for one scan, with the names of its downstream operators."""

    files: int
    rows: int
    steps: list[str]


def collect_scan_metrics(
    df: DataFrame, path_filter: str = "/snapshots/"
) -> list[ScanMetrics]:
    """Execute `df` and return metrics for the file scans whose paths contain `path_filter`."""

    def find_scans(node, ancestors: list[str]) -> Iterator[ScanMetrics]:
        name = node.getClass().getSimpleName()
        if (
            name == "FileSourceScanExec"
            and path_filter in node.relation().location().rootPaths().toString()
        ):
            yield ScanMetrics(
                *(
                    node.metrics().apply(metric).value()
                    for metric in ("numFiles", "numOutputRows")
                ),
                ancestors,
            )
        elif name == "AdaptiveSparkPlanExec":
            yield from find_scans(node.executedPlan(), ancestors)
        elif name.endswith("QueryStageExec"):
            yield from find_scans(node.plan(), ancestors)
        else:
            for index in range(node.children().size()):
                yield from find_scans(
                    node.children().apply(index),
                    [name.removesuffix("Exec"), *ancestors],
                )

    df.collect()
    return list(find_scans(df._jdf.queryExecution().executedPlan(), []))


def run_duckdb_query(data_dir: str | Path, statement: str) -> list[dict]:
    """Run DuckDB SQL over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table().to_pylist()


def run_reference_sql(data_dir: str | Path, query_name: str) -> list[dict]:
    """Run the named reference query in DuckDB and return its rows."""
    return run_duckdb_query(data_dir, sql.build_query(query_name))


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((name, _normalize_value(item)) for name, item in value.items())
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value


def _row_sort_key(row: dict) -> tuple:
    return _normalize_value(
        {
            name: "float" if isinstance(value, float) else value
            for name, value in row.items()
        }
    )


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows, duplicate counts and column order match, ignoring row order and float rounding errors."""
    actual = rows(actual) if isinstance(actual, DataFrame) else actual
    actual_counts = Counter(map(_row_sort_key, actual))
    expected_counts = Counter(map(_row_sort_key, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"

    expected_by_key = {_row_sort_key(row): row for row in expected}
    for row in actual:
        for name, value in row.items():
            if isinstance(value, float):
                expected_value = expected_by_key[_row_sort_key(row)][name]
                assert abs(value - expected_value) <= 1e-9 * max(
                    1.0, abs(expected_value)
                ), f"{name} is not {expected_value} in {row}"
