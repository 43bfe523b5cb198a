"""Test that approximate results match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import UTC, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, format_string, when

from scenebook.operators import bloom, sketches
from scenebook.plans import estimates
from scenebook.sinks.folders import Folder
from scenebook.sinks.tables import SnapshotTable
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import rows, run_reference_sql, values, write_tables


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, test_data, data):
    return (
        str(test_data / "sf0.01")
        if request.param == "sample"
        else write_tables(data, **EdgeCaseTableGenerator(seed=3).tables())
    )


def test_distinct_granules(spark, data_dir, out):
    puts = [
        (put["put_at"].astimezone(UTC).date(), put["state"], put["granule_id"])
        for put in run_reference_sql(data_dir, "valid_puts")
    ]
    result = rows(estimates.approx_distinct_granules(spark, data_dir, out))
    assert {(row["day"], row["state"]): row["puts"] for row in result} == Counter(
        entry[:2] for entry in puts
    )

    for row in result:
        for column, window_days in (
            ("granules_day", 1),
            ("granules_week", 7),
            ("granules_to_date", 9999),
        ):
            exact_count = len(
                {
                    granule_id
                    for day, state, granule_id in puts
                    if state == row["state"]
                    and 0 <= (row["day"] - day) / timedelta(1) < window_days
                }
            )
            assert row[column] == pytest.approx(exact_count, rel=0.05, abs=2)

    sketches_df = SnapshotTable(Folder(spark, out) / "granule_sketches").read()
    for state, estimate in values(
        sketches.estimate_distinct_granules(sketches_df), "state", "granules"
    ):
        assert estimate == pytest.approx(
            len({entry[2] for entry in puts if entry[1] == state}), rel=0.05, abs=2
        )


def test_runtime_quantiles(spark, data_dir):
    durations_by_group = {}
    for job in run_reference_sql(data_dir, "job_runs"):
        for measure in ("wait_ms", "run_ms"):
            if job[measure] is not None:
                durations_by_group.setdefault(
                    (job["granule_id"].split(".")[1], job["state"], measure), []
                ).append(job[measure])

    result = rows(estimates.approx_runtime_quantiles(spark, data_dir))
    assert len(result) == len(durations_by_group)
    for row in result:
        durations = sorted(
            durations_by_group[row["platform"], row["state"], row["measure"]]
        )
        assert (row["jobs"], row["max_ms"]) == (len(durations), durations[-1])
        for column, quantile in sketches.QUANTILES.items():
            ranks = range(
                bisect_left(durations, row[column]) + 1,
                bisect_right(durations, row[column]) + 1,
            )
            assert any(
                abs(rank - quantile * len(durations)) <= 0.005 * len(durations) + 1
                for rank in ranks
            )


def assert_heavy_hitters(result_df, exact_counts, total):
    heavy_hitters = {(row["dimension"], row["value"]): row for row in rows(result_df)}
    assert {
        item for item, count in exact_counts.items() if count > 0.005 * total
    } <= heavy_hitters.keys()
    for item, row in heavy_hitters.items():
        assert exact_counts[item] >= 0.004 * total
        assert abs(row["estimated_puts"] - exact_counts[item]) <= 0.001 * total
        assert row["total_puts"] == total


def test_heavy_writers(spark, data_dir):
    puts = run_reference_sql(data_dir, "valid_puts")
    columns = {
        "granule": "granule_id",
        "tile": "tile",
        "acquisition_date": "acquisition_date",
    }
    exact_counts = Counter(
        (dimension, str(put[column]))
        for put in puts
        for dimension, column in columns.items()
    )
    assert_heavy_hitters(
        estimates.approx_heavy_writers(spark, data_dir), exact_counts, len(puts)
    )


def test_heavy_writers_when_cardinality_exceeds_sketch_capacity(spark):
    total, bucket = 400_000, col("id") % 10_000
    tile = (
        when(bucket < 51, "above")
        .when(bucket < 90, "below")
        .otherwise(col("id").cast("string"))
    )
    puts_df = spark.range(total).select(
        format_string("P.S30.%s.2024001T000000.v2.0", tile).alias("granule_id")
    )
    exact_counts = Counter({("acquisition_date", "2024-01-01"): total})
    for name, count in (("above", 51 * 40), ("below", 39 * 40)):
        exact_counts |= {
            ("tile", name): count,
            ("granule", f"P.S30.{name}.2024001T000000.v2.0"): count,
        }
    assert_heavy_hitters(
        sketches.find_heavy_hitters(puts_df, 0.005), exact_counts, total
    )


def test_empty_input_has_no_heavy_writers(spark, data):
    assert not rows(
        estimates.approx_heavy_writers(spark, write_tables(data, ledger_puts=[]))
    )


def test_already_processed(spark, data_dir):
    def get_id_pairs(query_name, predicate):
        return {
            (row["granule_id"], row["source_granule_id"])
            for row in run_reference_sql(data_dir, query_name)
            if predicate(row)
        }

    processed = get_id_pairs(
        "valid_puts",
        lambda put: put["state"] == "SUCCESS"
        and put["put_at"] < estimates.SUMMARY_TIME,
    )
    landed = get_id_pairs(
        "landed_granules", lambda granule: granule["sent_at"] >= estimates.SUMMARY_TIME
    )
    result_df = estimates.approx_already_processed(spark, data_dir)
    flagged = set(
        values(result_df.filter("maybe_done"), "granule_id", "source_granule_id")
    )

    assert (
        set(
            values(
                result_df.filter("maybe_done is not null"),
                "granule_id",
                "source_granule_id",
            )
        )
        == landed
    )
    assert result_df.count() == len(landed)
    assert processed & landed <= flagged
    assert len(flagged - processed) <= 0.02 * len(landed - processed) + 3


def test_persisted_bloom_filter_is_compact_with_low_false_positive_rate(spark, out):
    bloom_filter = SnapshotTable(Folder(spark, out)).replace(
        bloom.build(spark.range(100_000), ["id"])
    )
    matches_df = bloom.might_contain(
        bloom_filter, spark.range(200_000), ["id"], "maybe"
    ).filter("maybe")
    assert matches_df.filter("id < 100000").count() == 100_000
    assert matches_df.filter("id >= 100000").count() < 1000
    assert (
        sum(file.stat().st_size for file in Path(out).rglob("*.parquet")) < 4 * 100_000
    )
