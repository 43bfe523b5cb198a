import os.path
from calendar import isleap
from datetime import UTC, datetime, timedelta

from scenebook.functions import granule_ids
from scenebook.operators import granules
from tests.support import rows


def apply(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return {
        row["text"]: row["result"]
        for row in rows(df.withColumn("result", column_fn("text")))
    }


def test_validates_day_of_year_including_leap_years(spark):
    days = [
        (year, day)
        for year in (0, 1, 4, 100, 400, 1900, 2000, 2023, 2024, 9999)
        for day in range(1000)
    ]
    days += [(year, 366) for year in range(10_000)]
    expected = {
        f"P.S30.T.{year:04d}{day:03d}T000000.v2.0": year > 0
        and 1 <= day <= 365 + isleap(year)
        for year, day in days
    }
    assert apply(spark, granule_ids.is_valid, expected) == expected


def test_malformed_ids_are_invalid_with_null_fields(spark):
    timestamps = [
        "2023229T240000",
        "2023229T006000",
        "2023229T000060",
        "202359T000000",
        "2023229t000000",
        "２023229T000000",
    ]
    ids = [
        "",
        "a.b.c.2023229T000000.v2",
        "a.b.c.2023229T000000.v2.0.x",
        *(f"a.b.c.{timestamp}.v2.0" for timestamp in timestamps),
    ]
    parsed = rows(
        granules.parse(
            spark.createDataFrame([(text,) for text in ids], "granule_id string")
        )
    )
    assert [list(row.values())[1:] for row in parsed] == [[False] + [None] * 7] * len(
        ids
    )


def test_valid_ids_round_trip(spark):
    start = datetime(1, 1, 1, tzinfo=UTC)
    timestamps = [start + timedelta(seconds=step * 315_360_317) for step in range(1000)]
    timestamp_by_id = {
        f"SCN.L30.T18VUJ.{timestamp.year:04d}{timestamp:%jT%H%M%S}.v2.0": timestamp
        for timestamp in timestamps
    }
    for row in rows(
        granules.parse(
            spark.createDataFrame(
                [(text,) for text in timestamp_by_id], "granule_id string"
            )
        )
    ):
        assert (row["product"], row["platform"], row["tile"], row["version"]) == (
            "SCN",
            "L30",
            "T18VUJ",
            "v2.0",
        )
        assert row["begin_datetime"] == timestamp_by_id[row["granule_id"]]
        assert row["formatted"] == row["granule_id"]


def test_source_id_is_basename_without_extension(spark):
    keys = [
        "a/b.zip",
        "a/b.pack.zip",
        "a.b/c",
        "a/",
        ".b",
        "..b.c",
        "a/...",
        "b.",
        "a/.b.",
        "x%20y.z",
        "a\nb.c\n",
        "",
    ]
    expected = {key: os.path.splitext(os.path.basename(key))[0] for key in keys}
    assert apply(spark, granule_ids.source_id_of_key, keys) == expected


def test_source_time_requires_six_fields_valid_timestamp_and_tile_without_dots(spark):
    expected = {
        "K2A_L1C_20230817T154921_N_R_T18TYN_X": datetime(
            2023, 8, 17, 15, 49, 21, tzinfo=UTC
        ),
        "__20240229T235959Z___": datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
        "K2A_L1C_20230229T154921_N_R_T18TYN": None,
        "K2A_L1C_20230817T235960_N_R_T18TYN": None,
        "K2A_L1C_00000817T154921_N_R_T18TYN": None,
        "K2A_L1C_20230817T154921_N_R": None,
        "K2A_L1C_20230817T154921_N_R_T18TYN.tar": None,
    }
    assert apply(spark, granule_ids.source_time, expected) == expected
