"""Holds landed granules until their ancillary data arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, trunc, when
from pyspark.sql.streaming import StreamingQuery

from scenebook.functions import utc
from scenebook.operators import ancillary
from scenebook.session import materialize
from scenebook.sinks.bucketed import BucketLayout
from scenebook.sinks.folders import Folder
from scenebook.sinks.tables import KeyedTable
from scenebook.states import PAIR_KEY
from scenebook.streaming.runner import StreamRunner

DAY_COLUMN = "acquisition_date"
MONTH_COLUMN = "acquisition_month"


def releases(out: Folder) -> KeyedTable:
    return KeyedTable(
        out / "releases", PAIR_KEY, BucketLayout(PAIR_KEY, PAIR_KEY, [MONTH_COLUMN])
    )


def start_release_stream(
    runner: StreamRunner, granules: DataFrame, aux_files: DataFrame
) -> StreamingQuery:
    """Track, for each landed pair, the arrival time of its day's first ancillary file and the resulting release time.

    A stream-stream join on the day would send all of a busy day's granules to one task and match each with every
    file. Instead, the state store keeps only the earliest time per pair and per day, and the days table is broadcast.
    """
    table = releases(runner.out)
    days_table = KeyedTable(runner.out / "releases_days", [DAY_COLUMN])
    landings = granules.select(
        utc.day("acquired_at").alias(DAY_COLUMN),
        *PAIR_KEY,
        col("received_at").alias("at")
    )
    files = ancillary.filter_usable_files(aux_files).select(
        DAY_COLUMN, col("last_modified").alias("at")
    )
    earliest = (
        landings.unionByName(files, allowMissingColumns=True)
        .groupBy(DAY_COLUMN, *PAIR_KEY)
        .agg(F.min("at").alias("at"))
    )

    def upsert_releases(batch_id: int, batch: DataFrame) -> None:
        batch = materialize(batch)
        is_aux_file = col("granule_id").isNull()
        updated_days = batch.filter(is_aux_file).select(
            DAY_COLUMN, col("at").alias("aux_at")
        )
        days_table.apply(batch_id, updated_days)

        pairs = batch.filter(~is_aux_file).withColumnRenamed("at", "landed_at")
        months = [
            month
            for (month,) in updated_days.select(trunc(DAY_COLUMN, "month"))
            .distinct()
            .collect()
        ]
        if months and table.version() >= 0:
            new_aux_times = broadcast(
                updated_days.withColumnRenamed("aux_at", "new_aux_at")
            )
            existing = (
                table.read()
                .filter(col(MONTH_COLUMN).isin(months))
                .join(new_aux_times, DAY_COLUMN)
            )
            outdated = existing.filter(
                ~col("aux_at").eqNullSafe(col("new_aux_at"))
            ).select(*pairs.columns)
            pairs = pairs.unionByName(outdated.join(pairs, list(PAIR_KEY), "left_anti"))

        released_at = when(col("aux_at").isNotNull(), greatest("landed_at", "aux_at"))
        release_cols = {
            "released_at": released_at,
            "wait_seconds": utc.elapsed(utc.SECOND, "landed_at", released_at),
        }
        pairs_with_aux = pairs.join(broadcast(days_table.read()), DAY_COLUMN, "left")
        table.apply(
            batch_id,
            pairs_with_aux.withColumns(
                {**release_cols, MONTH_COLUMN: trunc(DAY_COLUMN, "month")}
            ),
        )

    return runner.for_each_batch("releases", earliest, upsert_releases)
