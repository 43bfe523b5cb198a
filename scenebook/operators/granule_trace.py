"""Chronological event history for each (granule, source granule) pair."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from scenebook.functions import utc
from scenebook.functions.columns import position_in
from scenebook.operators.timeline import Timeline, nearest, total
from scenebook.session import materialize_with_metrics
from scenebook.states import PAIR_KEY

# Entry kinds, in tie-break order for equal timestamps.
ENTRY_KINDS = ("landing", "job", "put", "dead_letter", "retry")


def _entries(df: DataFrame, kind: str, id_col: str, timestamp_col: str) -> DataFrame:
    def col_or_null(name: str, sql_type: str) -> Column:
        return (
            (col(name) if name in df.columns else lit(None)).cast(sql_type).alias(name)
        )

    return df.select(
        *PAIR_KEY,
        lit(kind).alias("kind"),
        col(id_col).cast("string").alias("entry_id"),
        col(timestamp_col).alias("happened_at"),
        col_or_null("attempt", "int"),
        col_or_null("state", "string"),
    )


def trace(
    granules: DataFrame,
    jobs: DataFrame,
    puts: DataFrame,
    dead_letters: DataFrame,
    retries: DataFrame,
) -> DataFrame:
    """Number each pair's landings, finished jobs, puts and queue messages, and add the time since the prior entry."""
    landings = granules.groupBy(*PAIR_KEY, "message_id").agg(
        F.min("sent_at").alias("sent_at")
    )
    sources = [
        _entries(landings, "landing", "message_id", "sent_at"),
        _entries(jobs, "job", "job_id", "event_time"),
        _entries(puts, "put", "put_id", "put_at"),
        _entries(
            dead_letters.dropna(subset=PAIR_KEY), "dead_letter", "message_id", "sent_at"
        ).distinct(),
        _entries(
            retries.dropna(subset=PAIR_KEY), "retry", "message_id", "sent_at"
        ).distinct(),
    ]
    ranked = reduce(DataFrame.union, sources).withColumn(
        "rank", position_in(ENTRY_KINDS, col("kind"))
    )
    entries, metrics = materialize_with_metrics(ranked)
    numbered = Timeline(
        entries, PAIR_KEY, ["happened_at", "rank", "entry_id"], metrics["rows"]
    ).scan(
        entries,
        before={"earlier": total(lit(1)), "previous_at": nearest(col("happened_at"))},
    )
    return numbered.select(
        *PAIR_KEY,
        (coalesce("earlier", lit(0)) + 1).alias("entry_no"),
        *("kind", "entry_id", "happened_at", "attempt", "state"),
        utc.elapsed(utc.SECOND / 1000, "previous_at", "happened_at").alias("gap_ms"),
    )


def filter_by_granule(
    timeline: DataFrame, granule_id: str, source_id: str | None = None
) -> DataFrame:
    """Return the ordered entries for one granule, optionally restricted to one source granule."""
    entries = timeline.filter(col("granule_id") == granule_id)
    return (
        entries.filter(col("source_granule_id") == source_id) if source_id else entries
    ).orderBy(*PAIR_KEY, "entry_no")
