"""Skew-aware window aggregates and as-of joins that split a hot key's history across tasks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from scenebook.operators.skew import HotKeys


@dataclass(frozen=True)
class WindowAggregate:
    """A value expression and its aggregate function. Without `combine`, the nearest non-null value is used."""

    value: Column
    combine: Callable[[str], Column] | None = None


def nearest(value: Column) -> WindowAggregate:
    return WindowAggregate(value)


def total(value: Column) -> WindowAggregate:
    return WindowAggregate(value.cast("bigint"), F.sum)


def max_aggregate(value: Column) -> WindowAggregate:
    return WindowAggregate(value, F.max)


WindowAggregates = Mapping[str, WindowAggregate]


class Timeline:
    """A skew-aware window partitioned by `keys` and ordered by `order`.

    A window partitioned by the key alone would sort a hot key in one task, so hot keys are split into contiguous
    slices. Each slice is aggregated to one row, those summaries seed each slice with its preceding and following
    values, and the windows run per slice. Construction samples `rows` once, so materialize expensive input first.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self._hot = HotKeys(rows, keys, order, row_count)

    def scan(
        self,
        rows: DataFrame,
        *,
        before: WindowAggregates | None = None,
        after: WindowAggregates | None = None,
        within: Sequence[str] = (),
        ties: Sequence[str] = (),
    ) -> DataFrame:
        """Add a column for each aggregate over the key's rows strictly before, or strictly after, the current row.

        An empty frame yields null. `within` adds partition columns, and `ties` adds tie-breaker sort columns.
        """
        before, after = before or {}, after or {}
        partition_cols = ["_key", *self.keys, *within]
        order = [*self.order, *ties]
        values = {
            name: aggregate.value for name, aggregate in {**before, **after}.items()
        }

        if not self._hot:
            # Partition by the keys alone so downstream steps on the same keys avoid a shuffle.
            partitioned = rows.repartition(*self.keys) if self.keys else rows
            with_values = partitioned.withColumns(
                {"_key": self._hot.key_hash, **values}
            )
            return _apply_window_aggregates(
                with_values, partition_cols, order, before, after
            ).drop("_key")

        sliced = rows.withColumns(
            {"_key": self._hot.key_hash, "_slice": self._hot.slice_number(), **values}
        )
        summaries = (
            sliced.filter(self._hot.is_hot())
            .groupBy(*partition_cols, "_slice")
            .agg(
                *_summary_columns(before, max_by, order),
                *_summary_columns(after, min_by, order),
            )
        )
        # Seed each slice with one extra row that aggregates the other slices and sorts first in both directions.
        seed_rows = _apply_window_aggregates(
            summaries, partition_cols, ["_slice"], before, after
        ).withColumn("_own", lit(False))
        seeded = sliced.withColumn("_own", lit(True)).unionByName(
            seed_rows, allowMissingColumns=True
        )
        aggregated = _apply_window_aggregates(
            seeded, [*partition_cols, "_slice"], order, before, after, lead_by=["_own"]
        )
        return aggregated.filter("_own").drop("_key", "_slice", "_own")


def _summary_columns(
    aggregates: WindowAggregates,
    pick_nearest: Callable[[str, Column], Column],
    order: Sequence[str],
) -> list[Column]:
    def summarize(name: str, aggregate: WindowAggregate) -> Column:
        if aggregate.combine:
            return aggregate.combine(name)
        return pick_nearest(name, when(col(name).isNotNull(), struct(*order)))

    return [
        summarize(name, aggregate).alias(name) for name, aggregate in aggregates.items()
    ]


def _apply_window_aggregates(
    rows: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    before: WindowAggregates,
    after: WindowAggregates,
    lead_by: Sequence[str] = (),
) -> DataFrame:
    results = {}
    for aggregates, direction in ((before, asc), (after, desc)):
        # Reverse the sort to look ahead: a growing frame takes one pass, while a shrinking one takes a pass per row.
        window = Window.partitionBy(*partition_cols).orderBy(
            *lead_by, *map(direction, order)
        )
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        for name, aggregate in aggregates.items():
            results[name] = (
                aggregate.combine(name)
                if aggregate.combine
                else last(name, ignorenulls=True)
            ).over(preceding_frame)
    return rows.withColumns(results)


def asof_join(
    rows: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    *,
    at: Column,
    candidate_at: str,
    direction: Literal["before", "after"],
    inclusive: bool = True,
) -> DataFrame:
    """Add `match`: the candidate with the same key that is nearest in time before or after `at`, or null if none.

    `match` is a struct of the candidate's non-key columns. These also break ties, in column order: the greatest is
    chosen for "before" and the least for "after". Null keys and timestamps never match. Both sides are unioned
    into one timeline, which avoids a pairwise join.
    """
    value_cols = [name for name in candidates.columns if name not in keys]
    candidates_first = (direction == "before") == inclusive
    left = rows.withColumns(
        {
            "_at": at,
            "_second": lit(candidates_first),
            "_spread": xxhash64(*rows.columns),
        }
    )
    right = candidates.dropna(subset=[*keys, candidate_at]).select(
        *keys,
        col(candidate_at).alias("_at"),
        lit(not candidates_first).alias("_second"),
        struct(*value_cols).alias("_offer"),
    )
    combined = left.unionByName(right, allowMissingColumns=True)
    timeline = Timeline(combined, keys, ["_at", "_second", "_offer", "_spread"])
    matched = timeline.scan(combined, **{direction: {"match": nearest(col("_offer"))}})
    match = when(col("_at").isNotNull(), col("match")).alias("match")
    return matched.filter(col("_offer").isNull()).select(*rows.columns, match)
