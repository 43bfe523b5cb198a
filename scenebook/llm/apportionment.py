"""Weighted allocation (water-filling) and Sainte-Laguë seat apportionment, using only Spark built-in functions.

Scales to any number of parties and seats: neither is collected to the driver, and long sequences of n rows are split
into buckets (*tiers*) of about sqrt(n) rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    zeroifnull,
)

from scenebook.operators.timeline import WindowAggregate, Timeline, total


def compute_water_level(
    parties_df: DataFrame, weight: Column, limit: Column, amount: float, n_parties: int
) -> float:
    """Return the level at which the shares `min(limit, level * weight)` sum to `amount`, or all reach their limit.

    Parties saturate in order of `limit / weight`. For each party, assuming that only its predecessors are saturated
    gives a lower bound on the level. The bound is exact for one party, so the result is the maximum.
    """
    weighted_df = parties_df.select(
        weight.cast("double").alias("weight"), limit.alias("limit")
    ).filter("weight > 0")
    saturation_df = weighted_df.withColumn("full_at", col("limit") / col("weight"))
    cumulative_df = Timeline(saturation_df, [], ["full_at"], n_parties).scan(
        saturation_df.groupBy("full_at").agg(
            F.sum("weight").alias("weight"), F.sum("limit").alias("limit")
        ),
        before={"spent": total(col("limit"))},
        after={"later_weight": WindowAggregate(col("weight"), F.sum)},
    )
    level = (amount - zeroifnull("spent")) / (
        col("weight") + zeroifnull("later_weight")
    )
    return cumulative_df.agg(F.max(level)).first()[0] or 0.0


def explode_range(parties_df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Explode each row into `count` rows with a 0-based `index_col`. Large counts are distributed across tasks."""
    stride = ceil(sqrt(count))
    start = col("_start")
    starts_df = parties_df.filter(count > 0).withColumn(
        "_start", explode(sequence(lit(0), count - 1, stride))
    )
    # An explicit partition count stops AQE from coalescing these few rows back into a single partition.
    repartitioned_df = starts_df.repartition(
        int(parties_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "party",
        start,
    )
    return repartitioned_df.withColumn(
        index_col, explode(sequence(start, least(start + stride, count) - 1))
    ).drop("_start")


def with_offsets(
    df: DataFrame,
    keys: Sequence[str],
    tier: Column,
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `amount`, partitioned by `keys` and ordered by `tier`, then `order_by`."""
    tiered_df = df.withColumn("_tier", tier)
    tier_keys = [*keys, "_tier"]
    tier_sums_df = tiered_df.groupBy(*tier_keys).agg(F.sum(amount).alias("_sum"))
    running_total = F.sum("_sum").over(Window.partitionBy(*keys).orderBy("_tier"))
    tier_offsets_df = tier_sums_df.select(
        *tier_keys, (running_total - col("_sum")).alias("_start")
    )
    tier_window = (
        Window.partitionBy(*tier_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = col("_start") + F.sum(amount).over(tier_window) - amount
    # Force a sort-merge join: Spark estimates exploded data at its pre-explode size and would broadcast it however large.
    return tiered_df.join(tier_offsets_df.hint("merge"), tier_keys).select(
        *df.columns, offset.alias(output_col)
    )


def allocate_seats(parties_df: DataFrame, n_seats: int, n_parties: int) -> DataFrame:
    """Allocate seats to rows of `party`, `votes` and `max_seats`, returning one (`seat`, `party`, `turn`) row per seat.

    `seat` and `turn` are 0-based. Each seat goes to the party with the highest quotient `votes / (2 * turn + 1)`, where
    `turn` is the number of seats it already has. Ties go to the lowest `party`. Any prefix of the seats is therefore a
    fair apportionment itself. Fewer than `n_seats` are returned if the parties with votes lack the capacity.
    """
    votes = col("votes")
    max_seats = col("max_seats")
    # Rounding costs a party at most half a seat, so no candidate beyond this level can win a seat.
    level = compute_water_level(
        parties_df, votes, max_seats, n_seats + n_parties, n_parties
    )
    candidates_df = explode_range(
        parties_df.filter(votes > 0),
        ceil(least(max_seats, votes * level + 0.5)),
        "turn",
    )
    # Rank by the inverse quotient, which is evenly distributed between 0 and `level`.
    inverse_quotient = (col("turn") + 0.5) / votes
    tier = floor(
        least(try_divide(inverse_quotient, lit(level)), lit(1)) * math.isqrt(n_seats)
    )
    ranked_df = with_offsets(
        candidates_df.select("party", "votes", "turn"),
        [],
        tier,
        [inverse_quotient, "party"],
        lit(1),
        "seat",
    )
    return ranked_df.filter(col("seat") < n_seats).select("seat", "party", "turn")
