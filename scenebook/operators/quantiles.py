"""Exact percentiles of durations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def summarize_durations(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, int],
    unit: str = "seconds",
) -> DataFrame:
    """Aggregate the column named by `unit` per key: `rows`, `measured` (non-null count), `total_<unit>`, `max_<unit>`,
    and each named percentile p by the nearest-rank method, i.e. the value at position ceil(p * measured / 100).

    Only a histogram of whole-unit durations is sorted. Its size is bounded by the time range of the data, regardless
    of the number of rows per key.
    """
    duration = col(unit)
    histogram = df.groupBy(*keys, duration).agg(
        count("*").alias("rows"), count(duration).alias("measured")
    )
    duration_window = Window.partitionBy(*keys).orderBy(duration)
    ranked = histogram.withColumns(
        {
            "position": F.sum("measured").over(
                duration_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "positions": F.sum("measured").over(Window.partitionBy(*keys)),
        }
    )
    return ranked.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("measured").alias("measured"),
        F.sum(duration * col("measured")).alias(f"total_{unit}"),
        F.max(duration).alias(f"max_{unit}"),
        *(
            F.min(
                when(col("position") * 100 >= col("positions") * percent, duration)
            ).alias(name)
            for name, percent in percentiles.items()
        ),
    )
