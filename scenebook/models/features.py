"""Model features that are available at job submission time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    format_string,
    greatest,
    lit,
    log,
    log1p,
    log2,
)

from scenebook.functions import granule_ids
from scenebook.operators.timeline import asof_join
from scenebook.session import materialize

MEGABYTE = 1_000_000


def with_scene_size(jobs: DataFrame, granules: DataFrame) -> DataFrame:
    """Add `size_bytes`, the latest size reported for the job's source granule as of the job's creation."""
    sizes = granules.filter(col("size_bytes") >= 0).select(
        "source_granule_id", "sent_at", "size_bytes"
    )
    matched = asof_join(
        materialize(jobs),
        materialize(sizes),
        ["source_granule_id"],
        at=col("created_at"),
        candidate_at="sent_at",
        direction="before",
    )
    return matched.select(*jobs.columns, "match.size_bytes")


def _categorical_feature(*cols: Column | str) -> Column:
    """Combine columns into one categorical feature, treating null as its own category."""
    return format_string("/".join(["%s"] * len(cols)), *cols)


def risk_features() -> dict[str, Column]:
    """Return the failure risk features. All are categorical so that jobs can be aggregated before training.

    A very small scene is often a broken download, a large one may not fit the job's memory, and near the poles the
    sun may be too low.
    """
    size_mb = col("size_bytes") / MEGABYTE
    return {
        "of_platform": _categorical_feature(granule_ids.platform("granule_id")),
        "in_band": _categorical_feature(granule_ids.latitude_band("granule_id")),
        "attempt_magnitude": _categorical_feature(floor(2 * log2(col("attempt") + 1))),
        "size_magnitude": _categorical_feature(floor(log2(size_mb + 1))),
        "size_and_memory": _categorical_feature(floor(size_mb / 50), "memory_mb"),
    }


def runtime_features() -> dict[str, Column]:
    """Return the runtime features. Runtime roughly follows a power law in size and vCPUs, so both are log-scaled."""
    return {
        "of_platform": _categorical_feature(granule_ids.platform("granule_id")),
        "size_known": _categorical_feature(col("size_bytes").isNotNull()),
        "log_size": coalesce(log1p(col("size_bytes") / (100 * MEGABYTE)), lit(0.0)),
        "log_vcpus": log(greatest("vcpus", lit(1))),
    }
