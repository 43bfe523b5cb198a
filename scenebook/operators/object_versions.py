"""Lifecycle rules for a versioned object store, where writes and deletes retain the object's previous version."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, struct, when, zeroifnull

from scenebook.functions import utc
from scenebook.operators.timeline import Timeline, nearest, total
from scenebook.session import materialize_with_metrics

OBJECT_KEY = ("bucket", "key")
VERSION_KEY = (*OBJECT_KEY, "version_id")

# Lifecycle actions. EXPIRE must run before DROP_MARKER: removing a delete marker first would make the previous
# version current again.
EXPIRE = "expire"
DROP_MARKER = "drop_marker"
KEEP = "keep"


def versions(inventory: DataFrame) -> DataFrame:
    """Deduplicate an inventory report by version. Null or conflicting flags resolve to current, not a delete marker."""
    return inventory.groupBy(*VERSION_KEY).agg(
        F.max("last_modified_date").alias("modified_at"),
        bool_or(~col("is_latest").eqNullSafe(False)).alias("is_current"),
        bool_and(col("is_delete_marker").eqNullSafe(True)).alias("is_marker"),
    )


def with_lifecycle_action(object_versions: DataFrame, cutoff: datetime) -> DataFrame:
    """Add the `replaced_at` timestamp and lifecycle `action` to the output of `versions`.

    A noncurrent version is replaced by the next later version, or by a current one with the same timestamp. It expires
    if it was replaced before `cutoff`. A current delete marker is dropped if all other versions of its object expire.
    """
    object_versions, metrics = materialize_with_metrics(object_versions)
    modified_at = col("modified_at")
    is_current = col("is_current")
    timeline = Timeline(
        object_versions,
        OBJECT_KEY,
        ["modified_at", "is_current", "version_id"],
        metrics["rows"],
    )

    # Tied versions do not replace each other, so only the first of them counts as a successor.
    rank = struct(modified_at, is_current)
    ranked = timeline.scan(object_versions, before={"previous": nearest(rank)})
    with_next = timeline.scan(
        ranked,
        after={"next": nearest(when(~rank.eqNullSafe(col("previous")), modified_at))},
    )
    replaced_at = when(~is_current & modified_at.isNotNull(), col("next"))
    with_replaced_at = with_next.select(
        *object_versions.columns, replaced_at.alias("replaced_at")
    )

    is_expired = (col("replaced_at") < utc.timestamp_literal(cutoff)).eqNullSafe(True)
    with_counts = timeline.scan(
        with_replaced_at,
        before={"older": total(~is_expired)},
        after={"newer": total(~is_expired)},
    )
    is_orphan_marker = (
        is_current & col("is_marker") & (zeroifnull("older") + zeroifnull("newer") == 0)
    )
    action = (
        when(is_expired, EXPIRE).when(is_orphan_marker, DROP_MARKER).otherwise(KEEP)
    )
    return with_counts.select(*with_replaced_at.columns, action.alias("action"))


def delete_requests(version_actions: DataFrame) -> DataFrame:
    """Build a delete request for each version to remove. All of `phase` 1 must complete before phase 2 starts."""
    phase = when(col("action") == EXPIRE, 1).otherwise(2)
    return version_actions.filter(col("action") != KEEP).select(
        *VERSION_KEY, "action", phase.alias("phase")
    )


def build_retained_inventory(version_actions: DataFrame, dt: str | None) -> DataFrame:
    """Return the retained versions as an inventory report dated `dt`."""
    renames = {
        "is_current": "is_latest",
        "is_marker": "is_delete_marker",
        "modified_at": "last_modified_date",
    }
    retained = version_actions.filter(col("action") == KEEP).select(
        *VERSION_KEY, *renames, lit(dt).cast("string").alias("dt")
    )
    return retained.withColumnsRenamed(renames)
