"""Shards of near equal size, through fixed virtual slots.

A record's virtual slot never changes. A small, versioned map gives each slot its shard, and rebalancing edits only
that map. The records of slots that it leaves alone stay where they are.
"""

import heapq
import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from scenebook.llm.frames import constant_array, text_bytes
from scenebook.sinks.folders import Folder

VIRTUAL_SLOTS = 8192
UNASSIGNED = -1
MAP_FILE = "map.json"


@dataclass(frozen=True)
class SlotLoads:
    """A table's byte size and row count per virtual slot."""

    sizes: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class ShardMap:
    """Mapping from virtual slot to shard."""

    version: int
    n_shards: int
    shard_of: list[int]

    def moves_since(self, previous: "ShardMap") -> dict[int, tuple[int, int]]:
        """Return the (old, new) shard of each slot reassigned since `previous`."""
        pairs = enumerate(zip(previous.shard_of, self.shard_of, strict=True))
        return {slot: (old, new) for slot, (old, new) in pairs if old != new}


class ShardMapStore:
    """Stores every version of a shard map in a directory. Versions are immutable, so readers can pin one."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def read(self, version: int | None = None) -> ShardMap | None:
        """Read the given version, or the latest by default. Return None if there is no latest version yet."""
        version = self._folder.latest_version() if version is None else version
        if version < 0:
            return None
        return ShardMap(
            **json.loads(
                self._folder.read_text(f"{Folder.version_name(version)}/{MAP_FILE}")
            )
        )

    def rebalance(
        self, loads: SlotLoads, n_shards: int, tolerance: float = 0.01
    ) -> ShardMap:
        """Rebalance the latest map for `loads` and `n_shards`, and write a new version if it changed.

        Slots are reassigned until the largest and smallest shards differ by at most `tolerance` times the mean size, or
        until no single move reduces the difference.
        """
        if not 0 < n_shards <= len(loads.sizes):
            raise ValueError(
                f"Cannot make {n_shards} shards of {len(loads.sizes)} virtual slots"
            )
        latest = self.read() or ShardMap(-1, 0, [UNASSIGNED] * len(loads.sizes))
        if len(latest.shard_of) != len(loads.sizes):
            raise ValueError(
                f"The map has {len(latest.shard_of)} virtual slots, not {len(loads.sizes)}"
            )

        slot_to_shard = np.array(latest.shard_of)
        slot_to_shard[slot_to_shard >= n_shards] = UNASSIGNED
        _place(slot_to_shard, loads.sizes, n_shards, loads.sizes > 0)
        _place(slot_to_shard, np.ones_like(loads.sizes), n_shards, loads.sizes == 0)
        _rebalance_slots(slot_to_shard, loads.sizes, n_shards, tolerance)
        if (n_shards, slot_to_shard.tolist()) == (latest.n_shards, latest.shard_of):
            return latest
        updated = ShardMap(latest.version + 1, n_shards, slot_to_shard.tolist())
        with self._folder.drafting(
            Folder.version_name(updated.version)
        ) as staging_folder:
            staging_folder.write_text(MAP_FILE, json.dumps(asdict(updated)))
        return updated


def _place(
    slot_to_shard: np.ndarray, weights: np.ndarray, n_shards: int, slot_mask: np.ndarray
) -> None:
    """Greedily assign each unassigned slot in `slot_mask` to the least-loaded shard, in descending weight order."""
    is_assigned = slot_to_shard != UNASSIGNED
    shard_heap = sorted(
        zip(
            np.bincount(slot_to_shard[is_assigned], weights[is_assigned], n_shards),
            range(n_shards),
        )
    )
    for slot in sorted(
        np.flatnonzero(slot_mask & ~is_assigned), key=lambda slot: -weights[slot]
    ):
        load, shard_id = shard_heap[0]
        slot_to_shard[slot] = shard_id
        heapq.heapreplace(shard_heap, (load + weights[slot], shard_id))


def _rebalance_slots(
    slot_to_shard: np.ndarray, sizes: np.ndarray, n_shards: int, tolerance: float
) -> None:
    """Repeatedly move a slot from the largest shard to the smallest, choosing the size closest to half their gap."""
    while True:
        loads = np.bincount(slot_to_shard, sizes, n_shards)
        gap = np.ptp(loads)
        candidates = np.flatnonzero(
            (slot_to_shard == loads.argmax()) & (sizes > 0) & (sizes < gap)
        )
        if gap <= tolerance * loads.mean() or not len(candidates):
            return
        slot_to_shard[candidates[np.abs(sizes[candidates] - gap / 2).argmin()]] = (
            loads.argmin()
        )


def _record_columns(n_slots: int) -> dict[str, Column]:
    """Build the size, checksum and slot columns. Hashing both id and text avoids skew from duplicates of either."""
    checksum = crc32(text_bytes())
    return {
        "size": octet_length(text_bytes()).cast("bigint") + 1,
        "text_crc32": checksum,
        "virtual_slot": pmod(
            xxhash64(col("doc_id").cast("bigint"), checksum), lit(n_slots)
        ).cast("int"),
    }


def compute_slot_loads(docs: DataFrame, n_slots: int = VIRTUAL_SLOTS) -> SlotLoads:
    """Aggregate byte size and row count per virtual slot over all `docs`. Collects one row per slot to the driver."""
    columns = _record_columns(n_slots)
    loads = SlotLoads(np.zeros(n_slots, np.int64), np.zeros(n_slots, np.int64))
    for slot, size, n_rows in (
        docs.groupBy(columns["virtual_slot"])
        .agg(F.sum(columns["size"]), count("*"))
        .collect()
    ):
        loads.sizes[slot], loads.rows[slot] = size, n_rows
    return loads


def assign_shards(docs: DataFrame, shard_map: ShardMap, loads: SlotLoads) -> DataFrame:
    """Add `size`, `text_crc32`, `virtual_slot`, `shard` and `slot` (the contiguous, zero-based index in the shard).

    `loads` must be computed from `docs`. `size` is the text's UTF-8 byte length plus one for a separator, with null
    text counted as empty. Duplicate rows get consecutive indices. Rows are numbered within their virtual slot, so no
    task has to sort a whole shard.
    """
    slot_to_shard = np.array(shard_map.shard_of)
    slot_offsets = np.zeros_like(loads.rows)
    for shard_id in range(shard_map.n_shards):
        row_counts = loads.rows[slot_to_shard == shard_id]
        slot_offsets[slot_to_shard == shard_id] = np.cumsum(row_counts) - row_counts

    index_in_slot = (
        row_number().over(
            Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
        )
        - 1
    )
    return docs.withColumns(_record_columns(len(slot_to_shard))).withColumns(
        {
            "shard": get(constant_array(slot_to_shard), "virtual_slot").cast("int"),
            "slot": get(constant_array(slot_offsets), "virtual_slot") + index_in_slot,
        }
    )


def shard(
    docs: DataFrame, maps_path: str, n_shards: int, n_slots: int = VIRTUAL_SLOTS
) -> DataFrame:
    """Create or rebalance the map at `maps_path` for `docs` and apply `assign_shards`. Empty input still gets a map."""
    loads = compute_slot_loads(docs, n_slots)
    return assign_shards(
        docs,
        ShardMapStore(docs.sparkSession, maps_path).rebalance(loads, n_shards),
        loads,
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write sorted Parquet files, partitioned by shard. Large shards are split across multiple tasks."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
