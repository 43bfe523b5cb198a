"""Build compact shingle sets for a similarity join over a corpus.

A shingle unique to one text contributes to that text's set size but not to any intersection. Document frequencies are
therefore counted first, and each set stores only its size and its shared shingles. These are encoded as 63-bit
`tokens`: the frequency magnitude (floor of log2) followed by a 58-bit hash, so the rarest shingles sort first.

Texts are processed in chunks. Each chunk sends every counter (a hash bucket) one packed block of fingerprints with
pre-aggregated counts, and gets back the shared ones. Even a shingle found in every text costs only one entry per chunk.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    unhex,
)

from scenebook.llm.batches import (
    EncodedWords,
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    chunk_slices,
    run_start_mask,
    to_list_array,
    segment_ids,
    segment_sums,
)
from scenebook.llm.frames import Batches, sanitized_text
from scenebook.operators.skew import first_row_per_key
from scenebook.sinks.scratch import Scratch

HASH_BITS = 58
MAX_MAGNITUDE = 31
TEXT_BYTES_PER_COUNTER = 16 << 20
# Hashing needs about 40x the input size in working memory, so each chunk is hashed in slices of this size.
HASHED_TOGETHER = 1 << 20

TEXTS_SCHEMA = "digest binary, doc_id long, text string, chunk long"
COUNTS_SCHEMA = "counter int, chunk long, prints binary, counts binary"
SHARED_SCHEMA = "counter int, chunk long, prints binary, magnitudes binary"
SETS_SCHEMA = "node long, digest binary, doc_id long, size long, tokens array<long>"


def text_digest() -> Column:
    return unhex(left(sha2(sanitized_text(), 256), lit(32)))


def build_shingle_sets(
    docs: DataFrame, width: int, min_shared_percent: int, scratch: Scratch
) -> DataFrame:
    """Stage and return one row per distinct text with its `node` id, `digest`, minimum `doc_id`, `size` and `tokens`.

    A set with less than `min_shared_percent` of its shingles shared gets no tokens, since it cannot reach that
    similarity threshold with any other set.
    """
    texts = docs.select(
        text_digest().alias("digest"),
        col("doc_id").cast("bigint"),
        sanitized_text().alias("text"),
    )
    deduplicated = first_row_per_key(
        texts, ["digest"], [asc_nulls_last("doc_id")]
    ).mapInArrow(_assign_chunk_ids, TEXTS_SCHEMA)
    nodes = deduplicated.withColumn("node", monotonically_increasing_id())
    texts, n_bytes = scratch.stage_and_sum(nodes, octet_length("text"))

    # Use several counters per shuffle partition to reduce skew from hash partitioning.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hash_params = {
        "width": width,
        "n_counters": max(n_bytes // TEXT_BYTES_PER_COUNTER + 1, 3 * n_partitions),
    }
    blocks = texts.select("chunk", "text").mapInArrow(
        partial(_count_in_chunks, **hash_params), COUNTS_SCHEMA
    )
    shared = scratch.stage(
        blocks.groupBy("counter").applyInArrow(_find_shared_fingerprints, SHARED_SCHEMA)
    )

    def build_chunk_sets(chunk_texts: pa.Table, chunk_shared: pa.Table) -> pa.Table:
        return _build_token_sets(
            chunk_texts, chunk_shared, min_shared_percent, **hash_params
        )

    sets = scratch.stage(
        texts.groupBy("chunk")
        .cogroup(shared.groupBy("chunk"))
        .applyInArrow(build_chunk_sets, SETS_SCHEMA)
    )
    scratch.release(texts, shared)
    return sets


def _assign_chunk_ids(batches: Batches) -> Batches:
    chunks = (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in chunk_slices(batch["text"])
    )
    for chunk_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
        yield chunk.append_column("chunk", pa.array(np.full(len(chunk), chunk_id)))


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    parts = [
        _hash_shingles(texts[text_slice], width)
        for text_slice in chunk_slices(texts, HASHED_TOGETHER)
    ]
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()
    hashes, sizes = map(np.concatenate, zip(*parts, strict=True))
    return hashes, lengths_to_offsets(sizes)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = EncodedWords.split(pc.ascii_lower(texts)).window_hashes(width)
    hashes = _sort_within_segments(
        (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64), offsets
    )
    distinct_mask = run_start_mask(hashes) | run_start_mask(segment_ids(offsets))
    return hashes[distinct_mask], segment_sums(distinct_mask, offsets)


def _sort_within_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    for segment in np.split(values, offsets[1:-1]):
        segment.sort()
    return values


def _counting_keys(hashes: np.ndarray, n_counters: int) -> np.ndarray:
    """Map each hash to a packed counter id and 32-bit fingerprint. Collisions can only overestimate frequencies."""
    return hashes % (n_counters << 32)


def _count_in_chunks(batches: Batches, width: int, n_counters: int) -> Batches:
    for batch in batches:
        for chunk_id in np.unique(chunk_ids := batch["chunk"].to_numpy()):
            hashes, _ = _distinct_shingles(
                batch["text"].filter(chunk_ids == chunk_id), width
            )
            keys, counts = np.unique(
                _counting_keys(hashes, n_counters), return_counts=True
            )
            offsets = np.append(np.flatnonzero(run_start_mask(keys >> 32)), len(keys))
            yield pa.record_batch(
                {
                    "counter": (keys[offsets[:-1]] >> 32).astype(np.int32),
                    "chunk": np.full(len(offsets) - 1, chunk_id),
                    "prints": to_binary_array(keys.astype("<u4"), offsets),
                    "counts": to_binary_array(
                        np.minimum(counts, 0xFFFF).astype("<u2"), offsets
                    ),
                }
            )


def _find_shared_fingerprints(blocks: pa.Table) -> pa.Table:
    """Aggregate one counter's blocks and return each chunk's shared fingerprints (total > 1) with their magnitudes."""
    data, byte_offsets = byte_view(blocks["prints"].combine_chunks())
    fingerprints = data.view("<u4")
    _, inverse = np.unique(fingerprints, return_inverse=True)
    totals = np.bincount(
        inverse, byte_view(blocks["counts"].combine_chunks())[0].view("<u2")
    )[inverse]
    is_shared = totals > 1
    offsets = lengths_to_offsets(
        segment_sums(is_shared, byte_offsets // fingerprints.itemsize)
    )
    magnitudes = np.minimum(np.log2(totals[is_shared]), MAX_MAGNITUDE).astype(np.uint8)
    packed = {
        "prints": to_binary_array(fingerprints[is_shared], offsets),
        "magnitudes": to_binary_array(magnitudes, offsets),
    }
    return pa.table(
        {"counter": blocks["counter"], "chunk": blocks["chunk"], **packed}
    ).filter(np.diff(offsets) > 0)


def _build_token_sets(
    texts: pa.Table,
    shared: pa.Table,
    min_shared_percent: int,
    width: int,
    n_counters: int,
) -> pa.Table:
    magnitudes, block_offsets = byte_view(shared["magnitudes"].combine_chunks())
    counter_ids = (
        shared["counter"].to_numpy().astype(np.int64)[segment_ids(block_offsets)]
    )
    shared_keys = counter_ids << 32 | byte_view(shared["prints"].combine_chunks())[
        0
    ].view("<u4")

    hashes, offsets = _distinct_shingles(texts["text"].combine_chunks(), width)
    key_indices = (
        pc.index_in(_counting_keys(hashes, n_counters), pa.array(shared_keys))
        .fill_null(-1)
        .to_numpy()
    )
    is_candidate = 100 * segment_sums(
        key_indices >= 0, offsets
    ) >= min_shared_percent * np.diff(offsets)
    keep_mask = (key_indices >= 0) & is_candidate[segment_ids(offsets)]
    token_offsets = lengths_to_offsets(segment_sums(keep_mask, offsets))
    tokens = _sort_within_segments(
        magnitudes[key_indices[keep_mask]].astype(np.int64) << HASH_BITS
        | hashes[keep_mask],
        token_offsets,
    )
    id_columns = {name: texts[name] for name in ("node", "digest", "doc_id")}
    return pa.table(
        {
            **id_columns,
            "size": np.diff(offsets),
            "tokens": to_list_array(token_offsets, tokens),
        }
    )
