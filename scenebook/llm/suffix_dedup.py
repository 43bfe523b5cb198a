"""Remove long duplicate substrings using longest previous factor (LPF) arrays.

A suffix array of the whole corpus does not fit on one machine, so suffixes are partitioned by content:

1. Each window of `min_length` bytes is anchored at its minimizer, the n-gram with the smallest hash. Identical windows
   select the same n-gram at the same offset. Consecutive windows that share an anchor form a segment, whose `key` is a
   hash of that n-gram.
2. Segments are deduplicated by digest, without shuffling their bytes. A duplicate segment has its previous factor in
   the first occurrence, so only first occurrences are processed further, and only if their key has another distinct
   segment. Consecutive duplicates in a short periodic pattern are collapsed into one row.
3. The remaining segments are grouped by key. Each task sorts their suffixes and finds the longest earlier match of
   each suffix from the previous and next smaller positions in the suffix array.
4. A hot key with too many distinct segments, e.g. at the boundary of a very common passage, is split instead. Its
   segments are bucketed by anchor offset, which lengthens the substring their windows share, and return to step 2.

Word-level duplicate passages are found with the same algorithm by encoding each word as a fixed-width hash.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    greatest,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    xxhash64,
)

from scenebook.llm.batches import (
    EncodedWords,
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    run_start_mask,
    flatten_list_array,
    to_list_array,
    segment_ids,
    segment_sums,
)
from scenebook.llm.frames import (
    Batches,
    Fields,
    with_arrow_columns,
    join_as_struct,
    document_key,
    map_chunks,
    text_bytes,
    sanitized_text,
)
from scenebook.llm.suffix_arrays import longest_previous_factors, build_suffix_arrays
from scenebook.operators import skew
from scenebook.sinks.scratch import Scratch, get_result_scratch, stage_result

SPLIT_WAYS = 7
# Sized so that the NumPy arrays fit in the CPU cache.
ANCHOR_BLOCK_SIZE = 1 << 17
SORT_BATCH_SIZE = 8192
CUT_CHUNK_BYTES = 1 << 20
# Minimum number of consecutive equal-length segments to check for a periodic pattern.
MIN_PERIODS = 4
# Keys with up to this many rows are small enough to process in a single task.
COMMON_KEY_ROWS = 256
WORD_HASH_BYTES = 8

DOC_FIELD = "doc struct<doc_id: long, text_hash: long>"
# `origin` is the offset in `doc` of the piece containing the segment. The segment's first window begins at `start`,
# `lead` bytes before the anchor.
LOCATION_FIELDS = f"{DOC_FIELD}, start int, origin int, lead int, n_windows int"
SPANS_SCHEMA = f"{DOC_FIELD}, start int, end int"
RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: int, end: int>>, kept binary"

# Maps an array of texts to the byte buffer to search and the offsets of each text in it.
ByteViewFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for removing duplicate substrings of at least `min_length` bytes.

    The first occurrence is retained if `keep_first` is set. A key is split if it has more than `max_group` distinct
    segments, or more than one task's share of the total. Splitting does not affect the result.
    """

    min_length: int = 400
    keep_first: bool = True
    max_group: int = 4096

    @property
    def gram_length(self) -> int:
        return 1 << max(self.min_length.bit_length() - 2, 0)

    @property
    def n_offsets(self) -> int:
        """Number of possible anchor positions in a window."""
        return self.min_length - self.gram_length + 1


def remove_repeated_substrings(
    docs: DataFrame,
    repeats: SubstringDedupConfig = SubstringDedupConfig(),
    passage_words: int | None = None,
) -> DataFrame:
    """Remove the UTF-8 bytes covered by duplicate substrings from each text.

    Adds `n_bytes`, `n_removed`, the merged `removed_spans` (`start`, `end`), the remaining bytes as `kept`, and their
    decoded form as `kept_text`, where partial characters become U+FFFD. Matches are computed on the original input and
    may overlap, but never cross document boundaries. The first occurrence has the lowest `doc_id`, then the lowest
    offset. Nothing is removed from null or short texts. Duplicate rows are treated as a single document and do not
    match each other.

    A repeated passage is retained if it has fewer than `min_length` consecutive identical bytes, e.g. because its words
    are short or its lines were rewrapped. If `passage_words` is set, a second pass adds `n_passage_words`: the number
    of input words in repeated sequences of at least that many words, ignoring differences in ASCII whitespace. Words
    are compared by 64-bit hash.
    """
    if passage_words:
        with Scratch(docs.sparkSession) as scratch:
            word_counts = _count_repeated_passage_words(
                docs, passage_words, repeats, scratch
            )
            results = stage_result(
                _find_repeated_spans(docs, text_bytes(), repeats, scratch).join(
                    word_counts, "doc", "full"
                )
            )
    else:
        results = _find_repeated_spans(
            docs, text_bytes(), repeats, get_result_scratch(docs.sparkSession)
        )
    joined, result_col = join_as_struct(docs, document_key(), results)
    cleaned = with_arrow_columns(
        joined, [text_bytes(), col(result_col)["spans"]], _remove_spans, RESULT_SCHEMA
    )
    if passage_words:
        cleaned = cleaned.withColumn(
            "n_passage_words", coalesce(col(result_col)["n_words"], lit(0))
        )
    return cleaned.drop(result_col).withColumn(
        "kept_text", make_valid_utf8(col("kept").cast("string"))
    )


def _count_repeated_passage_words(
    docs: DataFrame, passage_words: int, repeats: SubstringDedupConfig, scratch: Scratch
) -> DataFrame:
    """Count the words in repeated sequences of at least `passage_words` words, as `n_words` per matching `doc`."""
    word_config = replace(repeats, min_length=passage_words * WORD_HASH_BYTES)
    repeated_spans = _find_repeated_spans(
        docs, sanitized_text(), word_config, scratch, _word_hashes
    )
    return repeated_spans.select(
        "doc", _count_covered_words(col("spans")).alias("n_words")
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes as a byte buffer, with the offsets of each text.

    Hashes compress poorly, so each task recomputes the ones it needs and they are never stored for whole texts.
    """
    hashes, offsets = EncodedWords.split(texts).window_hashes(1)
    return hashes.view(np.uint8), offsets * WORD_HASH_BYTES


def _count_covered_words(spans: Column) -> Column:
    """Count the word hashes fully covered by `spans`. Partial hashes can match by chance, so they are excluded."""

    def add_span(acc: Column, span: Column) -> Column:
        start = greatest(ceil(span["start"] / WORD_HASH_BYTES), acc["end"])
        end = greatest(floor(span["end"] / WORD_HASH_BYTES), start)
        return struct(end.alias("end"), (acc["n_words"] + end - start).alias("n_words"))

    zero = lit(0).cast("bigint")
    return aggregate(
        sort_array(spans), struct(zero.alias("end"), zero.alias("n_words")), add_span
    )["n_words"]


def _find_repeated_spans(
    docs: DataFrame,
    text: Column,
    repeats: SubstringDedupConfig,
    result_scratch: Scratch,
    view: ByteViewFn = byte_view,
) -> DataFrame:
    """Find duplicate substrings in the `view` of `text` and stage the result in `result_scratch`.

    Returns the `spans` of each `doc` that has duplicates. Spans may overlap.
    """
    pieces = docs.select(
        document_key().alias("doc"), lit(0).alias("origin"), text.alias("data")
    )
    width, span_dfs = repeats.n_offsets, []
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with Scratch(docs.sparkSession) as scratch:
        while True:
            build_segments = partial(
                _build_segments, repeats=repeats, width=width, view=view
            )
            segments = scratch.stage(
                map_chunks(
                    pieces,
                    "data",
                    build_segments,
                    f"{LOCATION_FIELDS}, key long, digest binary",
                )
            )
            duplicate_spans, candidates = _deduplicate_segments(
                segments, repeats, scratch
            )
            candidate_data, n_candidates = scratch.stage_and_sum(
                _with_segment_bytes(candidates, pieces, repeats, view), lit(1)
            )
            is_hot_key = col("variants") > min(
                repeats.max_group, max(n_candidates // n_partitions, COMMON_KEY_ROWS)
            )
            by_key = (
                candidate_data.filter(~is_hot_key)
                .repartition("key")
                .sortWithinPartitions("key", xxhash64("doc", "start"))
            )
            span_dfs += [
                duplicate_spans,
                by_key.mapInArrow(
                    partial(_match_in_groups, repeats=repeats), SPANS_SCHEMA
                ),
            ]
            if not candidate_data.filter(is_hot_key).count():
                break
            pieces = candidate_data.filter(is_hot_key).select(
                "doc", col("start").alias("origin"), "data"
            )
            width, view = -(-width // SPLIT_WAYS), byte_view
        by_doc = reduce(DataFrame.union, span_dfs).groupBy("doc")
        return result_scratch.stage(
            by_doc.agg(collect_set(struct("start", "end")).alias("spans"))
        )


def _find_minimizers(data: np.ndarray, repeats: SubstringDedupConfig) -> np.ndarray:
    """Return the position of the n-gram with the smallest hash in each window of `data`, taking the leftmost on ties."""
    anchors = [np.zeros(0, np.int64)]
    for start in range(0, len(data) - repeats.min_length + 1, ANCHOR_BLOCK_SIZE):
        hashes = data[
            start : start + ANCHOR_BLOCK_SIZE + repeats.min_length - 1
        ].astype(np.uint32)
        for length in (
            1 << step for step in range(repeats.gram_length.bit_length() - 1)
        ):
            hashes = (
                hashes[:-length] * np.uint32(0x9E3779B1) + hashes[length:]
            ) * np.uint32(0x85EBCA77)
            hashes ^= hashes >> np.uint32(15)
        minima = hashes.astype(np.int64) << 31 | np.arange(start, start + len(hashes))
        window_size = 1
        while step := min(window_size, repeats.n_offsets - window_size):
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        anchors.append(minima & (1 << 31) - 1)
    return np.concatenate(anchors)


def _consecutive_duplicate_mask(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rows: np.ndarray,
    min_length: int,
) -> np.ndarray:
    """Return a mask of segments identical to their predecessor, as in a run of one byte or a short periodic pattern."""
    is_duplicate = np.zeros(len(starts), bool)
    run_offsets = np.append(
        np.flatnonzero(run_start_mask(ends - starts) | run_start_mask(rows)),
        len(starts),
    )
    for run in np.flatnonzero(np.diff(run_offsets) >= MIN_PERIODS):
        first = run_offsets[run]
        last = run_offsets[run + 1] - 1
        period = ends[first] - starts[first]
        text = data[starts[first] : ends[last] - 1 + min_length]
        cum_mismatches = lengths_to_offsets(text[period:] != text[:-period])
        prev_starts = starts[first:last] - starts[first]
        is_duplicate[first + 1 : last + 1] = (
            cum_mismatches[prev_starts]
            == cum_mismatches[prev_starts + period - 1 + min_length]
        )
    return is_duplicate


def _build_segments(
    pieces: pa.RecordBatch,
    repeats: SubstringDedupConfig,
    width: int,
    view: ByteViewFn = byte_view,
) -> Fields:
    """Group consecutive windows into segments by anchor and by anchor offset bucket of size `width`.

    `key` hashes the core substring shared by every window in the bucket, and `digest` hashes the whole segment.
    Consecutive duplicates are collapsed into one segment that keeps their common digest. A collapsed segment is never
    a first occurrence, so its bytes are never fetched.
    """
    data, offsets = view(pieces["data"])
    anchors = _find_minimizers(data, repeats)
    buckets = (anchors - np.arange(len(anchors))) // width
    last_windows = offsets[1:] - repeats.min_length
    starts = np.union1d(
        np.flatnonzero(run_start_mask(anchors) | run_start_mask(buckets)), offsets[:-1]
    )
    rows = np.searchsorted(offsets[:-1], starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), last_windows[rows] + 1)
    starts, ends, rows = (values[starts < ends] for values in (starts, ends, rows))

    is_duplicate = _consecutive_duplicate_mask(
        data, starts, ends, rows, repeats.min_length
    )
    run_starts = np.flatnonzero(~is_duplicate | run_start_mask(is_duplicate))
    n_windows = segment_sums(ends - starts, np.append(run_starts, len(starts)))
    starts, ends, rows = starts[run_starts], ends[run_starts], rows[run_starts]

    text = memoryview(data)
    core_length = repeats.min_length - width + 1
    cores = zip(
        (anchors[starts] - buckets[starts] * width).tolist(), buckets[starts].tolist()
    )
    byte_ranges = zip(starts.tolist(), (ends - 1 + repeats.min_length).tolist())
    origins = pieces["origin"].to_numpy()[rows]
    return {
        "doc": pieces["doc"].take(rows),
        "start": starts - offsets[rows] + origins,
        "origin": origins,
        "lead": anchors[starts] - starts,
        "n_windows": n_windows,
        "key": [
            xxhash.xxh3_64_intdigest(
                text[core_start : core_start + core_length], bucket
            )
            >> 1
            for core_start, bucket in cores
        ],
        "digest": [
            xxhash.xxh3_128_digest(text[start:end]) for start, end in byte_ranges
        ],
    }


def _deduplicate_segments(
    segments: DataFrame, repeats: SubstringDedupConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of exact duplicate segments, and the first occurrences whose key has multiple `variants`."""
    location = struct("doc", "start", "origin", "lead", "n_windows")
    n_rows = count("*").alias("n_rows")
    has_multiple_rows = col("n_rows") > 1
    duplicate_keys = segments.groupBy("key").agg(n_rows).filter(has_multiple_rows)
    candidates = scratch.stage(
        _skew_aware_join(segments, duplicate_keys, "key", scratch).drop("n_rows")
    )
    scratch.release(segments)

    distinct = candidates.groupBy("key", "digest").agg(
        F.min(location).alias("first"), F.max(location).alias("last"), n_rows
    )
    distinct = scratch.stage(
        distinct.withColumn("copied", col("first") != col("last")).drop("last")
    )
    duplicates = _skew_aware_join(
        candidates, distinct.filter("copied").drop("key"), "digest", scratch
    )
    end = col("start") + col("n_windows") - 1 + repeats.min_length
    to_remove = (
        duplicates.filter(location != col("first"))
        if repeats.keep_first
        else duplicates
    )

    variant_counts = distinct.groupBy("key").agg(n_rows).filter(has_multiple_rows)
    first_occurrences = _skew_aware_join(
        distinct.select("key", "first.*"), variant_counts, "key", scratch
    )
    duplicate_spans = scratch.stage(to_remove.select("doc", "start", end.alias("end")))
    return duplicate_spans, first_occurrences.withColumnRenamed("n_rows", "variants")


def _skew_aware_join(
    rows: DataFrame, key_counts: DataFrame, key: str, scratch: Scratch
) -> DataFrame:
    """Inner-join `rows` with `key_counts`, using its `n_rows` column to detect hot keys.

    Hot keys are broadcast to avoid shuffling their rows. If there are too many to broadcast, a salted join is used.
    """
    is_hot_key = col("n_rows") > COMMON_KEY_ROWS
    key_counts, n_hot_keys = scratch.stage_and_sum(key_counts, is_hot_key)
    if n_hot_keys > skew.MAX_BROADCAST_ROWS:
        return skew.salted_lookup_join(rows, key_counts, [key], "doc", "inner")
    if not n_hot_keys:
        return rows.join(key_counts, key)
    hot_keys = broadcast(key_counts.filter(is_hot_key))
    return rows.join(hot_keys, key).unionByName(
        rows.join(hot_keys, key, "left_anti").join(key_counts, key)
    )


def _with_segment_bytes(
    segments: DataFrame,
    pieces: DataFrame,
    repeats: SubstringDedupConfig,
    view: ByteViewFn,
) -> DataFrame:
    """Slice each segment's `data` from its source piece. Pieces are deduplicated so each segment is emitted once."""
    segment_list = collect_list(
        struct("key", "variants", "start", "lead", "n_windows")
    ).alias("segments")

    def slice_segments(chunk: pa.RecordBatch) -> Fields:
        data, offsets = view(chunk["data"])
        flat_segments, list_offsets = flatten_list_array(chunk["segments"])
        fields = dict(zip(flat_segments.type.names, flat_segments.flatten()))
        rows = segment_ids(list_offsets)
        starts = (
            fields["start"].to_numpy()
            + (offsets[:-1] - chunk["origin"].to_numpy())[rows]
        )
        ends = starts + fields["n_windows"].to_numpy() - 1 + repeats.min_length
        return {
            **fields,
            "doc": chunk["doc"].take(rows),
            "data": [data[a:b].tobytes() for a, b in zip(starts, ends)],
        }

    join_keys = ["doc", "origin"]
    joined = pieces.dropDuplicates(join_keys).join(
        segments.groupBy(join_keys).agg(segment_list), join_keys
    )
    schema = f"key long, variants long, {DOC_FIELD}, start int, lead int, n_windows int, data binary"
    return map_chunks(joined, "data", slice_segments, schema, CUT_CHUNK_BYTES)


def _rebatch_by_key(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch key-sorted rows into moderately sized tables without splitting a key across tables."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if len(table := pa.Table.from_batches(buffer)) >= SORT_BATCH_SIZE:
            keys = table["key"].to_numpy()
            if last_key_start := int(np.searchsorted(keys, keys[-1])):
                yield table[:last_key_start]
                buffer = table[last_key_start:].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _match_in_groups(batches: Batches, repeats: SubstringDedupConfig) -> Batches:
    """Yield the span from each segment's first duplicate window to its last. They all overlap, so it has no gaps."""
    for table in _rebatch_by_key(batches):
        sort_keys = [
            (name, "ascending") for name in ("doc.doc_id", "doc.text_hash", "start")
        ]
        positions = np.argsort(
            pc.sort_indices(table.flatten(), sort_keys, null_placement="at_start")
        )
        starts, leads, n_windows = (
            table[name].to_numpy() for name in ("start", "lead", "n_windows")
        )
        max_lead = int(leads.max())
        aligned = np.zeros((len(table), max_lead + repeats.min_length), np.uint8)
        for row, lead, data in zip(aligned, leads, table["data"].to_pylist()):
            row[max_lead - lead : max_lead - lead + len(data)] = np.frombuffer(
                data, np.uint8
            )

        min_offsets = np.full(len(table), max_lead)
        max_offsets = np.full(len(table), -1)
        group_ids = np.cumsum(run_start_mask(table["key"].to_numpy()))
        for offset, (order, lcp) in enumerate(
            build_suffix_arrays(aligned, group_ids, max_lead)
        ):
            # Only consider suffixes that start at one of the segment's windows.
            windows = np.flatnonzero(
                ((leads >= offset) & (leads - n_windows < offset))[order]
            )
            if len(windows) > 1:
                order = order[windows]
                lcp = np.minimum.reduceat(lcp, windows)
                lengths, sources = longest_previous_factors(
                    positions[order], lcp, repeats.min_length
                )
                matches = np.flatnonzero(lengths)
                duplicates = order[
                    (
                        matches
                        if repeats.keep_first
                        else np.append(matches, sources[matches])
                    )
                ]
                min_offsets[duplicates], max_offsets[duplicates] = (
                    np.minimum(min_offsets[duplicates], offset),
                    offset,
                )

        anchors = starts + leads
        spans = {
            "start": anchors - max_offsets,
            "end": anchors - min_offsets + repeats.min_length,
        }
        span_table = pa.table(
            {
                "doc": table["doc"],
                **{name: values.astype(np.int32) for name, values in spans.items()},
            }
        )
        yield from span_table.filter(max_offsets >= 0).to_batches()


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Fields:
    data, offsets = byte_view(texts)
    flat_spans, list_offsets = flatten_list_array(spans)
    is_removed = np.zeros(len(data), bool)
    for start, end in zip(
        *(
            field.to_numpy() + offsets[segment_ids(list_offsets)]
            for field in flat_spans.flatten()
        )
    ):
        is_removed[start:end] = True

    boundaries = np.union1d(np.flatnonzero(run_start_mask(is_removed)), offsets)
    starts = boundaries[:-1][is_removed[boundaries[:-1]]]
    ends = boundaries[1:][is_removed[boundaries[:-1]]]
    run_offsets = np.searchsorted(starts, offsets)
    text_starts = offsets[segment_ids(run_offsets)]
    merged_spans = pa.StructArray.from_arrays(
        [(positions - text_starts).astype(np.int32) for positions in (starts, ends)],
        ["start", "end"],
    )
    n_removed = segment_sums(ends - starts, run_offsets)
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": n_removed,
        "removed_spans": to_list_array(run_offsets, merged_spans),
        "kept": to_binary_array(
            data[~is_removed], offsets - lengths_to_offsets(n_removed)
        ),
    }
