"""Arrow and numpy helpers for the work inside a task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20
WORD_CACHE_BYTES = 48 << 20

# 2^64 divided by the golden ratio: an odd multiplier that spreads bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it is in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All `range(start, start + length)`, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of `values`; 0 for an empty run."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Marks the values that differ from the one before."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def combine_hashes(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Fold `more` into 64-bit `hashes`, so that the order of what is folded in matters."""
    mixed = (hashes ^ more) * GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(29))


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """The inverse of `lists`: the items of all lists, and their bounds. A null list is empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten(), lengths_to_offsets(
        pc.list_value_length(column).fill_null(0).to_numpy()
    )


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries, which must not be null, and their bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The inverse of `byte_view`. The bounds count items of `data`, whatever their size."""
    offsets = (bounds * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut texts into runs of about `limit` bytes. No text is cut."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(starts // limit)).tolist(), len(texts)]
    ):
        yield slice(start, end)


@dataclass(frozen=True)
class EncodedWords:
    """The words of some texts. Each distinct word is kept once, so that it needs to be worked on only once."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """The runs of characters between ASCII white space."""
        parts, bounds = flatten_list_array(pc.ascii_split_whitespace(texts))
        filled = pc.binary_length(parts).to_numpy() > 0
        return cls._encode(
            parts.filter(filled), lengths_to_offsets(segment_sums(filled, bounds))
        )

    @classmethod
    def cut(
        cls, texts: pa.Array, starts_word: Callable[[np.ndarray], np.ndarray]
    ) -> Self:
        """Cut texts before the bytes that `starts_word` marks. Together the words are the whole texts."""
        data, bounds = byte_view(texts)
        marks = np.append(starts_word(data), True)
        marks[bounds] = True
        cuts = np.flatnonzero(marks)
        return cls._encode(
            to_binary_array(data, cuts).view(pa.string()), np.searchsorted(cuts, bounds)
        )

    @classmethod
    def _encode(cls, words: pa.Array, bounds: np.ndarray) -> Self:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def window_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of each text's windows of `width` words, and their bounds.

        A text with fewer words, but not none, is one window.
        """
        spellings = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )
        slots = lengths_to_offsets(np.maximum(self.counts, width))
        padded = np.zeros(slots[-1] + width, np.uint64)
        padded[concat_ranges(slots[:-1], self.counts)] = word_hashes[self.codes]
        hashes = np.zeros(slots[-1], np.uint64)
        for offset in range(width):
            hashes = combine_hashes(hashes, padded[offset : offset + len(hashes)])
        n_windows = np.maximum(self.counts - width + 1, self.counts > 0)
        return hashes[concat_ranges(slots[:-1], n_windows)], lengths_to_offsets(
            n_windows
        )


class WordCache:
    """Remembers the token ids of words until it is full. Frequent words come early, so they are the ones it holds."""

    def __init__(self, capacity_bytes: int = WORD_CACHE_BYTES):
        self._capacity_bytes = capacity_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, words: EncodedWords, encode_new: Callable[[pa.StringArray], pa.ListArray]
    ) -> pa.ListArray:
        """The ids of each text. `encode_new` gets the distinct words that are not remembered."""
        places = (
            pc.index_in(self._words, value_set=words.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        rows = np.full(len(words.vocabulary), -1)
        rows[places[places >= 0]] = np.flatnonzero(places >= 0)
        new_words = words.vocabulary.filter(rows < 0)
        rows[rows < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, encode_new(new_words)])
        if self._words.nbytes + self._ids.nbytes < self._capacity_bytes:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        tokens, word_bounds = flatten_list_array(ids.take(rows[words.codes]))
        return to_list_array(word_bounds[words.bounds], tokens)
