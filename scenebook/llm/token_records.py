"""Store token IDs as length-delimited binary records, with a separate offset index for random access.

A dataset is a folder containing `records/`, `index/` and `format.json`. All numbers are little-endian:

    record  = length: uint64, masked CRC-32 of length: uint32, payload, masked CRC-32 of payload: uint32
    payload = has_doc_id: bool, doc_id: int64, ids: uint16 each, or uint32 if the vocabulary needs it

Each task attempt writes a uniquely named file, and only files referenced by the index belong to the dataset. The index
is committed last, so a lost executor or a cancelled job can leave orphan files but never a corrupt dataset.
"""

import codecs
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, xxhash64
from tokenizers import Tokenizer

from scenebook.llm.batches import (
    CHUNK_BYTES,
    WordCache,
    EncodedWords,
    to_binary_array,
    lengths_to_offsets,
    chunk_slices,
    flatten_list_array,
    to_list_array,
)
from scenebook.llm.frames import (
    Batches,
    arrow_type,
    constant_array,
    share,
    sanitized_text,
)
from scenebook.sinks.folders import Folder
from scenebook.sources import file_systems
from scenebook.sinks.scratch import Scratch

LENGTH_BYTES = 8
CHECKSUM_BYTES = 4
DOCUMENT_HEADER_FORMAT = "<?q"
# Standard constant that record formats add to the rotated CRC when masking it.
MASK_DELTA = 0xA282EAD8

FORMAT_FILE = "format.json"
PARTITION_INDEX_SCHEMA = "doc_id long, part int, start long, n_tokens long, file string, offset long, n_bytes long"

# Latin, Greek and Cyrillic letters with an optional leading space.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωА-я]+$"
# Byte-to-Unicode mapping of byte-level vocabularies: visible Latin-1 characters map to themselves, and the remaining
# bytes map to consecutive code points from U+0100.
INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_ALPHABET = "".join(
    chr(256 + INVISIBLE_BYTES.index(b) if b in INVISIBLE_BYTES else b)
    for b in range(256)
)


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum verification."""


def _masked_checksum(data: bytes) -> bytes:
    """Return the masked CRC-32 of `data`. Masking keeps the checksum effective for data with embedded CRCs."""
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        CHECKSUM_BYTES, "little"
    )


def frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def iter_payloads(data: bytes) -> Iterator[memoryview]:
    """Yield the checksum-verified payloads of consecutive records. This can scan a whole file without the index."""
    remaining = memoryview(data)
    while remaining:
        length, remaining = _read_verified(remaining, LENGTH_BYTES)
        payload, remaining = _read_verified(remaining, int.from_bytes(length, "little"))
        yield payload


def _read_verified(data: memoryview, size: int) -> tuple[memoryview, memoryview]:
    if data[size : size + CHECKSUM_BYTES] != _masked_checksum(data[:size]):
        raise CorruptRecordError(
            f"{size} bytes of a record do not match their checksum"
        )
    return data[:size], data[size + CHECKSUM_BYTES :]


class TextEncoder:
    """Wrapper around a `tokenizers` tokenizer. When broadcast, each Python worker keeps its own word cache."""

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        # With these settings, no token crosses a boundary from `_word_start_mask`.
        self._by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not any(
                config.get(step) for step in ("normalizer", "truncation", "padding")
            )
            and not any(
                set(" .,\n") & set(token["content"]) for token in config["added_tokens"]
            )
            and not any(
                token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
            )
        )
        self.vocabulary_size = Tokenizer.from_str(self._definition).get_vocab_size()
        self._cache = WordCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the same token IDs as tokenizing each text in full, without adding special tokens."""
        if not self._by_word:
            return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))
        return self._cache.encode(
            EncodedWords.cut(texts, _word_start_mask), self._encode_words
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize each word. Plain words need no pre-tokenization, so they are passed directly to the model."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        plain_mask = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_pylist()
        for word, is_plain in zip(
            words.cast(pa.binary()).to_numpy(zero_copy_only=False), plain_mask
        ):
            if is_plain:
                ids += [
                    token.id
                    for token in tokenize(
                        codecs.charmap_decode(word, "strict", BYTE_ALPHABET)[0]
                    )
                ]
            else:
                ids += self._ids(word.decode())
            offsets.append(len(ids))
        return to_list_array(offsets, pa.array(ids, pa.int32()))


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level pre-tokenizer always splits, regardless of context.

    These are a space or newline after a visible character, the letter after such a newline, and a period or comma
    after a letter. Outside ASCII, only U+00C0 to U+07FF is treated as visible, because that range has no whitespace.
    """
    prev_byte, prev2_byte = (
        np.append(np.zeros(shift, np.uint8), data)[: len(data)] for shift in (1, 2)
    )

    def is_letter(values: np.ndarray) -> np.ndarray:
        return ((values | 0x20) >= ord("a")) & ((values | 0x20) <= ord("z"))

    after_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (prev2_byte >= 0xC3) & (
        prev2_byte <= 0xDF
    )
    starts = after_visible & ((data == ord(" ")) | (data == ord("\n")))
    starts[1:] |= starts[:-1] & ((prev_byte == ord("\n")) & is_letter(data))[1:]
    return starts | is_letter(prev_byte) & ((data == ord(".")) | (data == ord(",")))


def _get_records_filesystem(dataset: Folder) -> fs.FileSystem:
    if (
        filesystem := file_systems.get_executor_filesystem(dataset / "records")
    ) is None:
        raise ValueError(f"pyarrow cannot open {dataset.path}")
    return filesystem


def write_records(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Tokenize each text, append `end_id`, and write one record per row to a new dataset, sorted by `doc_id`.

    Null IDs sort first, and ties are broken by text hash. A null or empty text produces only `end_id`, duplicate rows
    are preserved, and empty input produces a dataset with an empty index. Other columns are not written. `path` can be
    any location accessible to both Spark and pyarrow.
    """
    spark = docs.sparkSession
    dataset = Folder(spark, path)
    if dataset.has("index"):
        raise FileExistsError(f"{path} already holds a dataset")
    encoder = TextEncoder(tokenizer_path)
    id_type = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
    (dataset / "records").create()
    dataset.replace_text(
        FORMAT_FILE, json.dumps({"id_type": id_type, "end_id": end_id})
    )

    write_partition = partial(
        _write_partition,
        files=_get_records_filesystem(dataset),
        encoder=share(spark, encoder),
        id_type=id_type,
        end_id=end_id,
        kind=arrow_type(PARTITION_INDEX_SCHEMA),
    )
    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with Scratch(spark) as scratch:
        index = scratch.stage(
            sorted_texts.mapInArrow(write_partition, PARTITION_INDEX_SCHEMA)
        )
        token_counts = dict(index.groupBy("part").sum("n_tokens").collect())
        partition_offsets = lengths_to_offsets(
            [
                token_counts.get(partition_id, 0)
                for partition_id in range(max(token_counts, default=0))
            ]
        )
        global_start = col("start") + get(constant_array(partition_offsets), "part")
        dataset.publish("index", index.withColumn("start", global_start).drop("part"))


def _write_partition(
    batches: Batches,
    files: fs.FileSystem,
    encoder: Broadcast,
    id_type: str,
    end_id: int,
    kind: pa.StructType,
) -> Batches:
    """Write a partition to a single file and yield its index rows, with `start` relative to that file."""
    chunks = (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"], 2 * CHUNK_BYTES)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:05d}-{uuid.uuid4().hex}.rec"
    token_offset = 0
    end_token = np.array([end_id], id_type).tobytes()
    with files.open_output_stream(file_name, buffer_size=1 << 20) as file:
        for chunk in chain([first_chunk], chunks):
            tokens, offsets = flatten_list_array(encoder.value.encode(chunk["text"]))
            sequences = np.split(tokens.to_numpy().astype(id_type), offsets[1:-1])
            entries = []
            for doc_id, ids in zip(chunk["doc_id"].to_pylist(), sequences, strict=True):
                record = frame(
                    struct.pack(DOCUMENT_HEADER_FORMAT, doc_id is not None, doc_id or 0)
                    + ids.tobytes()
                    + end_token
                )
                entries.append(
                    (
                        doc_id,
                        partition_id,
                        token_offset,
                        len(ids) + 1,
                        file_name,
                        file.tell(),
                        len(record),
                    )
                )
                file.write(record)
                token_offset += len(ids) + 1
            yield pa.RecordBatch.from_struct_array(pa.array(entries, kind))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the record index: `doc_id`, `start` (global token offset), `n_tokens`, `file`, `offset` and `n_bytes`."""
    return Folder(spark, path).read("index")


def shuffle_index(index: DataFrame, seed: int) -> DataFrame:
    """Shuffle the index deterministically by `seed`, without rewriting any records."""
    sort_keys = [xxhash64(lit(seed), "start"), "start"]
    return index.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def read_records(
    spark: SparkSession, path: str, index: DataFrame | None = None, packed: bool = False
) -> DataFrame:
    """Read and verify the records listed in `index`, preserving its order, or all records if no index is given.

    Returns `doc_id`, `start` and `ids`. `ids` is an array, or a binary value of little-endian 32-bit integers if
    `packed` is set. A corrupt record fails the job.
    """
    dataset = Folder(spark, path)
    id_type = json.loads(dataset.read_text(FORMAT_FILE))["id_type"]
    if index is None:
        # Index rows are tiny, so size-based partitioning would produce far too few tasks.
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        index = (
            read_index(spark, path)
            .repartitionByRange(n_partitions, "start")
            .sortWithinPartitions("start")
        )
    read_partition = partial(
        _read_partition,
        files=_get_records_filesystem(dataset),
        id_type=id_type,
        packed=packed,
    )
    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
    return index.select("start", "file", "offset", "n_bytes").mapInArrow(
        read_partition, schema
    )


def _read_partition(
    batches: Batches, files: fs.FileSystem, id_type: str, packed: bool
) -> Batches:
    for batch in batches:
        chunk_ids = lengths_to_offsets(batch["n_bytes"].to_numpy())[:-1] // CHUNK_BYTES
        for chunk_id in np.unique(chunk_ids):
            entries = batch.filter(chunk_ids == chunk_id)
            records = list(_fetch_payloads(files, entries.to_pylist()))
            headers = (
                struct.unpack_from(DOCUMENT_HEADER_FORMAT, record) for record in records
            )
            doc_ids = [doc_id if has_doc_id else None for has_doc_id, doc_id in headers]
            sequences = [
                np.frombuffer(
                    record[struct.calcsize(DOCUMENT_HEADER_FORMAT) :], id_type
                )
                for record in records
            ]
            tokens = np.concatenate(sequences).astype("<i4")
            offsets = lengths_to_offsets([len(ids) for ids in sequences])
            ids = (
                to_binary_array(tokens, offsets)
                if packed
                else to_list_array(offsets, tokens)
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": entries["start"],
                    "ids": ids,
                }
            )


def _fetch_payloads(files: fs.FileSystem, entries: list[dict]) -> Iterator[memoryview]:
    """Yield the payloads for the given index entries, coalescing adjacent records into a single range read."""
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        byte_ranges = []
        for entry in file_entries:
            if not byte_ranges or sum(byte_ranges[-1]) != entry["offset"]:
                byte_ranges.append([entry["offset"], 0])
            byte_ranges[-1][1] += entry["n_bytes"]
        with files.open_input_file(file_name) as file:
            for offset, size in byte_ranges:
                if len(data := file.read_at(size, offset)) < size:
                    raise CorruptRecordError(
                        f"{file_name} ends before byte {offset + size}"
                    )
                yield from iter_payloads(data)
